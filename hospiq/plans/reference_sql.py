"""Reference SQL of the jobs that have one, for checking results with DuckDB.

Each ``<job>.sql`` file in this folder states a job's result over the raw
tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
