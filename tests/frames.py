"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("room_types", "rooms", "guests", "reservations", "menu_items", "sales_tickets", "ticket_lines",
          "projects", "units", "leads", "interactions", "chat_messages")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # Reference SQL must not depend on the session zone: run it in a zone far from UTC.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, duck = duck_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
