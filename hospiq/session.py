"""Session helpers: a sensible local session and the shared work folder.

Jobs that store tables, stream checkpoints or saved models write below the
folder the cluster names in ``spark.checkpoint.dir``.  The folder is read from
the session; only a local-mode session without that setting falls back to a
fresh folder of its own, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hospiq", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; without it a ``ValueError`` is raised rather
    than writing to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="hospiq-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    run = f"{job}-{uuid.uuid4().hex[:12]}"
    return f"{base.rstrip('/')}/hospiq/{run}"
