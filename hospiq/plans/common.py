"""Shared inputs of the ready-to-run jobs.

Each job is a function of ``(spark, data_dir)`` that reads the tables of the
folder, applies the operators with the project's default parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators import marts
from hospiq.session import ensure_checkpoint_dir, work_dir
from hospiq.sources.tables import Tables, bills, current_stays, table_path

# The history the daily marts cover, both ends included.
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2024, 12, 31)
# The reporting year and the "today" of the 30-day summaries.
REPORT_YEAR = 2024
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 12, 31)
AS_OF = dt.date(2025, 1, 1)


def tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_checkpoint_dir(spark)
    return Tables(spark, data_dir)


def covers_history():
    """Stays with a night inside the history (pushed to the scan before version reduction)."""
    return (F.col("checkin_date") <= F.lit(HISTORY_END)) & (F.col("checkout_date") > F.lit(HISTORY_START))


def kpi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's daily KPI mart over the history."""
    t = tables(spark, data_dir)
    return marts.daily_kpis(current_stays(t, where=covers_history()), t.rooms, HISTORY_START, HISTORY_END)


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant's daily sales mart."""
    return marts.daily_sales(bills(tables(spark, data_dir)))


# Version of the saved models' inputs; a change of features or encoders takes a new version, so a
# scoring job never loads a model trained on other inputs.
MODEL_FORMAT = "v1"


# Tables that each saved model learns from.
MODEL_TABLES = {"occupancy_gbt": ("reservations", "rooms"), "sales_forests": ("sales_tickets",),
                "lead_gbt": ("leads", "interactions")}


def data_version(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A tag of the files of some tables; it changes when a file is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, n) for n in names]).select("path", "length", "modificationTime"))
    tag = files.agg(F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first()[0]
    return f"{(tag or 0) % 2 ** 64:016x}"


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model ``name`` trained on the present files of ``data_dir`` is saved, below the checkpoint folder.

    Trainers overwrite it; scoring and forecasting jobs load it.  New files in
    the same folder lead to a new model.
    """
    tag = data_version(spark, data_dir, MODEL_TABLES[name])
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/hospiq/models/{MODEL_FORMAT}/{tag}/{name}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that stores tables."""
    return work_dir(spark, job)
