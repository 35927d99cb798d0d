"""Typed reads of the domain tables and reduction of repeated rows.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Fact tables arrive dirty: exact repeats from reloads and, for stays, later
versions of the same row.  The reducers here return one row per id with a
partial (map-side) aggregate, so the shuffle carries at most one row per id
and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.sources.schemas import SCHEMAS

_OLDEST = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan one table with its declared schema (Parquet by default, or CSV/JSON)."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    reader = spark.read.schema(SCHEMAS[name])
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    path = table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return reader.format(fmt).load(path)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).reservations``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def latest_version(df: DataFrame, key: str = "id", version: str = "updated_at",
                   where: Column | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (NULL versions lose).

    The newest version of each key is found from the two narrow columns alone
    (a hash aggregate), and rows are kept by a left-semi join on the key, so
    only the columns the caller uses are read, and they are shuffled once.
    ``where`` filters rows before the join, where it reaches the Parquet scan;
    that is exact because older versions fall out at the join whatever the
    filter.  Rows equal in key and version are copies and collapse to one.
    """
    order = F.coalesce(F.col(version), F.lit(_OLDEST))
    newest = df.groupBy(F.col(key).alias("_key")).agg(F.max(order).alias("_newest"))
    rows = df if where is None else df.filter(where)
    return (rows.withColumn("_version", order)
            .join(newest, (F.col(key) == F.col("_key")) & (F.col("_version") >= F.col("_newest")), "left_semi")
            .dropDuplicates([key])
            .drop("_version"))


def distinct_ids(df: DataFrame, key: str = "id", where: Column | None = None) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in key are copies.

    ``where`` is applied first so it reaches the scan; copies pass or fail it together.
    """
    rows = df if where is None else df.filter(where)
    return rows.dropDuplicates([key])


def with_rows_without_id(reduced: DataFrame, df: DataFrame, key: str = "id") -> DataFrame:
    """Rows reduced by ``key``, with the distinct rows of ``df`` that have no key, so that a load can set them aside."""
    return reduced.where(F.col(key).isNotNull()).unionByName(df.where(F.col(key).isNull()).distinct())


def current_stays(tables: Tables, where: Column | None = None) -> DataFrame:
    """Reservations reduced to the current version of each stay (optionally filtered first)."""
    return latest_version(tables.reservations, where=where)


def bills(tables: Tables, where: Column | None = None) -> DataFrame:
    return distinct_ids(tables.sales_tickets, where=where)


def bill_lines(tables: Tables) -> DataFrame:
    return distinct_ids(tables.ticket_lines)


def interactions(tables: Tables) -> DataFrame:
    return distinct_ids(tables.interactions)


def messages(tables: Tables) -> DataFrame:
    return distinct_ids(tables.chat_messages, "message_id")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
