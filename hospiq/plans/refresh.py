"""The nightly run: all loads, then the daily marts from what they accepted, with control totals.

Each step stores its tables and then its control rows.  A step whose control rows
are stored is done, so a run that was stopped goes on with the step it had reached,
and a finished run only returns its report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators import marts
from hospiq.sources import loaders
from hospiq.sources.sinks import path_exists, write_partitioned
from hospiq.sources.tables import read_table

CONTROL = ["table_name", "rows_read", "rows_collapsed", "rows_rejected", "rows_stored", "control_total"]


def _loaded(spark: SparkSession, raw_dir: str, store: str, table: str, amount: str | None = None) -> DataFrame:
    """Control row of a loaded table: raw rows, collapsed copies and versions, rejected and stored rows, and the sum of an amount."""
    def rows(df: DataFrame):
        return df.select(F.count("*")).scalar()

    total = F.sum(amount) if amount else F.lit(None)
    return (spark.read.parquet(f"{store}/{table}").agg(F.count("*").alias("rows_stored"), total.alias("control_total"))
            .withColumn("rows_read", rows(read_table(spark, raw_dir, table)))
            .withColumn("rows_rejected", rows(spark.read.parquet(f"{store}/quarantine/{table}")))
            .withColumn("rows_collapsed", F.col("rows_read") - F.col("rows_stored") - F.col("rows_rejected"))
            .withColumn("table_name", F.lit(table)))


def _mart(spark: SparkSession, store: str, name: str, mart: DataFrame, day: str) -> DataFrame:
    """Store a daily mart by month; return its control row."""
    write_partitioned(mart.withColumn("month", F.date_format(day, "yyyy-MM")), f"{store}/{name}", "month")
    none = F.lit(None).cast("long")
    return (spark.read.parquet(f"{store}/{name}")
            .agg(F.count("*").alias("rows_stored"), F.sum(F.col("total_revenue").cast("decimal(20,2)")).alias("control_total"))
            .withColumns({"rows_read": none, "rows_collapsed": none, "rows_rejected": none, "table_name": F.lit(name)}))


def load_stays(spark: SparkSession, raw_dir: str, store: str) -> list[DataFrame]:
    loaders.load_reservations(spark, raw_dir, store)
    return [_loaded(spark, raw_dir, store, "reservations", "total_amount")]


def load_bills(spark: SparkSession, raw_dir: str, store: str) -> list[DataFrame]:
    loaders.load_restaurant_bills(spark, raw_dir, store)
    return [_loaded(spark, raw_dir, store, "sales_tickets", "total_amount"),
            _loaded(spark, raw_dir, store, "ticket_lines", "total_price")]


def load_leads(spark: SparkSession, raw_dir: str, store: str) -> list[DataFrame]:
    loaders.load_sales_leads(spark, raw_dir, store)
    return [_loaded(spark, raw_dir, store, table) for table in ("leads", "interactions")]


def nightly_refresh(spark: SparkSession, raw_dir: str, store: str, run: str, start: dt.date, end: dt.date) -> DataFrame:
    """Load all extracts of ``raw_dir`` into ``store``, rebuild both daily marts there and report each table's control row.

    ``run`` names the night, and every night needs a name of its own.  Calling
    again with the same name after a stop repeats only the steps that had not
    finished.  The hotel mart covers the days from ``start`` to ``end``.
    """
    def kpis() -> list[DataFrame]:
        stays = spark.read.parquet(f"{store}/reservations")
        return [_mart(spark, store, "daily_kpis", marts.daily_kpis(stays, read_table(spark, raw_dir, "rooms"), start, end),
                      "kpi_date")]

    def sales() -> list[DataFrame]:
        return [_mart(spark, store, "daily_sales", marts.daily_sales(spark.read.parquet(f"{store}/sales_tickets")), "sale_date")]

    steps = {"stays": lambda: load_stays(spark, raw_dir, store), "bills": lambda: load_bills(spark, raw_dir, store),
             "leads": lambda: load_leads(spark, raw_dir, store), "kpis": kpis, "sales": sales}
    report = []
    for name, step in steps.items():
        path = f"{store}/runs/{run}/{name}"
        if not path_exists(spark, path):
            rows = reduce(DataFrame.unionByName, [row.select(*CONTROL[:-1], F.col("control_total").cast("decimal(20,2)"))
                                                  for row in step()])
            rows.coalesce(1).write.mode("overwrite").parquet(path)  # one file, so there are all rows or none
        report.append(spark.read.parquet(path))
    return reduce(DataFrame.unionByName, report)
