"""Load and data-quality jobs: stored tables from raw extracts, rule checks, repeatable loads.

Stored tables go to a fresh folder of the run below the shared checkpoint
folder; the loaders themselves take any target folder and are safe to rerun
on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospiq.operators.quality import constraint_violations as check_constraints
from hospiq.plans import refresh
from hospiq.plans.common import HISTORY_END, HISTORY_START, run_dir, tables
from hospiq.sources import loaders, sinks
from hospiq.sources.schemas import SCHEMAS
from hospiq.sources.tables import read_table

STAY_STATE = ["id", "reservation_code", "status", "checkin_date", "checkout_date", "rate_per_night",
              "total_amount", "updated_at"]
FIRST_LOAD = ["id", "reservation_code", "guest_id", "room_id", "checkin_date", "checkout_date", "status",
              "rate_per_night", "total_amount", "updated_at"]


def load_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stays into a fresh store: current versions, checked, quarantined, by check-in month."""
    tables(spark, data_dir)
    return loaders.load_reservations(spark, data_dir, run_dir(spark, "load_reservations"))


def load_restaurant_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bills and lines into a fresh store with orphans and incomplete rows set aside."""
    tables(spark, data_dir)
    return loaders.load_restaurant_bills(spark, data_dir, run_dir(spark, "load_restaurant_bills"))


def load_sales_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load leads and interactions into a fresh store with each lead's activity summary."""
    tables(spark, data_dir)
    return loaders.load_sales_leads(spark, data_dir, run_dir(spark, "load_sales_leads"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the source schema's rules for every table and rule."""
    t = tables(spark, data_dir)
    return check_constraints(t.get, list(SCHEMAS))


def insert_if_absent_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stay rows into an empty store, keyed by reservation code; the first row wins."""
    tables(spark, data_dir)
    target = f"{run_dir(spark, 'insert_if_absent')}/reservations"
    batch = read_table(spark, data_dir, "reservations").select(*FIRST_LOAD)
    sinks.insert_if_absent(spark, target, batch, "reservation_code", ["updated_at", "id"], ["id", "updated_at"])
    return spark.read.parquet(target).select(*FIRST_LOAD)


def upsert_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stay change rows into the stored current state, the latest update winning."""
    tables(spark, data_dir)
    target = f"{run_dir(spark, 'upsert')}/reservations"
    feed = read_table(spark, data_dir, "reservations").select(*STAY_STATE)
    sinks.merge_latest(target, feed, "id", "updated_at")
    return sinks.read_merged(spark, target).select(*STAY_STATE)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and rebuild both daily marts in a fresh store; report rows and control totals per table."""
    tables(spark, data_dir)
    return refresh.nightly_refresh(spark, data_dir, run_dir(spark, "nightly_refresh"), "first", HISTORY_START, HISTORY_END)
