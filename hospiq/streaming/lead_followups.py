"""Alert sales managers to leads that nobody contacted in time.

Leads and contacts arrive in one stream of changes.  Each micro-batch stores what it
tells about each lead: when it was created, who has it, and its earliest contact.
Such summaries merge in any order, so a late contact withdraws an alert and a
replayed batch changes nothing.  Whether a lead is overdue depends on the clock
alone, so an alert needs no further row to arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.streaming.common import read_stream, run_available

SUMMARY = "lead_id long, assigned_to string, due_at timestamp, first_contact_at timestamp"


def _per_lead(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lead_id").agg(F.max("assigned_to").alias("assigned_to"), F.max("due_at").alias("due_at"),
                                       F.min("first_contact_at").alias("first_contact_at"))


def overdue_leads(spark: SparkSession, store: str, now: dt.datetime | None = None) -> DataFrame:
    """Leads whose time had passed at ``now`` without a contact made in time; without ``now``, all that ever will be.

    A lead without a creation time is never due.
    """
    leads = _per_lead(spark.read.schema(f"{SUMMARY}, batch long").parquet(store))
    late = F.col("first_contact_at").isNull() | (F.col("first_contact_at") > F.col("due_at"))
    passed = F.lit(True) if now is None else F.col("due_at") < F.lit(now)
    return leads.where(F.col("due_at").isNotNull() & late & passed)


def stream_lead_followups(spark: SparkSession, leads: str, interactions: str, store: str, checkpoint: str,
                          hours: int = 48, files_per_batch: int | None = None) -> DataFrame:
    """Add all leads and interactions available to the summaries at ``store``; return the alerts, all times taken as passed."""
    created = read_stream(spark, leads, "leads", files_per_batch).select(
        F.col("id").alias("lead_id"), "assigned_to", (F.col("created_at") + F.make_dt_interval(hours=F.lit(hours))).alias("due_at"),
        F.lit(None).cast("timestamp").alias("first_contact_at"))
    contacts = read_stream(spark, interactions, "interactions", files_per_batch).where("lead_id IS NOT NULL").select(
        "lead_id", F.lit(None).cast("string").alias("assigned_to"), F.lit(None).cast("timestamp").alias("due_at"),
        F.col("interaction_date").alias("first_contact_at"))

    def summarise(rows: DataFrame, batch_id: int) -> None:
        _per_lead(rows).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    run_available(created.unionByName(contacts).writeStream.option("checkpointLocation", checkpoint).foreachBatch(summarise))
    return overdue_leads(spark, store)
