"""Maintain each lead's contact counts from interactions arriving as a stream.

One narrow row per interaction is stored.  Each micro-batch renews the stored
counts of the leads that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.streaming.common import keep_results, read_results, read_stream, run_available, store_new_rows

CONTACT = "id long, lead_id long, interaction_type string, interaction_date timestamp"


def contact_counts(contacts: DataFrame) -> DataFrame:
    """Number of contacts and visits and the first and last contact of every lead."""
    return (contacts.groupBy("lead_id")
            .agg(F.count("*").alias("n_interactions"),
                 F.count_if(F.col("interaction_type") == "showroom_visit").alias("n_visits"),
                 F.min("interaction_date").alias("first_interaction_at"),
                 F.max("interaction_date").alias("last_interaction_at")))


def stream_lead_activity(spark: SparkSession, source: str, store: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Add all interactions available in ``source`` to the contacts and counts at ``store``; return the counts."""
    rows = (read_stream(spark, source, "interactions", files_per_batch).where("lead_id IS NOT NULL")
            .select("id", "lead_id", "interaction_type", "interaction_date"))
    contacts, counts = f"{store}/contacts", f"{store}/counts"
    new = store_new_rows(contacts, CONTACT, "id", "interaction_date")
    run_available(rows.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(keep_results(new, contacts, CONTACT, counts, ["lead_id"], contact_counts)))
    return read_results(spark, counts, ["lead_id"])
