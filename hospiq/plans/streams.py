"""Streaming jobs run over everything available in the data folder, then stopped.

Each run keeps its mart and stream checkpoint in a fresh folder of the run;
pointed at a growing source folder and an existing checkpoint, the same
functions resume where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospiq.plans.common import run_dir, tables
from hospiq.sources.tables import table_path
from hospiq.streaming.chat_sessions import stream_chat_sessions as chat_session_stream
from hospiq.streaming.daily_sales import stream_daily_sales as daily_sales_stream
from hospiq.streaming.intent_tagging import stream_intent_tagging as intent_stream
from hospiq.streaming.lead_activity import stream_lead_activity as lead_activity_stream
from hospiq.streaming.lead_followups import stream_lead_followups as followup_stream


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bills into a fresh daily sales mart and return it."""
    tables(spark, data_dir)
    run = run_dir(spark, "stream_daily_sales")
    return daily_sales_stream(spark, table_path(data_dir, "sales_tickets"), f"{run}/store", f"{run}/checkpoint")


def stream_lead_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the interactions into fresh per-lead contact counts and return them."""
    tables(spark, data_dir)
    run = run_dir(spark, "stream_lead_activity")
    return lead_activity_stream(spark, table_path(data_dir, "interactions"), f"{run}/activity",
                                f"{run}/checkpoint")


def stream_intent_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat questions into a fresh table of intent tags and return it."""
    tables(spark, data_dir)
    run = run_dir(spark, "stream_intent_tagging")
    return intent_stream(spark, table_path(data_dir, "chat_messages"), f"{run}/tags", f"{run}/checkpoint")


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat questions into a fresh store of conversations and return them."""
    tables(spark, data_dir)
    run = run_dir(spark, "stream_chat_sessions")
    return chat_session_stream(spark, table_path(data_dir, "chat_messages"), f"{run}/store", f"{run}/checkpoint")


def stream_lead_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream leads and interactions and return the leads that nobody contacted within two days."""
    tables(spark, data_dir)
    run = run_dir(spark, "stream_lead_followups")
    return followup_stream(spark, table_path(data_dir, "leads"), table_path(data_dir, "interactions"), f"{run}/leads",
                           f"{run}/checkpoint")
