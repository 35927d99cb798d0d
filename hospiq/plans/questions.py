"""Chat-question jobs: tagging, periods, routing and bulk answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospiq.operators import questions, realestate
from hospiq.plans.common import kpi_mart, sales_mart, tables
from hospiq.sources.tables import interactions, messages


def tag_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent of every chat question by ordered keyword rules."""
    return questions.tag_intents(messages(tables(spark, data_dir)))


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end dates of the relative period in every chat question."""
    return questions.extract_periods(messages(tables(spark, data_dir)))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and date arguments each chat question routes to."""
    return questions.route_questions(messages(tables(spark, data_dir)))


def answer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that answer every tagged chat question, in bulk."""
    t = tables(spark, data_dir)
    units = realestate.unit_status_summary(t.units, t.projects)
    funnel = realestate.lead_funnel(t.leads, interactions(t))
    return questions.answer_messages(messages(t), kpi_mart(spark, data_dir), sales_mart(spark, data_dir), units,
                                     funnel)
