"""Feature, split, rule-scoring and evaluation jobs with the project's default parameters."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators import evaluation, features, scoring
from hospiq.plans.common import AS_OF, kpi_mart, run_dir, sales_mart, tables
from hospiq.sources import sinks
from hospiq.sources.tables import bills, current_stays, interactions

LABEL_FIT_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
LOG_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
KPI_COLUMNS = ["occupancy_rate", "adr", "revpar", "total_revenue"]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each day of the KPI mart in the hotel model's profile."""
    return features.calendar_features(kpi_mart(spark, data_dir).select("kpi_date"), "kpi_date", "hotel")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy 7, 14 and 30 days earlier, the series mean where fewer days precede."""
    k = kpi_mart(spark, data_dir).select("kpi_date", "occupancy_rate")
    return features.lag_features(k, [], "kpi_date", "occupancy_rate", [7, 14, 30])


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving means of daily revenue per service in three window forms."""
    s = sales_mart(spark, data_dir).select("service_type", "sale_date", "total_revenue")
    return features.rolling_features(s, ["service_type"], "sale_date", "total_revenue", 7)


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADR and RevPAR divided by their maximum over all days."""
    k = kpi_mart(spark, data_dir).select("kpi_date", "adr", "revpar")
    return features.max_normalize(k, [], ["adr", "revpar"]).select("kpi_date", "adr_norm", "revpar_norm")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of occupancy, ADR and RevPAR fitted on the training days only."""
    k = features.chronological_split(kpi_mart(spark, data_dir), [], "kpi_date", test_fraction="0.2")
    k = k.withColumn("is_train", F.col("split") == "train")
    cols = ["occupancy_rate", "adr", "revpar"]
    return features.standardize(k, [], cols).select("kpi_date", "is_train", *[f"z_{c}" for c in cols])


def lead_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lead interaction counts, funnel span, budget and conversion label."""
    t = tables(spark, data_dir)
    return features.lead_activity_features(t.leads, interactions(t))


def lead_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lead interaction counts and whole days in the funnel at 2025-01-01."""
    t = tables(spark, data_dir)
    return features.lead_age_features(t.leads, interactions(t), AS_OF)


def lead_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lead interaction count, last contact, project and days since creation and contact."""
    t = tables(spark, data_dir)
    return features.lead_recency_features(t.leads, interactions(t), t.projects)


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead attributes with NULLs filled by constants or the exact median budget."""
    leads = tables(spark, data_dir).leads.select(F.col("id").alias("lead_id"), "interest_level",
                                                 "unit_type_interest", "project_id",
                                                 F.col("budget_max").cast("double").alias("budget_max"))
    return features.impute(leads, {"interest_level": "unknown", "unit_type_interest": "unknown",
                                   "project_id": 0}, medians=["budget_max"])


LEAD_CATEGORIES = ["source_channel", "interest_level", "unit_type_interest"]


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order codes of lead categories fitted on leads created before July 2024."""
    leads = tables(spark, data_dir).leads.withColumnRenamed("id", "lead_id")
    train = leads.filter(F.col("created_at") < F.lit(LABEL_FIT_BEFORE))
    out = features.label_encode(train, leads, LEAD_CATEGORIES)
    return out.select("lead_id", *[f"{c}_code" for c in LEAD_CATEGORIES])


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the daily KPIs."""
    return features.describe_features(kpi_mart(spark, data_dir), KPI_COLUMNS)


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary with sketch quartiles of bill totals and nightly rates over the fact tables."""
    t = tables(spark, data_dir)
    b = bills(t).select(F.lit("bill_total").alias("feature"), F.col("total_amount").cast("double").alias("x"))
    s = current_stays(t).select(F.lit("stay_rate").alias("feature"),
                                F.col("rate_per_night").cast("double").alias("x"))
    return features.describe_approx(b.unionByName(s))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test labels per service series, the latest fifth testing."""
    s = sales_mart(spark, data_dir).select("service_type", "sale_date")
    return features.chronological_split(s, ["service_type"], "sale_date", test_fraction="0.2")


def _labelled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = tables(spark, data_dir).leads
    return leads.select(F.col("id").alias("lead_id"), features.converted_label().alias("converted"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of leads that keeps the conversion ratio in both parts."""
    return features.stratified_split(_labelled_leads(spark, data_dir), "converted", "lead_id", "0.2", 42).select(
        "lead_id", "converted", "split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight of each lead for the conversion label."""
    return features.balanced_weights(_labelled_leads(spark, data_dir), "converted").select(
        "lead_id", "converted", "weight")


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead features with their rule score and p = score / 100."""
    f = lead_activity_features(spark, data_dir)
    return f.withColumn("score", scoring.rule_points().cast("double")).withColumn("p", F.col("score") / 100)


def score_leads_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive rule score and recommended action of every lead."""
    return scoring.score_leads_by_rules(lead_activity_features(spark, data_dir))


def lead_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level, action, older priority and colour band of every lead's rule score."""
    return scoring.lead_tiers(score_leads_by_rules(spark, data_dir))


def log_predictions(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Append the rule scores of every lead to the prediction log at ``log`` and return this batch only.

    Without ``log`` a new log is started.
    """
    s = _rule_scored(spark, data_dir).withColumn("action", scoring.action(F.col("p")))
    batch = scoring.prediction_log(
        s, "lead_rules", LOG_TIME,
        inputs=["lead_id", "source_channel", "interest_level", "n_interactions", "n_visits"],
        outputs=["score", "action"], confidence=F.col("score") / 100)
    log = log or f"{run_dir(spark, 'prediction_log')}/predictions_log"
    batch_id = uuid.uuid4().hex
    rows = batch.withColumns({"batch_id": F.lit(batch_id), "model": F.col("model_name")})
    sinks.append_table(rows, log, "model")
    return spark.read.schema(rows.schema).parquet(log).filter(F.col("batch_id") == batch_id).select(*batch.columns)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-naive revenue forecast (the value 7 rows earlier) scored per service."""
    s = features.lag_features(sales_mart(spark, data_dir), ["service_type"], "sale_date", "total_revenue", [7],
                              fill="none")
    return evaluation.regression_metrics(s, ["service_type"], "total_revenue", "lag_7")


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC and accuracy of the rule score against conversion."""
    return evaluation.classifier_metrics(_rule_scored(spark, data_dir), "converted", "p")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False- and true-positive rates at every distinct rule-score threshold."""
    return evaluation.roc_curve(_rule_scored(spark, data_dir), "converted", "p")


def _rule_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_scored(spark, data_dir).withColumn("predicted", (F.col("p") > 0.5).cast("int"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per actual and predicted conversion class of the rule score."""
    return evaluation.confusion_matrix(_rule_predicted(spark, data_dir), "converted", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the rule score."""
    return evaluation.classification_report(_rule_predicted(spark, data_dir), "converted", "predicted")
