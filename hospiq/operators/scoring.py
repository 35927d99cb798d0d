"""Lead scoring rules, tiers and the prediction audit log.

Rule scores are integer points, so the tier thresholds compare exact values:
exactly 30 and exactly 70 points fall in the lower tier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Additive rule score, in points: a base, a channel bonus, an interest bonus, a visit
# bonus and an activity bonus, capped.
RULE_BASE = 20
RULE_CHANNEL_BONUS = 20            # source_channel referral or event
RULE_CHANNELS = ("referral", "event")
RULE_HOT, RULE_WARM = 25, 10       # interest_level hot / warm
RULE_VISIT_BONUS = 20              # at least one showroom visit
RULE_ACTIVE_BONUS = 10             # 5 or more interactions
RULE_ACTIVE_MIN = 5
RULE_CAP = 90


def rule_points(source_channel: str = "source_channel", interest_level: str = "interest_level",
                n_visits: str = "n_visits", n_interactions: str = "n_interactions") -> Column:
    pts = (F.lit(RULE_BASE)
           + F.when(F.col(source_channel).isin(*RULE_CHANNELS), RULE_CHANNEL_BONUS).otherwise(0)
           + F.when(F.col(interest_level) == "hot", RULE_HOT)
           .when(F.col(interest_level) == "warm", RULE_WARM).otherwise(0)
           + F.when(F.col(n_visits) > 0, RULE_VISIT_BONUS).otherwise(0)
           + F.when(F.col(n_interactions) >= RULE_ACTIVE_MIN, RULE_ACTIVE_BONUS).otherwise(0))
    return F.least(pts, F.lit(RULE_CAP))


def _pct(p: Column) -> Column:
    """A 0–1 probability as an exact percent."""
    return p.cast("decimal(20,10)") * 100


def risk_level(p: Column) -> Column:
    """'high' (likely to convert) above 60 %, 'medium' above 35 %, else 'low'."""
    x = _pct(p)
    return F.when(x > 60, "high").when(x > 35, "medium").otherwise("low")


def action(p: Column) -> Column:
    x = _pct(p)
    return (F.when(x > 70, "contact_now").when(x > 50, "book_visit").when(x > 30, "nurture")
            .otherwise("reactivate_later"))


def priority(p: Column) -> Column:
    """The older follow-up scheme: above 65 % high priority, above 40 % active follow-up."""
    x = _pct(p)
    return F.when(x > 65, "high_priority").when(x > 40, "active_follow_up").otherwise("auto_nurture")


def band(p: Column) -> Column:
    """Dashboard colour on the whole (half-up) percent: ≥ 70 green, ≥ 40 amber, else red."""
    whole = F.round(_pct(p), 0)
    return F.when(whole >= 70, "green").when(whole >= 40, "amber").otherwise("red")


def score_leads_by_rules(features: DataFrame) -> DataFrame:
    """Rule score (points as double) and recommended action per lead."""
    scored = features.withColumn("score", rule_points().cast("double"))
    return scored.select("lead_id", "score", action(F.col("score") / 100).alias("action"))


def lead_tiers(scored: DataFrame, score: str = "score") -> DataFrame:
    """Risk level, action, older priority and colour band from a 0–100 score."""
    p = F.col(score) / 100
    return scored.select("lead_id", score, risk_level(p).alias("risk_level"), action(p).alias("action"),
                         priority(p).alias("priority"), band(p).alias("band"))


def prediction_log(scored: DataFrame, model_name: str, prediction_date: dt.datetime,
                   inputs: list[str], outputs: list[str], confidence: Column) -> DataFrame:
    """Audit rows: model, time, inputs and output as JSON objects (NULLs kept), confidence."""
    keep_nulls = {"ignoreNullFields": "false"}
    return scored.select(
        "lead_id", F.lit(model_name).alias("model_name"), F.lit(prediction_date).alias("prediction_date"),
        F.to_json(F.struct(*inputs), keep_nulls).alias("input_data"),
        F.to_json(F.struct(*outputs), keep_nulls).alias("prediction"),
        confidence.cast("decimal(5,4)").alias("confidence"))
