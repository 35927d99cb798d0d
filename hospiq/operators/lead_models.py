"""Lead-conversion models: training, table scoring, ranking and validation.

Categories are coded with sorted-order string indexers fitted on the training
leads (an unseen value codes as 0, like the first fitted value), so a saved
model carries its encoders.  Scoring is one ``transform`` over the lead table;
probabilities come out with ``vector_to_array``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators.evaluation import roc_auc
from hospiq.operators.features import (apply_label_encoders, balanced_weights, fit_label_encoders,
                                       lead_activity_features, stratified_folds, stratified_split)
from hospiq.operators.forecasting import GBT_PARAMS, NotEnoughData, fixed_layout, run_concurrently, stored_layout
from hospiq.operators.scoring import action, priority, risk_level, rule_points
from hospiq.sources.sinks import path_exists

MIN_LEADS = 50
# Balanced random forest of the older lead model: 200 trees of depth 8.
LEAD_FOREST_PARAMS = dict(numTrees=200, maxDepth=8, seed=42)

LIVE_CATEGORIES = ["source_channel", "interest_level", "unit_type_interest"]
LIVE_FEATURES = [f"{c}_code" for c in LIVE_CATEGORIES] + ["n_interactions", "n_visits", "funnel_days",
                                                          "budget_max", "project_id_num"]
# The same inputs under the names a reader of the model knows them by.
LIVE_FEATURE_NAMES = LIVE_CATEGORIES + ["n_interactions", "n_visits", "funnel_days", "budget_max", "project_id"]


def _numeric_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Model inputs as doubles, a missing value (for example no creation time) as 0."""
    present = [c for c in features if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in present})


class SavedClassifier:
    """A fitted classifier pipeline with its category encoders."""

    def __init__(self, pipeline: PipelineModel, encoders: list, categories: Sequence[str]):
        self.pipeline, self.encoders, self.categories = pipeline, encoders, list(categories)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p``, the probability of the positive class."""
        coded = apply_label_encoders(df, self.encoders, self.categories)
        coded = _numeric_inputs(coded, self.pipeline.stages[0].getInputCols())
        out = self.pipeline.transform(coded)
        return out.withColumn("p", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                            "probability", "prediction")

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        for c, enc in zip(self.categories, self.encoders):
            enc.write().overwrite().save(f"{path}/encoder_{c}")

    @classmethod
    def load(cls, path: str, categories: Sequence[str]) -> SavedClassifier | None:
        """The model saved at ``path``, or None if there is none; a damaged one raises an error."""
        if not path_exists(SparkSession.active(), f"{path}/pipeline"):
            return None
        pipe = PipelineModel.load(f"{path}/pipeline")
        encs = [StringIndexerModel.load(f"{path}/encoder_{c}") for c in categories]
        return cls(pipe, encs, categories)


def _fit(train: DataFrame, categories: Sequence[str], features: Sequence[str], estimator) -> SavedClassifier:
    encoders = fit_label_encoders(train, categories)
    coded = _numeric_inputs(apply_label_encoders(train, encoders, categories), features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return SavedClassifier(Pipeline(stages=[assembler, estimator]).fit(coded), encoders, categories)


def live_lead_frame(features: DataFrame) -> DataFrame:
    """Activity features ready for the live classifier (project id as a number, NULL as 0)."""
    return features.withColumn("project_id_num", F.coalesce(F.col("project_id"), F.lit(0)).cast("double"))


def _accuracy(scored: DataFrame, label: str = "converted") -> float:
    return scored.agg(F.avg(((F.col("p") > 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]


def train_lead_gbt(features: DataFrame, path: str | None = None, **params) -> tuple[DataFrame, SavedClassifier]:
    """Boosted classifier on the activity features; stratified 80/20 split; holdout AUC and accuracy."""
    spark = features.sparkSession
    frame = stratified_split(live_lead_frame(features), "converted", "lead_id").checkpoint()
    n = frame.count()
    if n < MIN_LEADS:
        raise NotEnoughData(f"lead model needs {MIN_LEADS} leads, got {n}")
    frame = stored_layout(frame)
    train = frame.filter(F.col("split") == "train")
    gbt = GBTClassifier(labelCol="converted", featuresCol="features", **{**GBT_PARAMS, **params})
    model = _fit(train, LIVE_CATEGORIES, LIVE_FEATURES, gbt)
    scored = model.predict(frame.filter(F.col("split") == "test")).checkpoint()
    auc = roc_auc(scored, "converted", "p").first()[0]
    if path:
        model.save(path)
    out = spark.createDataFrame([("lead_gbt", train.count(), auc, _accuracy(scored))],
                                "model_name string, samples bigint, auc_roc double, accuracy double")
    return out, model


def evaluate_lead_model(features: DataFrame, model: SavedClassifier) -> DataFrame:
    """Holdout AUC and accuracy of a saved classifier on the same stratified split, without refitting."""
    spark = features.sparkSession
    frame = stratified_split(live_lead_frame(features), "converted", "lead_id").checkpoint()
    scored = model.predict(frame.filter(F.col("split") == "test")).checkpoint()
    auc = roc_auc(scored, "converted", "p").first()[0]
    samples = frame.filter(F.col("split") == "train").count()
    return spark.createDataFrame([("lead_gbt", samples, auc, _accuracy(scored))],
                                 "model_name string, samples bigint, auc_roc double, accuracy double")


def score_leads(features: DataFrame, model: SavedClassifier | None) -> DataFrame:
    """Conversion probability (0–100, 1 decimal) with risk and action tiers; rule score without a model."""
    if model is None:
        p = rule_points().cast("double") / 100
        scored = features.withColumn("p", p)
    else:
        scored = model.predict(live_lead_frame(features))
    return scored.select("lead_id",
                         F.round(F.col("p").cast("decimal(20,10)") * 100, 1).cast("double")
                         .alias("conversion_probability"),
                         risk_level(F.col("p")).alias("risk_level"), action(F.col("p")).alias("action"))


def rank_active_leads(leads: DataFrame, interactions: DataFrame, model: SavedClassifier | None,
                      project_id: int | None = None, limit: int | None = 100) -> DataFrame:
    """Score the newest open leads (neither converted nor lost) and rank them by probability.

    The newest ``limit`` leads are taken first (a top-k), and only their
    interactions are read, through a semi-join on the bounded id list.
    """
    open_leads = leads.filter(F.col("status").isNotNull() & ~F.col("status").isin("converted", "lost"))
    if project_id is not None:
        open_leads = open_leads.filter(F.col("project_id") == project_id)
    if limit is not None:
        open_leads = open_leads.orderBy(F.desc("created_at"), "id").limit(limit)
        ids = F.broadcast(open_leads.select(F.col("id").alias("lead_id")))
        interactions = interactions.join(ids, "lead_id", "left_semi")
    feats = lead_activity_features(open_leads, interactions)
    scored = score_leads(feats, model).join(feats.select("lead_id", "n_interactions", "n_visits"), "lead_id")
    names = open_leads.select(F.col("id").alias("lead_id"),
                              F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                              "source_channel", "interest_level", "assigned_to")
    return (scored.join(names, "lead_id")
            .select("lead_id", "name", "source_channel", "interest_level", "assigned_to", "n_interactions",
                    "n_visits", "conversion_probability", "risk_level")
            .orderBy(F.desc("conversion_probability"), "lead_id"))


AGE_FEATURES = [f"{c}_code" for c in LIVE_CATEGORIES] + ["interactions_count", "visits_count", "days_in_funnel"]


def lead_forest(age_features: DataFrame, leads: DataFrame, **params) -> DataFrame:
    """Class-balanced forest on age features; per-lead probability, recommendation and holdout AUC."""
    frame = age_features.join(leads.select(F.col("id").alias("lead_id"), *LIVE_CATEGORIES), "lead_id")
    frame = stratified_split(frame, "converted", "lead_id").checkpoint()
    n = frame.count()
    if n < MIN_LEADS:
        raise NotEnoughData(f"lead forest needs {MIN_LEADS} leads")
    frame = fixed_layout(frame)
    train = balanced_weights(frame.filter(F.col("split") == "train"), "converted")
    rf = RandomForestClassifier(labelCol="converted", featuresCol="features", weightCol="weight",
                                **{**LEAD_FOREST_PARAMS, **params})
    model = _fit(train, LIVE_CATEGORIES, AGE_FEATURES, rf)
    scored = model.predict(frame).checkpoint()
    auc = roc_auc(scored.filter(F.col("split") == "test"), "converted", "p").first()[0]
    p4 = F.round(F.col("p").cast("decimal(20,10)"), 4)
    return scored.select("lead_id", p4.cast("double").alias("conversion_probability"),
                         F.round(F.col("p").cast("decimal(20,10)") * 100, 2).cast("double").alias("conversion_pct"),
                         priority(F.col("p")).alias("recommendation"),
                         F.lit(None if auc is None else round(auc, 4)).cast("double").alias("holdout_auc"))


PROSPECT_CATEGORIES = ["source_channel", "project_name", "unit_type_interest"]
PROSPECT_FEATURES = [f"{c}_code" for c in PROSPECT_CATEGORIES] + ["interaction_count", "days_since_created",
                                                                  "days_since_contact", "budget_max"]


def top_prospects(recency: DataFrame, leads: DataFrame, budget_median: float | None, k: int = 10,
                  **params) -> DataFrame:
    """Boosted classifier on recency features; every lead is scored; the k most likely."""
    frame = recency.join(leads.select(F.col("id").alias("lead_id"), "source_channel", "unit_type_interest",
                                      "status", F.col("budget_max").cast("double").alias("budget_raw")), "lead_id")
    frame = frame.withColumns({"budget_max": F.coalesce("budget_raw", F.lit(budget_median).cast("double")),
                               "converted": F.when(F.col("status") == "converted", 1).otherwise(0)})
    frame = stratified_split(frame, "converted", "lead_id").checkpoint()
    n = frame.count()
    if n < MIN_LEADS:
        raise NotEnoughData(f"prospect model needs {MIN_LEADS} leads")
    frame = stored_layout(frame)
    gbt = GBTClassifier(labelCol="converted", featuresCol="features", **{**GBT_PARAMS, **params})
    model = _fit(frame.filter(F.col("split") == "train"), PROSPECT_CATEGORIES, PROSPECT_FEATURES, gbt)
    scored = model.predict(frame)
    return (scored.select("lead_id", "project_name", "source_channel", "status",
                          F.col("interaction_count").cast("bigint").alias("interaction_count"),
                          F.col("p").alias("probability"))
            .orderBy(F.desc("probability"), "lead_id").limit(k))


def stratified_cv(features: DataFrame, n_folds: int = 5, seed: int = 42, **params) -> DataFrame:
    """Shuffled stratified folds of the live classifier: AUC per fold, mean and population deviation."""
    spark = features.sparkSession
    frame = stratified_folds(live_lead_frame(features), "converted", "lead_id", n_folds, seed).checkpoint()
    frame = stored_layout(frame)

    def fold(k: int):
        def run():
            test = frame.filter(F.col("fold") == k)
            gbt = GBTClassifier(labelCol="converted", featuresCol="features", **{**GBT_PARAMS, **params})
            model = _fit(frame.filter(F.col("fold") != k), LIVE_CATEGORIES, LIVE_FEATURES, gbt)
            auc = roc_auc(model.predict(test), "converted", "p").first()[0]
            return (k, test.count(), auc)
        return run

    rows = run_concurrently([fold(k) for k in range(n_folds)])
    aucs = np.array([r[2] for r in rows if r[2] is not None], dtype=float)
    mean = float(aucs.mean()) if len(aucs) else None
    std = float(aucs.std()) if len(aucs) else None
    return spark.createDataFrame([(*r, mean, std) for r in rows],
                                 "fold int, test_rows bigint, auc_roc double, mean_auc double, std_auc double")


def feature_importance(spark: SparkSession, models: dict[str, tuple[object, Sequence[str]]]) -> DataFrame:
    """Importance per model and feature, ranked, with an above-median flag.

    ``models`` maps a model name to (fitted tree model, feature names).  The
    rows are as many as the models' features.
    """
    rows = []
    for name, (tree, names) in models.items():
        imp = tree.featureImportances.toArray()
        total = imp.sum() or 1.0
        imp = imp / total
        med = float(np.median(imp))
        order = sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))
        for rank, i in enumerate(order, start=1):
            rows.append((name, names[i], float(imp[i]), rank, bool(imp[i] > med)))
    return spark.createDataFrame(rows, "model_name string, feature string, importance double, rank int, "
                                       "above_median boolean")

