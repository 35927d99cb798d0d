"""Model jobs: training, forecasting, scoring and validation.

Trainers save their models under the model store of the data folder (below
``spark.checkpoint.dir``); forecasting and scoring jobs load the saved model
and train it first only when none is stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators import features, forecasting, lead_models, restaurant
from hospiq.operators.forecasting import NotEnoughData, SavedRegressor
from hospiq.operators.lead_models import LIVE_CATEGORIES, LIVE_FEATURE_NAMES, SavedClassifier
from hospiq.plans.common import AS_OF, kpi_mart, model_path, sales_mart, tables
from hospiq.sources.sinks import path_exists
from hospiq.sources.tables import interactions

OCCUPANCY = "occupancy_gbt"
SALES = "sales_forests"
LEADS = "lead_gbt"


# ----------------------------------------------------------------- occupancy

def _stored_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI mart, computed once for all steps of a job: training, features and comparison each read it."""
    return kpi_mart(spark, data_dir).checkpoint()


def train_occupancy_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted occupancy model, save it with its scaler and report holdout error."""
    out, _ = forecasting.train_occupancy_gbt(_stored_kpis(spark, data_dir), path=model_path(spark, data_dir, OCCUPANCY))
    return out


def occupancy_model(spark: SparkSession, data_dir: str, train_if_missing: bool = True,
                    kpis: DataFrame | None = None) -> SavedRegressor | None:
    """The saved occupancy model of this data folder, trained first (on ``kpis``, if given) if none is stored."""
    path = model_path(spark, data_dir, OCCUPANCY)
    model = SavedRegressor.load(spark, path)
    if model is None and train_if_missing:
        _, model = forecasting.train_occupancy_gbt(_stored_kpis(spark, data_dir) if kpis is None else kpis, path=path)
    return model


def forecast_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 14-day occupancy forecast from the saved boosted model."""
    kpis = _stored_kpis(spark, data_dir)
    return forecasting.forecast_occupancy(kpis, occupancy_model(spark, data_dir, kpis=kpis), 14)


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against one-step-ahead predicted occupancy over the test days."""
    kpis = _stored_kpis(spark, data_dir)
    return forecasting.holdout_comparison(kpis, occupancy_model(spark, data_dir, kpis=kpis))


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window validation of the occupancy model over five folds."""
    return forecasting.time_series_cv(_stored_kpis(spark, data_dir), 5)


def forecast_occupancy_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge occupancy model on complete days and its recursive 14-day forecast."""
    return forecasting.forecast_occupancy_ridge(_stored_kpis(spark, data_dir), 14)


def forecast_occupancy_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model with lag 1 and previous-day rate features, forecast on the 0-1 scale."""
    return forecasting.forecast_occupancy_with_rates(_stored_kpis(spark, data_dir), 14)


# ----------------------------------------------------------------- restaurant

def train_sales_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest per restaurant service, save them with their last values, report error."""
    out, _ = forecasting.train_sales_forests(sales_mart(spark, data_dir), path=model_path(spark, data_dir, SALES))
    return out


def _sales_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    path = model_path(spark, data_dir, SALES)
    if not path_exists(spark, f"{path}/_last_values"):
        forecasting.train_sales_forests(sales_mart(spark, data_dir), path=path)
    last = spark.read.parquet(f"{path}/_last_values")
    services = [r[0] for r in last.select("service_type").collect()]
    models = {s: m for s in services if (m := SavedRegressor.load(spark, f"{path}/{s}")) is not None}
    return last, models


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day revenue forecast per service from the saved forests, with the daily total."""
    last, models = _sales_models(spark, data_dir)
    return forecasting.forecast_sales(last, models, 14)


def forecast_sales_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge model on total daily revenue and its recursive 14-day forecast."""
    return forecasting.forecast_sales_ridge(sales_mart(spark, data_dir), 14)


def backtest_sales_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of a forest per service on the zero-filled revenue pivot."""
    pivot = restaurant.revenue_pivot(sales_mart(spark, data_dir))
    services = list(restaurant.SERVICES)
    long = pivot.select(F.col("sale_date").alias("d"),
                        F.stack(F.lit(len(services)), *[x for s in services for x in (F.lit(s), F.col(s))])
                        .alias("service_type", "y"))
    return forecasting.backtest_sales_forests(long)


# ----------------------------------------------------------------- leads

def _lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return features.lead_activity_features(t.leads, interactions(t))


def train_lead_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted lead classifier, save it with its encoders, report AUC and accuracy."""
    out, _ = lead_models.train_lead_gbt(_lead_features(spark, data_dir), path=model_path(spark, data_dir, LEADS))
    return out


def lead_model(spark: SparkSession, data_dir: str, train_if_missing: bool = True) -> SavedClassifier | None:
    """The saved lead classifier of this data folder, trained first if none is stored."""
    path = model_path(spark, data_dir, LEADS)
    model = SavedClassifier.load(path, LIVE_CATEGORIES)
    if model is None and train_if_missing:
        _, model = lead_models.train_lead_gbt(_lead_features(spark, data_dir), path=path)
    return model


def score_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability, risk and action of every lead from the saved classifier."""
    return lead_models.score_leads(_lead_features(spark, data_dir), lead_model(spark, data_dir))


def rank_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 100 open leads scored and ranked by conversion probability."""
    t = tables(spark, data_dir)
    return lead_models.rank_active_leads(t.leads, interactions(t), lead_model(spark, data_dir), None, 100)


def lead_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced forest on lead age features: probability, recommendation, holdout AUC."""
    t = tables(spark, data_dir)
    age = features.lead_age_features(t.leads, interactions(t), AS_OF)
    return lead_models.lead_forest(age, t.leads)


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted classifier on recency features: the ten most likely leads."""
    t = tables(spark, data_dir)
    recency = features.lead_recency_features(t.leads, interactions(t), t.projects)
    from hospiq.functions.quantiles import exact_percentile
    median = exact_percentile(t.leads, "budget_max", 0.5)
    return lead_models.top_prospects(recency, t.leads, median, 10)


def stratified_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the lead classifier: AUC per fold, mean and deviation."""
    return lead_models.stratified_cv(_lead_features(spark, data_dir), 5, 42)


# ----------------------------------------------------------------- all models

def train_all(spark: SparkSession, data_dir: str, reuse: bool = False, family: str = "live") -> DataFrame:
    """Retrain (or, with ``reuse``, reload and evaluate) the hotel, restaurant and lead models.

    The three domains train concurrently.  One row per (domain, model,
    metric); in the live family a domain with too little data is reported as
    'insufficient_data' without failing the others.  ``family='older'`` runs
    the ridge occupancy and sales models and the balanced lead forest, and
    skips a domain with too little data.
    """
    if family == "older":
        return _train_older_family(spark, data_dir)
    kpis = _stored_kpis(spark, data_dir)

    def hotel():
        try:
            saved = SavedRegressor.load(spark, model_path(spark, data_dir, OCCUPANCY)) if reuse else None
            if saved is not None:
                out = _evaluate_occupancy(kpis, saved)
            else:
                out, _ = forecasting.train_occupancy_gbt(kpis, path=model_path(spark, data_dir, OCCUPANCY))
            r = out.first()
            return [("hotel", "occupancy_gbt", k, r[k], r["samples"], "trained") for k in ("rmse", "mae", "r2")]
        except NotEnoughData:
            return [("hotel", "occupancy_gbt", k, None, None, "insufficient_data") for k in ("rmse", "mae", "r2")]

    def sales():
        try:
            if reuse and _has_sales_models(spark, data_dir):
                out = _evaluate_sales(spark, data_dir)
            else:
                out, _ = forecasting.train_sales_forests(sales_mart(spark, data_dir),
                                                         path=model_path(spark, data_dir, SALES))
            return [("restaurant", f"sales_forest_{r['service_type']}", k, r[k], r["samples"], "trained")
                    for r in out.collect() for k in ("mae", "rmse")]
        except NotEnoughData:
            return [("restaurant", "sales_forest", k, None, None, "insufficient_data") for k in ("mae", "rmse")]

    def leads():
        try:
            saved = lead_model(spark, data_dir, train_if_missing=False) if reuse else None
            if saved is not None:
                out = lead_models.evaluate_lead_model(_lead_features(spark, data_dir), saved)
            else:
                out, _ = lead_models.train_lead_gbt(_lead_features(spark, data_dir),
                                                    path=model_path(spark, data_dir, LEADS))
            r = out.first()
            return [("realestate", "lead_gbt", k, r[k], r["samples"], "trained") for k in ("auc_roc", "accuracy")]
        except NotEnoughData:
            return [("realestate", "lead_gbt", k, None, None, "insufficient_data") for k in ("auc_roc", "accuracy")]

    rows = [row for part in forecasting.run_concurrently([hotel, sales, leads]) for row in part]
    return spark.createDataFrame(rows, "domain string, model_name string, metric string, value double, "
                                       "samples bigint, status string")


def _train_older_family(spark: SparkSession, data_dir: str) -> DataFrame:
    def hotel():
        try:
            r = forecasting.forecast_occupancy_ridge(_stored_kpis(spark, data_dir), 14).first()
            return [("hotel", "occupancy_ridge", k, r[k], None, "trained") for k in ("train_rmse", "train_mae")]
        except NotEnoughData:
            return []

    def sales():
        try:
            r = forecasting.forecast_sales_ridge(sales_mart(spark, data_dir), 14).first()
            return [("restaurant", "sales_ridge", k, r[k], None, "trained") for k in ("train_rmse", "train_mae")]
        except NotEnoughData:
            return []

    def leads():
        try:
            r = lead_forest(spark, data_dir).select("holdout_auc").first()
            return [("realestate", "lead_forest", "holdout_auc", r["holdout_auc"], None, "trained")]
        except NotEnoughData:
            return []

    rows = [row for part in forecasting.run_concurrently([hotel, sales, leads]) for row in part]
    return spark.createDataFrame(rows, "domain string, model_name string, metric string, value double, "
                                       "samples bigint, status string")


def _has_sales_models(spark: SparkSession, data_dir: str) -> bool:
    return path_exists(spark, f"{model_path(spark, data_dir, SALES)}/_last_values")


def _evaluate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the saved sales forests, without refitting."""
    _, models = _sales_models(spark, data_dir)
    feats = features.chronological_split(
        forecasting.sales_features(forecasting.filled_daily_revenue(sales_mart(spark, data_dir))),
        ["service_type"], "d", test_fraction="0.2")
    rows = []
    for service, model in models.items():
        part = feats.filter(F.col("service_type") == service)
        m = forecasting.regression_metrics(model.predict(part.filter(F.col("split") == "test")), [], "y",
                                           "prediction").first()
        rows.append((service, part.filter(F.col("split") == "train").count(), m["mae"], m["rmse"]))
    return spark.createDataFrame(rows, "service_type string, samples bigint, mae double, rmse double")


def _evaluate_occupancy(kpis: DataFrame, model: SavedRegressor) -> DataFrame:
    feats = features.chronological_split(forecasting.occupancy_features(kpis), [], "d", test_fraction="0.2")
    m = forecasting.regression_metrics(model.predict(feats.filter(F.col("split") == "test")), [], "y", "prediction")
    samples = feats.filter(F.col("split") == "train").count()
    return m.select(F.lit(samples).alias("samples"), "rmse", "mae", "r2")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked feature importances of the saved tree models; those not stored yet are trained at the same time."""
    occ, (_, sales_models), lead = forecasting.run_concurrently(
        [lambda: occupancy_model(spark, data_dir), lambda: _sales_models(spark, data_dir),
         lambda: lead_model(spark, data_dir)])
    models = {"occupancy_gbt": (occ.pipeline.stages[-1], occ.features),
              "lead_gbt": (lead.pipeline.stages[-1], LIVE_FEATURE_NAMES)}
    for s, m in sales_models.items():
        models[f"sales_forest_{s}"] = (m.pipeline.stages[-1], m.features)
    return lead_models.feature_importance(spark, models)


def feature_importance_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the per-service sales forests as a feature × service table."""
    from hospiq.operators.evaluation import importance_matrix
    return importance_matrix(feature_importance(spark, data_dir))


def train_all_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older model family in one run: ridge occupancy and sales models and the balanced lead forest."""
    return train_all(spark, data_dir, family="older")
