"""Demand forecasting: boosted occupancy models, sales forests and ridge models.

Features are built with windows per series (``keys``), so one model serves
one property or a pooled chain.  Recursive forecasts keep one row per series
holding its recent history as an array: tree models advance all series one
step per ``transform`` (the small state is checkpointed each step so the plan
does not grow with the horizon); ridge models advance every step inside one
``aggregate`` expression.  Ridge is solved exactly from per-series sums of
products computed by Spark; only the small normal equations are solved in
``mapInPandas``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospiq.functions.calendar import PROFILE_FEATURES, calendar_columns, day_name
from hospiq.operators.evaluation import regression_metrics
from hospiq.operators.features import chronological_split, lag_features
from hospiq.sources.sinks import path_exists

SEED = 42
# Boosted trees of the occupancy models: 200 trees, learning rate 0.05, depth 4, row subsample 0.8.
GBT_PARAMS = dict(maxIter=200, stepSize=0.05, maxDepth=4, subsamplingRate=0.8, seed=SEED)
# Random forests of the sales models: 150 trees of depth 6, all features at each split.
FOREST_PARAMS = dict(numTrees=150, maxDepth=6, featureSubsetStrategy="all", seed=SEED)

HOTEL_CALENDAR = PROFILE_FEATURES["hotel"]
OCC_FEATURES = HOTEL_CALENDAR + ["lag_7", "lag_14", "lag_30", "mean_7", "mean_30"]
OCC_CLAMP = (35.0, 97.0)
MIN_DAYS = 30


# Tasks of a training job: one for so many rows, and at least the smaller number.
ROWS_PER_TASK = 50_000
LEAST_TASKS = 4


class NotEnoughData(ValueError):
    """Raised when a series is too short to train on."""


def run_concurrently(tasks, parallelism: int = 8) -> list:
    """Run independent fits from driver threads so their Spark jobs share the cluster.

    Each task is a function of no arguments; results keep the task order.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fixed_layout(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Training rows in an order and a number of partitions that follow from the rows alone.

    Tree learners draw their row samples per partition, so the same rows must
    lie alike whatever the layout of the input for the same model to result.  ``df``
    is counted, so it should be stored.
    """
    tasks = max(LEAST_TASKS, -(-df.count() // rows_per_task))
    columns = [c for c, kind in df.dtypes if not kind.startswith(("map", "vector", "variant"))]
    return df.repartition(tasks, *columns).sortWithinPartitions(*columns)


def stored_layout(df: DataFrame) -> DataFrame:
    """The rows of ``fixed_layout``, stored: a fit on many rows would deal them out and sort them anew at each read."""
    return fixed_layout(df).checkpoint()


# --------------------------------------------------------------------------- shared pieces

def _prev_mean(keys: Sequence[str], date_col: str, value: str, n: int, fill: Column | None) -> Column:
    """Mean of up to ``n`` previous values; rows without any take ``fill``."""
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-n, -1)
    m = F.avg(value).over(w)
    return m if fill is None else F.coalesce(m, fill)


def _full_prev_mean(keys: Sequence[str], date_col: str, value: str, n: int) -> Column:
    """Mean of exactly the ``n`` previous values, NULL until n rows precede."""
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-n, -1)
    return F.when(F.count(value).over(w) == n, F.avg(value).over(w))


def _assemble(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def _metrics_row(pred: DataFrame, label: str = "y", prediction: str = "prediction") -> dict:
    m = regression_metrics(pred, [], label, prediction).first()
    return {"rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"], "n": m["n"]}


def _hist_mean(hist: Column, n: int | None = None) -> Column:
    """Mean of the last ``n`` elements of an array (all when ``n`` is None or the array is shorter)."""
    last = hist if n is None else F.slice(hist, F.greatest(F.size(hist) - n + 1, F.lit(1)), n)
    return F.aggregate(last, F.lit(0.0), lambda a, x: a + x) / F.size(last)


def _lag_from(hist: Column, k: int, fallback: Column) -> Column:
    """Element k places from the end of ``hist``; ``fallback`` when the history is shorter."""
    return F.when(F.size(hist) >= k, F.element_at(hist, -k)).otherwise(fallback)


# --------------------------------------------------------------------------- boosted occupancy model

def occupancy_features(kpis: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The 16 occupancy features per day: calendar, lags 7/14/30, previous 7- and 30-day means.

    A lag or mean without enough history takes the series mean.
    """
    keys = list(keys)
    df = kpis.select(*keys, F.col("kpi_date").alias("d"), F.col("occupancy_rate").alias("y"))
    df = df.withColumns(calendar_columns("d", "hotel"))
    df = lag_features(df, keys, "d", "y", [7, 14, 30], fill="mean")
    mean = F.avg("y").over(Window.partitionBy(*keys))
    return df.withColumns({"mean_7": _prev_mean(keys, "d", "y", 7, mean),
                           "mean_30": _prev_mean(keys, "d", "y", 30, mean)})


def _scale_columns(df: DataFrame, stats: dict, cols: Sequence[str]) -> DataFrame:
    out = {}
    for c in cols:
        sd = stats.get(f"sd_{c}") or 0.0
        out[c] = (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(sd if sd > 0 else 1.0)
    return df.withColumns(out)


def _fit_stats(train: DataFrame, cols: Sequence[str]) -> dict:
    row = train.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols],
                    *[F.stddev_pop(c).alias(f"sd_{c}") for c in cols]).first()
    return row.asDict()


class SavedRegressor:
    """A fitted pipeline with the scaling statistics of its inputs."""

    def __init__(self, pipeline: PipelineModel, stats: dict | None, features: Sequence[str]):
        self.pipeline, self.stats, self.features = pipeline, stats, list(features)

    def predict(self, df: DataFrame) -> DataFrame:
        x = _scale_columns(df, self.stats, self.features) if self.stats else df
        return self.pipeline.transform(x)

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {"stats": self.stats, "features": self.features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedRegressor | None:
        """The model saved at ``path``, or None if there is none; a damaged one raises an error."""
        if not path_exists(spark, f"{path}/meta"):
            return None
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(PipelineModel.load(f"{path}/pipeline"), meta["stats"], meta["features"])


def fit_occupancy_gbt(train: DataFrame, features: Sequence[str] = OCC_FEATURES, label: str = "y",
                      scale: bool = True, **params) -> SavedRegressor:
    stats = _fit_stats(train, features) if scale else None
    x = _scale_columns(train, stats, features) if scale else train
    gbt = GBTRegressor(labelCol=label, featuresCol="features", **{**GBT_PARAMS, **params})
    return SavedRegressor(Pipeline(stages=[_assemble(features), gbt]).fit(x), stats, features)


def train_occupancy_gbt(kpis: DataFrame, keys: Sequence[str] = (), path: str | None = None,
                        **params) -> tuple[DataFrame, SavedRegressor]:
    """Fit on all but the last ceil(20 %) days of each series; report holdout error; save."""
    spark = kpis.sparkSession
    feats = chronological_split(occupancy_features(kpis, keys), keys, "d", test_fraction="0.2").checkpoint()
    n_days = feats.count()
    if n_days < MIN_DAYS:
        raise NotEnoughData(f"occupancy model needs {MIN_DAYS} days, got {n_days}")
    feats = fixed_layout(feats)
    train = feats.filter(F.col("split") == "train")
    model = fit_occupancy_gbt(train, **params)
    m = _metrics_row(model.predict(feats.filter(F.col("split") == "test")))
    if path:
        model.save(spark, path)
    samples = train.count()
    out = spark.createDataFrame([("occupancy_gbt", samples, m["rmse"], m["mae"], m["r2"])],
                                "model_name string, samples bigint, rmse double, mae double, r2 double")
    return out, model


def holdout_comparison(kpis: DataFrame, model: SavedRegressor, keys: Sequence[str] = ()) -> DataFrame:
    """Actual against one-step-ahead predictions over the test days (features from actual history)."""
    feats = chronological_split(occupancy_features(kpis, keys), keys, "d", test_fraction="0.2")
    pred = model.predict(feats.filter(F.col("split") == "test"))
    return pred.select(*keys, F.col("d").alias("kpi_date"), F.col("y").alias("actual"),
                       F.col("prediction").alias("predicted"))


PRED_TYPE = "array<struct<d:date,v:double>>"


def _history_state(series: DataFrame, keys: Sequence[str], date_col: str, value: str, keep: int) -> DataFrame:
    """One row per series: the day after its last date, its last ``keep`` values and its mean.

    Only the last ``keep`` rows of each series are gathered into the array.
    """
    keys = list(keys)
    ranked = series.select(*keys, F.col(date_col).alias("d"), F.col(value).cast("double").alias("v"),
                           F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(date_col))).alias("_rn"),
                           F.avg(value).over(Window.partitionBy(*keys)).alias("series_mean"))
    g = (ranked.filter(F.col("_rn") <= keep).groupBy(*keys)
         .agg(F.max("d").alias("last"), F.sort_array(F.collect_list(F.struct("d", "v"))).alias("tail"),
              F.first("series_mean").alias("series_mean")))
    return g.select(*keys, F.date_add("last", 1).alias("next_date"),
                    F.transform("tail", lambda t: t["v"]).alias("hist"), "series_mean",
                    F.array().cast(PRED_TYPE).alias("preds"))


def _occupancy_step_features(state: DataFrame) -> DataFrame:
    h, fill = F.col("hist"), F.col("series_mean")
    return state.withColumns({
        **calendar_columns("next_date", "hotel"),
        "lag_7": _lag_from(h, 7, fill), "lag_14": _lag_from(h, 14, fill), "lag_30": _lag_from(h, 30, fill),
        "mean_7": F.coalesce(_hist_mean(h, 7), fill), "mean_30": F.coalesce(_hist_mean(h, 30), fill),
    })


def recursive_forecast(state: DataFrame, horizon: int, step_features, predict, clamp: tuple[float, float],
                       keep: int) -> DataFrame:
    """Advance every series ``horizon`` steps, feeding each clamped prediction back into its history.

    ``state`` has one row per series with ``next_date``, ``hist`` and ``preds``.
    Each step's small state is checkpointed to cut the lineage.
    """
    lo, hi = clamp
    base_cols = state.columns
    for _ in range(horizon):
        pred = predict(step_features(state))
        v = F.least(F.greatest(F.col("prediction").cast("double"), F.lit(lo)), F.lit(hi))
        state = (pred.withColumn("_v", v)
                 .select(*[c for c in base_cols if c not in ("next_date", "hist", "preds")],
                         F.date_add("next_date", 1).alias("next_date"),
                         F.slice(F.concat("hist", F.array("_v")), -keep, keep).alias("hist"),
                         F.concat("preds", F.array(F.struct(F.col("next_date").alias("d"), F.col("_v").alias("v"))
                                                   )).alias("preds"))
                 .checkpoint())
    return state


def forecast_occupancy(kpis: DataFrame, model: SavedRegressor | None, horizon: int = 14,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Recursive occupancy forecast from the day after the last KPI date; rule forecast without a model."""
    keys = list(keys)
    state = _history_state(kpis, keys, "kpi_date", "occupancy_rate", 30)
    if model is None:
        from hospiq.operators.baselines import baseline_occupancy
        rule = baseline_occupancy(state.select(*keys, "next_date"), "next_date", horizon)
        return rule.select(*keys, "forecast_date", "predicted_occupancy_pct", "day_of_week", "confidence")
    out = recursive_forecast(state, horizon, _occupancy_step_features, model.predict, OCC_CLAMP, 30)
    rows = out.select(*keys, F.inline("preds"))
    return rows.select(*keys, F.col("d").alias("forecast_date"),
                       F.round(F.col("v").cast("decimal(20,10)"), 1).cast("double").alias("predicted_occupancy_pct"),
                       day_name("d").alias("day_of_week"), F.lit("high").alias("confidence"))


def time_series_cv(kpis: DataFrame, n_splits: int = 5, keys: Sequence[str] = (), **params) -> DataFrame:
    """Expanding-window validation: fold k tests t = n div (splits+1) rows from n − (splits − k)·t."""
    spark = kpis.sparkSession
    feats = occupancy_features(kpis, keys).withColumn(
        "pos", F.row_number().over(Window.partitionBy(*keys).orderBy("d")) - 1).checkpoint()
    n = feats.count()
    t = n // (n_splits + 1)
    if t == 0:
        raise NotEnoughData("too few days for time-series validation")
    feats = fixed_layout(feats)

    def fold(k: int):
        def run():
            start = n - (n_splits - k) * t
            train = feats.filter(F.col("pos") < start)
            test = feats.filter((F.col("pos") >= start) & (F.col("pos") < start + t))
            model = fit_occupancy_gbt(train, **params)
            m = _metrics_row(model.predict(test))
            span = test.agg(F.min("d"), F.max("d")).first()
            return (k, start, span[0], span[1], m["mae"])
        return run

    rows = run_concurrently([fold(k) for k in range(n_splits)])
    maes = np.array([r[4] for r in rows])
    return spark.createDataFrame(
        [(*r, float(maes.mean()), float(maes.std())) for r in rows],
        "fold int, train_rows bigint, test_start date, test_end date, mae double, mean_mae double, std_mae double")


# --------------------------------------------------------------------------- notebook occupancy variant

NB_FEATURES = PROFILE_FEATURES["notebook_hotel"] + [
    "lag_1", "lag_7", "lag_14", "lag_30", "mean_7", "mean_30", "adr_norm_prev", "revpar_norm_prev"]


def forecast_occupancy_with_rates(kpis: DataFrame, horizon: int = 14, keys: Sequence[str] = (),
                                  **params) -> DataFrame:
    """Boosted trees on the 0–1 scale with lag 1 and the previous day's normalised ADR and RevPAR.

    Rows with undefined features drop; the first floor(85 %) rows train.  The
    forecast is recursive, clamped to [0, 1]; rate features stay at their last
    value and a lag longer than the history takes the last value.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    o = Window.partitionBy(*keys).orderBy("d")
    df = kpis.select(*keys, F.col("kpi_date").alias("d"), (F.col("occupancy_rate") / 100).alias("y"),
                     F.try_divide(F.col("adr"), F.max("adr").over(w)).alias("adr_norm"),
                     F.try_divide(F.col("revpar"), F.max("revpar").over(w)).alias("revpar_norm"))
    df = df.withColumns(calendar_columns("d", "notebook_hotel"))
    df = lag_features(df, keys, "d", "y", [1, 7, 14, 30], fill="none")
    df = df.withColumns({"mean_7": _full_prev_mean(keys, "d", "y", 7), "mean_30": _full_prev_mean(keys, "d", "y", 30),
                         "adr_norm_prev": F.lag("adr_norm", 1).over(o),
                         "revpar_norm_prev": F.lag("revpar_norm", 1).over(o)})
    feats = df.dropna(subset=NB_FEATURES)
    feats = chronological_split(feats, keys, "d", train_fraction="0.85").checkpoint()
    train = feats.filter(F.col("split") == "train")
    if train.count() < 2:
        raise NotEnoughData("too few complete rows for the notebook occupancy model")
    model = fit_occupancy_gbt(train, NB_FEATURES, scale=False, **{"minInstancesPerNode": 5, **params})

    rates = df.groupBy(*keys).agg(F.max_by("adr_norm", "d").alias("adr_last"),
                                  F.max_by("revpar_norm", "d").alias("revpar_last"))
    state = _history_state(df, keys, "d", "y", 30)
    state = state.join(rates, keys) if keys else state.withColumns(
        {"adr_last": rates.select("adr_last").scalar(), "revpar_last": rates.select("revpar_last").scalar()})

    def step(s: DataFrame) -> DataFrame:
        h, last = F.col("hist"), F.element_at("hist", -1)
        return s.withColumns({
            **calendar_columns("next_date", "notebook_hotel"),
            "lag_1": _lag_from(h, 1, last), "lag_7": _lag_from(h, 7, last), "lag_14": _lag_from(h, 14, last),
            "lag_30": _lag_from(h, 30, last), "mean_7": _hist_mean(h, 7), "mean_30": _hist_mean(h, 30),
            "adr_norm_prev": F.col("adr_last"), "revpar_norm_prev": F.col("revpar_last")})

    out = recursive_forecast(state, horizon, step, model.predict, (0.0, 1.0), 30)
    return out.select(*keys, F.inline("preds")).select(*keys, F.col("d").alias("forecast_date"),
                                                       F.col("v").alias("predicted_occupancy"))


# --------------------------------------------------------------------------- sales forests

SALES_FEATURES = PROFILE_FEATURES["restaurant"] + ["lag_7", "lag_14", "mean_7"]


def filled_daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per service and day, missing days between a service's first and last day as 0."""
    span = sales.groupBy("service_type").agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.select("service_type", F.explode(F.sequence("lo", "hi")).alias("d"))
    rev = sales.select("service_type", F.col("sale_date").alias("d"), F.col("total_revenue").alias("y"))
    return days.join(rev, ["service_type", "d"], "left").select(
        "service_type", "d", F.coalesce("y", F.lit(0.0)).alias("y"))


def sales_features(daily: DataFrame) -> DataFrame:
    keys = ["service_type"]
    df = daily.withColumns(calendar_columns("d", "restaurant"))
    df = lag_features(df, keys, "d", "y", [7, 14], fill="none")
    df = df.withColumn("mean_7", _full_prev_mean(keys, "d", "y", 7))
    return df.dropna(subset=SALES_FEATURES)


def _services(df: DataFrame) -> list[str]:
    """The distinct services of a small grouped table (one row per service)."""
    return sorted(r[0] for r in df.select("service_type").distinct().collect())


def train_sales_forests(sales: DataFrame, path: str | None = None, **params) -> tuple[DataFrame, dict]:
    """One forest per service on the zero-filled daily revenue; holdout mae and rmse per service."""
    spark = sales.sparkSession
    daily = filled_daily_revenue(sales.checkpoint()).checkpoint()  # the mart is read for its span and for its days
    feats = chronological_split(sales_features(daily), ["service_type"], "d", test_fraction="0.2").checkpoint()
    if feats.count() < MIN_DAYS:
        raise NotEnoughData(f"sales forests need {MIN_DAYS} rows")
    feats = fixed_layout(feats)

    def fit_service(service: str):
        def run():
            part = feats.filter(F.col("service_type") == service)
            train, test = part.filter(F.col("split") == "train"), part.filter(F.col("split") == "test")
            n_train = train.count()
            if n_train == 0:
                return None
            rf = RandomForestRegressor(labelCol="y", featuresCol="features", **{**FOREST_PARAMS, **params})
            model = SavedRegressor(Pipeline(stages=[_assemble(SALES_FEATURES), rf]).fit(train), None, SALES_FEATURES)
            m = _metrics_row(model.predict(test)) if test.count() else {"mae": None, "rmse": None}
            if path:
                model.save(spark, f"{path}/{service}")
            return service, n_train, m, model
        return run

    rows, models = [], {}
    for done in run_concurrently([fit_service(s) for s in _services(feats)]):
        if done is not None:
            service, n_train, m, model = done
            rows.append((service, n_train, m["mae"], m["rmse"]))
            models[service] = model
    last = _history_state(daily, ["service_type"], "d", "y", 30).drop("preds")
    if path:
        last.write.mode("overwrite").parquet(f"{path}/_last_values")
    out = spark.createDataFrame(rows, "service_type string, samples bigint, mae double, rmse double")
    return out, models


def forecast_sales(last_values: DataFrame, models: dict, horizon: int = 14) -> DataFrame:
    """Per service and day for ``horizon`` days after the last sale date: lags held at their last values.

    A service without a model takes the calendar rule.  The daily total sums
    unrounded predictions.
    """
    from hospiq.operators.baselines import baseline_sales_revenue
    first = last_values.select(F.max("next_date")).scalar()
    grid = last_values.select("service_type", "hist",
                              F.explode(F.sequence(first, F.date_add(first, horizon - 1))).alias("d"))
    h = F.col("hist")
    grid = grid.withColumns({**calendar_columns("d", "restaurant"),
                             "lag_7": _lag_from(h, 7, _hist_mean(h, 7)), "lag_14": _lag_from(h, 14, _hist_mean(h, 7)),
                             "mean_7": _hist_mean(h, 7)}).checkpoint()
    parts = []
    for service, model in models.items():
        p = model.predict(grid.filter(F.col("service_type") == service))
        parts.append(p.select("service_type", "d", F.col("prediction").alias("raw")))
    modelled = list(models)
    rule = grid.filter(~F.col("service_type").isin(modelled) if modelled else F.lit(True)).select(
        "service_type", "d", baseline_sales_revenue(F.col("service_type"), F.col("d")).alias("raw"))
    allp = rule
    for p in parts:
        allp = allp.unionByName(p)
    allp = allp.withColumn("raw", F.greatest(F.col("raw"), F.lit(0.0)))
    total = F.sum("raw").over(Window.partitionBy("d"))
    return allp.select(F.col("d").alias("forecast_date"), "service_type",
                       F.round(F.col("raw").cast("decimal(20,10)"), 2).cast("double").alias("predicted_revenue"),
                       day_name("d").alias("day_of_week"),
                       F.round(total.cast("decimal(24,10)"), 2).cast("double").alias("total_predicted_revenue"))


NB_SALES_FEATURES = PROFILE_FEATURES["notebook_restaurant"] + ["lag_1", "lag_7", "mean_7"]


def backtest_sales_forests(long_revenue: DataFrame, **params) -> DataFrame:
    """Forest per service on (service_type, d, y) rows, past-only features, first 85 % train."""
    spark = long_revenue.sparkSession
    keys = ["service_type"]
    df = long_revenue.withColumns(calendar_columns("d", "notebook_restaurant"))
    df = lag_features(df, keys, "d", "y", [1, 7], fill="none").withColumn(
        "mean_7", _full_prev_mean(keys, "d", "y", 7))
    feats = chronological_split(df.dropna(subset=NB_SALES_FEATURES), keys, "d", train_fraction="0.85").checkpoint()
    feats = fixed_layout(feats)

    def fit_service(service: str):
        def run():
            part = feats.filter(F.col("service_type") == service)
            train, test = part.filter(F.col("split") == "train"), part.filter(F.col("split") == "test")
            if train.count() == 0 or test.count() == 0:
                return None
            rf = RandomForestRegressor(labelCol="y", featuresCol="features", **{**FOREST_PARAMS, **params})
            model = Pipeline(stages=[_assemble(NB_SALES_FEATURES), rf]).fit(train)
            m = _metrics_row(model.transform(test))
            r2 = None if m["r2"] is None else round(m["r2"], 4)
            return service, round(m["mae"], 2), r2
        return run

    rows = [r for r in run_concurrently([fit_service(s) for s in _services(feats)]) if r is not None]
    return spark.createDataFrame(rows, "service_type string, mae double, r2 double")


# --------------------------------------------------------------------------- ridge models

def _solve_ridge(alpha: float, features: Sequence[str]):
    p = len(features)

    def solve(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                n = r["n"]
                mx = np.array([r[f"s_{a}"] for a in features]) / n
                my = r["s_y"] / n
                xx = np.array([[r[f"s_{a}_{b}"] if f"s_{a}_{b}" in r else r[f"s_{b}_{a}"] for b in features]
                               for a in features]) - n * np.outer(mx, mx)
                xy = np.array([r[f"s_{a}_y"] for a in features]) - n * mx * my
                w = np.linalg.solve(xx + alpha * np.eye(p), xy)
                b = my - mx @ w
                out.append({**{k: r[k] for k in pdf.columns if k.startswith("key_")}, "intercept": float(b),
                            **{f"w_{a}": float(v) for a, v in zip(features, w)}})
            yield pd.DataFrame(out, columns=[c for c in pdf.columns if c.startswith("key_")]
                               + ["intercept"] + [f"w_{a}" for a in features])
    return solve


def fit_ridge(train: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "y",
              alpha: float = 1.0) -> DataFrame:
    """Exact ridge coefficients per series: Σ(y − b − x·w)² + α‖w‖², intercept unpenalised.

    Spark aggregates n, Σx, Σy, Σxxᵀ and Σxy per series; each small system is
    solved with NumPy in ``mapInPandas``.  Returns one row per series with
    ``intercept`` and ``w_<feature>``.
    """
    keys, feats = list(keys), list(features)
    x = [F.col(a).cast("double") for a in feats]
    aggs = [F.count("*").alias("n"), F.sum(F.col(label)).alias("s_y")]
    aggs += [F.sum(xa).alias(f"s_{a}") for a, xa in zip(feats, x)]
    aggs += [F.sum(x[i] * F.col(label)).alias(f"s_{feats[i]}_y") for i in range(len(feats))]
    aggs += [F.sum(x[i] * x[j]).alias(f"s_{feats[i]}_{feats[j]}") for i in range(len(feats))
             for j in range(i, len(feats))]
    sums = train.groupBy(*keys).agg(*aggs)
    sums = sums.select(*[F.col(k).alias(f"key_{k}") for k in keys], *[c for c in sums.columns if c not in keys])
    key_schema = ", ".join(f"key_{f.name} {f.dataType.simpleString()}" for f in train.schema.fields if f.name in keys)
    schema = ", ".join(filter(None, [key_schema, "intercept double",
                                     ", ".join(f"w_{a} double" for a in feats)]))
    coef = sums.mapInPandas(_solve_ridge(alpha, feats), schema)
    return coef.select(*[F.col(f"key_{k}").alias(k) for k in keys], "intercept", *[f"w_{a}" for a in feats])


def _ridge_value(features: dict[str, Column], features_order: Sequence[str]) -> Column:
    out = F.col("intercept")
    for a in features_order:
        out = out + F.col(f"w_{a}") * features[a].cast("double")
    return out


def _attach(df: DataFrame, coef: DataFrame, keys: Sequence[str]) -> DataFrame:
    if keys:
        return df.join(coef, list(keys))
    return df.withColumns({c: coef.select(c).scalar() for c in coef.columns})


RIDGE_CALENDAR = PROFILE_FEATURES["ridge"]


def ridge_forecast(series: DataFrame, keys: Sequence[str], lags: Sequence[int], mean_size: int,
                   clamp: tuple[float | None, float | None], horizon: int = 14, alpha: float = 1.0,
                   min_days: int = MIN_DAYS) -> DataFrame:
    """Ridge on ridge-calendar features, lags and the previous-``mean_size`` mean; recursive forecast.

    ``series`` has (keys…, d, y) with one row per day.  Returns forecast_date,
    the unrounded prediction ``yhat`` and training rmse and mae per series.
    """
    keys = list(keys)
    feats = RIDGE_CALENDAR + [f"lag_{k}" for k in lags] + [f"mean_{mean_size}"]
    df = series.withColumns(calendar_columns("d", "ridge"))
    df = lag_features(df, keys, "d", "y", lags, fill="none").withColumn(
        f"mean_{mean_size}", _full_prev_mean(keys, "d", "y", mean_size))
    train = df.dropna(subset=feats).checkpoint()
    if series.count() < min_days:
        raise NotEnoughData(f"ridge model needs {min_days} days")
    coef = fit_ridge(train, keys, feats, alpha=alpha).checkpoint()
    fitted = _attach(train, coef, keys)
    fitted = fitted.withColumn("yhat", _ridge_value({a: F.col(a) for a in feats}, feats))
    errors = regression_metrics(fitted, keys, "y", "yhat").select(*keys, F.col("rmse").alias("train_rmse"),
                                                                   F.col("mae").alias("train_mae"))
    keep = max(max(lags), mean_size)
    state = _attach(_history_state(series, keys, "d", "y", keep).drop("preds"), coef, keys)
    lo, hi = clamp

    def step(acc, i):
        d = F.date_add(F.col("next_date"), i)
        h = acc["hist"]
        x = {**calendar_columns(d, "ridge"), **{f"lag_{k}": F.element_at(h, -k) for k in lags},
             f"mean_{mean_size}": _hist_mean(h, mean_size)}
        v = _ridge_value(x, feats)
        if lo is not None:
            v = F.greatest(v, F.lit(lo))
        if hi is not None:
            v = F.least(v, F.lit(hi))
        return F.struct(F.slice(F.concat(h, F.array(v)), -keep, keep).alias("hist"),
                        F.concat(acc["preds"], F.array(F.struct(d.alias("d"), v.alias("v")))).alias("preds"))

    init = F.struct(F.col("hist").alias("hist"), F.array().cast(PRED_TYPE).alias("preds"))
    run = state.select(*keys, F.aggregate(F.sequence(F.lit(0), F.lit(horizon - 1)), init, step).alias("run"))
    rows = run.select(*keys, F.inline("run.preds")).select(*keys, F.col("d").alias("forecast_date"),
                                                           F.col("v").alias("yhat"))
    return _attach(rows, errors, keys)


def round_half_up(c: Column | str, scale: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("decimal(30,10)"), scale).cast("double")


def forecast_occupancy_ridge(kpis: DataFrame, horizon: int = 14, keys: Sequence[str] = ()) -> DataFrame:
    if not 1 <= horizon <= 90:
        raise ValueError("horizon must be within 1..90")
    series = kpis.select(*keys, F.col("kpi_date").alias("d"), F.col("occupancy_rate").alias("y"))
    f = ridge_forecast(series, keys, [7, 14], 7, (30.0, 97.0), horizon)
    return f.select(*keys, "forecast_date", round_half_up("yhat", 2).alias("predicted_occupancy_pct"),
                    round_half_up("train_rmse", 4).alias("train_rmse"), round_half_up("train_mae", 4).alias("train_mae"))


def daily_total_revenue(sales: DataFrame) -> DataFrame:
    """Revenue summed over services per day, missing days between the first and last as 0."""
    per_day = sales.groupBy(F.col("sale_date").alias("d")).agg(
        F.sum(F.col("total_revenue").cast("decimal(20,2)")).cast("double").alias("y"))
    span = per_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.join(per_day, "d", "left").select("d", F.coalesce("y", F.lit(0.0)).alias("y"))


def forecast_sales_ridge(sales: DataFrame, horizon: int = 14) -> DataFrame:
    if not 1 <= horizon <= 90:
        raise ValueError("horizon must be within 1..90")
    f = ridge_forecast(daily_total_revenue(sales), [], [7], 7, (0.0, None), horizon)
    return f.select("forecast_date", round_half_up("yhat", 2).alias("predicted_revenue_usd"),
                    round_half_up("train_rmse", 2).alias("train_rmse"),
                    round_half_up("train_mae", 2).alias("train_mae"))

