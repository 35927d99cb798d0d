"""Model jobs: holdout laws, save-and-load round trips, exact ridge and fold arithmetic."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from hospiq.operators import features, forecasting, lead_models
from hospiq.plans.common import kpi_mart, sales_mart, tables
from hospiq.sources.tables import interactions


@pytest.fixture(scope="module")
def occupancy(spark, sf001):
    path = tempfile.mkdtemp(prefix="hospiq-model-")
    kpis = kpi_mart(spark, sf001).checkpoint()
    out, model = forecasting.train_occupancy_gbt(kpis, path=path)
    return kpis, out.first(), model, path


def test_occupancy_holdout_laws(occupancy):
    kpis, m, _, _ = occupancy
    assert m.rmse >= m.mae >= 0 and m.r2 <= 1 and m.samples == 584
    feats = features.chronological_split(forecasting.occupancy_features(kpis), [], "d", "0.2")
    naive = feats.filter(F.col("split") == "test").agg(F.avg(F.abs(F.col("y") - F.col("lag_7")))).first()[0]
    assert m.mae < naive


def test_occupancy_model_round_trip_and_forecast(spark, occupancy):
    kpis, _, model, path = occupancy
    loaded = forecasting.SavedRegressor.load(spark, path)
    a = forecasting.holdout_comparison(kpis, model).orderBy("kpi_date").collect()
    b = forecasting.holdout_comparison(kpis, loaded).orderBy("kpi_date").collect()
    assert [r.predicted for r in a] == pytest.approx([r.predicted for r in b])
    fc = forecasting.forecast_occupancy(kpis, loaded, 14).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in fc] == [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(14)]
    assert all(35 <= r.predicted_occupancy_pct <= 97 and r.confidence == "high" for r in fc)
    rule = forecasting.forecast_occupancy(kpis, None, 14).collect()
    assert len(rule) == 14 and all(r.confidence == "low" for r in rule)


def test_ridge_matches_numpy_closed_form(spark, sf001):
    kpis = kpi_mart(spark, sf001)
    series = kpis.select(F.col("kpi_date").alias("d"), F.col("occupancy_rate").alias("y"))
    feats = forecasting.RIDGE_CALENDAR + ["lag_7", "lag_14", "mean_7"]
    df = series.withColumns(forecasting.calendar_columns("d", "ridge"))
    df = features.lag_features(df, [], "d", "y", [7, 14], fill="none").withColumn(
        "mean_7", forecasting._full_prev_mean([], "d", "y", 7))
    train = df.dropna(subset=feats)
    coef = forecasting.fit_ridge(train, [], feats).first()
    pdf = train.select(*feats, "y").toPandas()
    x, y = pdf[feats].to_numpy(float), pdf["y"].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(len(feats)), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    assert coef.intercept == pytest.approx(b, rel=1e-6)
    assert [coef[f"w_{f}"] for f in feats] == pytest.approx(list(w), rel=1e-6, abs=1e-9)
    fc = forecasting.forecast_occupancy_ridge(kpis, 14).collect()
    assert len(fc) == 14 and all(30 <= r.predicted_occupancy_pct <= 97 for r in fc)


def test_time_series_cv_fold_sizes(spark):
    days = spark.range(20).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("kpi_date"),
                                  (F.col("id") % 7 * 10.0).alias("occupancy_rate"))
    cv = forecasting.time_series_cv(days, 5, maxIter=3).orderBy("fold").collect()
    assert [r.train_rows for r in cv] == [5, 8, 11, 14, 17]
    assert all((r.test_end - r.test_start).days == 2 for r in cv)
    assert cv[0].std_mae == pytest.approx(float(np.std([r.mae for r in cv])))


def test_stratified_folds_balanced(spark):
    df = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(1, 300)], "lead_id long, converted int")
    folds = features.stratified_folds(df, "converted", "lead_id", 5, 42)
    sizes = folds.groupBy("converted", "fold").count().groupBy("converted").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in sizes)


@pytest.fixture(scope="module")
def lead_model(spark, sf001):
    t = tables(spark, sf001)
    feats = features.lead_activity_features(t.leads, interactions(t)).checkpoint()
    path = tempfile.mkdtemp(prefix="hospiq-lead-model-")
    out, model = lead_models.train_lead_gbt(feats, path=path)
    return feats, out.first(), model, path


def test_lead_model_signal_and_round_trip(spark, lead_model):
    feats, m, model, path = lead_model
    assert m.auc_roc > 0.6 and 0 <= m.accuracy <= 1
    loaded = lead_models.SavedClassifier.load(path, lead_models.LIVE_CATEGORIES)
    a = lead_models.score_leads(feats, model).orderBy("lead_id").collect()
    b = lead_models.score_leads(feats, loaded).orderBy("lead_id").collect()
    assert [r.conversion_probability for r in a] == [r.conversion_probability for r in b]
    assert len(a) == feats.count() and all(0 <= r.conversion_probability <= 100 for r in a)
    rules = lead_models.score_leads(feats, None).collect()
    assert {r.conversion_probability for r in rules} <= {float(x) for x in range(20, 91, 5)}


def test_sales_forests_and_forecast(spark, sf001):
    path = tempfile.mkdtemp(prefix="hospiq-sales-model-")
    out, models = forecasting.train_sales_forests(sales_mart(spark, sf001), path=path, numTrees=10)
    rows = out.collect()
    assert rows and all(r.rmse >= r.mae >= 0 for r in rows)
    last = spark.read.parquet(f"{path}/_last_values")
    fc = forecasting.forecast_sales(last, models, 14)
    per_day = fc.groupBy("forecast_date").agg(F.sum("predicted_revenue").alias("s"),
                                              F.first("total_predicted_revenue").alias("t")).collect()
    assert len(per_day) == 14 and all(abs(r.s - r.t) < 0.01 * 5 + 1e-6 for r in per_day)
    assert fc.filter(F.col("predicted_revenue") < 0).count() == 0


def test_rank_active_leads_takes_the_newest_open_leads(spark, sf001):
    from hospiq.plans import models as jobs
    rows = jobs.rank_active_leads(spark, sf001).collect()
    leads = tables(spark, sf001).leads
    open_leads = leads.filter(F.col("status").isNotNull() & ~F.col("status").isin("converted", "lost"))
    newest = [r.id for r in open_leads.orderBy(F.desc("created_at"), "id").limit(100).collect()]
    assert sorted(r.lead_id for r in rows) == sorted(newest)
    probs = [r.conversion_probability for r in rows]
    assert probs == sorted(probs, reverse=True) and all(0 <= p <= 100 for p in probs)


def test_lead_forest_outputs_are_consistent(spark, sf001):
    from hospiq.plans import models as jobs
    rows = jobs.lead_forest(spark, sf001).collect()
    assert len(rows) == tables(spark, sf001).leads.count()
    assert len({r.holdout_auc for r in rows}) == 1 and 0.5 < rows[0].holdout_auc <= 1
    for r in rows:
        assert 0 <= r.conversion_probability <= 1
        assert abs(r.conversion_pct - 100 * r.conversion_probability) <= 0.01
        tier = ("high_priority" if r.conversion_pct > 65 else "active_follow_up" if r.conversion_pct > 40
                else "auto_nurture")
        assert r.recommendation == tier or abs(r.conversion_pct - 65) < 0.01 or abs(r.conversion_pct - 40) < 0.01


def test_sales_ridge_matches_numpy_and_floors_at_zero(spark, sf001):
    series = forecasting.daily_total_revenue(sales_mart(spark, sf001))
    days = [r.d for r in series.orderBy("d").collect()]
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]  # no gaps after zero-filling
    feats = forecasting.RIDGE_CALENDAR + ["lag_7", "mean_7"]
    df = series.withColumns(forecasting.calendar_columns("d", "ridge"))
    df = features.lag_features(df, [], "d", "y", [7], fill="none").withColumn(
        "mean_7", forecasting._full_prev_mean([], "d", "y", 7))
    train = df.dropna(subset=feats)
    coef = forecasting.fit_ridge(train, [], feats).first()
    pdf = train.select(*feats, "y").toPandas()
    x, y = pdf[feats].to_numpy(float), pdf["y"].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(len(feats)), xc.T @ yc)
    assert [coef[f"w_{f}"] for f in feats] == pytest.approx(list(w), rel=1e-6, abs=1e-9)
    fc = forecasting.forecast_sales_ridge(sales_mart(spark, sf001), 14).collect()
    assert len(fc) == 14 and all(r.predicted_revenue_usd >= 0 for r in fc)


def test_backtest_laws(spark, sf001):
    from hospiq.plans import models as jobs
    rows = jobs.backtest_sales_forests(spark, sf001).collect()
    assert {r.service_type for r in rows} <= {"breakfast", "lunch", "dinner", "bar", "room_service"} and rows
    assert all(r.mae >= 0 and (r.r2 is None or r.r2 <= 1) for r in rows)
    assert all(round(r.mae, 2) == r.mae and (r.r2 is None or round(r.r2, 4) == r.r2) for r in rows)
