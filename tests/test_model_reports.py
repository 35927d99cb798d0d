"""Figures of the model and contract reports, with small models and hand-made rows."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from hospiq.operators import forecasting, lead_models, realestate
from hospiq.operators.features import lead_recency_features
from hospiq.plans import models
from hospiq.plans.common import kpi_mart, tables
from hospiq.sources.tables import interactions


@pytest.fixture
def small_models(monkeypatch):
    for params, key in ((forecasting.GBT_PARAMS, "maxIter"), (lead_models.GBT_PARAMS, "maxIter"), (forecasting.FOREST_PARAMS, "numTrees")):
        monkeypatch.setitem(params, key, 2)


def test_contract_reports_sum_live_contracts(spark):
    contract = lambda unit, price, discount, status: (unit, Decimal(price), Decimal(discount), status)
    contracts = spark.createDataFrame([contract(1, 100, 2, "signed"), contract(2, 300, 5, None), contract(3, 50, 0, "signed"),
                                       contract(1, 999, 9, "cancelled")],
                                      "unit_id long, final_price decimal(14,2), discount_pct decimal(5,2), status string")
    units = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "id long, project_id long")
    projects = spark.createDataFrame([(7, "North", "Lima"), (8, "South", "Cusco")], "id long, name string, city string")
    assert [tuple(r) for r in realestate.contract_revenue(contracts, units, projects).collect()] == [
        (7, "North", "Lima", 2, 400.0, 200.0, 3.5), (8, "South", "Cusco", 1, 50.0, 50.0, 0.0)]
    assert tuple(realestate.contract_totals(contracts).first()) == (3, 450.0, 150.0, 2.33)


def test_training_tasks_follow_the_rows(spark):
    rows = spark.range(1000)
    assert forecasting.fixed_layout(rows).rdd.getNumPartitions() == forecasting.LEAST_TASKS
    assert forecasting.fixed_layout(rows, rows_per_task=100).rdd.getNumPartitions() == 10


def test_training_rows_are_dealt_out_and_sorted_once(spark, capsys):
    laid_out = forecasting.stored_layout(spark.range(1000))
    laid_out.filter("id % 2 = 0").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Sort" not in plan


def test_half_a_million_training_rows_employ_ten_tasks(spark):
    assert forecasting.fixed_layout(spark.range(500_000)).rdd.getNumPartitions() >= 10


def test_holdout_comparison_computes_the_mart_once(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def day(x):
        computed.add(1)
        return x

    days = spark.range(1).select(F.udf(day, "long")("id").alias("id"))
    monkeypatch.setattr(models, "kpi_mart", lambda *_: days)
    monkeypatch.setattr(models, "occupancy_model", lambda *_, kpis=None: (days if kpis is None else kpis).collect())
    monkeypatch.setattr(forecasting, "holdout_comparison", lambda kpis, _: kpis)
    models.holdout_comparison(spark, "unused").collect()
    assert computed.value == 1


def test_importances_wait_for_all_models_at_once(monkeypatch):
    together = threading.Barrier(3, timeout=10)
    model = SimpleNamespace(pipeline=SimpleNamespace(stages=["tree"]), features=["x"])

    def trained(result):
        return lambda *_: together.wait() >= 0 and result

    monkeypatch.setattr(models, "occupancy_model", trained(model))
    monkeypatch.setattr(models, "_sales_models", trained((None, {"bar": model})))
    monkeypatch.setattr(models, "lead_model", trained(model))
    monkeypatch.setattr(models.lead_models, "feature_importance", lambda _, found: sorted(found))
    assert models.feature_importance(None, "unused") == ["lead_gbt", "occupancy_gbt", "sales_forest_bar"]


def test_all_models_train_once_and_are_reused(spark, sf0001, small_models):
    first = models.train_all(spark, sf0001).collect()
    assert {r.domain for r in first} == {"hotel", "restaurant", "realestate"}
    figures = {(r.model_name, r.metric): r.value for r in first}
    again = {(r.model_name, r.metric): r.value for r in models.train_all(spark, sf0001, reuse=True).collect()}
    assert again == pytest.approx(figures)
    trained = {r.model_name for r in first if r.status == "trained"}
    assert {"occupancy_gbt"} <= trained
    if "lead_gbt" in trained:
        table = models.feature_importance(spark, sf0001).collect()
        for name in {r.model_name for r in table}:
            own = sorted((r for r in table if r.model_name == name), key=lambda r: r["rank"])
            values = [r.importance for r in own]
            assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1)
            assert [r.above_median for r in own] == [v > np.median(values) for v in values]
        wide = models.feature_importance_by_service(spark, sf0001)
        services = [c for c in wide.columns if c != "feature"]
        assert all(wide.agg(F.sum(c)).first()[0] == pytest.approx(1) for c in services)


def test_folds_report_their_mean_and_deviation(spark, sf001):
    rows = lead_models.stratified_cv(models._lead_features(spark, sf001), 3, 42, maxIter=2).collect()
    aucs = [r.auc_roc for r in rows]
    assert len(rows) == 3 and all(0.4 < a <= 1 for a in aucs)
    assert all((r.mean_auc, r.std_auc) == (pytest.approx(np.mean(aucs)), pytest.approx(np.std(aucs))) for r in rows)


def test_top_prospects_are_the_most_likely_leads(spark, sf001):
    t = tables(spark, sf001)
    recency = lead_recency_features(t.leads, interactions(t), t.projects)
    most = lead_models.top_prospects(recency, t.leads, 100_000.0, 10, maxIter=2).collect()
    every = lead_models.top_prospects(recency, t.leads, 100_000.0, 10_000, maxIter=2).collect()
    assert [r.lead_id for r in most] == [r.lead_id for r in every[:10]] and len(every) == t.leads.count()
    assert all(a.probability >= b.probability for a, b in zip(every, every[1:])) and 0 <= every[-1].probability


def test_forecast_with_rates_continues_the_series(spark, sf001):
    out = forecasting.forecast_occupancy_with_rates(kpi_mart(spark, sf001), 5, maxIter=2).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in out] == [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(5)]
    predicted = next(c for c, kind in out[0].asDict().items() if isinstance(kind, float))
    assert all(0 <= r[predicted] <= 1 for r in out)
