"""Distributed building blocks against brute force: exact percentiles, positions in large groups."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hospiq.functions.quantiles import exact_percentile
from hospiq.functions.ranking import positions_within
from hospiq.operators import hotel, restaurant


@pytest.mark.parametrize("n,p", [(1, 0.5), (2, 0.5), (1001, 0.5), (1000, 0.25), (777, 0.9)])
def test_exact_percentile_matches_numpy(spark, n, p):
    rnd = random.Random(n)
    # Heavy repeats (a third of the values are one value) and NULLs.
    values = [rnd.choice([0.0, round(rnd.uniform(0, 1e6), 2)]) if i % 3 else 5.0 for i in range(n)]
    rows = [(v,) for v in values] + [(None,)] * 7
    df = spark.createDataFrame(rows, "x double").repartition(5)
    assert exact_percentile(df, "x", p) == pytest.approx(float(np.percentile(values, p * 100)))


def test_exact_percentile_of_nothing(spark):
    assert exact_percentile(spark.createDataFrame([(None,)], "x double"), "x", 0.5) is None


def test_positions_are_dense_and_unique_with_a_hot_key(spark):
    rows = [(1 if i % 3 else 2 + i % 5, i) for i in range(3000)]  # key 1 holds two thirds of the rows
    df = spark.createDataFrame(rows, "k long, v long")
    out = positions_within(df, ["k"], ["v"], buckets=16)
    got = out.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"),
                               F.min("position").alias("lo"), F.max("position").alias("hi")).collect()
    for r in got:
        assert r.n == r.d == r.hi and r.lo == 1
    assert sorted(tuple(r) for r in out.select("k", "v").collect()) == sorted(rows)


def test_argument_checks(spark):
    kpis = spark.createDataFrame([], "kpi_date date, occupied_rooms long, occupancy_rate double, adr double, "
                                     "revpar double, total_revenue double")
    with pytest.raises(ValueError):
        hotel.hotel_kpi_range(kpis, dt.date(2023, 1, 1), dt.date(2024, 1, 2))
    assert hotel.hotel_kpi_range(kpis, dt.date(2023, 1, 1), dt.date(2024, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        restaurant.sales_trend(spark.createDataFrame([], "sale_date date, total_revenue double"), dt.date(2025, 1, 1),
                               181)
    with pytest.raises(ValueError):
        hotel.reservation_search(kpis, kpis, kpis, kpis, dt.date(2024, 1, 1), dt.date(2024, 1, 2), limit=501)
