"""Properties: shares add up, marts reconcile with facts, partitioning never changes results,
and past-only features never see the future."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hospiq.operators import features, forecasting, hotel, marts
from hospiq.sources.tables import Tables, bills, current_stays


def test_channel_shares_add_up(spark, sf001):
    t = Tables(spark, sf001)
    rows = hotel.hotel_channel_mix(current_stays(t), dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    assert abs(sum(r.revenue_share_pct for r in rows) - 100) <= 0.05 * len(rows)


def test_nightly_mart_reconciles_with_stays(spark, sf001):
    t = Tables(spark, sf001)
    start, end = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    mart = marts.daily_kpis(current_stays(t), t.rooms, start, end)
    got = mart.agg(F.sum(F.col("total_revenue").cast("decimal(20,2)"))).first()[0]
    nights = F.datediff(F.least(F.col("checkout_date"), F.lit(end + dt.timedelta(days=1))),
                        F.greatest(F.col("checkin_date"), F.lit(start)))
    want = (marts.valid_stays(current_stays(t))
            .filter(F.col("room_id").isNotNull() & (F.col("checkout_date") > F.col("checkin_date")))
            .select(F.greatest(nights, F.lit(0)).alias("n"), "rate_per_night")
            .agg(F.sum(F.col("rate_per_night") * F.col("n"))).first()[0])
    assert Decimal(got) == Decimal(want)


def test_results_ignore_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    a = sorted(tuple(r) for r in marts.daily_sales(bills(t)).collect())
    b = sorted(tuple(r) for r in marts.daily_sales(bills(t).repartition(13, "service_type")).collect())
    c = sorted(tuple(r) for r in marts.daily_sales(bills(t).coalesce(1)).collect())
    assert a == b == c


@pytest.mark.parametrize("cut", [10, 40, 75])
def test_past_only_features_do_not_see_the_future(spark, cut):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    base = spark.createDataFrame([(d, float(i % 11)) for i, d in enumerate(days)], "d date, y double")
    changed = base.withColumn("y", F.when(F.col("d") > F.lit(days[cut]), F.col("y") * 7 + 100).otherwise(F.col("y")))

    def past_features(df):
        out = features.lag_features(df, [], "d", "y", [1, 7], fill="none")
        out = out.withColumn("mean_7", forecasting._full_prev_mean([], "d", "y", 7))
        return {r.d: (r.lag_1, r.lag_7, r.mean_7) for r in out.filter(F.col("d") <= F.lit(days[cut + 1])).collect()}

    assert past_features(base) == past_features(changed)


def test_contract_pairing_is_one_to_one_within_projects(spark, sf001):
    from hospiq.operators import realestate
    t = Tables(spark, sf001)
    c = realestate.price_contracts(t.leads, t.units).collect()
    assert len({r.lead_id for r in c}) == len(c) == len({r.unit_id for r in c})
    buyers = {r.project_id: r["count"] for r in t.leads.filter((F.col("status") == "converted")
                                                                & F.col("project_id").isNotNull())
              .groupBy("project_id").count().collect()}
    stock = {r.project_id: r["count"] for r in t.units.filter(F.col("status").isin("sold", "reserved")
                                                              & F.col("project_id").isNotNull())
             .groupBy("project_id").count().collect()}
    per_project = {}
    for r in c:
        per_project[r.project_id] = per_project.get(r.project_id, 0) + 1
    expected = {p: min(buyers[p], stock.get(p, 0)) for p in buyers if min(buyers[p], stock.get(p, 0)) > 0}
    assert per_project == expected
    units = {r.id: r.project_id for r in t.units.select("id", "project_id").collect()}
    assert all(units[r.unit_id] == r.project_id for r in c)
    assert all(r.final_price % 100 == 0 and 0 <= r.discount_pct <= 8 for r in c)
