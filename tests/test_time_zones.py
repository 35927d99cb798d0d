"""Jobs that turn instants into dates give the same rows whatever the session time zone."""

from __future__ import annotations

import pytest

from hospiq.plans import features, hotel, questions, realestate, restaurant

JOBS = [questions.extract_periods, questions.route_questions, questions.tag_intents, features.lead_age_features,
        hotel.status_changes, restaurant.top_products, restaurant.build_daily_sales, realestate.price_contracts,
        features.label_encode]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_zone(spark, sf0001, job):
    utc = sorted(tuple(r) for r in job(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = sorted(tuple(r) for r in job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
