"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hospiq.operators import evaluation, features, hotel, marts, realestate, restaurant, scoring
from hospiq.operators.questions import extract_periods, route_questions, tag_intents
from hospiq.sources.schemas import SCHEMAS
from hospiq.sources.tables import latest_version

D = dt.date
TS = dt.datetime
UTC = dt.timezone.utc


def _stays(spark, rows):
    """Reservation rows from (id, channel, status, checkin, checkout, rate, total, updated_at, room_id)."""
    full = [(i, f"RES{i}", None, room, ci, co, 2, None, ch, None, Decimal(rate), Decimal(total), st, None,
             TS(2024, 1, 1, tzinfo=UTC), up)
            for i, ch, st, ci, co, rate, total, up, room in rows]
    return spark.createDataFrame(full, SCHEMAS["reservations"])


def test_channel_mix_example(spark):
    up = TS(2024, 1, 1, tzinfo=UTC)
    stays = _stays(spark, [
        (1, "direct", "confirmed", D(2024, 3, 1), D(2024, 3, 3), "150.00", "300.00", up, 1),
        (2, " DIRECT", "checked_out", D(2024, 3, 1), D(2024, 3, 2), "100.00", "100.00", up, 1),
        (3, "ota", "confirmed", D(2024, 3, 1), D(2024, 3, 2), "100.00", "100.00", up, 1),
        (4, "direct", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "999.00", "999.00", up, 1),
        (5, "direct", None, D(2024, 3, 1), D(2024, 3, 2), "50.00", "50.00", up, 1),
        (6, "ota", "confirmed", D(2023, 3, 1), D(2023, 3, 2), "70.00", "70.00", up, 1),  # outside the period
    ])
    rows = hotel.hotel_channel_mix(stays, D(2024, 1, 1), D(2024, 12, 31)).collect()
    got = {r.channel: (r.reservations, r.total_revenue, r.revenue_share_pct) for r in rows}
    assert got == {"direct": (2, 400.0, 80.0), "ota": (1, 100.0, 20.0)}
    assert [r.channel for r in rows] == ["direct", "ota"]


def test_latest_version_keeps_greatest_update(spark):
    stays = _stays(spark, [
        (1, "ota", "confirmed", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", TS(2024, 1, 1, tzinfo=UTC), 1),
        (1, "ota", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", TS(2024, 2, 1, tzinfo=UTC), 1),
        (1, "ota", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", TS(2024, 2, 1, tzinfo=UTC), 1),
        (2, "ota", "confirmed", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", None, 1),  # no version stamp
    ])
    got = {r.id: r.status for r in latest_version(stays).collect()}
    assert got == {1: "cancelled", 2: "confirmed"}


def test_daily_kpis_double_booking_and_zero_nights(spark):
    up = TS(2024, 1, 1, tzinfo=UTC)
    stays = _stays(spark, [
        (1, "ota", "confirmed", D(2024, 1, 1), D(2024, 1, 3), "100.00", "200.00", up, 1),
        (2, "ota", "confirmed", D(2024, 1, 1), D(2024, 1, 2), "50.00", "50.00", up, 1),  # same room, same night
        (3, "ota", "confirmed", D(2024, 1, 2), D(2024, 1, 2), "80.00", "0.00", up, 2),  # zero nights
        (4, "ota", "no_show", D(2024, 1, 1), D(2024, 1, 2), "80.00", "80.00", up, 2),
        (5, "ota", "confirmed", D(2024, 1, 1), D(2024, 1, 2), "80.00", "80.00", up, None),  # no room
    ])
    rooms = spark.createDataFrame([(1, "H1", "H1-101", 1, 1, "available", None, None),
                                   (2, "H1", "H1-102", 1, 1, None, None, None),
                                   (3, "H1", "H1-103", 1, 1, None, None, None)], SCHEMAS["rooms"])
    rows = {r.kpi_date: r for r in marts.daily_kpis(stays, rooms, D(2024, 1, 1), D(2024, 1, 3)).collect()}
    assert rows[D(2024, 1, 1)].occupied_rooms == 1
    assert rows[D(2024, 1, 1)].total_revenue == 150.0
    assert rows[D(2024, 1, 1)].adr == 150.0
    assert rows[D(2024, 1, 1)].occupancy_rate == 33.33
    assert rows[D(2024, 1, 1)].revpar == 50.0
    assert rows[D(2024, 1, 2)].occupied_rooms == 1 and rows[D(2024, 1, 2)].total_revenue == 100.0
    assert rows[D(2024, 1, 3)].occupied_rooms == 0 and rows[D(2024, 1, 3)].adr == 0.0


def test_price_stays_example(spark):
    up = TS(2024, 1, 1, tzinfo=UTC)
    stays = _stays(spark, [(1, "ota", "confirmed", D(2024, 2, 10), D(2024, 2, 12), "1.00", "1.00", up, 1)])
    rooms = spark.createDataFrame([(1, "H1", "H1-101", 7, 1, None, None, None)], SCHEMAS["rooms"])
    types = spark.createDataFrame([(7, "SUP", "Superior", 2, Decimal("180.00"), None, [], None)],
                                  SCHEMAS["room_types"])
    r = marts.price_stays(stays, rooms, types).first()
    assert (r.priced_rate, r.priced_total, r.nights) == (Decimal("303.75"), Decimal("607.50"), 2)


def test_lag_and_rolling_examples(spark):
    df = spark.createDataFrame([(D(2024, 1, i + 1), float(v)) for i, v in enumerate([10, 20, 30, 40])],
                               "d date, v double")
    lags = features.lag_features(df, [], "d", "v", [2]).orderBy("d").collect()
    assert [r.lag_2 for r in lags] == [25.0, 25.0, 10.0, 20.0]
    roll = features.rolling_features(df, [], "d", "v", 3).orderBy("d").collect()
    assert [r.mean_3_partial for r in roll] == [10.0, 15.0, 20.0, 30.0]
    assert [r.mean_3_full for r in roll] == [None, None, 20.0, 30.0]
    assert [r.mean_3_past for r in roll] == [None, None, None, 20.0]


def test_chronological_split_sizes(spark):
    df = spark.range(731).select(F.date_add(F.lit(D(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    counts = {r.split: r["count"] for r in
              features.chronological_split(df, [], "d", "0.2").groupBy("split").count().collect()}
    assert counts == {"train": 584, "test": 147}
    # 15 rows: ceil(0.2 * 15) is exactly 3, not 4
    df15 = df.limit(15)
    counts = {r.split: r["count"] for r in
              features.chronological_split(df15, [], "d", "0.2").groupBy("split").count().collect()}
    assert counts == {"train": 12, "test": 3}


def test_label_encode_example(spark):
    train = spark.createDataFrame([("warm",), ("cold",), ("hot",), (None,)], "interest_level string")
    apply = spark.createDataFrame([(1, "warm"), (2, "cold"), (3, "hot"), (4, None), (5, "icy")],
                                  "lead_id long, interest_level string")
    got = {r.lead_id: r.interest_level_code for r in
           features.label_encode(train, apply, ["interest_level"]).collect()}
    assert got == {1: 3, 2: 0, 3: 1, 4: 2, 5: 0}


def test_stratified_split_exact_counts_and_stable(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 501)]
    df = spark.createDataFrame(rows, "lead_id long, converted int")
    s1 = features.stratified_split(df, "converted", "lead_id")
    counts = {(r.converted, r.split): r["count"] for r in s1.groupBy("converted", "split").count().collect()}
    n1 = sum(1 for _, c in rows if c == 1)
    assert counts[(1, "test")] == int(Decimal(n1) * Decimal("0.2") + Decimal("0.5"))
    assert counts[(0, "test")] == int(Decimal(500 - n1) * Decimal("0.2") + Decimal("0.5"))
    s2 = features.stratified_split(df.repartition(7), "converted", "lead_id")
    assert sorted(s1.collect()) == sorted(s2.collect())


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "lead_id long, converted int")
    got = {r.lead_id: r.weight for r in features.balanced_weights(df, "converted").collect()}
    assert got[1] == pytest.approx(2.0) and got[2] == pytest.approx(4 / 6)


def test_classifier_metrics_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, p double")
    r = evaluation.classifier_metrics(df, "y", "p").first()
    assert r.auc_roc == pytest.approx(0.875) and r.accuracy == pytest.approx(0.75)
    roc = {r.threshold: (r.fpr, r.tpr) for r in evaluation.roc_curve(df, "y", "p").collect()}
    assert roc == {0.1: (1.0, 1.0), 0.4: (0.5, 1.0), 0.8: (0.0, 0.5)}


def test_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, p double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert evaluation.roc_auc(df, "y", "p").first()[0] == pytest.approx(brute)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "y double, yhat double")
    r = evaluation.regression_metrics(df, [], "y", "yhat").first()
    assert r.mae == pytest.approx(2.3333, abs=1e-4) and r.rmse == pytest.approx(2.3805, abs=1e-4)
    assert r.r2 == pytest.approx(0.915, abs=1e-4)


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "y int, yhat int")
    cm = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(df, "y", "yhat").collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    rep = {r.label: r for r in evaluation.classification_report(df, "y", "yhat").collect()}
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == 1.0
    assert rep["0"].precision == 1.0 and rep["0"].recall == 0.5
    assert rep["accuracy"].f1 == pytest.approx(0.75) and rep["weighted avg"].support == 4


def test_rule_scores_and_tiers(spark):
    df = spark.createDataFrame([(1, "referral", "hot", 1, 5), (2, "web", "warm", 0, 3), (3, "event", None, 0, 0),
                                (4, "web", "hot", 1, 5)],
                               "lead_id long, source_channel string, interest_level string, n_visits long, "
                               "n_interactions long")
    got = {r.lead_id: (r.score, r.action) for r in scoring.score_leads_by_rules(df).collect()}
    assert got == {1: (90.0, "contact_now"), 2: (30.0, "reactivate_later"), 3: (40.0, "nurture"),
                   4: (75.0, "contact_now")}
    tiers = {r.lead_id: r for r in scoring.lead_tiers(scoring.score_leads_by_rules(df)).collect()}
    assert tiers[2].band == "red" and tiers[3].band == "amber" and tiers[1].band == "green"
    assert tiers[4].priority == "high_priority" and tiers[3].risk_level == "medium"


def test_lead_funnel_example(spark):
    leads = spark.createDataFrame([(1, "new", None), (2, "contacted", None), (3, "qualified", None),
                                   (4, "converted", None), (5, "lost", None)],
                                  "id long, status string, project_id long")
    inter = spark.createDataFrame([(10, 1, "showroom_visit"), (11, 1, "showroom_visit"), (12, 2, "call")],
                                  "id long, lead_id long, interaction_type string")
    rows = realestate.lead_funnel(leads, inter).orderBy("stage_order").collect()
    assert [r.lead_count for r in rows] == [5, 4, 2, 1, 1]
    assert [r.conversion_rate for r in rows] == [100.0, 80.0, 40.0, 20.0, 20.0]
    assert rows[0].leads_lost == 1 and rows[0].overall_conversion_pct == 20.0


def test_lead_funnel_empty(spark):
    leads = spark.createDataFrame([], "id long, status string, project_id long")
    inter = spark.createDataFrame([], "id long, lead_id long, interaction_type string")
    rows = realestate.lead_funnel(leads, inter).collect()
    assert [r.lead_count for r in rows] == [0] * 5 and all(r.conversion_rate == 0.0 for r in rows)


def test_sales_by_month_unweighted_ticket(spark):
    sales = spark.createDataFrame([(D(2024, 1, 1), "bar", 1, 1, 100.0, 100.0), (D(2024, 1, 2), "bar", 9, 9, 90.0, 10.0)],
                                  "sale_date date, service_type string, total_tickets long, total_covers long, "
                                  "total_revenue double, avg_ticket double")
    r = restaurant.sales_by_month(sales, 2024).first()
    assert r.avg_ticket == 55.0 and r.total_revenue == 190.0


def test_week_start_is_monday(spark):
    sales = spark.createDataFrame([(D(2024, 3, 3), "bar", 1, 1, 10.0, 10.0)],
                                  "sale_date date, service_type string, total_tickets long, total_covers long, "
                                  "total_revenue double, avg_ticket double")
    assert restaurant.sales_by_week(sales, D(2024, 1, 1), D(2024, 12, 31)).first().week_start == D(2024, 2, 26)


def test_tags_periods_and_routes(spark):
    # Invented chat questions for the test.
    msgs = spark.createDataFrame([
        (1, "s", "¿Cuál es la OCUPACIÓN de hoy?", TS(2024, 3, 15, 10, tzinfo=UTC)),
        (2, "s", "ingresos hotel", TS(2024, 3, 15, tzinfo=UTC)),
        (3, "s", "departamento barato", TS(2024, 3, 15, tzinfo=UTC)),
        (4, "s", "top del restaurante, última semana", TS(2024, 3, 15, tzinfo=UTC)),
        (5, "s", "", TS(2024, 3, 15, tzinfo=UTC)),
        (6, "s", "resumen mensual del hotel", TS(2024, 3, 15, tzinfo=UTC)),
    ], SCHEMAS["chat_messages"])
    tags = {r.message_id: r.intent for r in tag_intents(msgs).collect()}
    assert tags == {1: "hotel_occupancy", 2: "hotel_occupancy", 3: "restaurant_sales", 4: "restaurant_sales",
                    5: "unknown", 6: "hotel_occupancy"}
    periods = {r.message_id: (r.start_date, r.end_date) for r in extract_periods(msgs).collect()}
    assert periods[1] == (D(2024, 3, 15), D(2024, 3, 15))
    assert periods[4] == (D(2024, 3, 8), D(2024, 3, 15))
    assert periods[5] == (D(2024, 2, 14), D(2024, 3, 15))
    routes = {r.message_id: (r.report, r.start_date, r.end_date) for r in route_questions(msgs).collect()}
    assert routes[1] == ("hotel_kpis_daily", D(2024, 3, 15), D(2024, 3, 15))
    assert routes[4] == ("restaurant_top_products", None, None)
    assert routes[6] == ("hotel_kpis_summary", D(2024, 2, 1), D(2024, 2, 29))
    assert routes[5] == ("unknown", None, None)


def test_menu_margin_zero_price_and_negative(spark):
    items = spark.createDataFrame([(1, 1, "a", None, Decimal("0.00"), Decimal("1.00"), "bar", True, None),
                                   (2, 1, "b", None, Decimal("10.00"), Decimal("12.00"), "bar", True, None),
                                   (3, 2, "c", None, Decimal("3.00"), Decimal("1.00"), "bar", None, None)],
                                  SCHEMAS["menu_items"])
    got = {r.id: r.margin_pct for r in marts.menu_margin(items).collect()}
    assert got == {1: None, 2: -20.0, 3: 66.67}
    top = restaurant.top_margin_products(items).collect()
    assert [r.id for r in top] == [2, 1]  # NULL active is not active; NULL margin sorts last


def test_demand_calendar_examples(spark):
    one = spark.createDataFrame([("H1",)], "hotel_code string")
    rows = {r.day: r for r in marts.demand_calendar(one, D(2024, 2, 10), D(2024, 3, 4)).collect()}
    assert rows[D(2024, 2, 10)].expected_occupancy == 0.97  # 0.68 × 1.35 × 1.25 × 1.20 = 1.377, clamped
    assert rows[D(2024, 3, 4)].expected_occupancy == pytest.approx(0.5168)
    assert rows[D(2024, 3, 4)].covers_dinner == int(55 * 0.95 * 0.80)
    dormant = {r.day: r for r in marts.demand_calendar(one, D(2024, 7, 5), D(2024, 7, 5), "dormant").collect()}
    r = dormant[D(2024, 7, 5)]  # a Friday in July: high season and weekend
    assert r.expected_occupancy == 0.9 and r.rate_factor == 1.37 and r.covers_breakfast == 90


def test_rule_baselines_example(spark):
    from hospiq.operators.baselines import baseline_occupancy, baseline_sales
    start = spark.createDataFrame([(D(2024, 2, 10),)], "d date")
    occ = baseline_occupancy(start, "d", 1).first()
    assert occ.predicted_occupancy_pct == 90.0 and occ.confidence == "low"
    sales = {r.service_type: r.predicted_revenue for r in baseline_sales(spark, ["dinner", "other"], D(2024, 2, 10), 1)
             .collect()}
    assert sales == {"dinner": 3900.0, "other": 780.0}


def test_ticket_totals_example(spark):
    bills = spark.createDataFrame([(1, Decimal("58.00"), Decimal("5.00")), (2, Decimal("1.00"), None)],
                                  "id long, subtotal decimal(10,2), tip_amount decimal(10,2)")
    lines = spark.createDataFrame([(1, 1, 2, Decimal("18.00")), (2, 1, 1, Decimal("22.00")),
                                   (3, 99, 1, Decimal("5.00"))],  # a line of a bill that does not exist
                                  "id long, ticket_id long, quantity int, unit_price decimal(10,2)")
    got = {r.id: r for r in marts.ticket_totals(bills, lines).collect()}
    assert (got[1].subtotal, got[1].tax_amount, got[1].total_amount) == (Decimal("58.00"), Decimal("7.54"),
                                                                        Decimal("70.54"))
    assert got[1].matches_till and not got[2].matches_till and got[2].subtotal == Decimal("0.00")
    older = {r.id: r for r in marts.ticket_totals(bills, lines, include_tip=False).collect()}
    assert older[1].total_amount == Decimal("65.54")


def test_insert_if_absent_worked_case(spark, tmp_path):
    from hospiq.sources import sinks
    target = str(tmp_path / "store")
    sinks.insert_if_absent(spark, target, spark.createDataFrame([("A", 1)], "k string, v int"), "k", ["v"], ["v"])
    batch = spark.createDataFrame([("A", 2), ("B", 3), ("B", 4), (None, 5), (None, 6)], "k string, v int")
    sinks.insert_if_absent(spark, target, batch, "k", ["v"], ["v"])
    got = sorted((r.k or "", r.v) for r in spark.read.parquet(target).collect())
    assert got == [("", 5), ("", 6), ("A", 1), ("B", 3)]


def test_contract_price_rounds_to_hundreds(spark):
    leads = spark.createDataFrame([(1, "converted", 7, TS(2024, 5, 1, tzinfo=UTC), None)],
                                  "id long, status string, project_id long, updated_at timestamp, created_at timestamp")
    units = spark.createDataFrame([(10, 7, "sold", Decimal("187000.00"))],
                                  "id long, project_id long, status string, list_price decimal(14,2)")
    c = realestate.price_contracts(leads, units).first()
    expected = (Decimal("187000.00") * (1 - c.discount_pct / 100)).quantize(Decimal("1E2"), rounding="ROUND_HALF_UP")
    assert c.final_price == expected and 0 <= c.discount_pct <= 8


def test_conform_fills_defaults_and_keeps_nulls(spark):
    from hospiq.sources.conform import conform_table
    df = spark.createDataFrame([(D(2024, 1, 1), None)], "kpi_date date, adr_vs_lw double")
    r = conform_table(df, "daily_kpis", TS(2025, 1, 1, tzinfo=UTC), natural_key=["kpi_date"]).first()
    assert r.id is not None and r.adr_vs_lw is None and r.created_at is not None
    units = conform_table(spark.createDataFrame([(1, "A-1")], "id long, unit_code string"), "units",
                          TS(2025, 1, 1, tzinfo=UTC)).first()
    assert units.status == "available" and units.parking_spots == 1 and units.bathrooms == Decimal("1.0")


QUESTIONS = [  # invented chat questions, all sent on 2024-03-15
    ("Ocupación de ayer", "hotel_occupancy", (D(2024, 3, 14), D(2024, 3, 14)), "hotel_kpis_daily"),
    ("ingresos hotel último mes", "hotel_occupancy", (D(2024, 2, 14), D(2024, 3, 15)), "hotel_kpis_summary"),
    ("ADR de hoy", "hotel_adr", (D(2024, 3, 15), D(2024, 3, 15)), "hotel_kpis_daily"),
    ("proximos dias", "hotel_forecast", (D(2024, 2, 14), D(2024, 3, 15)), "unknown"),
    ("departamento barato", "restaurant_sales", (D(2024, 2, 14), D(2024, 3, 15)), "realestate_funnel"),
    ("unidades disponibles", "realestate_units", (D(2024, 2, 14), D(2024, 3, 15)), "realestate_units"),
    ("funnel de leads", "realestate_funnel", (D(2024, 2, 14), D(2024, 3, 15)), "realestate_funnel"),
    ("ayuda", "help", (D(2024, 2, 14), D(2024, 3, 15)), "unknown"),
    ("buenos días", "unknown", (D(2024, 2, 14), D(2024, 3, 15)), "unknown"),
]


def test_question_table(spark):
    msgs = spark.createDataFrame([(i, "s", q, TS(2024, 3, 15, 12, tzinfo=UTC)) for i, (q, *_) in enumerate(QUESTIONS)],
                                 SCHEMAS["chat_messages"])
    tags = {r.message_id: r.intent for r in tag_intents(msgs).collect()}
    periods = {r.message_id: (r.start_date, r.end_date) for r in extract_periods(msgs).collect()}
    routes = {r.message_id: r.report for r in route_questions(msgs).collect()}
    for i, (_, intent, period, report) in enumerate(QUESTIONS):
        assert (tags[i], periods[i], routes[i]) == (intent, period, report), QUESTIONS[i]


def _kpis(spark, rows):
    return spark.createDataFrame(rows, "kpi_date date, occupancy_rate double, adr double, revpar double, "
                                       "total_revenue double")


def test_year_ago_is_365_days_across_leap_day(spark):
    kpis = _kpis(spark, [(D(2023, 3, 2), 40.0, 100.0, 40.0, 400.0), (D(2024, 3, 1), 50.0, 110.0, 55.0, 500.0),
                         (D(2023, 3, 1), 10.0, 10.0, 1.0, 10.0)])
    r = {x.kpi_date: x for x in hotel.hotel_daily_kpis(kpis).collect()}[D(2024, 3, 1)]
    assert (r.occupancy_rate_delta, r.adr_delta, r.revenue_delta_pct) == (10.0, 10.0, 25.0)


def test_summaries_with_an_empty_current_window(spark):
    kpis = _kpis(spark, [(D(2024, 11, 15), 40.0, 100.0, 40.0, 100.0)])
    rows = {r.kpi: r for r in hotel.hotel_kpi_summary(kpis, D(2025, 1, 1)).collect()}
    assert rows["revenue"].value == 0.0 and rows["revenue"].delta_pct is None
    sales = spark.createDataFrame([(D(2024, 11, 15), "bar", 1, 1, 100.0, 100.0)],
                                  "sale_date date, service_type string, total_tickets long, total_covers long, "
                                  "total_revenue double, avg_ticket double")
    r = restaurant.sales_summary(sales, D(2025, 1, 1)).first()
    assert r.total_revenue == 0.0 and r.avg_ticket == 0.0 and r.revenue_vs_prev_period_pct == -100.0


def _menu(spark):
    return spark.createDataFrame([(1, 1, "espresso", None, Decimal("4.00"), Decimal("1.00"), "bar", True, None),
                                  (2, 1, "soup", None, Decimal("10.00"), Decimal("2.00"), "lunch", True, None)],
                                 SCHEMAS["menu_items"])


def test_top_products_counts_lines_and_quantities(spark):
    bills = spark.createDataFrame([(7, TS(2024, 11, 20, tzinfo=UTC))], "id long, sale_datetime timestamp")
    lines = spark.createDataFrame([(1, 7, 1, 3, Decimal("12.00")), (2, 7, 1, 2, Decimal("8.00"))],
                                  "id long, ticket_id long, menu_item_id long, quantity int, total_price decimal(10,2)")
    r = restaurant.top_products(lines, _menu(spark), bills, TS(2024, 12, 1, tzinfo=UTC)).first()
    assert (r.id, r.units_sold, r.quantity_sold, r.total_revenue, r.is_fallback) == (1, 2, 5, 20.0, False)
    # Nothing sold for lunch: the fallback lists top-margin items of every service.
    rows = restaurant.top_products(lines, _menu(spark), bills, TS(2024, 12, 1, tzinfo=UTC), service_type="lunch").collect()
    assert [r.id for r in rows] == [2, 1] and all(r.is_fallback for r in rows)


def test_project_zero_is_a_filter(spark):
    leads = spark.createDataFrame([(1, "new", 0), (2, "new", 5), (3, "converted", None)],
                                  "id long, status string, project_id long")
    inter = spark.createDataFrame([], "id long, lead_id long, interaction_type string")
    only_zero = realestate.lead_funnel(leads, inter, project_id=0).filter("stage_order = 1").first()
    everyone = realestate.lead_funnel(leads, inter).filter("stage_order = 1").first()
    assert only_zero.lead_count == 1 and everyone.lead_count == 3


def test_status_changes_between_versions(spark):
    t1, t2, t3 = (TS(2024, 1, d, 12, tzinfo=UTC) for d in (1, 2, 3))
    stays = _stays(spark, [
        (1, "ota", "confirmed", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", t1, 1),
        (1, "ota", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", t2, 1),
        (1, "ota", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", t2, 1),  # a copy
        (1, "ota", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", t3, 1),  # no change
        (2, "ota", "confirmed", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", t1, 1),
        (2, "ota", None, D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", t3, 1),
    ])
    got = sorted(tuple(r) for r in hotel.status_changes(stays).collect())
    assert got == [(D(2024, 1, 2), "confirmed", "cancelled", 1), (D(2024, 1, 3), "confirmed", None, 1)]


def test_channel_cancellation_rates(spark):
    up = TS(2024, 1, 1, tzinfo=UTC)
    stays = _stays(spark, [
        (1, "ota", "cancelled", D(2024, 3, 1), D(2024, 3, 2), "1.00", "1.00", up, 1),
        (2, " OTA", "no_show", D(2024, 3, 9), D(2024, 3, 10), "1.00", "1.00", up, 1),
        (3, "ota", "confirmed", D(2024, 3, 20), D(2024, 3, 21), "1.00", "1.00", up, 1),
        (4, "ota", None, D(2024, 4, 2), D(2024, 4, 3), "1.00", "1.00", up, 1),
    ])
    got = {(r.channel, r.month_start): (r.stays, r.cancelled, r.no_shows, r.lost_pct)
           for r in hotel.channel_cancellation_rates(stays).collect()}
    assert got == {("ota", D(2024, 3, 1)): (3, 1, 1, 66.7), ("ota", D(2024, 4, 1)): (1, 0, 0, 0.0)}
