"""Reports on guests, agents and alerts, worked by hand on small rows."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from hospiq.operators import alerts, evaluation, hotel, realestate, restaurant
from hospiq.plans import features
from hospiq.plans.common import model_path

D = dt.date
STAY = "id long, guest_id long, room_id long, checkin_date date, checkout_date date, status string"


def test_repeat_rates_count_every_gap_once(spark):
    stays = spark.createDataFrame([
        (1, 1, 1, D(2024, 1, 1), D(2024, 1, 2), "confirmed"), (2, 1, 1, D(2024, 1, 1), D(2024, 1, 2), "confirmed"),
        (3, 1, 1, D(2024, 1, 11), D(2024, 1, 12), "checked_out"), (4, 1, 1, D(2024, 1, 5), D(2024, 1, 6), "cancelled"),
        (5, 2, 1, D(2024, 1, 1), D(2024, 1, 2), "confirmed"), (6, 9, 1, D(2024, 1, 1), D(2024, 1, 2), "confirmed"),
        (7, 3, 1, D(2024, 1, 1), D(2024, 1, 2), "confirmed")], STAY)
    guests = spark.createDataFrame([(1, "es ", "Gold"), (2, "ES", "gold"), (3, "FR", None)],
                                   "id long, country_code string, loyalty_tier string")
    rows = {r.country_code: tuple(r)[1:] for r in hotel.guest_repeat_rates(stays, guests).collect()}
    assert rows == {"ES": ("gold", 2, 1, 50.0, 5.0, 5.0), "FR": (None, 1, 0, 0.0, None, None)}


def test_double_bookings_list_each_pair_once(spark):
    stays = spark.createDataFrame([
        (1, 1, 7, D(2024, 1, 1), D(2024, 1, 5), "confirmed"), (2, 1, 7, D(2024, 1, 1), D(2024, 1, 3), "confirmed"),
        (3, 1, 7, D(2024, 1, 4), D(2024, 1, 9), "confirmed"), (4, 1, 7, D(2024, 1, 9), D(2024, 1, 9), "confirmed"),
        (5, 1, 7, D(2024, 1, 9), D(2024, 1, 10), "confirmed"), (6, 1, None, D(2024, 1, 1), D(2024, 1, 5), "confirmed")],
        STAY)
    got = sorted(tuple(r) for r in hotel.double_bookings(stays).collect())
    assert got == [(1, 2, 7, D(2024, 1, 1), 2), (1, 3, 7, D(2024, 1, 4), 1)]


def test_spend_counts_a_bill_once_for_overlapping_stays(spark):
    stays = spark.createDataFrame([(1, 1, 7, D(2024, 1, 1), D(2024, 1, 5), "confirmed"),
                                   (2, 1, 8, D(2024, 1, 2), D(2024, 1, 3), "confirmed")], STAY)
    at = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    bills = spark.createDataFrame([(1, "bar", 1, at(2), 2, 10.0), (2, "bar", 1, at(9), None, 30.0),
                                   (3, "bar", None, at(2), 1, 60.0)],
                                  "id long, service_type string, guest_id long, sale_datetime timestamp, covers int, total double")
    bills = bills.withColumn("total_amount", F.col("total").cast("decimal(10,2)"))
    got = {r.customer_type: tuple(r)[2:] for r in restaurant.guest_restaurant_spend(bills, stays).collect()}
    assert got == {"in_house": (1, 2, 10.0, 10.0, 10.0), "guest": (1, 0, 30.0, 30.0, 30.0),
                   "visitor": (1, 1, 60.0, 60.0, 60.0)}


def test_agents_without_a_name_form_one_row(spark):
    leads = spark.createDataFrame([(1, "Ana ", "converted"), (2, "Ana", "lost"), (3, None, "new"), (4, "  ", "converted")],
                                  "id long, assigned_to string, status string")
    contacts = spark.createDataFrame([(1, 1, "Ana", "met"), (2, 1, "Ana", "met"), (3, 2, "Ana", "call back"),
                                      (4, None, "Leo", None), (5, 3, "", "met")],
                                     "id long, lead_id long, agent_name string, outcome string")
    got = {r.agent: (*tuple(r)[1:6], [tuple(o) for o in r.outcomes])
           for r in realestate.agent_results(leads, contacts).collect()}
    assert got == {"Ana": (2, 1, 50.0, 3, 2, [("call back", 1), ("met", 2)]), "Leo": (0, 0, 0.0, 1, 0, []),
                   None: (2, 1, 50.0, 1, 1, [("met", 1)])}


def test_alerts_need_a_full_window_and_a_real_change(spark):
    def series(name, values):
        return [(D(2024, 1, 1) + dt.timedelta(days=i), name, "m", float(v)) for i, v in enumerate(values)]

    rows = series("flat", [0.1] * 40) + series("jump", [0.1] * 28 + [0.11]) + series("early", [1.0] * 27 + [9.0])
    df = spark.createDataFrame(rows, "alert_date date, subject string, metric string, value double")
    got = [(r.subject, r.alert_date, r.value, round(r.expected, 9)) for r in alerts.sharp_changes(df).collect()]
    assert got == [("jump", D(2024, 1, 29), 0.11, 0.1)]


def test_roc_of_clustered_and_empty_scores(spark):
    df = spark.range(2000).select((F.col("id") % 3 == 0).cast("int").alias("y"),
                                  (F.lit(0.9) + F.col("id") * 1e-9).alias("p"))
    df = df.union(spark.createDataFrame([(0, 0.0), (1, float("nan"))], "y int, p double"))
    roc = sorted((r.threshold, r.fpr, r.tpr) for r in evaluation.roc_curve(df, "y", "p").collect() if r.threshold < 1)
    assert len(roc) == 2001 and roc[0][1:] == (1.0, 1.0)
    assert all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(roc, roc[1:]))
    assert evaluation.roc_curve(df.limit(0), "y", "p").count() == 0


def test_an_existing_prediction_log_keeps_its_rows(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    first = features.log_predictions(spark, sf0001, log).count()
    assert features.log_predictions(spark, sf0001, log).count() == first > 0
    assert spark.read.parquet(log).count() == 2 * first


def test_new_files_lead_to_a_new_model(spark, sf0001, tmp_path):
    for table in ("leads", "interactions"):
        shutil.copyfile(f"{sf0001}/{table}.parquet", tmp_path / f"{table}.parquet")
    old = model_path(spark, str(tmp_path), "lead_gbt")
    assert model_path(spark, str(tmp_path), "lead_gbt") == old
    spark.read.parquet(f"{sf0001}/leads.parquet").limit(5).toPandas().to_parquet(tmp_path / "leads.parquet")
    assert model_path(spark, str(tmp_path), "lead_gbt") != old
