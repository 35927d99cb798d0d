"""Loads, merges and streams give the same stored rows when rerun, resumed or replayed."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hospiq.operators import forecasting, marts
from hospiq.sources import loaders, sinks
from hospiq.sources.schemas import SCHEMAS
from hospiq.sources.tables import distinct_ids, latest_version, read_table
from hospiq.streaming.common import read_stored, store_new_rows
from hospiq.streaming.daily_sales import stream_daily_sales
from hospiq.streaming.intent_tagging import stream_intent_tagging
from hospiq.streaming.lead_activity import stream_lead_activity
from tests.frames import assert_same_rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="hospiq-test-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_reservations_rerun_and_rules(spark, sf001):
    store = _fresh()
    first = _rows(loaders.load_reservations(spark, sf001, store))
    second = _rows(loaders.load_reservations(spark, sf001, store))
    assert first == second
    stored = spark.read.parquet(f"{store}/reservations")
    assert stored.groupBy("id").count().filter("count > 1").count() == 0
    quarantine = spark.read.parquet(f"{store}/quarantine/reservations")
    assert quarantine.filter(F.col("reject_reason").isNull()).count() == 0
    n_current = latest_version(read_table(spark, sf001, "reservations")).count()
    assert stored.count() + quarantine.count() == n_current


@pytest.mark.parametrize("known", [10, 7])
def test_rows_without_a_parent_id_stay_spread_over_tasks(spark, known):
    """Most bills name no guest; the check for unknown guests must not gather them in one task."""
    bills = spark.range(0, 20_000, numPartitions=8).select("id", F.when(F.col("id") % 10 == 0, F.col("id") / 10 % 10)
                                                           .cast("long").alias("guest_id"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = loaders._missing(bills, "guest_id", spark.range(known), "no_guest")
        per_task = [r["n"] for r in checked.groupBy(F.spark_partition_id())
                    .agg(F.count("no_guest").alias("n"), F.count_if("no_guest")).collect()]
        flagged = checked.where("no_guest").select("guest_id").distinct().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert sum(per_task) == 20_000 and max(per_task) <= 5_000
    assert {r[0] for r in flagged} == set(range(known, 10))


@pytest.mark.parametrize("looked_up", [loaders.LOOKED_UP_VALUES, 0])
def test_rows_with_a_number_held_by_a_smaller_id(spark, monkeypatch, looked_up):
    """Rows look the few shared numbers up where they lie; only with very many of them are whole rows shuffled."""
    monkeypatch.setattr(loaders, "LOOKED_UP_VALUES", looked_up)
    bills = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None), (5, None), (6, "A"), (None, "B"), (None, "C"), (7, "C")],
                                  "id long, ticket_number string")
    checked = loaders._held_by_smaller_id(bills, "ticket_number", "held")
    assert sorted(r.id for r in checked.where("held").collect()) == [2, 6]
    assert sorted(map(str, checked.select(*bills.columns).collect())) == sorted(map(str, bills.collect()))
    if looked_up:
        assert "hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()


def test_shared_numbers_are_sought_among_ids_and_numbers_only(spark, sf0001, tmp_path, monkeypatch):
    """Columns that other checks need must not travel with the numbers."""
    seen = []
    check = loaders._held_by_smaller_id
    monkeypatch.setattr(loaders, "_held_by_smaller_id", lambda df, *a: seen.append(df.columns) or check(df, *a))
    assert loaders.load_restaurant_bills(spark, sf0001, f"{tmp_path}/bills").count()
    assert loaders.load_reservations(spark, sf0001, f"{tmp_path}/stays").count()
    assert len(seen) == 2 and not any(c.startswith("_") for columns in seen for c in columns)


def test_parents_are_checked_without_reducing_the_rows_again(spark):
    """The values come from the raw rows, whose other versions may have values that no checked row has."""
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    raw = spark.createDataFrame([(1, 10, new), (1, 99, old), (2, None, new), (3, 98, new), (3, 98, new)],
                                "id long, guest_id long, updated_at timestamp")
    stays = latest_version(raw)
    checked = loaders._missing(stays, "guest_id", spark.range(50), "no_guest", raw)
    assert {(r.id, r.guest_id, r.no_guest) for r in checked.collect()} == {(1, 10, False), (2, None, False), (3, 98, True)}
    assert checked.count() == 3


def test_load_bills_and_leads_rerun(spark, sf001):
    store = _fresh()
    a = _rows(loaders.load_restaurant_bills(spark, sf001, store))
    b = _rows(loaders.load_restaurant_bills(spark, sf001, store))
    assert a == b
    lines = spark.read.parquet(f"{store}/ticket_lines")
    assert lines.groupBy("id").count().filter("count > 1").count() == 0
    store2 = _fresh()
    c = _rows(loaders.load_sales_leads(spark, sf001, store2))
    d = _rows(loaders.load_sales_leads(spark, sf001, store2))
    assert c == d


def test_insert_if_absent_twice_equals_once(spark, sf001):
    target = f"{_fresh()}/stays"
    batch = read_table(spark, sf001, "reservations").select("id", "reservation_code", "status", "updated_at")
    added = sinks.insert_if_absent(spark, target, batch, "reservation_code", ["updated_at", "id"],
                                   ["id", "updated_at"])
    once = _rows(spark.read.parquet(target))
    assert sinks.insert_if_absent(spark, target, batch, "reservation_code", ["updated_at", "id"],
                                  ["id", "updated_at"]) == 0
    assert _rows(spark.read.parquet(target)) == once and added == len(once)
    codes = spark.read.parquet(target).filter(F.col("reservation_code").isNotNull())
    assert codes.groupBy("reservation_code").count().filter("count > 1").count() == 0


def test_merge_latest_any_order_and_replay(spark, sf001):
    feed = read_table(spark, sf001, "reservations").select("id", "status", "updated_at")
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    t1, t2 = f"{_fresh()}/a", f"{_fresh()}/b"
    sinks.merge_latest(t1, feed)
    sinks.merge_latest(t2, halves[1])
    sinks.merge_latest(t2, halves[0])
    sinks.merge_latest(t2, feed)  # replay
    expected = _rows(latest_version(feed))
    assert _rows(sinks.read_merged(spark, t1).select(*feed.columns)) == expected
    assert _rows(sinks.read_merged(spark, t2).select(*feed.columns)) == expected
    # The table itself holds one row per stay, and replaying the feed adds no files.
    assert sinks.read_merged(spark, t1).count() == len(expected)
    sinks.merge_latest(t1, feed)
    assert [p.name for p in Path(t1).glob("merge=*")] == ["merge=0"]


def test_a_merge_changes_only_its_buckets_and_ignores_stopped_ones(spark):
    target = f"{_fresh()}/stays"
    rows = lambda *values: (spark.createDataFrame(values, "id long, status string, at int")
                            .select("id", "status", F.timestamp_seconds("at").alias("updated_at")))
    sinks.merge_latest(target, rows(*[(i, "new", 1) for i in range(200)]))
    sinks.merge_latest(target, rows((7, "changed", 2), (8, "older", 0), (500, "added", None)))
    assert len(list(Path(target).glob("merge=1/bucket=*"))) <= 2
    (Path(target) / "merge=2" / "bucket=1").mkdir(parents=True)  # a merge that was stopped
    sinks.merge_latest(target, rows((500, "known", 1)))
    got = {r.id: r.status for r in sinks.read_merged(spark, target).collect()}
    assert got == {i: "new" for i in range(200)} | {7: "changed", 500: "known"}
    assert sinks.read_merged(spark, target).count() == 201


def _split_by_day(spark, src_file: str, order_col: str, out_dir: str, parts: int = 4) -> list[str]:
    """Write the rows of one table as several files in arrival order; returns the file paths."""
    table = pq.read_table(src_file).sort_by(order_col)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_stream_daily_sales_resume_equals_batch(spark, sf001):
    src_all = _fresh()
    _split_by_day(spark, f"{sf001}/sales_tickets.parquet", "created_at", src_all, parts=4)
    source, work = _fresh(), _fresh()
    files = sorted(os.listdir(src_all))
    for f in files[:2]:
        shutil.copy(f"{src_all}/{f}", f"{source}/{f}")
    stream_daily_sales(spark, source, f"{work}/mart", f"{work}/ckpt", files_per_batch=1)
    for f in files[2:]:  # more bills arrive after a stop; the job resumes from its checkpoint
        shutil.copy(f"{src_all}/{f}", f"{source}/{f}")
    got = stream_daily_sales(spark, source, f"{work}/mart", f"{work}/ckpt", files_per_batch=1)
    again = stream_daily_sales(spark, source, f"{work}/mart", f"{work}/ckpt", files_per_batch=1)
    want = marts.daily_sales(distinct_ids(read_table(spark, sf001, "sales_tickets")))
    assert _rows(got) == _rows(want.select(*got.columns))
    assert _rows(again) == _rows(got)


def test_stream_lead_activity_and_tags(spark, sf001):
    src, work = _fresh(), _fresh()
    _split_by_day(spark, f"{sf001}/interactions.parquet", "created_at", src, parts=3)
    got = stream_lead_activity(spark, src, f"{work}/a", f"{work}/c1", files_per_batch=1)
    inter = distinct_ids(read_table(spark, sf001, "interactions")).filter(F.col("lead_id").isNotNull())
    want = inter.groupBy("lead_id").agg(F.count("*").alias("n_interactions"),
                                        F.count_if(F.col("interaction_type") == "showroom_visit").alias("n_visits"),
                                        F.min("interaction_date").alias("first_interaction_at"),
                                        F.max("interaction_date").alias("last_interaction_at"))
    assert _rows(got) == _rows(want.select(*got.columns))

    src2 = _fresh()
    _split_by_day(spark, f"{sf001}/chat_messages.parquet", "sent_at", src2, parts=3)
    tags = stream_intent_tagging(spark, src2, f"{work}/t", f"{work}/c2", files_per_batch=1)
    tags2 = stream_intent_tagging(spark, src2, f"{work}/t", f"{work}/c2", files_per_batch=1)
    n_messages = read_table(spark, sf001, "chat_messages").select("message_id").distinct().count()
    assert tags.count() == n_messages and tags2.count() == n_messages
    assert tags.select("message_id").distinct().count() == n_messages


def test_published_mart_matches_reference(spark, sf001):
    from hospiq.plans import hotel
    from hospiq.plans.reference_sql import reference_sql
    assert_same_rows(hotel.build_daily_kpis(spark, sf001), sf001, reference_sql("build_daily_kpis"))


def test_time_zone_independent_dates(spark, sf001):
    before = _rows(marts.daily_sales(distinct_ids(read_table(spark, sf001, "sales_tickets"))))
    spark.conf.set("spark.sql.session.timeZone", "America/La_Paz")
    try:
        after = _rows(marts.daily_sales(distinct_ids(read_table(spark, sf001, "sales_tickets"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def _bill(id, day, total="10.00"):
    """An invented bill of ``day``."""
    when = dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")
    return (id, f"TK{id}", when, "lunch", None, 2, Decimal(total), Decimal("0"), None, Decimal(total), "card", None, when)


def test_rows_that_arrive_late_or_again_are_counted_once(spark):
    source, work = _fresh(), _fresh()
    files = [[_bill(1, "2024-03-20")], [_bill(2, "2024-03-28"), _bill(1, "2024-03-20")], [_bill(3, "2024-01-02")],
             [_bill(2, "2024-03-28"), _bill(4, "2024-03-20", "5.00")]]
    for i, rows in enumerate(files):
        part = spark.createDataFrame(rows, SCHEMAS["sales_tickets"]).coalesce(1)
        part.write.parquet(f"{work}/{i}")
        name = next(f for f in os.listdir(f"{work}/{i}") if f.endswith(".parquet"))
        shutil.copy(f"{work}/{i}/{name}", f"{source}/{i}.parquet")
        mart = stream_daily_sales(spark, source, f"{work}/mart", f"{work}/checkpoint", files_per_batch=1)
    assert {(str(r.sale_date), r.total_tickets, r.total_revenue) for r in mart.collect()} == {
        ("2024-03-20", 2, 15.0), ("2024-03-28", 1, 10.0), ("2024-01-02", 1, 10.0)}


def test_a_replayed_batch_replaces_itself(spark):
    target = f"{_fresh()}/rows"
    store = store_new_rows(target, "id long, at timestamp", "id", "at")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2))], "id long, at timestamp")
    store(rows, 0)
    store(rows.where("id = 1"), 1)
    store(rows, 0)
    assert sorted(r.id for r in read_stored(spark, target, "id long, at timestamp").collect()) == [1, 2]


def test_a_read_error_stops_a_load_and_leaves_the_store(spark):
    target = f"{_fresh()}/stays"
    batch = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id long, code string, version int")
    sinks.insert_if_absent(spark, target, batch.where("id = 1"), "code", ["version"], ["id"])
    damaged = next(f for f in os.listdir(target) if f.startswith("part-"))
    whole = open(f"{target}/{damaged}", "rb").read()
    os.chmod(f"{target}/{damaged}", 0o644)
    crc = f"{target}/.{damaged}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    with open(f"{target}/{damaged}", "wb") as f:  # a footer damaged on purpose
        f.write(whole[:-6] + b"??????")
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        sinks.insert_if_absent(spark, target, batch, "code", ["version"], ["id"])
    assert sorted(os.listdir(target)) == before


def test_a_second_load_leaves_no_old_month(spark, sf001):
    store, moved = _fresh(), _fresh()
    loaders.load_reservations(spark, sf001, store)
    for name in ("guests", "rooms"):
        os.symlink(f"{sf001}/{name}.parquet", f"{moved}/{name}.parquet")
    stays = read_table(spark, sf001, "reservations")
    later = stays.where(F.date_format("checkin_date", "yyyy-MM") != "2023-05").withColumns(
        {c: F.when(F.col("id") % 7 == 0, F.add_months(c, 1)).otherwise(F.col(c)) for c in ("checkin_date", "checkout_date")})
    later.write.parquet(f"{moved}/reservations.parquet")
    loaders.load_reservations(spark, moved, store)
    stored = spark.read.parquet(f"{store}/reservations")
    assert stored.count() == stored.select("id").distinct().count()
    assert stored.where("month = '2023-05' AND id % 7 <> 0").count() == 0


def test_rooms_without_a_type_show_their_nights(spark):
    stays = spark.createDataFrame([(1, 9, dt.date(2024, 1, 1), dt.date(2024, 1, 3), Decimal("80.00"), "checked_out")],
                                  "id long, room_id long, checkin_date date, checkout_date date, rate_per_night decimal(10,2), status string")
    rooms = spark.createDataFrame([(9, None), (8, 1)], "id long, room_type_id long")
    rows = marts.daily_kpis(stays, rooms, dt.date(2024, 1, 1), dt.date(2024, 1, 2), keys=("room_type_id",)).collect()
    assert len(rows) == 4
    assert all((100.0 if r.room_type_id is None else 0.0) == float(r.occupancy_rate) for r in rows)


def test_a_service_with_three_days_does_not_stop_the_forecast(spark):
    last = spark.createDataFrame([("lunch", [1.0, 2.0, 3.0], dt.date(2024, 1, 4)), ("dinner", [5.0] * 30, dt.date(2024, 1, 4))],
                                 "service_type string, hist array<double>, next_date date")
    rows = forecasting.forecast_sales(last, {}, 14).collect()
    assert len(rows) == 28 and all(r.predicted_revenue is not None for r in rows)


def test_training_rows_lie_alike_whatever_the_input_layout(spark):
    rows = spark.range(500).select("id", (F.col("id") % 7).cast("double").alias("x"))

    def layout(df):
        return [r for r in forecasting.fixed_layout(df).withColumn("part", F.spark_partition_id()).collect()]

    assert layout(rows.coalesce(1)) == layout(rows.repartition(5))
