"""Runs that are stopped and resumed: the nightly refresh and the streams that keep stored results current."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hospiq.plans import refresh
from hospiq.sources.loaders import load_reservations
from hospiq.sources.schemas import SCHEMAS
from hospiq.sources.tables import read_table
from hospiq.streaming.chat_sessions import stream_chat_sessions
from hospiq.streaming.daily_sales import stream_daily_sales
from hospiq.streaming.lead_followups import overdue_leads, stream_lead_followups

START, END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def _at(hour, minute=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(str, df.collect()))


def _arrive(spark, folder, table, rows):
    """Append rows, given by column, to a source folder as one new file; other columns are null."""
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def test_refresh_resumes_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    whole = _rows(refresh.nightly_refresh(spark, sf0001, f"{tmp_path}/whole", "monday", START, END))
    assert len(whole) == 7
    store = f"{tmp_path}/stopped"
    load_leads = refresh.load_leads

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "load_leads", stop)
        with pytest.raises(RuntimeError):
            refresh.nightly_refresh(spark, sf0001, store, "monday", START, END)
    with monkeypatch.context() as m:
        m.setattr(refresh, "load_stays", stop)  # done already, so it must not run again
        m.setattr(refresh, "load_leads", load_leads)
        assert _rows(refresh.nightly_refresh(spark, sf0001, store, "monday", START, END)) == whole
    control = {r.table_name: r for r in refresh.nightly_refresh(spark, sf0001, store, "monday", START, END).collect()}
    assert control["daily_sales"].control_total == control["sales_tickets"].control_total
    assert control["reservations"].rows_read == read_table(spark, sf0001, "reservations").count()
    assert control["reservations"].rows_stored == spark.read.parquet(f"{store}/reservations").count()


def test_rows_without_an_id_are_quarantined(spark, sf0001, tmp_path):
    raw = f"{tmp_path}/raw"
    for table in ("guests", "rooms"):
        read_table(spark, sf0001, table).write.parquet(f"{raw}/{table}.parquet")
    stays = read_table(spark, sf0001, "reservations")
    lost = stays.limit(3).withColumn("id", F.lit(None).cast("long"))
    stays.unionByName(lost).unionByName(lost).write.parquet(f"{raw}/reservations.parquet")
    loaded = load_reservations(spark, raw, f"{tmp_path}/store").count()
    assert loaded == load_reservations(spark, sf0001, f"{tmp_path}/plain").count()
    reasons = spark.read.parquet(f"{tmp_path}/store/quarantine/reservations").where("id IS NULL")
    assert {r.reject_reason for r in reasons.collect()} == {"missing_id"} and reasons.count() == lost.distinct().count()


def test_late_messages_join_conversations(spark, tmp_path):
    source, store, checkpoint = (f"{tmp_path}/{n}" for n in ("source", "store", "checkpoint"))
    # Made-up chat messages.
    message = lambda id, session, at, text="hotel": {"message_id": id, "session_id": session, "sent_at": at, "message": text}
    _arrive(spark, source, "chat_messages", [message(1, "a", _at(9)), message(2, "a", _at(9, 20), "?"), message(3, None, _at(9)),
                                             message(4, None, _at(9)), message(5, "a", _at(12))])
    first = stream_chat_sessions(spark, source, store, checkpoint)
    assert sorted((r.first_message_id, r.messages) for r in first.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1)]
    _arrive(spark, source, "chat_messages", [message(6, "a", _at(9, 10), "help"), message(1, "a", _at(9)), message(7, "b", _at(9))])
    got = {r.first_message_id: r for r in stream_chat_sessions(spark, source, store, checkpoint).collect()}
    assert sorted(got) == [1, 3, 4, 5, 7]
    assert (got[1].messages, got[1].intents, got[1].unknown_messages) == (3, ["hotel_occupancy", "help", "unknown"], 1)
    at_once = stream_chat_sessions(spark, source, f"{tmp_path}/once", f"{tmp_path}/once-checkpoint")
    assert _rows(at_once) == _rows(stream_chat_sessions(spark, source, store, checkpoint))


def test_late_contacts_withdraw_alerts(spark, tmp_path):
    leads, contacts, store, checkpoint = (f"{tmp_path}/{n}" for n in ("leads", "contacts", "store", "checkpoint"))
    lead = lambda id, at: {"id": id, "assigned_to": f"agent {id}", "created_at": at}
    contact = lambda id, lead_id, at: {"id": id, "lead_id": lead_id, "interaction_date": at}
    _arrive(spark, leads, "leads", [lead(1, _at(9)), lead(2, _at(9)), lead(3, _at(9, day=5)), lead(4, None)])
    _arrive(spark, contacts, "interactions", [contact(1, 2, _at(9, day=3)), contact(2, None, _at(9)), contact(3, 1, _at(10, day=3))])
    alerts = lambda df: sorted((r.lead_id, r.first_contact_at is not None) for r in df.collect())
    assert alerts(stream_lead_followups(spark, leads, contacts, store, checkpoint)) == [(1, True), (3, False)]
    assert alerts(overdue_leads(spark, store, _at(9, day=3))) == []
    assert alerts(overdue_leads(spark, store, _at(10, day=3))) == [(1, True)]
    _arrive(spark, contacts, "interactions", [contact(4, 1, _at(8)), contact(3, 1, _at(10, day=3))])
    assert alerts(stream_lead_followups(spark, leads, contacts, store, checkpoint)) == [(3, False)]


def test_stored_sales_mart_is_renewed_by_late_bills(spark, tmp_path):
    source, store, checkpoint = (f"{tmp_path}/{n}" for n in ("source", "store", "checkpoint"))
    bill = lambda id, at, amount: {"id": id, "sale_datetime": at, "service_type": "bar", "covers": 1, "total_amount": Decimal(amount)}
    _arrive(spark, source, "sales_tickets", [bill(1, _at(9), 10), bill(2, _at(9, day=2), 20)])
    stream_daily_sales(spark, source, store, checkpoint)
    _arrive(spark, source, "sales_tickets", [bill(1, _at(9), 10), bill(3, _at(10), 5)])
    mart = stream_daily_sales(spark, source, store, checkpoint)
    assert sorted((r.sale_date.day, r.total_tickets, r.total_revenue) for r in mart.collect()) == [(1, 2, 15.0), (2, 1, 20.0)]
    # Only the day that the late bill touches was written again.
    assert [r.sale_date.day for r in spark.read.parquet(f"{store}/mart").where("batch = 1").collect()] == [1]
