"""Hotel jobs: marts and reports with the project's default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.operators import alerts, availability, customers, folios, guest_counts, hotel, marts, pace
from hospiq.plans.common import (AS_OF, HISTORY_END, HISTORY_START, REPORT_END, REPORT_START, REPORT_YEAR,
                                 covers_history, kpi_mart, run_dir, sales_mart, tables)
from hospiq.sources.conform import conform_table
from hospiq.sources.sinks import publish_mart, write_partitioned
from hospiq.sources.tables import bills, current_stays


def build_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain's daily KPI mart, store it by month and export it as CSV."""
    return publish_mart(kpi_mart(spark, data_dir), run_dir(spark, "daily_kpis"), "kpi_date")


def build_daily_kpis_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older KPI mart: every current stay, any status, counts on its arrival day only."""
    t = tables(spark, data_dir)
    return marts.daily_kpis_by_arrival(current_stays(t), t.rooms)


def build_daily_kpis_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI mart per hotel of the chain, every hotel and every day of the history."""
    t = tables(spark, data_dir)
    return marts.daily_kpis(current_stays(t, where=covers_history()), t.rooms, HISTORY_START, HISTORY_END,
                            keys=("hotel_code",))


def kpis_vs_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week percent change of ADR and occupancy for each day of the KPI mart."""
    return marts.kpis_vs_last_week(kpi_mart(spark, data_dir))


def price_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stays repriced from their room type's base rate and the check-in day's demand factors."""
    t = tables(spark, data_dir)
    return marts.price_stays(current_stays(t), t.rooms, t.room_types)


def hotel_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's KPIs with their change against the same date 365 days earlier."""
    return hotel.hotel_daily_kpis(kpi_mart(spark, data_dir))


def hotel_kpi_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs of the reporting year, in date order."""
    return hotel.hotel_kpi_range(kpi_mart(spark, data_dir), REPORT_START, REPORT_END)


def hotel_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means, revenue and occupancy extremes of the reporting year."""
    return hotel.hotel_monthly_kpis(kpi_mart(spark, data_dir), REPORT_YEAR)


def hotel_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 days of KPIs against the 30 before, one row per KPI."""
    return hotel.hotel_kpi_summary(kpi_mart(spark, data_dir), AS_OF)


def _arrivals(start: dt.date, end: dt.date):
    """Predicate on the check-in date, applied before version reduction so it reaches the scan."""
    return F.col("checkin_date").between(F.lit(start), F.lit(end))


def hotel_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 2024 arrivals per booking channel: stays, revenue, revenue share, mean rate and length."""
    stays = current_stays(tables(spark, data_dir), where=_arrivals(REPORT_START, REPORT_END))
    return hotel.hotel_channel_mix(stays, REPORT_START, REPORT_END)


SEARCH = dict(start=dt.date(2024, 6, 1), end=dt.date(2024, 6, 30), channel="ota", country_code="bo")


def reservation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (100) of June 2024 'ota' stays of guests from BO, newest check-in first."""
    t = tables(spark, data_dir)
    stays = current_stays(t, where=_arrivals(SEARCH["start"], SEARCH["end"]))
    return hotel.reservation_search(stays, t.guests, t.rooms, t.room_types, limit=100, offset=0, **SEARCH)


def reservation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stays matching the same search before paging."""
    t = tables(spark, data_dir)
    stays = current_stays(t, where=_arrivals(SEARCH["start"], SEARCH["end"]))
    return hotel.reservation_count(stays, t.guests, **SEARCH)


def hotel_guest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 guest countries by valid 2024 arrivals, with revenue and mean nightly rate."""
    t = tables(spark, data_dir)
    stays = current_stays(t, where=_arrivals(REPORT_START, REPORT_END))
    return hotel.hotel_guest_countries(stays, t.guests, REPORT_START, REPORT_END)


def room_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms with their room type's details, by room number."""
    t = tables(spark, data_dir)
    return hotel.room_catalog(t.rooms, t.room_types)


def room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms per room type by current status, types without rooms included."""
    t = tables(spark, data_dir)
    return hotel.room_availability(t.room_types, t.rooms)


def occupancy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, highest and lowest occupancy of December 2024 and its number of days."""
    return hotel.occupancy_stats(kpi_mart(spark, data_dir), dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy per month of history and per weekday."""
    return hotel.occupancy_profile(kpi_mart(spark, data_dir))


def hotel_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row 2024 summary: mean KPIs, peak occupancy, revenue and confirmed or completed stays."""
    t = tables(spark, data_dir)
    stays = current_stays(t, where=_arrivals(REPORT_START, REPORT_END))
    return hotel.hotel_period_totals(kpi_mart(spark, data_dir), stays, REPORT_START, REPORT_END)


LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def conform_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI mart with its week-over-week changes, in the stored daily_kpis shape.

    Ids come from a hash of kpi_date, so a reload gives the same ids.
    """
    mart = kpi_mart(spark, data_dir)
    wow = marts.kpis_vs_last_week(mart).select("kpi_date", "adr_vs_lw", "occ_vs_lw")
    return conform_table(mart.join(wow, "kpi_date"), "daily_kpis", LOAD_TIME, natural_key=["kpi_date"])


def demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand factors, expected occupancy and expected covers for every hotel and day of the history."""
    hotels = tables(spark, data_dir).rooms.select("hotel_code").distinct()
    return marts.demand_calendar(hotels, HISTORY_START, HISTORY_END, "live")


def baseline_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-rule occupancy for the 14 days after the last day of the KPI mart."""
    from hospiq.operators.baselines import baseline_occupancy as rule
    last = kpi_mart(spark, data_dir).agg(F.date_add(F.max("kpi_date"), 1).alias("first_day"))
    return rule(last, "first_day", 14).select("forecast_date", "predicted_occupancy_pct", "day_of_week",
                                              "confidence")


def build_daily_kpis_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily KPI mart per room type: a stay counts for the type of its room."""
    t = tables(spark, data_dir)
    return marts.daily_kpis(current_stays(t, where=covers_history()), t.rooms, HISTORY_START, HISTORY_END,
                            keys=("room_type_id",))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stays changed from one status to another on each day (for example confirmed to cancelled)."""
    return hotel.status_changes(tables(spark, data_dir).reservations)


def channel_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation and no-show share of the current stays per channel and check-in month."""
    return hotel.channel_cancellation_rates(current_stays(tables(spark, data_dir)))


def guest_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of guests who came back, and the days between their stays, per country and loyalty tier."""
    t = tables(spark, data_dir)
    return hotel.guest_repeat_rates(current_stays(t), t.guests)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms sold to two stays for the same night, so that the front desk can move one of them."""
    return hotel.double_bookings(current_stays(tables(spark, data_dir)))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which occupancy, ADR, revenue or a restaurant service's sales left their four-week range."""
    metrics = ("occupancy_rate", "adr", "total_revenue")
    rooms = kpi_mart(spark, data_dir).select(
        F.col("kpi_date").alias("alert_date"), F.lit("hotel").alias("subject"),
        F.stack(F.lit(len(metrics)), *[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))])
        .alias("metric", "value"))
    sales = sales_mart(spark, data_dir).select(
        F.col("sale_date").alias("alert_date"), F.col("service_type").alias("subject"), "total_revenue")
    days = sales.select("subject").distinct().select(
        "subject", F.explode(F.sequence(F.lit(HISTORY_START), F.lit(HISTORY_END))).alias("alert_date"))
    services = days.join(sales, ["subject", "alert_date"], "left").select(
        "alert_date", "subject", F.lit("total_revenue").alias("metric"),
        F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)).alias("value"))
    return alerts.sharp_changes(rooms.unionByName(services))


def build_stay_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's room amount with the bills charged to the room; the charges are stored, by the reason if they fit no stay."""
    t = tables(spark, data_dir)
    stays = current_stays(t)
    charges = f"{run_dir(spark, 'stay_folios')}/room_charges"
    folios.assign_room_charges(bills(t), stays).write.partitionBy("reason").parquet(charges)
    return folios.stay_folios(stays, spark.read.parquet(charges))


def build_customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer over hotel guests and property leads, with stays, spending and purchases."""
    t = tables(spark, data_dir)
    return customers.customer_directory(t.guests, t.leads, current_stays(t), bills(t))


def free_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room is free within the history."""
    t = tables(spark, data_dir)
    return availability.free_rooms(current_stays(t, where=covers_history()), t.rooms, HISTORY_START, HISTORY_END)


def unique_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different guests per month, year, hotel, channel and country, from daily summaries stored by month."""
    t = tables(spark, data_dir)
    daily = guest_counts.daily_guests(current_stays(t, where=covers_history()), t.rooms, t.guests, HISTORY_START, HISTORY_END)
    path = f"{run_dir(spark, 'unique_guests')}/daily"
    write_partitioned(daily.withColumn("month", F.date_format("day", "yyyy-MM")), path, "month")
    return guest_counts.guests_by_period(spark.read.parquet(path).drop("month"))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room nights and revenue booked for each night at six moments before it, against the year before."""
    return pace.booking_pace(tables(spark, data_dir).reservations, HISTORY_START, HISTORY_END)
