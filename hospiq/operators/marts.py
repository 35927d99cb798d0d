"""Daily marts and derived business columns.

The hotel mart spreads each valid stay over its nights and aggregates in two
steps (per day and room, then per day), so double-booked rooms count once
while every stay's rate counts.  Both steps combine map-side, and the date
spine comes from exploding a one-row room count, never from a cross join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.functions.calendar import (FACTOR_TYPE, HOLIDAY_FACTOR, is_holiday_window, season_factor,
                                      weekday_factor)
from hospiq.functions.numeric import ratio, to_double
from hospiq.sources.tables import utc_date

CANCELLED = ("cancelled", "no_show")


def valid_stays(stays: DataFrame) -> DataFrame:
    """Stays that count as sold: status set and neither cancelled nor a no-show."""
    return stays.filter(F.col("status").isNotNull() & ~F.col("status").isin(*CANCELLED))


def _kpi_columns(occupied: str, revenue: str, rooms: str) -> list:
    return [
        F.col(rooms).alias("total_rooms"),
        F.col(occupied).alias("occupied_rooms"),
        ratio(occupied, rooms, 2, times=100).alias("occupancy_rate"),
        F.when(F.col(occupied) > 0, ratio(revenue, occupied, 2)).otherwise(F.lit(0.0)).alias("adr"),
        ratio(revenue, rooms, 2).alias("revpar"),
        to_double(revenue, 2).alias("total_revenue"),
    ]


def daily_kpis(stays: DataFrame, rooms: DataFrame, start: dt.date, end: dt.date,
               keys: Sequence[str] = ()) -> DataFrame:
    """Daily occupancy, ADR, RevPAR and revenue for every day of [start, end].

    ``stays`` holds one current row per stay.  With ``keys`` (for example
    ``("hotel_code",)``) the mart has one series per key of ``rooms``; a stay
    then belongs to the key of its room and stays without a known room drop
    out.  Without keys every valid stay with a room id counts for the chain.
    """
    keys = list(keys)
    lo, hi = F.lit(start), F.lit(end)
    sold = (valid_stays(stays)
            .filter(F.col("room_id").isNotNull()
                    & (F.col("checkin_date") <= hi) & (F.col("checkout_date") > lo)
                    & (F.col("checkout_date") > F.col("checkin_date")))
            .select("room_id", "rate_per_night", "checkin_date", "checkout_date"))
    if keys:
        room_keys = rooms.select(F.col("id").alias("room_id"), *keys)
        sold = sold.join(room_keys, "room_id")
    nights = sold.select(
        *keys, "room_id", "rate_per_night",
        F.explode(F.sequence(F.greatest("checkin_date", lo),
                             F.least(F.date_sub("checkout_date", 1), hi))).alias("kpi_date"))
    per_room = nights.groupBy(*keys, "kpi_date", "room_id").agg(F.sum("rate_per_night").alias("rev"))
    per_day = per_room.groupBy(*keys, "kpi_date").agg(F.count("*").alias("occupied"),
                                                        F.sum("rev").alias("revenue"))
    spine = (rooms.groupBy(*keys).agg(F.count("*").alias("rooms"))
             .select(*keys, "rooms", F.explode(F.sequence(lo, hi)).alias("kpi_date")))
    # Rooms without a key form their own series, so keys that are NULL match each other.
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in [*keys, "kpi_date"]]
    joined = (spine.alias("s").join(per_day.alias("d"), same, "left")
              .select(*[f"s.{c}" for c in [*keys, "kpi_date", "rooms"]], "occupied", "revenue")
              .select(*keys, "kpi_date", "rooms",
                      F.coalesce("occupied", F.lit(0)).cast("bigint").alias("occupied"),
                      F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue")))
    return joined.select(*keys, "kpi_date", *_kpi_columns("occupied", "revenue", "rooms"))


def daily_kpis_by_arrival(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """The older mart rule: each stay counts on its arrival day only, any status."""
    total_rooms = rooms.select(F.count("*")).scalar()
    per_day = (stays.groupBy(F.col("checkin_date").alias("kpi_date"))
               .agg(F.count("*").alias("occupied"), F.sum("rate_per_night").alias("revenue"))
               .withColumn("rooms", total_rooms))
    return per_day.select("kpi_date", *_kpi_columns("occupied", "revenue", "rooms"))


def compare_with_offset(kpis: DataFrame, days: int, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Each KPI row with the values of the row exactly ``days`` earlier (columns prefixed ``then_``).

    A range frame over the day number finds that row, or none when the day is
    missing, so the mart is read once instead of being joined with itself; the
    window is partitioned by the series keys and holds one row per day.
    """
    w = (Window.partitionBy(*keys).orderBy(F.unix_date("kpi_date"))
         .rangeBetween(-days, -days))
    return kpis.withColumns({**{f"then_{c}": F.first(c).over(w) for c in cols},
                             "_then_found": F.when(F.count(F.lit(1)).over(w) > 0, F.lit(True))})


def kpis_vs_last_week(kpis: DataFrame) -> DataFrame:
    """Week-over-week percent change of ADR and occupancy (NULL without a non-zero base)."""
    from hospiq.functions.numeric import pct_change
    j = compare_with_offset(kpis, 7, ["adr", "occupancy_rate"])
    return j.select("kpi_date", "adr", "occupancy_rate",
                    pct_change("adr", "then_adr", 2).alias("adr_vs_lw"),
                    pct_change("occupancy_rate", "then_occupancy_rate", 2).alias("occ_vs_lw"))


def margin_pct(sale: str = "sale_price", cost: str = "cost_price"):
    """Gross margin percent, 2 decimals half-up; NULL for a zero sale price."""
    return ratio(F.col(sale) - F.col(cost), sale, 2, times=100)


def menu_margin(menu_items: DataFrame) -> DataFrame:
    return menu_items.select("id", "name", "service_type", "sale_price", "cost_price",
                             margin_pct().alias("margin_pct"))


def price_stays(stays: DataFrame, rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Reprice stays: base rate × season × weekday factor of the check-in day.

    Room types are a fixed-size lookup and are broadcast; rooms join by hash.
    """
    typed_rooms = rooms.select(F.col("id").alias("room_id"), "room_type_id").join(
        F.broadcast(room_types.select(F.col("id").alias("room_type_id"), F.col("code").alias("room_type_code"),
                                      "base_rate")), "room_type_id")
    s = stays.select("id", "room_id", "checkin_date", "checkout_date").join(typed_rooms, "room_id")
    rate = F.round(F.col("base_rate") * season_factor("checkin_date") * weekday_factor("checkin_date"), 2)
    nights = F.datediff("checkout_date", "checkin_date")
    return s.select("id", "room_type_code", "checkin_date", nights.alias("nights"),
                    rate.cast("decimal(10,2)").alias("priced_rate"),
                    F.round(rate * nights, 2).cast("decimal(12,2)").alias("priced_total"))


def ticket_totals(bills: DataFrame, lines: DataFrame, tax_rate: str = "0.13",
                  include_tip: bool = True) -> DataFrame:
    """Bill subtotal, tax and total recomputed from the lines, with a till check.

    ``lines`` may still hold repeated copies of a line.  Copies collapse by
    line id (spread evenly whatever the bill), then lines are summed per bill
    with a map-side partial aggregate, so a bill with a very large share of
    the lines is still one row per task in the shuffle.  ``include_tip=False``
    gives the older total of subtotal plus tax.
    """
    line_sums = (lines.filter(F.col("ticket_id").isNotNull())
                 .select("ticket_id", "id", (F.col("unit_price") * F.col("quantity")).alias("amount"))
                 .dropDuplicates(["id"])
                 .groupBy(F.col("ticket_id").alias("id"))
                 .agg(F.sum("amount").alias("line_subtotal")))
    money = "decimal(18,2)"
    j = bills.select("id", F.col("subtotal").alias("till_subtotal"), "tip_amount").join(line_sums, "id", "left")
    subtotal = F.coalesce(F.col("line_subtotal"), F.lit(0)).cast(money)
    tax = F.round(subtotal * F.lit(tax_rate).cast("decimal(4,2)"), 2).cast(money)
    return j.select(
        "id",
        subtotal.alias("subtotal"),
        tax.alias("tax_amount"),
        (subtotal + tax + (F.coalesce(F.col("tip_amount"), F.lit(0)) if include_tip else F.lit(0)))
        .cast(money).alias("total_amount"),
        (subtotal == F.col("till_subtotal")).alias("matches_till"),
    )


def daily_sales(bills: DataFrame) -> DataFrame:
    """Daily sales mart per UTC sale date and service type, from one row per bill."""
    agg = (bills.groupBy(utc_date("sale_datetime").alias("sale_date"), "service_type")
           .agg(F.count("*").alias("total_tickets"),
                F.sum(F.coalesce(F.col("covers"), F.lit(0))).cast("bigint").alias("total_covers"),
                F.sum("total_amount").alias("revenue")))
    return agg.select("sale_date", "service_type", "total_tickets", "total_covers",
                      to_double("revenue", 2).alias("total_revenue"),
                      ratio("revenue", "total_tickets", 2).alias("avg_ticket"))


# Expected covers per service in the live demand profile: base covers and whether the
# season and weekday factors apply.
LIVE_COVERS = {"breakfast": (45, True, False), "lunch": (35, False, False), "dinner": (55, True, True),
               "bar": (20, False, False), "room_service": (15, False, False)}
LIVE_OCCUPANCY = ("0.68", "0.35", "0.97")          # base, floor, ceiling
LIVE_MIN_COVERS = 2
# Additive demand profile of the older simulator.
DORMANT_OCCUPANCY = ("0.62", "0.18", "0.10", "0.30", "0.97")   # base, high season, Fri-Sun, floor, ceiling
DORMANT_RATE = ("1", "0.25", "0.12")                             # base, high season, Fri-Sun
DORMANT_COVERS = {"breakfast": 60, "lunch": 45, "dinner": 55, "room_service": 20}
DORMANT_WEEKEND, DORMANT_PEAK, DORMANT_MIN_COVERS = "1.25", "1.20", 5


def demand_calendar(series: DataFrame, start: dt.date, end: dt.date, profile: str = "live") -> DataFrame:
    """One row per series row and day of [start, end] with the demand factors of that day.

    ``live``: season × weekday × holiday factors, expected occupancy
    0.68 × factors clamped to [0.35, 0.97], and expected covers per service.
    ``dormant``: the additive profile (high season, Friday to Sunday) with its
    occupancy, rate factor and covers.
    """
    days = series.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    d = F.col("day")
    dec = FACTOR_TYPE
    if profile == "live":
        holiday = is_holiday_window(d)
        factor = F.when(holiday, F.lit(HOLIDAY_FACTOR).cast(dec)).otherwise(F.lit(1).cast(dec))
        base, lo, hi = (F.lit(x).cast("decimal(4,2)") for x in LIVE_OCCUPANCY)
        occ = F.least(F.greatest(base * season_factor(d) * weekday_factor(d) * factor, lo), hi)
        cols = {"season_factor": season_factor(d), "weekday_factor": weekday_factor(d), "is_holiday": holiday,
                "expected_occupancy": occ.cast("double")}
        for svc, (n, seasonal, weekly) in LIVE_COVERS.items():
            c = F.lit(n).cast("decimal(10,4)")
            if seasonal:
                c = c * season_factor(d)
            if weekly:
                c = c * weekday_factor(d)
            cols[f"covers_{svc}"] = F.greatest(F.floor(c), F.lit(LIVE_MIN_COVERS)).cast("int")
        return days.withColumns(cols)
    if profile == "dormant":
        high = F.month(d).isin(12, 1, 2, 7, 8)
        late_week = F.weekday(d) >= 4
        b, hs, wk, lo, hi = (F.lit(x).cast("decimal(4,2)") for x in DORMANT_OCCUPANCY)
        occ = b + F.when(high, hs).otherwise(0) + F.when(late_week, wk).otherwise(0)
        rb, rh, rw = (F.lit(x).cast("decimal(4,2)") for x in DORMANT_RATE)
        rate = rb + F.when(high, rh).otherwise(0) + F.when(late_week, rw).otherwise(0)
        cols = {"is_high_season": high, "is_weekend": late_week,
                "expected_occupancy": F.least(F.greatest(occ, lo), hi).cast("double"),
                "rate_factor": rate.cast("double")}
        peak_months = F.month(d).isin(12, 1, 7, 8)
        for svc, n in DORMANT_COVERS.items():
            c = F.lit(n)
            c = F.when(late_week, F.floor(c * F.lit(DORMANT_WEEKEND).cast("decimal(4,2)"))).otherwise(c)
            c = F.when(peak_months, F.floor(c * F.lit(DORMANT_PEAK).cast("decimal(4,2)"))).otherwise(c)
            cols[f"covers_{svc}"] = F.greatest(c, F.lit(DORMANT_MIN_COVERS)).cast("int")
        return days.withColumns(cols)
    raise ValueError(f"unknown demand profile {profile!r}")
