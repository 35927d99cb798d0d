"""Hotel reports over the daily KPI mart and the stays.

Reports are lazy plans: dates filter stored columns so they reach the scan,
grouped results are small, and sorts always end in a unique key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.functions.numeric import dec, dec_mean, dec_sum, pct_change, ratio, to_double
from hospiq.operators.marts import compare_with_offset, valid_stays
from hospiq.sources.tables import utc_date

DAY = dt.timedelta(days=1)


def _check_range(start: dt.date, end: dt.date, max_days: int | None = None) -> None:
    if end < start:
        raise ValueError("end date precedes start date")
    if max_days is not None and (end - start).days > max_days:
        raise ValueError(f"date range longer than {max_days} days")


def hotel_daily_kpis(kpis: DataFrame) -> DataFrame:
    """Each day's KPIs with differences against the same date 365 days earlier."""
    cols = ["occupancy_rate", "adr", "revpar", "total_revenue"]
    j = compare_with_offset(kpis, 365, cols)
    found = F.col("_then_found").isNotNull()

    def delta(c: str):
        return F.when(found, to_double(dec(c) - dec(f"then_{c}"), 2))

    return j.select("kpi_date", *cols,
                    delta("occupancy_rate").alias("occupancy_rate_delta"),
                    delta("adr").alias("adr_delta"),
                    delta("revpar").alias("revpar_delta"),
                    F.when(found, pct_change("total_revenue", "then_total_revenue", 2)).alias("revenue_delta_pct"))


def hotel_kpi_range(kpis: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily KPIs for [start, end] in date order; ranges over 365 days are rejected."""
    _check_range(start, end, 365)
    return (kpis.filter(F.col("kpi_date").between(F.lit(start), F.lit(end)))
            .select("kpi_date", "occupied_rooms", "occupancy_rate", "adr", "revpar", "total_revenue")
            .orderBy("kpi_date"))


def hotel_monthly_kpis(kpis: DataFrame, year: int = 2024, month: int | None = None) -> DataFrame:
    """Monthly means of the daily KPIs (unweighted), revenue and occupancy extremes."""
    start = dt.date(year, month or 1, 1)
    end = dt.date(year, 12, 31) if month is None or month == 12 else dt.date(year, month + 1, 1) - DAY
    rows = kpis.filter(F.col("kpi_date").between(F.lit(start), F.lit(end)))
    return (rows.groupBy(F.year("kpi_date").alias("year"), F.month("kpi_date").alias("month"))
            .agg(to_double(dec_mean("occupancy_rate"), 2).alias("avg_occupancy_rate"),
                 to_double(dec_mean("adr"), 2).alias("avg_adr"),
                 to_double(dec_mean("revpar"), 2).alias("avg_revpar"),
                 to_double(dec_sum("total_revenue"), 2).alias("total_revenue"),
                 to_double(F.min(dec("occupancy_rate")), 2).alias("min_occupancy"),
                 to_double(F.max(dec("occupancy_rate")), 2).alias("max_occupancy"))
            .orderBy("year", "month"))


def _window_means(kpis: DataFrame, as_of: dt.date, cols: list[str], sums: list[str]) -> DataFrame:
    """One scan: conditional means/sums over the current and the previous 30 days."""
    cur = F.col("kpi_date").between(F.lit(as_of - 30 * DAY), F.lit(as_of - DAY))
    prev = F.col("kpi_date").between(F.lit(as_of - 60 * DAY), F.lit(as_of - 31 * DAY))
    rows = kpis.filter(F.col("kpi_date").between(F.lit(as_of - 60 * DAY), F.lit(as_of - DAY)))
    aggs = [F.count_if(cur).alias("cur_n"), F.count_if(prev).alias("prev_n")]
    for c in cols:
        aggs += [dec_mean(F.when(cur, F.col(c))).alias(f"cur_{c}"),
                 dec_mean(F.when(prev, F.col(c))).alias(f"prev_{c}")]
    for c in sums:
        aggs += [dec_sum(F.when(cur, F.col(c))).alias(f"cur_{c}"),
                 dec_sum(F.when(prev, F.col(c))).alias(f"prev_{c}")]
    return rows.agg(*aggs)


def hotel_kpi_summary(kpis: DataFrame, as_of: dt.date) -> DataFrame:
    """Last 30 days against the 30 before, one row per KPI (occupancy, adr, revpar, revenue)."""
    w = _window_means(kpis, as_of, ["occupancy_rate", "adr", "revpar"], ["total_revenue"])
    specs = [("occupancy", "occupancy_rate", "%"), ("adr", "adr", "USD"),
             ("revpar", "revpar", "USD"), ("revenue", "total_revenue", "USD")]
    has_cur = F.col("cur_n") > 0
    rows = [F.struct(F.lit(kpi).alias("kpi"),
                     F.when(has_cur, to_double(F.col(f"cur_{c}"), 2)).otherwise(F.lit(0.0)).alias("value"),
                     F.lit(unit).alias("unit"),
                     F.when(has_cur & (F.col(f"prev_{c}") > 0),
                            pct_change(f"cur_{c}", f"prev_{c}", 1)).alias("delta_pct"))
            for kpi, c, unit in specs]
    return w.select(F.inline(F.array(*rows)))


def normalized_channel(c: str = "channel"):
    return F.lower(F.trim(F.col(c)))


def hotel_channel_mix(stays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Valid stays arriving in [start, end] per channel, with revenue share."""
    rows = valid_stays(stays.filter(F.col("checkin_date").between(F.lit(start), F.lit(end))))
    g = (rows.groupBy(normalized_channel().alias("channel"))
         .agg(F.count("*").alias("reservations"),
              F.sum("total_amount").alias("revenue"),
              dec_mean("rate_per_night").alias("avg_rate"),
              F.sum(F.datediff("checkout_date", "checkin_date")).alias("nights")))
    total = F.sum("revenue").over(Window.partitionBy())
    return (g.select("channel", "reservations",
                     to_double("revenue", 2).alias("total_revenue"),
                     F.when(total > 0, ratio("revenue", total, 1, times=100)).otherwise(F.lit(0.0))
                     .alias("revenue_share_pct"),
                     to_double("avg_rate", 2).alias("avg_rate_per_night"),
                     ratio("nights", "reservations", 1).alias("avg_nights"))
            .orderBy(F.desc("total_revenue"), "channel"))


def _search_rows(stays: DataFrame, start: dt.date, end: dt.date, channel: str | None,
                 status: str | None) -> DataFrame:
    _check_range(start, end)
    rows = stays.filter(F.col("checkin_date").between(F.lit(start), F.lit(end)))
    if channel is not None:
        rows = rows.filter(F.col("channel") == F.lit(channel))
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    return rows


def reservation_search(stays: DataFrame, guests: DataFrame, rooms: DataFrame, room_types: DataFrame,
                       start: dt.date, end: dt.date, channel: str | None = None,
                       country_code: str | None = None, status: str | None = None,
                       limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of stays matching the filters, newest check-in first."""
    if not 1 <= limit <= 500 or offset < 0:
        raise ValueError("limit must be within 1..500 and offset non-negative")
    rows = _search_rows(stays, start, end, channel, status)
    g = guests.select(F.col("id").alias("guest_id"),
                      F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("guest_name"),
                      "country_code")
    how = "left"
    if country_code is not None:
        g = g.filter(F.col("country_code") == F.lit(country_code.upper()))
        how = "inner"
    typed_rooms = rooms.select(F.col("id").alias("room_id"), "room_type_id").join(
        F.broadcast(room_types.select(F.col("id").alias("room_type_id"), F.col("name").alias("room_type"))),
        "room_type_id", "left")
    j = rows.join(g, "guest_id", how).join(typed_rooms, "room_id", "left")
    return (j.select("id", "reservation_code", "guest_name", "country_code", "room_type", "checkin_date",
                     "checkout_date", F.datediff("checkout_date", "checkin_date").alias("nights"), "channel",
                     "trip_purpose", "rate_per_night", "total_amount", "status", "adults", "children")
            .orderBy(F.desc("checkin_date"), "id")
            .offset(offset).limit(limit))


def reservation_count(stays: DataFrame, guests: DataFrame, start: dt.date, end: dt.date,
                      channel: str | None = None, country_code: str | None = None,
                      status: str | None = None) -> DataFrame:
    """Number of stays matching the search filters; joins guests only for a country filter."""
    rows = _search_rows(stays, start, end, channel, status)
    if country_code is not None:
        g = guests.filter(F.col("country_code") == F.lit(country_code.upper())).select(
            F.col("id").alias("guest_id"))
        rows = rows.join(g, "guest_id", "left_semi")
    return rows.agg(F.count("*").alias("total"))


def hotel_guest_countries(stays: DataFrame, guests: DataFrame, start: dt.date, end: dt.date,
                          top: int = 20) -> DataFrame:
    """Top countries by valid stays in [start, end].

    Stays are first reduced to one row per guest, so a house account holding
    a large share of stays is one row by the time it meets the guests table.
    """
    rows = valid_stays(stays.filter(F.col("checkin_date").between(F.lit(start), F.lit(end))))
    per_guest = (rows.filter(F.col("guest_id").isNotNull()).groupBy("guest_id")
                 .agg(F.count("*").alias("n"), F.sum("total_amount").alias("revenue"),
                      F.sum("rate_per_night").alias("rate_sum"), F.count("rate_per_night").alias("rate_n")))
    j = per_guest.join(guests.select(F.col("id").alias("guest_id"), "country_code"), "guest_id")
    g = j.groupBy("country_code").agg(F.sum("n").alias("total_reservations"),
                                      F.sum("revenue").alias("revenue"),
                                      F.sum("rate_sum").alias("rate_sum"), F.sum("rate_n").alias("rate_n"))
    return (g.select("country_code", "total_reservations", to_double("revenue", 2).alias("total_revenue"),
                     ratio("rate_sum", "rate_n", 2).alias("avg_rate"))
            .orderBy(F.desc("total_reservations"), F.asc("country_code")).limit(top))


def room_catalog(rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Rooms with their type details, by room number (code-point order)."""
    types = F.broadcast(room_types.select(F.col("id").alias("room_type_id"), F.col("code").alias("type_code"),
                                          F.col("name").alias("type_name"), "capacity", "base_rate"))
    return (rooms.join(types, "room_type_id")
            .select("id", "room_number", "floor", "status", "type_code", "type_name", "capacity", "base_rate")
            .orderBy("room_number", "id"))


def room_availability(room_types: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms per type by current status; types without rooms included."""
    counts = (rooms.filter(F.col("room_type_id").isNotNull()).groupBy("room_type_id")
              .agg(F.count("*").alias("total_rooms"),
                   F.count_if(F.col("status") == "available").alias("available"),
                   F.count_if(F.col("status") == "occupied").alias("occupied")))
    types = room_types.select(F.col("id").alias("room_type_id"), "code", "name", "base_rate")
    return (types.join(counts, "room_type_id", "left")
            .select("room_type_id", "code", "name", "base_rate",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_rooms", "available", "occupied")])
            .orderBy("base_rate", "room_type_id"))


def occupancy_stats(kpis: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Mean, highest and lowest occupancy over [start, end] and the number of days."""
    rows = kpis.filter(F.col("kpi_date").between(F.lit(start), F.lit(end)))
    return rows.agg(to_double(dec_mean("occupancy_rate"), 1).alias("avg_occupancy"),
                    to_double(F.max(dec("occupancy_rate")), 1).alias("max_occupancy"),
                    to_double(F.min(dec("occupancy_rate")), 1).alias("min_occupancy"),
                    F.count("*").alias("days"))


def occupancy_profile(kpis: DataFrame) -> DataFrame:
    """Mean occupancy per month of history (by month end) and per weekday (Monday 0)."""
    by_month = (kpis.groupBy(F.last_day("kpi_date").alias("month_end"))
                .agg(F.avg("occupancy_rate").alias("avg_occupancy"))
                .select(F.lit("month").alias("grain"), "month_end", F.lit(None).cast("int").alias("weekday"),
                        "avg_occupancy"))
    by_weekday = (kpis.groupBy(F.weekday("kpi_date").alias("weekday"))
                  .agg(F.avg("occupancy_rate").alias("avg_occupancy"))
                  .select(F.lit("weekday").alias("grain"), F.lit(None).cast("date").alias("month_end"),
                          "weekday", "avg_occupancy"))
    return by_month.unionByName(by_weekday)


def hotel_period_totals(kpis: DataFrame, stays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row for a period: mean KPIs, peak occupancy, revenue and confirmed or completed stays."""
    stay_count = (stays.filter(F.col("checkin_date").between(F.lit(start), F.lit(end))
                               & F.col("status").isin("confirmed", "checked_out"))
                  .select(F.count("*")).scalar())
    rows = kpis.filter(F.col("kpi_date").between(F.lit(start), F.lit(end)))
    return rows.agg(to_double(dec_mean("occupancy_rate"), 2).alias("avg_occupancy"),
                    to_double(dec_mean("adr"), 2).alias("avg_adr"),
                    to_double(dec_mean("revpar"), 2).alias("avg_revpar"),
                    to_double(F.max(dec("occupancy_rate")), 2).alias("max_occupancy"),
                    to_double(dec_sum("total_revenue"), 2).alias("total_revenue")).withColumn("stays", stay_count)


def status_changes(reservations: DataFrame) -> DataFrame:
    """Status transitions between consecutive versions of each stay, counted per day of the change.

    Exact copies (same id and update time) collapse first; each stay's few
    versions are ordered by update time in a window partitioned by stay id.
    """
    versions = reservations.select("id", "status", "updated_at").dropDuplicates(["id", "updated_at"])
    w = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    steps = versions.withColumn("old_status", F.lag("status").over(w)).withColumn("_n", F.row_number().over(w))
    changed = steps.filter((F.col("_n") > 1) & ~F.col("old_status").eqNullSafe(F.col("status")))
    return (changed.groupBy(utc_date("updated_at").alias("change_date"), "old_status",
                            F.col("status").alias("new_status"))
            .agg(F.count("*").alias("stays")))


def channel_cancellation_rates(stays: DataFrame) -> DataFrame:
    """Per booking channel and check-in month: stays, and the share that ended cancelled or as a no-show.

    ``stays`` holds one current row per stay; a NULL status counts as neither.
    """
    lost = F.col("status").isin("cancelled", "no_show")
    g = (stays.filter(F.col("checkin_date").isNotNull())
         .groupBy(normalized_channel().alias("channel"), F.trunc("checkin_date", "month").alias("month_start"))
         .agg(F.count("*").alias("stays"), F.count_if(F.col("status") == "cancelled").alias("cancelled"),
              F.count_if(F.col("status") == "no_show").alias("no_shows"), F.count_if(lost).alias("lost")))
    return g.select("channel", "month_start", "stays", "cancelled", "no_shows",
                    ratio("lost", "stays", 1, times=100).alias("lost_pct"))


def guest_repeat_rates(stays: DataFrame, guests: DataFrame) -> DataFrame:
    """Guests who came back, and the days between their arrivals, per country and loyalty tier.

    Stays are first counted per guest and arrival day, so a house account holds
    at most one row per calendar day when its arrivals are put in order.
    Further stays of one day are gaps of 0 days.
    """
    days = (valid_stays(stays).filter(F.col("guest_id").isNotNull())
            .groupBy("guest_id", "checkin_date").agg(F.count("*").alias("n")))
    guest = Window.partitionBy("guest_id")
    in_order = guest.orderBy("checkin_date")
    days = days.select(
        "guest_id", F.sum("n").over(guest).alias("stays"), (F.row_number().over(in_order) == 1).alias("first"),
        F.datediff(F.lead("checkin_date").over(in_order), "checkin_date").alias("gap"),
        F.when(F.col("checkin_date").isNotNull(), F.lit(0)).alias("none"), (F.col("n") - 1).alias("more"))
    people = guests.select(F.col("id").alias("guest_id"), F.upper(F.trim("country_code")).alias("country_code"),
                           F.lower(F.trim("loyalty_tier")).alias("loyalty_tier"))
    gaps = F.array(F.struct("gap", F.lit(1).cast("bigint").alias("times"), F.col("first").alias("counts")),
                   F.struct(F.col("none").alias("gap"), F.col("more").alias("times"), F.lit(False).alias("counts")))
    rows = days.join(people, "guest_id").select("country_code", "loyalty_tier", "stays", F.inline(gaps))
    known = F.when(F.col("gap").isNotNull(), F.col("times"))
    return (rows.groupBy("country_code", "loyalty_tier")
            .agg(F.count_if("counts").alias("guests"),
                 F.count_if(F.col("counts") & (F.col("stays") > 1)).alias("repeat_guests"),
                 F.try_divide(F.sum(F.col("gap") * F.col("times")), F.sum(known)).alias("avg_days_between"),
                 F.percentile("gap", F.lit(0.5), F.col("times")).alias("median_days_between"))
            .select("country_code", "loyalty_tier", "guests", "repeat_guests",
                    ratio("repeat_guests", "guests", 1, times=100).alias("repeat_rate_pct"),
                    "avg_days_between", "median_days_between"))


def double_bookings(stays: DataFrame) -> DataFrame:
    """Pairs of valid stays that hold the same room for the same night.

    The first shared night of a pair is the arrival of the later stay, so each
    arrival is looked up among the nights of the other stays in the room and
    every pair is found once.
    """
    rows = valid_stays(stays).filter(F.col("room_id").isNotNull() & (F.col("checkout_date") > F.col("checkin_date")))
    later = rows.select("room_id", F.col("checkin_date").alias("first_night"), F.col("id").alias("later_id"),
                        F.col("checkout_date").alias("later_end"))
    nights = rows.select("room_id", "id", "checkin_date", "checkout_date", F.explode(
        F.sequence("checkin_date", F.date_sub("checkout_date", 1))).alias("first_night"))
    earlier = (F.col("checkin_date") < F.col("first_night")) | (F.col("id") < F.col("later_id"))
    return (later.join(nights, ["room_id", "first_night"]).filter((F.col("id") != F.col("later_id")) & earlier)
            .select(F.least("id", "later_id").alias("reservation_id"),
                    F.greatest("id", "later_id").alias("other_reservation_id"), "room_id", "first_night",
                    F.datediff(F.least("checkout_date", "later_end"), "first_night").alias("shared_nights")))
