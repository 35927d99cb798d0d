"""Different guests of any period, counted from stored daily summaries.

A summary holds a sketch of the guests in the house on one day.  Sketches merge
without the guests being read again, and a guest in several of them counts once.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.operators.hotel import normalized_channel
from hospiq.operators.marts import valid_stays

GROUPS = ["hotel_code", "channel", "country_code"]
# 2^14 buckets: a standard error of 0.8 %, so a count is practically never 5 % off.
SKETCH_SIZE = 14


def daily_guests(stays: DataFrame, rooms: DataFrame, guests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Guests in the house and their nights per day, hotel, channel and country, for the nights from ``start`` to ``end``.

    Stays without a guest don't count; a hotel or country that isn't known is ``unknown``.
    """
    first, last = F.lit(start), F.lit(end)
    inside = (valid_stays(stays).where(F.col("guest_id").isNotNull() & (F.col("checkin_date") < F.col("checkout_date"))
                                       & (F.col("checkin_date") <= last) & (F.col("checkout_date") > first))
              .select("guest_id", "room_id", normalized_channel().alias("channel"),
                      F.sequence(F.greatest("checkin_date", first), F.least(F.date_sub("checkout_date", 1), last)).alias("nights")))
    hotels = rooms.select(F.col("id").alias("room_id"), "hotel_code")
    people = guests.select(F.col("id").alias("guest_id"), F.upper(F.trim("country_code")).alias("country_code"))
    return (inside.join(hotels, "room_id", "left").join(people, "guest_id", "left")
            .withColumns({c: F.coalesce(c, F.lit("unknown")) for c in GROUPS})
            .select("guest_id", *GROUPS, F.explode("nights").alias("day")).groupBy("day", *GROUPS)
            .agg(F.count("*").alias("guest_nights"), F.hll_sketch_agg("guest_id", SKETCH_SIZE).alias("guests")))


def guests_by_period(daily: DataFrame) -> DataFrame:
    """Different guests and guest nights of each calendar month and year, from the rows of ``daily_guests``.

    One row for each combination of hotel, channel and country and for each coarser
    one, in which NULL stands for all values together.  Days are merged into months
    first, and months into years and coarser groups.
    """
    def merged() -> list:
        return [F.sum("guest_nights").alias("guest_nights"), F.hll_union_agg("guests").alias("guests")]

    months = daily.groupBy(F.trunc("day", "month").alias("month"), *GROUPS).agg(*merged())
    periods = F.explode(F.array(
        F.struct(F.col("month").alias("period_start"), F.last_day("month").alias("period_end")),
        F.struct(F.trunc("month", "year").alias("period_start"), F.date_sub(F.add_months(F.trunc("month", "year"), 12), 1).alias("period_end"))))
    period = ["period_start", "period_end"]
    sets = [[*period, *kept] for n in range(len(GROUPS) + 1) for kept in combinations(GROUPS, n)]
    return (months.select(periods.alias("p"), *GROUPS, "guest_nights", "guests").select("p.*", *GROUPS, "guest_nights", "guests")
            .groupingSets(sets, *period, *GROUPS).agg(*merged())
            .select(*period, *GROUPS, "guest_nights", F.hll_sketch_estimate("guests").cast("double").alias("guests")))
