"""When rooms are free."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.operators.marts import valid_stays


def free_rooms(stays: DataFrame, rooms: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each room's unbroken runs of free nights within the nights from ``start`` to ``end``, as long as possible.

    ``free_from`` is the first free night and ``free_until`` the day after the
    last.  Stays are first reduced to the latest departure for each room and arrival
    day, so a room has at most one row per day when its gaps are read, however many
    bookings it has.  Double bookings and nested stays leave no false gaps.
    """
    after = end + dt.timedelta(days=1)
    taken = (valid_stays(stays).where((F.col("checkin_date") < F.col("checkout_date")) & (F.col("checkin_date") <= F.lit(end))
                                      & (F.col("checkout_date") > F.lit(start)))
             .groupBy("room_id", F.greatest("checkin_date", F.lit(start)).alias("arrival"))
             .agg(F.max("checkout_date").alias("departure")))
    known = rooms.select(F.col("id").alias("room_id"), "hotel_code", "room_type_id")
    # A closing row after the last night ends the last gap, and is the only one of a room that is never taken.
    closing = known.select("room_id", F.lit(after).alias("arrival"), F.lit(after).alias("departure"))
    before = Window.partitionBy("room_id").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (taken.unionByName(closing)
            .select("room_id", F.coalesce(F.max("departure").over(before), F.lit(start)).alias("free_from"),
                    F.col("arrival").alias("free_until"))
            .where("free_from < free_until"))
    return (gaps.join(known, "room_id")
            .select("room_id", "hotel_code", "room_type_id", "free_from", "free_until",
                    F.datediff("free_until", "free_from").alias("nights")))


def rooms_free_for(free: DataFrame, arrival: dt.date, departure: dt.date) -> DataFrame:
    """The rows of ``free_rooms`` whose room can take a stay from ``arrival`` to ``departure``."""
    return free.where((F.col("free_from") <= F.lit(arrival)) & (F.col("free_until") >= F.lit(departure)))
