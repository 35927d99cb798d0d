"""How bookings for each night built up before it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.operators.marts import valid_stays


def booking_pace(versions: DataFrame, start: dt.date, end: dt.date,
                 days_before: Sequence[int] = (90, 60, 30, 14, 7, 0)) -> DataFrame:
    """What was booked for each night from ``start`` to ``end`` at 00:00 UTC, so many days before it.

    ``versions`` holds every change of a stay.  Each counts from its own
    ``updated_at`` until the next change of that stay, which is found once; a night
    is then looked up in the versions that were current at each of its dates, with
    no join.  Nights are summed where they lie, so a busy night is one row per task.

    ``room_nights_last_year`` is the figure of the date 365 days earlier, or NULL
    before the first year has passed.
    """
    own = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    # Versions at the same time are copies.
    known = (versions.where(F.col("updated_at").isNotNull())
             .select("id", "updated_at", "status", "checkin_date", "checkout_date", "rate_per_night")
             .dropDuplicates(["id", "updated_at"]).withColumn("replaced_at", F.lead("updated_at").over(own)))
    stays = valid_stays(known).where((F.col("checkin_date") < F.col("checkout_date")) & (F.col("checkin_date") <= F.lit(end))
                                     & (F.col("checkout_date") > F.lit(start)))
    nights = F.sequence(F.greatest("checkin_date", F.lit(start)), F.least(F.date_sub("checkout_date", 1), F.lit(end)))
    moments = F.array(*map(F.lit, days_before))
    midnight = (F.unix_date("stay_date") - F.col("days_before")).cast("long") * 86_400_000_000
    booked = (stays.select("updated_at", "replaced_at", "rate_per_night", F.explode(nights).alias("stay_date"))
              .select("*", F.explode(moments).alias("days_before"))
              .where((F.unix_micros("updated_at") <= midnight)
                     & (F.col("replaced_at").isNull() | (F.unix_micros("replaced_at") > midnight)))
              .groupBy("stay_date", "days_before").agg(F.count("*").alias("room_nights"), F.sum("rate_per_night").alias("revenue")))
    calendar = (versions.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("stay_date"))
                .select("stay_date", F.explode(moments).alias("days_before")))
    year_before = Window.partitionBy("days_before").orderBy(F.unix_date("stay_date")).rangeBetween(-365, -365)
    count = F.coalesce("room_nights", F.lit(0)).cast("long")
    return (calendar.join(booked, ["stay_date", "days_before"], "left")
            .select("stay_date", "days_before", count.alias("room_nights"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
            .withColumn("room_nights_last_year", F.first("room_nights").over(year_before)))
