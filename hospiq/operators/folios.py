"""Guest folios: each stay's room amount with the restaurant bills charged to the room."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.operators.marts import valid_stays
from hospiq.sources.tables import utc_date


def assign_room_charges(bills: DataFrame, stays: DataFrame) -> DataFrame:
    """Every bill charged to a room with the stay it belongs to, or the reason why it has none.

    A charge belongs to a valid stay of its guest that covers the sale's day,
    arrival and departure day included; if several do, to the latest arrival, then
    the smallest id.  That stay is found once for each guest and day, so charges
    are looked up by (guest, day) and a house account with very many stays and
    bills is spread over its days.

    Returns ``id, guest_id, sale_datetime, total_amount, stay_id, reason``;
    ``reason`` is ``no_guest`` or ``outside_stays``.
    """
    stays = valid_stays(stays).where(F.col("guest_id").isNotNull() & (F.col("checkout_date") >= F.col("checkin_date")))
    first = F.struct(-F.unix_date("checkin_date"), "id")
    owners = (stays.select("guest_id", "id", first.alias("first"), F.explode(F.sequence("checkin_date", "checkout_date")).alias("day"))
              .groupBy("guest_id", "day").agg(F.min_by("id", "first").alias("stay_id")))
    charges = (bills.where(F.lower(F.trim("payment_method")) == "room_charge")
               .select("id", "guest_id", "sale_datetime", "total_amount", utc_date("sale_datetime").alias("day")))
    return (charges.join(owners, ["guest_id", "day"], "left")
            .select("id", "guest_id", "sale_datetime", "total_amount", "stay_id",
                    F.when(F.col("guest_id").isNull(), "no_guest").when(F.col("stay_id").isNull(), "outside_stays").alias("reason")))


def stay_folios(stays: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per valid stay: room amount, number and sum of its charges, and the total."""
    money = "decimal(18,2)"
    per_stay = (charges.where(F.col("stay_id").isNotNull()).groupBy(F.col("stay_id").alias("id"))
                .agg(F.count("*").alias("charges"), F.sum("total_amount").alias("charged")))
    charged = F.coalesce("charged", F.lit(0)).cast(money)
    return (valid_stays(stays).join(per_stay, "id", "left")
            .select("id", "guest_id", "checkin_date", "checkout_date", F.col("total_amount").alias("room_amount"),
                    F.coalesce("charges", F.lit(0)).cast("long").alias("charges"), charged.alias("charged_amount"),
                    (F.col("total_amount") + charged).cast(money).alias("folio_total")))
