"""One directory of customers over hotel guests and property leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.operators.marts import valid_stays


def customer_directory(guests: DataFrame, leads: DataFrame, stays: DataFrame, bills: DataFrame) -> DataFrame:
    """One row per customer: guests and leads with the same email, trimmed and in lower case, are one.

    A record without an email is a customer of its own.  Stays and bills are summed
    per guest before they meet the guests, so a house account is one row there, and
    records are summed per customer on both sides of the last shuffle.  ``stays`` and
    ``bills`` hold one current row per id.
    """
    money = "decimal(18,2)"
    per_guest = (valid_stays(stays).groupBy(F.col("guest_id").alias("id"))
                 .agg(F.count("*").alias("stays"), F.sum("total_amount").alias("stay_revenue")))
    spent = bills.groupBy(F.col("guest_id").alias("id")).agg(F.sum("total_amount").alias("restaurant_spend"))
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    guest_rows = (guests.select("id", email.alias("email")).join(per_guest, "id", "left").join(spent, "id", "left")
                  .withColumnRenamed("id", "guest_id"))
    lead_rows = leads.select(F.col("id").alias("lead_id"), email.alias("email"),
                             (F.col("status") == "converted").cast("long").alias("converted"))
    records = guest_rows.unionByName(lead_rows, allowMissingColumns=True)
    # Without an email, the ids keep a record apart from all others.
    apart = [F.when(F.col("email").isNull(), F.col(c)).alias(f"own_{c}") for c in ("guest_id", "lead_id")]

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    return (records.groupBy("email", *apart)
            .agg(F.min("guest_id").alias("guest_id"), F.min("lead_id").alias("lead_id"),
                 F.count("guest_id").alias("guest_records"), F.count("lead_id").alias("lead_records"),
                 total("stays", "long"), total("stay_revenue", money), total("restaurant_spend", money),
                 total("converted", "long"))
            .select("guest_id", "lead_id", "email", "guest_records", "lead_records", "stays", "stay_revenue",
                    "restaurant_spend", F.col("converted").alias("converted_leads"),
                    ((F.col("guest_records") > 0) & (F.col("converted") > 0)).alias("guest_and_buyer")))
