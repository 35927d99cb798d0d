"""Units to offer to property leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospiq.functions.ranking import positions_within

LIST = ["project_id", "unit_type"]
LEAST, UNIT, MOST = range(3)  # the order of a lower limit, units and an upper limit at the same price


def offer_units(leads: DataFrame, units: DataFrame, offers: int = 5) -> DataFrame:
    """Every open lead with the number of available units that meet its wishes, and the cheapest of them.

    A missing wish, or a budget of 0, sets no condition.  Available units stand in
    price lists: of their project and type, of either alone, and of all units.  A
    lead's wishes name one list and two limits of price.  The limits are sorted into
    the list together with the units, so that their places tell how many units lie
    between them and where the cheapest of those stand.  No lead is compared with
    units one by one, leads with the same wishes are looked up once, and places in
    long lists are numbered by several tasks.
    """
    def budget(column: str):
        return F.when(F.col(column) != 0, F.col(column).cast("decimal(14,2)"))

    def named(value: Column) -> Column:
        """A wish as part of a list's name; * for none."""
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("*"))

    kind = F.lower(F.trim(F.col("unit_type")))
    open_leads = leads.where(F.col("status").isNotNull() & ~F.col("status").isin("converted", "lost")).select(
        F.col("id").alias("lead_id"), "assigned_to", named(F.col("project_id")).alias("project_id"),
        named(F.lower(F.trim("unit_type_interest"))).alias("unit_type"), budget("budget_min").alias("least"),
        budget("budget_max").alias("most"))
    every = F.lit("*")
    listed = (units.where("status = 'available'")
              .select(F.col("id").alias("unit_id"), F.col("list_price").cast("decimal(14,2)").alias("price"),
                      F.explode(F.array_distinct(F.array(named(F.col("project_id")), every))).alias("project_id"), kind.alias("kind"))
              .select("unit_id", "price", "project_id", F.explode(F.array_distinct(F.array(named(F.col("kind")), every))).alias("unit_type"))
              .withColumn("side", F.lit(UNIT))).checkpoint()
    highest = F.lit("999999999999.99").cast("decimal(14,2)")
    wishes = open_leads.select(*LIST, F.coalesce("least", F.lit(0).cast("decimal(14,2)")).alias("least"),
                               F.coalesce("most", highest).alias("most"))
    limits = (wishes.select(*LIST, F.inline(F.array(F.struct(F.lit(LEAST).alias("side"), F.col("least").alias("price")),
                                                    F.struct(F.lit(MOST).alias("side"), F.col("most").alias("price")))))
              .distinct().withColumn("unit_id", F.lit(0).cast("long")))
    order = ["price", "side", "unit_id"]
    # Bands of about 1 % of the price, numbered by a task each.
    band = F.floor(F.log2(F.greatest(F.col("price").cast("double"), F.lit(0.0)) + 1) * 64)

    def placed(df: DataFrame) -> DataFrame:
        return positions_within(df, LIST, order, bucket=band)

    among_all = placed(listed.unionByName(limits)).where(F.col("side") != UNIT)
    among_limits = placed(limits).withColumnRenamed("position", "limits")
    before = (among_all.join(among_limits.select(*LIST, "side", "price", "limits"), [*LIST, "side", "price"])
              .select(*LIST, "side", "price", (F.col("position") - F.col("limits")).alias("units"))).checkpoint()

    def units_before(side: int, limit: str, name: str) -> DataFrame:
        return before.where(F.col("side") == side).select(*LIST, F.col("price").alias(limit), F.col("units").alias(name))

    ranges = (wishes.distinct().join(units_before(LEAST, "least", "first"), [*LIST, "least"])
              .join(units_before(MOST, "most", "last"), [*LIST, "most"])
              .withColumn("fitting_units", F.greatest(F.col("last") - F.col("first"), F.lit(0)).cast("long")))
    places = F.explode(F.sequence(F.col("first") + 1, F.least("last", F.col("first") + offers)))
    cheapest = (ranges.where("fitting_units > 0").select(*LIST, "least", "most", places.alias("position"))
                .join(placed(listed).select(*LIST, "position", "unit_id", "price"), [*LIST, "position"])
                .groupBy(*LIST, "least", "most")
                .agg(F.array_sort(F.collect_list(F.struct("position", "unit_id", "price"))).alias("found")))
    wanted = [*LIST, "least", "most"]
    offered = F.transform("found", lambda u: F.struct(u["unit_id"].alias("unit_id"), u["price"].alias("list_price")))
    matched = ranges.select(*wanted, "fitting_units").join(cheapest.select(*wanted, offered.alias("offers")), wanted, "left")
    return (open_leads.withColumns({"least": F.coalesce("least", F.lit(0).cast("decimal(14,2)")), "most": F.coalesce("most", highest)})
            .join(matched, wanted, "left")
            .select("lead_id", "assigned_to", F.coalesce("fitting_units", F.lit(0)).cast("long").alias("fitting_units"),
                    F.coalesce("offers", F.array().cast("array<struct<unit_id:bigint,list_price:decimal(14,2)>>")).alias("offers")))
