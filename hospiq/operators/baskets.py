"""Menu items that guests order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def items_sold_together(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of items on the same bill: how often, and how much more often than by chance (``lift``).

    A bill first becomes the sorted set of its items, which the menu bounds
    however many lines it has.  Pairs are then counted where the bill lies, and only
    one row per pair and task is shuffled, so an item on very many bills fills no
    task.  Voided lines (quantity not above 0) and lines without a bill or item don't count.
    """
    sold = lines.where((F.col("quantity") > 0) & F.col("ticket_id").isNotNull() & F.col("menu_item_id").isNotNull())
    bills = sold.groupBy("ticket_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))
    counted = (bills.select(F.posexplode("items").alias("place", "item_id"), "items")
               .select("item_id", F.explode(F.expr("slice(items, place + 1, size(items))")).alias("other_item_id"))
               .groupBy("item_id", "other_item_id").agg(F.count("*").alias("bills")))
    # The pair of an item with itself counts the bills that hold the item.
    alone = counted.where("item_id = other_item_id")
    names = menu.select("id", "name")

    def item(column: str, name: str, bills_with: str) -> DataFrame:
        return (alone.select(F.col("item_id").alias("id"), F.col("bills").alias(bills_with)).join(names, "id", "left")
                .select(F.col("id").alias(column), F.col("name").alias(name), bills_with))

    total = bills.select(F.count("*").cast("double")).scalar()
    return (counted.where("item_id < other_item_id")
            .join(item("item_id", "item_name", "bills_with_item"), "item_id")
            .join(item("other_item_id", "other_item_name", "bills_with_other"), "other_item_id")
            .select("item_id", "other_item_id", "item_name", "other_item_name", F.col("bills").alias("bills_together"),
                    (F.col("bills") * total / (F.col("bills_with_item") * F.col("bills_with_other"))).alias("lift")))
