"""Positions within groups that may be very large.

``Window.partitionBy(key).orderBy(...)`` sends a whole group to one task.
When one key can hold a large share of all rows (a flagship project, a house
account), ``positions_within`` numbers rows in salted sub-groups instead and
adds each sub-group's offset, which comes from a small table of counts.
The numbering orders rows by (salt bucket, order columns): dense, unique and
deterministic, which is what one-to-one pairing needs.  With a ``bucket`` that
never falls along the order columns, the numbering follows their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int = 64,
                     name: str = "position", bucket: Column | None = None) -> DataFrame:
    """Add a 1-based position of each row within its ``keys`` group."""
    keys, order = list(keys), list(order)
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)) if bucket is None else bucket)
    local = salted.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = salted.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select(*keys, "_bucket", "_offset"), [*keys, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))
