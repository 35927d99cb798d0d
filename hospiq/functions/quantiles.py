"""Exact order statistics without gathering a column into one task.

Spark's ``percentile`` and ``median`` keep every value of a group in one
aggregation buffer, which is fine for a mart of a few hundred days but not for
a fact column.  ``exact_percentile`` narrows the search with a quantile
sketch, counts rows per sketch bucket, and only ranks the distinct values of
the one or two buckets holding the wanted ranks.  What reaches the driver is
bounded by the number of buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_at(vals: DataFrame, rank: int, counts: list[tuple[int, int]]) -> float:
    """The value of 0-based ``rank`` among the sorted values, given rows per bucket."""
    before = 0
    for bucket, n in counts:
        if rank < before + n:
            inside = rank - before
            distinct = (vals.filter(F.col("_b") == bucket).groupBy("v").agg(F.count("*").alias("n")))
            ranked = distinct.withColumn(
                "upto", F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
            row = ranked.filter(F.col("upto") > inside).orderBy("v").select("v").first()
            return float(row[0])
        before += n
    raise ValueError("rank beyond the row count")


def exact_percentile(df: DataFrame, col: str, p: float, buckets: int = 512) -> float | None:
    """Exact linearly interpolated percentile ``p`` of the non-NULL values of ``col``."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    head = vals.agg(F.count("*").alias("n"), F.percentile_approx("v", probs, 10 * buckets).alias("s")).first()
    n = head["n"]
    if n == 0:
        return None
    splits = sorted(set(head["s"]))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="v", outputCol="_b")
    placed = bucketizer.transform(vals)
    counts = sorted((int(r["_b"]), r["count"]) for r in placed.groupBy("_b").count().collect())
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    v_lo = _value_at(placed, lo, counts)
    v_hi = v_lo if hi == lo else _value_at(placed, hi, counts)
    return v_lo + (v_hi - v_lo) * (pos - lo)
