"""Schema-rule checks over the raw tables.

For each table one aggregation pass counts NULLs in every NOT NULL column.  The
primary key and each UNIQUE column are counted by value on their own, reading
that column only: all rows of a value but one are violations, and NULLs never
conflict.  Foreign keys are anti-joins of the child's non-NULL values against the parent's ids.  Every
rule yields a row, violations or not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEY, UNIQUE


def _rule(table: str, rule: str, column: str, count) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                    count.cast("bigint").alias("violations"))


def constraint_violations(read: Callable[[str], DataFrame], tables: list[str]) -> DataFrame:
    """One row per (table, rule, column) with its violation count, over raw rows."""
    parts = []
    for t in tables:
        df = read(t)
        checks, aggs = [], []
        for c in NOT_NULL.get(t, ()):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
            checks.append(("not_null", c, f"nn_{c}"))
        if aggs:
            parts.append(df.agg(*aggs).select(F.inline(F.array(*[_rule(t, r, c, F.col(a)) for r, c, a in checks]))))
        for rule, c in [("primary_key", PRIMARY_KEY[t])] + [("unique", c) for tt, c in UNIQUE if tt == t]:
            per_value = df.where(F.col(c).isNotNull()).groupBy(c).agg((F.count("*") - 1).alias("more"))
            parts.append(per_value.agg(F.coalesce(F.sum("more"), F.lit(0)).alias("n")).select(
                F.inline(F.array(_rule(t, rule, c, F.col("n"))))))
        for child, col, parent in FOREIGN_KEYS:
            if child != t or parent not in tables:
                continue
            parent_ids = read(parent).select(F.col(PRIMARY_KEY[parent]).alias(col))
            orphans = df.filter(F.col(col).isNotNull()).join(parent_ids, col, "left_anti")
            parts.append(orphans.agg(F.count("*").alias("n")).select(
                F.inline(F.array(_rule(t, "foreign_key", col, F.col("n"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
