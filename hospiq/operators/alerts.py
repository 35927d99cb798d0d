"""Alerts on daily figures that depart sharply from their recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospiq.functions.numeric import dec


def sharp_changes(series: DataFrame, days: int = 28, deviations: int = 3) -> DataFrame:
    """Values more than ``deviations`` standard deviations from the mean of the ``days`` values before.

    ``series`` has one row per ``alert_date``, ``subject`` and ``metric``, with
    a ``value`` of at most 2 decimals and no date missing.  Values are compared
    as whole hundredths, so a constant series never raises an alert.
    """
    before = Window.partitionBy("subject", "metric").orderBy("alert_date").rowsBetween(-days, -1)
    x = F.col("x")
    rows = series.withColumn("x", (dec("value") * 100).cast("decimal(16,0)"))
    rows = rows.withColumns({"n": F.count("x").over(before), "total": F.sum("x").over(before).cast("decimal(18,0)"),
                             "squares": F.sum(x * x).over(before).cast("decimal(34,0)")})
    off = (x * days - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * days - F.col("total") * F.col("total")
    return (rows.filter((F.col("n") == days) & (off * off > spread * deviations ** 2))
            .select("alert_date", "subject", "metric", "value",
                    (F.col("total").cast("double") / (100 * days)).alias("expected")))
