"""Calendar-rule forecasts used when no trained model is available.

Both rules are deterministic: a base level, a weekend uplift and a
Dec–Feb high-season uplift.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospiq.functions.calendar import day_name

# Occupancy rule, in percentage points: base, weekend (Sat-Sun) and Dec-Feb uplifts, clamp.
OCC_BASE, OCC_WEEKEND, OCC_WINTER = 70, 12, 8
OCC_MIN, OCC_MAX = 35, 97
# Daily revenue rule: base revenue per service, other services, weekend and Dec-Feb factors.
SALES_BASE = {"breakfast": 800, "lunch": 1200, "dinner": 2500, "bar": 600, "room_service": 400}
SALES_OTHER = 500
SALES_WEEKEND, SALES_WINTER = "1.3", "1.2"


def _weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def _winter(d: Column) -> Column:
    return F.month(d).isin(12, 1, 2)


def baseline_occupancy_pct(d: Column) -> Column:
    pct = (F.lit(OCC_BASE) + F.when(_weekend(d), OCC_WEEKEND).otherwise(0)
           + F.when(_winter(d), OCC_WINTER).otherwise(0))
    return F.least(F.greatest(pct, F.lit(OCC_MIN)), F.lit(OCC_MAX)).cast("double")


def baseline_occupancy(series: DataFrame, start_col: str, horizon_days: int = 14) -> DataFrame:
    """Rule forecast for ``horizon_days`` days from each row's ``start_col`` date (inclusive)."""
    days = series.select("*", F.explode(F.sequence(F.col(start_col),
                                                   F.date_add(F.col(start_col), horizon_days - 1)))
                         .alias("forecast_date"))
    return days.withColumns({
        "predicted_occupancy_pct": F.round(baseline_occupancy_pct(F.col("forecast_date")), 1),
        "day_of_week": day_name("forecast_date"),
        "confidence": F.lit("low"),
    })


def baseline_sales_revenue(service: Column, d: Column) -> Column:
    base = F.lit(SALES_OTHER)
    for s, v in reversed(list(SALES_BASE.items())):
        base = F.when(service == s, F.lit(v)).otherwise(base)
    rev = (base.cast("decimal(12,2)")
           * F.when(_weekend(d), F.lit(SALES_WEEKEND).cast("decimal(3,1)")).otherwise(F.lit(1))
           * F.when(_winter(d), F.lit(SALES_WINTER).cast("decimal(3,1)")).otherwise(F.lit(1)))
    return rev.cast("double")


def baseline_sales(spark: SparkSession, services: Sequence[str], first_date: dt.date,
                   horizon_days: int = 14) -> DataFrame:
    """Rule revenue per service and day for ``horizon_days`` days from ``first_date``."""
    grid = spark.createDataFrame([(s,) for s in services], "service_type string").select(
        "service_type", F.explode(F.sequence(F.lit(first_date),
                                             F.lit(first_date + dt.timedelta(days=horizon_days - 1))))
        .alias("forecast_date"))
    return grid.withColumn("predicted_revenue", baseline_sales_revenue(F.col("service_type"),
                                                                      F.col("forecast_date")))
