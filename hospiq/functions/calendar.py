"""Calendar features and demand factors as column expressions.

Weekday numbering is Monday = 0 (Spark's ``weekday``) unless a name says
otherwise.  The four feature profiles are the ones the forecasting models use:
``hotel`` (live occupancy model), ``restaurant`` (live sales forests),
``ridge`` (the ridge models) and ``notebook`` (the notebook variants).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hospiq.functions.numeric import col_

HIGH_SEASON_MONTHS = [12, 1, 2, 7, 8]

# Demand factors of the booking simulator, without its noise terms.
# Season factor by month group: Dec-Feb, Jun-Aug, Sep-Nov, Mar-May.
SEASON_FACTOR = {"winter": "1.35", "summer": "1.20", "autumn": "1.05", "spring": "0.95"}
# Weekday factor, Monday to Sunday.
WEEKDAY_FACTOR = ["0.80", "0.82", "0.85", "0.90", "1.05", "1.25", "1.15"]
# Holiday windows as (month, first day, month, last day), inclusive, and their factor.
HOLIDAYS = [(2, 5, 2, 20), (4, 8, 4, 16), (11, 1, 11, 3), (12, 20, 1, 7)]
HOLIDAY_FACTOR = "1.20"
FACTOR_TYPE = "decimal(4,2)"


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def weekday(d: Column | str) -> Column:
    return F.weekday(col_(d))


def is_weekend(d: Column | str, from_friday: bool = False) -> Column:
    return _flag(weekday(d) >= (4 if from_friday else 5))


def day_in(d: Column | str, month: int, first: int, last: int) -> Column:
    c = col_(d)
    return (F.month(c) == month) & F.dayofmonth(c).between(first, last)


def is_high_season(d: Column | str) -> Column:
    return _flag(F.month(col_(d)).isin(HIGH_SEASON_MONTHS))


def season_index(d: Column | str) -> Column:
    """(month mod 12) div 3: 0 winter, 1 spring, 2 summer, 3 autumn."""
    return (F.month(col_(d)) % 12 / 3).cast("int")


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(col_(d))


# Feature names of each calendar profile, in model input order.
PROFILE_FEATURES = {
    "hotel": ["weekday", "month", "quarter", "day_of_year", "iso_week", "is_weekend", "is_monday", "is_friday",
              "is_high_season", "is_carnival", "is_holiday"],
    "restaurant": ["weekday", "month", "quarter", "day_of_year", "is_weekend", "is_high_season", "is_carnival"],
    "ridge": ["weekday", "month", "is_weekend", "is_high_season"],
    "notebook_hotel": ["weekday", "month", "is_weekend", "is_carnival", "is_xmas", "season"],
    "notebook_restaurant": ["weekday", "month", "is_weekend", "is_carnival", "season"],
}


def calendar_columns(d: Column | str, profile: str) -> dict[str, Column]:
    """Named calendar features of a date column in one of the four profiles."""
    c = col_(d)
    if profile == "hotel":
        return {
            "weekday": weekday(c), "month": F.month(c), "quarter": F.quarter(c),
            "day_of_year": F.dayofyear(c), "iso_week": iso_week(c), "is_weekend": is_weekend(c),
            "is_monday": _flag(weekday(c) == 0), "is_friday": _flag(weekday(c) == 4),
            "is_high_season": is_high_season(c), "is_carnival": _flag(day_in(c, 2, 5, 20)),
            "is_holiday": _flag(F.month(c).isin(12, 1)),
        }
    if profile == "restaurant":
        return {
            "weekday": weekday(c), "month": F.month(c), "quarter": F.quarter(c),
            "day_of_year": F.dayofyear(c), "is_weekend": is_weekend(c),
            "is_high_season": is_high_season(c), "is_carnival": _flag(day_in(c, 2, 5, 20)),
        }
    if profile == "ridge":
        return {
            "weekday": weekday(c), "month": F.month(c),
            "is_weekend": is_weekend(c, from_friday=True), "is_high_season": is_high_season(c),
        }
    if profile == "notebook_hotel":
        return {
            "weekday": weekday(c), "month": F.month(c), "is_weekend": is_weekend(c),
            "is_carnival": _flag(day_in(c, 2, 1, 15)), "is_xmas": _flag(day_in(c, 12, 20, 31)),
            "season": season_index(c),
        }
    if profile == "notebook_restaurant":
        return {
            "weekday": weekday(c), "month": F.month(c), "is_weekend": is_weekend(c),
            "is_carnival": _flag(day_in(c, 2, 1, 15)), "season": season_index(c),
        }
    raise ValueError(f"unknown calendar profile {profile!r}")


def season_factor(d: Column | str) -> Column:
    """Season demand factor of a date, as an exact decimal."""
    m = F.month(col_(d))
    f = {k: F.lit(v).cast(FACTOR_TYPE) for k, v in SEASON_FACTOR.items()}
    return (F.when(m.isin(12, 1, 2), f["winter"])
            .when(m.isin(6, 7, 8), f["summer"])
            .when(m.isin(9, 10, 11), f["autumn"])
            .otherwise(f["spring"]))


def weekday_factor(d: Column | str) -> Column:
    """Weekday demand factor of a date, as an exact decimal."""
    return F.element_at(F.array(*[F.lit(f).cast(FACTOR_TYPE) for f in WEEKDAY_FACTOR]), weekday(d) + 1)


def is_holiday_window(d: Column | str) -> Column:
    c = col_(d)
    conds = []
    for m1, d1, m2, d2 in HOLIDAYS:
        if m1 == m2:
            conds.append(day_in(c, m1, d1, d2))
        else:
            conds.append(((F.month(c) == m1) & (F.dayofmonth(c) >= d1)) |
                         ((F.month(c) == m2) & (F.dayofmonth(c) <= d2)))
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def day_name(d: Column | str) -> Column:
    """English weekday name, unpadded ('Monday')."""
    return F.date_format(col_(d), "EEEE")
