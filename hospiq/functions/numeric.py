"""Exact money and ratio arithmetic.

Reports round half-up on exact decimals.  Doubles that already hold a
2-decimal figure are turned back into decimals before they are summed or
averaged, and a mean is one decimal division of a sum by a count, so the only
rounding is the final one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: Column | str, scale: int = 2) -> Column:
    """A figure as an exact decimal with ``scale`` digits (doubles re-rounded to it)."""
    return F.round(col_(c).cast(f"decimal(38,{scale + 6})"), scale).cast(f"decimal(32,{scale})")


def to_double(c: Column | str, scale: int) -> Column:
    """Round half-up to ``scale`` digits and return a double."""
    return F.round(col_(c), scale).cast("double")


def ratio(num: Column | str, den: Column | str, scale: int, times: int = 1) -> Column:
    """``num / den * times`` on exact decimals, rounded half-up; NULL when ``den`` is 0 or NULL."""
    n = col_(num).cast("decimal(28,4)") * F.lit(times)
    d = col_(den).cast("decimal(28,4)")
    return F.round(F.try_divide(n, d), scale).cast("double")


def dec_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of a 2-decimal figure kept exact."""
    return F.sum(dec(c, scale))


def dec_mean(c: Column | str, scale: int = 2) -> Column:
    """Exact mean of a ``scale``-decimal figure: sum / count as one decimal division."""
    return F.try_divide(F.sum(dec(c, scale)), F.count(col_(c)).cast("decimal(20,0)"))


def pct_change(now: Column | str, then: Column | str, scale: int) -> Column:
    """(now − then) / then × 100, rounded half-up; NULL when ``then`` is 0 or NULL."""
    n, t = col_(now).cast("decimal(30,6)"), col_(then).cast("decimal(30,6)")
    return F.round(F.try_divide((n - t) * F.lit(100), t), scale).cast("double")
