"""Plan shape: no Python in the jobs' plans, predicates in the Parquet scan, pruned reads."""

from __future__ import annotations

import contextlib
import io

import pytest

from hospiq.plans import features, hotel, questions, realestate, restaurant

MODULES = (hotel, restaurant, realestate, features, questions)
LAZY_JOBS = sorted((m.__name__.rsplit(".", 1)[1], n) for m in MODULES for n in dir(m)
                   if not n.startswith("_") and callable(getattr(m, n))
                   and getattr(getattr(m, n), "__module__", None) == m.__name__
                   and getattr(m, n).__code__.co_varnames[:2] == ("spark", "data_dir")
                   and n not in ("build_daily_kpis", "build_daily_sales", "log_predictions"))


def _plan(df) -> str:
    """The physical plan text that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf0001, module, name):
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    plan = _plan(getattr(mod, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_arrival_filter_reaches_scan_and_read_is_pruned(spark, sf0001):
    plan = _plan(hotel.hotel_channel_mix(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "reservations" in line]
    assert any("checkin_date" in line and "PushedFilters" in line and "GreaterThanOrEqual(checkin_date"
               in line for line in scans)
    assert all("special_requests" not in line for line in scans)


def test_recent_bills_filter_reaches_scan(spark, sf0001):
    plan = _plan(restaurant.top_products(spark, sf0001))
    assert "GreaterThanOrEqual(sale_datetime" in plan
