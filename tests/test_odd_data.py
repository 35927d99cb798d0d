"""Every non-model job runs over the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from hospiq.plans import features, hotel, loads, questions, realestate, restaurant, streams

MODULES = (hotel, restaurant, realestate, features, questions, loads, streams)
JOBS = sorted((m.__name__.rsplit(".", 1)[1], name) for m in MODULES for name in dir(m)
              if not name.startswith("_") and callable(getattr(m, name))
              and getattr(getattr(m, name), "__module__", None) == m.__name__
              and getattr(m, name).__code__.co_varnames[:2] == ("spark", "data_dir"))


@pytest.fixture(scope="module")
def odd(data_root):
    path = data_root / "odd"
    if not os.path.isdir(path):
        pytest.skip("no odd data set")
    return str(path)


@pytest.mark.parametrize("module,name", JOBS)
def test_runs_on_odd_rows(spark, odd, module, name):
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    getattr(mod, name)(spark, odd).collect()
