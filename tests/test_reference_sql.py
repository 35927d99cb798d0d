"""Every job that has reference SQL returns the same rows as DuckDB on it."""

from __future__ import annotations

import pytest

from hospiq.plans import features, hotel, loads, models, questions, realestate, restaurant, streams
from hospiq.plans.reference_sql import jobs_with_sql, reference_sql
from tests.frames import assert_same_rows

JOBS = {}
for module in (hotel, restaurant, realestate, features, questions, loads, models, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            JOBS[name] = fn


@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_reference_sql(spark, sf001, job):
    assert job in JOBS, f"no job named {job}"
    assert_same_rows(JOBS[job](spark, sf001), sf001, reference_sql(job))
