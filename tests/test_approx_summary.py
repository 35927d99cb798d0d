"""Sketch quartiles of the fact columns against the exact sorted values."""

from __future__ import annotations

import bisect

import numpy as np
import pytest

from hospiq.plans import features
from hospiq.sources.tables import Tables, bills, current_stays


def test_sketch_quartiles_within_rank_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    exact = {
        "bill_total": sorted(float(r[0]) for r in bills(t).select("total_amount").collect() if r[0] is not None),
        "stay_rate": sorted(float(r[0]) for r in current_stays(t).select("rate_per_night").collect()
                            if r[0] is not None),
    }
    rows = {r.feature: r for r in features.describe_features_approx(spark, sf001).collect()}
    for name, values in exact.items():
        r, n = rows[name], len(values)
        assert r["count"] == n
        assert r["mean"] == pytest.approx(float(np.mean(values)))
        assert (r["min"], r["max"]) == (values[0], values[-1])
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo, hi = bisect.bisect_left(values, r[q]), bisect.bisect_right(values, r[q])
            target = p * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (name, q)
