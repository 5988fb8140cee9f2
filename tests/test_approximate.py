"""Approximate quantile jobs: returned values must be series values with ranks within 1% of the target."""

import os

import numpy as np
import pytest

from gridspark.plans import analytics, ingest


def _rank_bounds(values: np.ndarray, v: float):
    s = np.sort(values)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    return lo, hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_demand_percentiles(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    hourly = ingest.demand_ingest(spark, d).toPandas()
    out = analytics.approx_demand_percentiles(spark, d).toPandas()
    assert set(out.series_id) == set(hourly.series_id)
    for r in out.itertuples():
        vals = hourly.loc[hourly.series_id == r.series_id, "demand_mw"].to_numpy()
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = _rank_bounds(vals, v)
            assert hi >= lo, "returned value is not a value of the series"
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_outlier_flags(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = analytics.approx_outlier_flags(spark, d).toPandas()
    hourly = ingest.demand_ingest(spark, d).toPandas()
    assert len(out) == len(hourly)
    for sid, g in out.groupby("series_id"):
        vals = g.demand_mw.to_numpy()
        n = len(vals)
        for p, q in ((0.25, g.q1.iloc[0]), (0.75, g.q3.iloc[0])):
            lo, hi = _rank_bounds(vals, q)
            assert hi >= lo and lo / n - 0.01 - 1 / n <= p <= hi / n + 0.01 + 1 / n
        iqr = g.q3 - g.q1
        assert np.allclose(g.lower_bound, g.q1 - 3 * iqr) and np.allclose(g.upper_bound, g.q3 + 3 * iqr)
        expected = (g.demand_mw < g.lower_bound) | (g.demand_mw > g.upper_bound)
        assert (g.is_outlier == expected).all()
