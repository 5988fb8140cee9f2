"""Fitted forecasters on synthetic hourly series with a planted daily and weekly pattern (made up here)."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridspark.operators import models
from gridspark.operators.ridge import STATS_SCHEMA, merged_statistics, select_and_solve, sufficient_statistics

T0 = dt.datetime(2023, 1, 1)
HOURS = 1400


def _series(site, seed, bump_after=None):
    rnd = random.Random(seed)
    out = []
    for k in range(HOURS):
        temp = 15 + 8 * math.sin(2 * math.pi * (k % 24) / 24) + rnd.gauss(0, 1)
        d = 1000 + 200 * math.sin(2 * math.pi * k / 24) + 80 * math.sin(2 * math.pi * k / 168) + 6 * temp + rnd.gauss(0, 15)
        if bump_after is not None and k > bump_after:
            d += 5000.0
        out.append((site, T0 + dt.timedelta(hours=k), d, temp, 60.0 + rnd.gauss(0, 5), 4.0 + rnd.random()))
    return out


SCHEMA = ("site_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, temperature_2m DOUBLE, relative_humidity DOUBLE, "
          "wind_speed_10m DOUBLE")


@pytest.fixture(scope="module")
def aligned(spark):
    return spark.createDataFrame(_series("A", 1) + _series("B", 2), SCHEMA)


@pytest.fixture(scope="module")
def data(aligned):
    return models.demand_stretches(aligned)[0]


def _frame(rows):
    return pd.DataFrame(rows, columns=["site_id", "ts", "demand_mw", *models.WEATHER_MEASURES])


def _windows_by_hand(rows):
    """(site, origin, inputs, targets, end of targets) of all windows of one site's complete rows."""
    values = rows.demand_mw.to_numpy()
    return [(rows.site_id.iloc[0], rows.ts.iloc[i], values[i - 167:i + 1], values[i + 1:i + 25], rows.ts.iloc[i + 24])
            for i in range(167, len(rows) - 24)]


@pytest.mark.parametrize("model", [models.multiscale(), models.multivariate()], ids=["multiscale", "multivariate"])
def test_forecasts_of_all_test_origins_beat_the_day_before(aligned, data, model):
    scored = models.score(data, model, models.fit(data, model)).toPandas()
    windows = [w for _, rows in _frame(aligned.collect()).groupby("site_id") for w in _windows_by_hand(rows.reset_index())[int((HOURS - 191) * 0.85):]]
    expected = pd.DataFrame([(s, o, h + 1, y[h], x[144 + h]) for s, o, x, y, _ in windows for h in range(24)],
                            columns=["site_id", "origin", "step", "y", "day_before"])
    both = scored.merge(expected, on=["site_id", "origin", "step"])
    assert len(both) == len(scored) == len(expected)
    assert np.allclose(both.actual_mw, both.y)
    assert (both.predicted_mw - both.y).abs().mean() < 0.8 * (both.day_before - both.y).abs().mean()


def test_contributions_average_to_the_forecast(data):
    model = models.multiscale()
    betas = models.fit(data, model)
    pred = models.score(data, model, betas).toPandas()
    contrib = models.score(data, model, betas, contributions=True).toPandas()
    assert set(contrib.pool_size) == set(models.POOL_SIZES)
    mean = contrib.groupby(["site_id", "origin", "step"]).contribution_mw.mean().reset_index()
    j = pred.merge(mean, on=["site_id", "origin", "step"])
    assert len(j) == len(pred)
    assert np.allclose(j.predicted_mw, j.contribution_mw, rtol=1e-6)


@pytest.mark.parametrize("site", ["A", "B", "C"])
def test_no_value_after_an_origin_reaches_its_forecast(spark, site):
    """Sites with gaps and different spans; later values of any one of them change (all made up)."""
    spans = {"A": (0, 1400), "B": (0, 900), "C": (300, 1400)}
    cut = 950 if site != "B" else 880

    def scored(changed):
        rows = []
        for k, (name, (start, end)) in enumerate(spans.items()):
            series = _series(name, k, bump_after=cut if changed and name == site else None)[start:end]
            rows += [r for n, r in enumerate(series) if n % 400 not in range(200, 206)]
        data, _ = models.demand_stretches(spark.createDataFrame(rows, SCHEMA))
        fits = [(m, models.fit(data, m)) for m in (models.multiscale(), models.multivariate())]
        assert all(fits[0][1])
        return [models.score(data, m, betas).toPandas() for m, betas in fits]

    limit = T0 + dt.timedelta(hours=cut)
    for x, y in zip(scored(False), scored(True), strict=True):
        before = x[x.origin <= limit].merge(y[y.origin <= limit], on=["site_id", "origin", "step"])
        assert len(before) > 0
        assert np.allclose(before.predicted_mw_x, before.predicted_mw_y)


def test_each_site_is_fitted_on_all_windows_before_its_own_limit(spark):
    """A site whose history ends early takes no training windows from the other."""
    rows = _series("A", 1) + _series("short", 2)[:500]
    data, _ = models.demand_stretches(spark.createDataFrame(rows, SCHEMA))
    weeks = models.training_weeks(data)
    bounds = np.array(sorted({*weeks, *weeks.values()}))
    sums = models.window_sums(data, models.multiscale(), bounds)
    ends = np.array([w[4].timestamp() * 1e6 // models.WEEK_US for _, r in _frame(rows).groupby("site_id") for w in _windows_by_hand(r.reset_index())])
    limits = [int((T0 + dt.timedelta(hours=167 + int((n - 191) * 0.7))).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6 // models.WEEK_US) for n in (HOURS, 500)]
    assert set(weeks) == set(limits)
    for week in weeks:
        assert sum(v[0] for k, v in sums.items() if bounds[k] <= week) == (ends < week).sum() > 0


def test_stretches_cut_every_window_once(spark, monkeypatch):
    rows = spark.createDataFrame(_series("A", 4)[:900], SCHEMA)
    monkeypatch.setattr(models, "STRETCH", 100)
    small = models.demand_stretches(rows)[0].toPandas()
    assert len(small) > 5
    found = [models.cut_windows(r, ["demand_mw"], 168, 24) for r in small.itertuples()]
    got = {o: (tuple(x), tuple(y)) for w in found for o, x, y in zip(w.origin, w.x["demand_mw"], w.y)}
    by_hand = _windows_by_hand(_frame(_series("A", 4)[:900]))
    assert sum(len(w.y) for w in found) == len(got) == len(by_hand)
    assert got == {int(o.timestamp() * 1e6): (tuple(x), tuple(y)) for _, o, x, y, _ in by_hand}


def test_newest_window_is_scored_without_its_targets(data, aligned):
    model = models.multiscale()
    out = models.score_latest(aligned, model, models.fit(data, model)).toPandas()
    assert len(out) == 48 and set(out.origin) == {T0 + dt.timedelta(hours=HOURS - 1)} and out.actual_mw.isna().all()
    # The planted pattern goes on.
    hours = HOURS - 1 + out.step
    truth = 1000 + 248 * np.sin(2 * np.pi * hours / 24) + 80 * np.sin(2 * np.pi * hours / 168) + 90
    assert (out.predicted_mw - truth).abs().mean() < 40


def test_sufficient_statistics_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4))
    y = x @ np.array([[1.0], [2.0], [-1.0], [0.5]]) + rng.normal(scale=0.1, size=(500, 1))
    pdf = pd.DataFrame({"group": "g", "x": list(x), "y": list(y)})
    df = spark.createDataFrame(pdf, "group STRING, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>").repartition(40)

    def design(part):
        return np.vstack(part["x"].to_numpy()), np.vstack(part["y"].to_numpy())

    (n, xtx, xty, yty), = sufficient_statistics(df, design, "group").values()
    assert n == 500
    assert np.allclose(xtx, x.T @ x) and np.allclose(xty, x.T @ y) and math.isclose(yty, float((y * y).sum()))
    beta, lam = select_and_solve((n, xtx, xty, yty), None, grid=[1e-9])
    assert np.allclose(beta, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-6)


def test_without_a_model_the_forecast_is_the_usual_day(spark):
    data, _ = models.demand_stretches(spark.createDataFrame(_series("A", 3)[:200], SCHEMA))
    model = models.multiscale()
    assert models.fit(data, model) == {}
    scored = models.score(data, model, {}).toPandas()
    values = np.array([r[2] for r in _series("A", 3)[:200]])
    for origin, rows in scored.groupby("origin"):
        end = int((origin - T0).total_seconds() // 3600) + 1
        assert np.allclose(rows.sort_values("step").predicted_mw, np.median(values[end - 168:end].reshape(7, 24), axis=0))


def test_no_rows_give_no_forecasts(spark):
    data, stats = models.demand_stretches(spark.createDataFrame([], SCHEMA))
    model = models.multivariate()
    assert models.score(data, model, models.fit(data, model)).count() == stats.count() == 0


def test_each_group_reaches_the_driver_once(spark):
    """However many tasks summed a group, one row of it is left."""
    partial = spark.range(0, 40, 1, 20).selectExpr("string(id % 2) `group`", "1L n", "1 p", "1 q", "array(double(id)) xtx", "array(2D) xty", "3D yty")
    rows = merged_statistics(partial.select(*[f.split()[0] for f in STATS_SCHEMA.split(", ")])).collect()
    assert sorted((r["group"], r["n"], r["xtx"], r["xty"], r["yty"]) for r in rows) == [("0", 20, [380.0], [40.0], 60.0), ("1", 20, [400.0], [40.0], 60.0)]
