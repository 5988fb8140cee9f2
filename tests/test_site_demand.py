"""Forecasts, groups, tuning, level changes, delays and storage on small series made up here."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridspark.operators import day_ahead, day_ahead_forecast, history, profiles, storage, tuning
from tests.test_plans import plan_text

T0 = dt.datetime(2023, 3, 1)
DEMAND = "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, is_filled BOOLEAN"
SITES = "site_id STRING, base_temp DOUBLE, temp_range DOUBLE, base_humidity DOUBLE, base_wind DOUBLE"
FORECASTS = ("payload_id LONG, site_id STRING, day_index INT, date DATE, temperature DOUBLE, humidity INT, wind_speed DOUBLE, "
             "weather_condition STRING, fetched_at TIMESTAMP_NTZ")


def made_up_demand(site, hours, seed, start=T0):
    rng = np.random.default_rng(seed)
    out = []
    for k in range(hours):
        ts = start + dt.timedelta(hours=k)
        value = 1000 + 250 * np.sin(2 * np.pi * ts.hour / 24) - (180 if ts.weekday() >= 5 else 0) + rng.normal(0, 25)
        value *= 10 if rng.random() < 0.003 else 1
        out.append((site, ts, float(value), bool(rng.random() < 0.02) and 0 < k < hours - 1))
    return out


def forecasts_of(spark, rows):
    sites = spark.createDataFrame([(s, 20.0, 8.0, 60.0, 10.0) for s in sorted({r[0] for r in rows})], SITES)
    features = day_ahead.day_ahead_features(spark.createDataFrame(rows, DEMAND), sites, spark.createDataFrame([], FORECASTS))
    prepared = day_ahead_forecast.prepare(features)
    return day_ahead_forecast.predict(prepared, day_ahead_forecast.fit(prepared)).toPandas().sort_values(["site_id", "ts"], ignore_index=True)


def test_day_ahead_forecast_beats_yesterday_and_ignores_what_comes_later(spark):
    rows = made_up_demand("A", 24 * 150 + 7, 1) + made_up_demand("B", 24 * 120, 2) + made_up_demand("short", 30, 3) + made_up_demand("single", 1, 4)
    found = forecasts_of(spark, rows)
    assert set(found.site_id) == {"A", "B", "short", "single"}
    assert found.groupby(["site_id", "origin"]).step.apply(lambda s: sorted(s) == list(range(1, 25))).all()
    assert np.isfinite(found[["predicted_mw", "lower_mw", "upper_mw"]]).all().all()
    assert (found.lower_mw <= found.predicted_mw).all() and (found.predicted_mw <= found.upper_mw).all()
    value = {(r[0], pd.Timestamp(r[1])): r[2] for r in rows}
    scored = found[found.actual_mw.notna() & found.site_id.isin(["A", "B"])]
    yesterday = np.array([value[s, t - pd.Timedelta(hours=24)] for s, t in zip(scored.site_id, scored.ts)])
    assert (scored.actual_mw - scored.predicted_mw).abs().mean() < 0.8 * (scored.actual_mw - yesterday).abs().mean()
    assert 0.65 < ((scored.lower_mw <= scored.actual_mw) & (scored.actual_mw <= scored.upper_mw)).mean() < 0.95

    cut = sorted(found[found.site_id == "A"].origin.unique())[5]
    changed = forecasts_of(spark, [(s, t, v * 3 if pd.Timestamp(t) > cut else v, f) for s, t, v, f in rows])
    same = found.origin <= cut
    pd.testing.assert_frame_equal(found[same].drop(columns="actual_mw"), changed[same].drop(columns="actual_mw"))
    assert not np.allclose(found[~same].predicted_mw, changed[~same].predicted_mw)


def test_day_ahead_forecast_copies_no_errors_and_keeps_hours_by_site(spark):
    sites = spark.createDataFrame([("A", 20.0, 8.0, 60.0, 10.0)], SITES)
    features = day_ahead.day_ahead_features(spark.createDataFrame(made_up_demand("A", 400, 5), DEMAND), sites, spark.createDataFrame([], FORECASTS))
    prepared = day_ahead_forecast.prepare(features)
    plan = plan_text(day_ahead_forecast.predict(prepared, day_ahead_forecast.fit(prepared)))
    assert "Generate" not in plan, "every error is copied to the origins of four weeks"
    hours = day_ahead_forecast.model_inputs(day_ahead_forecast.forecast_hours(features.localCheckpoint()))
    assert plan_text(hours).count("hashpartitioning(") == 1


def usage_of(spark, shapes, days=3):
    rows, number = [], 0
    for account, shape in shapes.items():
        for k in range(24 * days):
            if shape[k % 24] is not None:
                rows.append((number, account, T0 + dt.timedelta(hours=k), float(shape[k % 24])))
                number += 1
    return spark.createDataFrame(rows + rows[:5], "usage_id LONG, account_id LONG, ts TIMESTAMP_NTZ, kwh DOUBLE")


def test_profile_groups(spark):
    rng = np.random.default_rng(7)
    peaks = [3, 3, 3, 9, 9, 14, 20]
    shapes = {k: np.exp(-0.1 * (np.arange(24) - peaks[k % 7]) ** 2) + 0.2 + 0.05 * rng.random(24) for k in range(140)}
    shapes[200], shapes[201] = shapes[5] * 7.5, [None, *shapes[5][1:]]
    shapes[202], shapes[203] = -shapes[5], [float("nan"), *shapes[5][1:]]
    usage = usage_of(spark, shapes)
    found = profiles.group_profiles(profiles.daily_profiles(usage), 4).toPandas().set_index("account_id").sort_index()
    assert set(found.index) == set(range(140)) | {200}
    assert found.group_id[200] == found.group_id[5] and found.distance[200] == pytest.approx(found.distance[5], abs=1e-8)
    sizes = found.groupby("group_id").size()
    assert list(sizes.index) == [1, 2, 3, 4] and list(sizes) == sorted(sizes, reverse=True)
    share = pd.DataFrame({k: np.asarray(shapes[k], float) / np.sum(shapes[k]) for k in found.index}).T
    means = share.groupby(found.group_id).mean()
    distance = np.sqrt(((share.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2))
    own = distance[np.arange(len(found)), found.group_id - 1]
    assert np.allclose(own, found.distance, atol=1e-7) and (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    again = profiles.group_profiles(profiles.daily_profiles(usage.repartition(7, "ts")), 4).toPandas().set_index("account_id").sort_index()
    pd.testing.assert_frame_equal(found, again)


def test_fewer_profiles_than_groups(spark):
    flat, steep = np.ones(24), np.arange(1, 25)
    found = profiles.group_profiles(profiles.daily_profiles(usage_of(spark, {1: flat, 2: flat * 3, 3: steep})), 4).collect()
    assert sorted((r.account_id, r.group_id, round(r.distance, 8)) for r in found) == [(1, 1, 0.0), (2, 1, 0.0), (3, 2, 0.0)]
    assert profiles.group_profiles(profiles.daily_profiles(usage_of(spark, {1: flat}).where("false")), 4).collect() == []


def test_candidates_scored_from_shared_sums_equal_fitting_each_alone():
    rng = np.random.default_rng(3)
    value = np.sin(np.arange(400) / 3.8) + rng.normal(0, 0.3, 400)
    train, val, steps = 280, 340, 4
    found = tuning.score_candidates(value, train, val, lengths=(3, 8), penalties=(1.0, 50.0), steps=steps)
    expected = []
    for length in (3, 8):
        rows = lambda first, last: [(value[t - length:t], value[t:t + steps]) for t in range(first, last - steps + 1)]
        x, y = map(np.array, zip(*rows(8, train)))
        xv, yv = map(np.array, zip(*rows(train, val)))
        for penalty in (1.0, 50.0):
            # Extra rows that ask for zero weights are the penalty.
            a = np.vstack([np.c_[x, np.ones(len(x))], np.c_[np.sqrt(penalty) * np.eye(length), np.zeros(length)]])
            w = np.linalg.lstsq(a, np.vstack([y, np.zeros((length, steps))]), rcond=None)[0]
            expected.append((length, penalty, np.mean((np.c_[xv, np.ones(len(xv))] @ w - yv) ** 2)))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose([f[2] for f in found], [e[2] for e in expected])
    assert tuning.score_candidates(value[:190], 150, 170) == []


def test_implausible_hours_repeat_the_day_before_and_constant_sites_give_no_row(spark):
    rows = [("A", T0 + dt.timedelta(hours=k), 100.0 + k % 24, False) for k in range(96)]
    for k, value, filled in ((2, 1.0, True), (30, 9e9, False), (54, 5.0, True), (55, -9e9, False)):
        rows[k] = ("A", rows[k][1], value, filled)
    value = [r.value for r in tuning.plausible_demand(spark.createDataFrame(rows, DEMAND)).orderBy("ts").collect()]
    assert value[2] == 1.0 and value[30] == value[54] == 106.0 and value[55] == 107.0 and value[31] == 107.0
    constant = spark.createDataFrame([("C", T0 + dt.timedelta(hours=k), 5.0, False) for k in range(2000)] + rows, DEMAND)
    assert tuning.tune_forecasters(constant).collect() == []


def test_best_segments_equal_trying_every_cut():
    rng = np.random.default_rng(11)
    for trial in range(25):
        share = np.repeat(rng.normal(1, 0.5, 3), [4, 3 + trial % 4, 5]) + rng.normal(0, 0.02, 12 + trial % 4)
        cost = 30 * (np.median(np.abs(np.diff(share))) / 0.954) ** 2 * np.log(len(share))
        cuts = [(0, *c) for k in range(5) for c in combinations(range(1, len(share)), k) if min(np.diff([0, *c, len(share)])) >= 3]
        total = lambda c: sum(((share[a:b] - share[a:b].mean()) ** 2).sum() + cost for a, b in zip(c, [*c[1:], len(share)]))
        assert tuple(history.segment_starts(share, 3)) == min(cuts, key=total)
    assert history.segment_starts(np.full(50, 0.1)) == [0]


def test_level_changes(spark):
    rows = []
    for k in range(24 * 40):
        ts = T0 + dt.timedelta(hours=k)
        share = 0.2 if k < 24 * 18 else 0.3
        rows += [(history.SYSTEM, ts, 1000.0 + k % 24, False), ("A", ts, share * (1000 + k % 24) + (k // 24) % 3, False), ("young", ts, 1.0, k >= 24 * 13)]
    found = history.demand_level_changes(spark.createDataFrame(rows, DEMAND)).orderBy("start_day").collect()
    assert [(r.site_id, r.start_day, r.end_day, r.days) for r in found] == [
        ("A", dt.date(2023, 3, 1), dt.date(2023, 3, 18), 18), ("A", dt.date(2023, 3, 19), dt.date(2023, 4, 9), 22)]
    assert found[0].change_pct is None and found[1].change_pct == pytest.approx(50, abs=1)


def test_temperature_delay_is_found_and_equals_the_direct_sum(spark):
    rng = np.random.default_rng(5)
    warm = 15 + np.cumsum(rng.normal(0, 1, 600)) / 5
    hours = [T0 + dt.timedelta(hours=k) for k in range(600)]
    load = [("A", hours[k], float(5 * warm[k - 6]), "measured" if k % 37 else "anomaly") for k in range(6, 600)]
    load += [("flat", h, 1.0, "measured") for h in hours[:30]] + [("dark", hours[0], 1.0, "measured")]
    weather = [("A", hours[k], float(warm[k])) for k in range(600) if k % 41] + [("flat", h, 1.0) for h in hours[:30]] + [("cold", hours[0], 1.0)]
    found = history.temperature_response_delay(
        spark.createDataFrame(load, "site_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, status STRING"),
        spark.createDataFrame(weather, "site_id STRING, ts TIMESTAMP_NTZ, temperature DOUBLE")).toPandas()
    assert set(found.site_id) == {"A", "flat"} and (found.groupby("site_id").size() == 73).all()
    a = found[found.site_id == "A"].set_index("delay_hours")
    assert a.is_strongest[a.is_strongest].index.tolist() == [6] and a.correlation[6] == pytest.approx(1)
    assert found[found.site_id == "flat"].correlation.isna().all() and not found[found.site_id == "flat"].is_strongest.any()
    y = {r[1]: r[2] for r in load if r[0] == "A" and r[3] == "measured"}
    x = {r[1]: r[2] for r in weather if r[0] == "A"}
    day, delay = dt.timedelta(hours=24), dt.timedelta(hours=17)
    pairs = [(y[t] - y[t - day], x[t - delay] - x[t - delay - day]) for t in y if t - day in y and t - delay in x and t - delay - day in x]
    assert a.pairs[17] == len(pairs) and a.correlation[17] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])


def lowest_peak(load, power, capacity, levels):
    """The lowest peak over all plans that move between ``levels`` amounts of stored energy."""
    held = np.linspace(0, capacity, levels)
    change = held[None, :] - held[:, None]
    drawn = np.where(change > 0, change / storage.CHARGED_SHARE, change)
    best = np.where(held == 0, -np.inf, np.inf)
    for value in load:
        net = np.where(np.abs(drawn) <= power + 1e-12, value + drawn, np.inf)
        best = np.maximum(best[:, None], net).min(axis=0)
    return best.min()


def test_storage_plans_keep_the_rules_and_no_other_plan_is_better(spark):
    rng = np.random.default_rng(9)
    load = np.r_[rng.uniform(50, 150, 24 * 3), rng.uniform(80, 90, 20)]
    start = dt.datetime(2023, 3, 29)
    rows = [("A", start + dt.timedelta(hours=k), float(v), "x") for k, v in enumerate(load)] + [("off", start, -1.0, "x")]
    plan = storage.plan_storage(spark.createDataFrame(rows, "site_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, status STRING")).toPandas()
    assert set(plan.site_id) == {"A"} and len(plan) == len(load)
    power = 0.1 * load.mean()
    for _, month in plan.sort_values("ts").groupby(plan.ts.dt.month):
        before = np.r_[0, month.stored_mwh[:-1]]
        moved = np.where(month.battery_mw > 0, -month.battery_mw, -0.9 * month.battery_mw)
        assert np.allclose(before + moved, month.stored_mwh, atol=1e-6) and month.stored_mwh.between(-1e-6, 2 * power + 1e-6).all()
        assert (month.battery_mw.abs() <= power + 1e-6).all() and np.allclose(month.net_mw, month.demand_mw - month.battery_mw)
        assert month.month_peak_mw.nunique() == 1 and month.month_peak_mw.iloc[0] == pytest.approx(month.net_mw.max())
        other = lowest_peak(month.demand_mw, power, 2 * power, 181)
        assert month.month_peak_mw.iloc[0] <= other + 1e-6 and other - month.month_peak_mw.iloc[0] < 0.02 * power


def test_expected_demand_finds_a_spike_within_the_daily_range(spark):
    rows = made_up_demand("A", 24 * 60, 12)
    rows[24 * 30 + 18] = ("A", rows[24 * 30 + 18][1], 1200.0, False)
    found = history.repair_demand(spark.createDataFrame(rows, DEMAND)).where(F.col("ts") == rows[24 * 30 + 18][1]).first()
    assert found.status == "anomaly" and found.demand_mw == pytest.approx(750, abs=60) and found.measured_mw == 1200.0


def test_rolling_median_leaves_out_missing_values():
    values = np.random.default_rng(3).normal(size=400)
    values[[0, 5, *range(100, 130), 399]] = np.nan
    found = history.rolling_median(values, 10)
    assert np.isnan(found[110:120]).all()
    for k in [*range(110), *range(120, 400)]:
        assert found[k] == pytest.approx(np.nanmedian(values[max(0, k - 10):k + 11]), rel=1e-12)


def test_months_of_many_sites_are_planned_together(spark):
    rows = spark.range(48).selectExpr("concat('S', id % 2) site_id", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, id div 2) ts", "double(id) demand_mw")
    plan = storage.plan_storage(rows)
    assert "FlatMapGroups" not in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.count() == 48
