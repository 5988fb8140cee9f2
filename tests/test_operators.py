"""Hand-derived cases for the operators, on small rows made up for the tests (odd values included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridspark.operators import advice, align, clean, economics, evaluate, features, forecast, mix, quality, summaries, windows
from gridspark.sources import readings

T0 = dt.datetime(2024, 1, 1)


def h(k):
    return T0 + dt.timedelta(hours=k)


def rows(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


WEATHER_DDL = ("obs_id BIGINT, site_id STRING, ts TIMESTAMP_NTZ, temperature_2m DOUBLE, relative_humidity DOUBLE, "
               "wind_speed_10m DOUBLE, wind_speed_50m DOUBLE, solar_radiation DOUBLE, cloud_cover DOUBLE, "
               "precipitation DOUBLE, surface_pressure DOUBLE")


def weather(spark, data):
    return spark.createDataFrame([(i + 1, "S", ts, *vals) for i, (ts, vals) in enumerate(data)], WEATHER_DDL)


def test_fill_missing_interpolates_in_time_and_carries_edges(spark):
    vals = [None, 10.0, None, 50.0, None]
    hours = [0, 1, 2, 5, 6]
    w = weather(spark, [(h(k), (v, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)) for k, v in zip(hours, vals)])
    out = rows(clean.fill_missing(w), ["ts"])
    assert [r["temperature_2m"] for r in out] == [10.0, 10.0, 20.0, 50.0, 50.0]
    assert [r["filled_count"] for r in out] == [1, 0, 1, 0, 1]


def test_flag_outliers_uses_three_iqr(spark):
    d = spark.createDataFrame([("A", h(k), v) for k, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])],
                              "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE")
    out = rows(clean.flag_outliers(d), ["ts"])
    assert out[0]["lower_bound"] == -4.0 and out[0]["upper_bound"] == 10.0
    assert [r["is_outlier"] for r in out] == [False, False, False, False, True]


def test_disaggregate_february_conserves_energy(spark):
    m = spark.createDataFrame([("E", dt.date(2024, 2, 1), 0.696)], "entity_code STRING, date DATE, demand_twh DOUBLE")
    out = clean.disaggregate_monthly(m).toPandas()
    assert len(out) == 696
    assert out.demand_mw.mean() == pytest.approx(1000.0)
    by_hour = out.groupby(out.ts.dt.hour).demand_mw.first()
    assert by_hour[0] == pytest.approx(717.611, abs=1e-3)
    assert by_hour[14] == pytest.approx(1107.880, abs=1e-3)


def test_weighted_weather_does_not_renormalise(spark):
    sites = spark.createDataFrame([("A", "E", 0.6), ("B", "E", 0.4)], "site_id STRING, entity_code STRING, station_weight DOUBLE")
    w = spark.createDataFrame([(1, "A", h(0), 30.0, 50.0, 5.0), (2, "B", h(0), None, 50.0, 5.0)],
                              "obs_id BIGINT, site_id STRING, ts TIMESTAMP_NTZ, temperature_2m DOUBLE, "
                              "relative_humidity DOUBLE, wind_speed_10m DOUBLE")
    r = align.weighted_weather(sites, w).first()
    assert r["temperature_2m"] == pytest.approx(18.0)
    assert r["normalized_temperature"] == pytest.approx(30.0)
    assert r["weight_sum"] == pytest.approx(1.0)


def test_calendar_features_iso_week_and_monday_zero(spark):
    d = spark.createDataFrame([("A", dt.datetime(2021, 1, 1, 17))], "series_id STRING, ts TIMESTAMP_NTZ")
    r = features.calendar_features(d).first()
    assert (r["day_of_week"], r["week_of_year"], r["is_peak_hour"], r["is_weekend"]) == (4, 53, 1, 0)


def test_energy_features_example(spark):
    w = weather(spark, [(h(0), (30.0, 80.0, 14.0, 1.0, 6.0, 1.0, 1.0, 1.0))])
    r = features.energy_features(w).first()
    got = [r[c] for c in ["heating_degree", "cooling_degree", "temp_deviation", "heat_index", "humidity_deficit",
                          "humidity_stress", "wind_power_potential", "solar_potential", "temp_humidity_interaction"]]
    assert got == pytest.approx([0, 9, 10.5, 45, 20, 1, 0.125, 50, 24])


def test_energy_features_nulls(spark):
    w = weather(spark, [(h(0), (None, float("nan"), None, 1.0, None, 1.0, 1.0, 1.0))])
    r = features.energy_features(w).first()
    assert r["heating_degree"] is None and r["humidity_stress"] == 0 and r["wind_power_potential"] == 0.0


def test_apparent_temperature_short_and_full_forms(spark):
    w = weather(spark, [(h(0), (35.0, 60.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)), (h(1), (0.0, 50.0, 5.0, 1.0, 1.0, 1.0, 1.0, 1.0))])
    out = rows(features.apparent_temperature(w), ["ts"])
    assert out[0]["heat_index"] == pytest.approx(-193.123, abs=1e-3)
    assert out[0]["heat_index_full"] == pytest.approx(45.050, abs=1e-3)
    assert out[1]["wind_chill"] == pytest.approx(-4.935, abs=1e-3)


@pytest.mark.parametrize("rh,v,label", [(90, 31, "stormy"), (81, 16, "rainy"), (80, 16, "cloudy"), (75, 21, "windy"),
                                        (75, 20, "sunny")])
def test_weather_condition_first_match(spark, rh, v, label):
    w = weather(spark, [(h(0), (20.0, float(rh), v / 3.6, 1.0, 1.0, 1.0, 1.0, 1.0))])
    assert features.weather_condition_label(w).first()["weather_condition"] == label


def test_validate_demand_example(spark):
    vals = [100.0, None, 200.0, 0.0, 0.0, 5.0]
    r = spark.createDataFrame([(i, "A", h(i * 13), v, "scada", h(i * 13)) for i, v in enumerate(vals)],
                              "reading_id BIGINT, series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, source STRING, "
                              "received_at TIMESTAMP_NTZ")
    out = quality.validate_demand(r).first()
    assert (out["zeros"], out["jumps"], out["status"]) == (2, 3, "FAIL")
    assert out["score"] == pytest.approx(33.333, abs=1e-3)


def test_check_completeness_example(spark):
    p = spark.createDataFrame([("A", h(0)), ("A", h(1)), ("A", h(1)), ("A", h(3))], "series_id STRING, ts TIMESTAMP_NTZ")
    r = quality.check_completeness(p).first()
    assert (r["completeness"], r["missing_count"], r["status"]) == (1.0, 1, "PASS")


def test_chronological_split_counts(spark):
    d = spark.createDataFrame([("A", h(k)) for k in range(90)], "series_id STRING, ts TIMESTAMP_NTZ")
    counts = {r["split"]: r["count"] for r in windows.chronological_split(d).groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 14, "test": 14}


def test_sliding_sequences_count(spark):
    d = spark.createDataFrame([("A", h(k), float(k), 1.0, 1.0, 1.0) for k in range(200)],
                              "site_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, temperature_2m DOUBLE, "
                              "relative_humidity DOUBLE, wind_speed_10m DOUBLE")
    seq = windows.sliding_sequences(d, 168, 24)
    assert seq.count() == 9
    first = seq.orderBy("origin").first()
    assert first["x_demand"][0] == 0.0 and first["x_demand"][-1] == 167.0 and first["y"] == [float(k) for k in range(168, 192)]


def test_heuristic_forecast_example(spark):
    demand = spark.createDataFrame([("A", dt.datetime(2024, 3, 4, k), 5000.0) for k in range(10)],
                                   "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE")
    sites = spark.createDataFrame([("A", 100.0, 10.0, 20.0, 30.0, 5.0, 70.0, 10.0)],
                                  "site_id STRING, temp_coef DOUBLE, humid_coef DOUBLE, wind_coef DOUBLE, base_temp DOUBLE, "
                                  "temp_range DOUBLE, base_humidity DOUBLE, base_wind DOUBLE")
    r = forecast.heuristic_forecast(demand, sites, dt.date(2024, 3, 4), 1).first()
    assert (r["demand_mw"], r["lower_bound"], r["upper_bound"], r["confidence"]) == (5040, 4636, 5443, 92)


def test_forecast_metrics_example(spark):
    p = spark.createDataFrame([("A", "m", 100.0, 110.0), ("A", "m", 200.0, 190.0), ("A", "m", 300.0, 330.0)],
                              "series_id STRING, model STRING, y DOUBLE, p DOUBLE")
    r = evaluate.forecast_metrics(p).first()
    assert r["mae"] == pytest.approx(16.667, abs=1e-3)
    assert r["rmse"] == pytest.approx(19.149, abs=1e-3)
    assert r["mape"] == pytest.approx(8.333, abs=1e-3)
    assert r["r2"] == pytest.approx(0.945, abs=1e-3)
    assert r["accuracy"] == pytest.approx(92.8, abs=1e-2)


def test_constant_actuals_r2(spark):
    p = spark.createDataFrame([("A", "m", 5.0, 5.0), ("A", "m", 5.0, 5.0), ("B", "m", 5.0, 4.0), ("B", "m", 5.0, 5.0)],
                              "series_id STRING, model STRING, y DOUBLE, p DOUBLE")
    got = {r["series_id"]: r["r2"] for r in evaluate.forecast_metrics(p).collect()}
    assert got == {"A": 1.0, "B": 0.0}


def _mix_row(spark, cc, v, ts):
    return spark.createDataFrame([(1, "S", ts, cc, v)], "obs_id BIGINT, site_id STRING, ts TIMESTAMP_NTZ, cloud_cover DOUBLE, "
                                                        "wind_speed_10m DOUBLE")


def test_weather_energy_mix_examples(spark):
    r = mix.weather_energy_mix(_mix_row(spark, 50.0, 5.0, dt.datetime(2024, 6, 1, 12))).first()
    assert [r[c] for c in ["solar", "wind", "hydro", "thermal", "renewable"]] == [13.81, 7.6, 33.75, 44.84, 55.16]
    r2 = mix.weather_energy_mix(_mix_row(spark, 0.0, 12.0, dt.datetime(2024, 6, 1, 12)), water=100.0).first()
    assert [r2[c] for c in ["solar", "wind", "hydro", "thermal"]] == [26.10, 12.47, 42.52, 18.90]


def test_carbon_intensity_and_constraints(spark):
    m = mix.weather_energy_mix(_mix_row(spark, 50.0, 5.0, dt.datetime(2024, 6, 1, 12)))
    assert mix.carbon_intensity(m).first()["carbon_intensity"] == pytest.approx(44.0395)
    g = mix.grid_constraints(mix.weather_energy_mix(_mix_row(spark, 0.0, 12.0, dt.datetime(2024, 6, 1, 12)), 100.0)).first()
    assert g["thermal"] == 20.0 and g["total"] == pytest.approx(101.09)


def test_source_scores_and_tie_break(spark):
    fc = spark.createDataFrame([("A", dt.date(2024, 1, 2), 30.0, 78, 18.0, "cloudy", 4500)],
                               "series_id STRING, date DATE, temperature DOUBLE, humidity INT, wind_speed DOUBLE, "
                               "weather_condition STRING, demand_mw BIGINT")
    scores = {r["source"]: r["score"] for r in advice.source_scores(fc).collect()}
    assert scores == {"Solar": 45.0, "Wind": 75.0, "Hydro": 40.0, "Thermal": 75.0, "Nuclear": 65.0}
    b = advice.best_source_daily(fc).first()
    assert b["best_source"] == "Wind" and b["ranking"] == ["Wind", "Thermal", "Nuclear", "Solar", "Hydro"]


def test_time_of_use_price(spark):
    usage = spark.createDataFrame([(i, 1, dt.datetime(2024, 1, 1, hr), 1.0) for i, hr in enumerate([8, 12, 23])] +
                                  [(3, 1, dt.datetime(2024, 1, 1, 8), 1.0), (4, 9, dt.datetime(2024, 1, 1, 8), 1.0)],
                                  "usage_id BIGINT, account_id BIGINT, ts TIMESTAMP_NTZ, kwh DOUBLE")
    usage = usage.where(F.col("usage_id") != 3).unionByName(usage.where(F.col("usage_id") == 0))
    accounts = spark.createDataFrame([(1, "RESIDENTIAL")], "account_id BIGINT, customer_type STRING")
    got = [r["price_per_kwh"] for r in economics.time_of_use_price(usage, accounts).orderBy("usage_id").collect()]
    assert got == [12.75, 8.5, 8.5]
    off = [r["price_per_kwh"] for r in economics.time_of_use_price(usage, accounts, off_peak=True).orderBy("usage_id").collect()]
    assert off[2] == pytest.approx(5.95)


def test_carbon_impact_without_mix(spark):
    d = spark.createDataFrame([("A", h(0), 100.0)], "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE")
    m = spark.createDataFrame([], "site_id STRING, ts TIMESTAMP_NTZ, solar DOUBLE, wind DOUBLE, hydro DOUBLE, thermal DOUBLE")
    r = economics.carbon_impact(d, m).first()
    assert r["emissions"] == pytest.approx(82.0) and r["trees"] == pytest.approx(3.905, abs=1e-3)
    assert r["car_km"] == pytest.approx(303400.0) and r["has_mix"] is False


def test_peak_shaving_value(spark):
    p = spark.createDataFrame([(1000.0, 900.0, 4.0)], "original_peak_mw DOUBLE, new_peak_mw DOUBLE, duration_hours DOUBLE")
    assert economics.peak_shaving_value(p).first()["total_savings"] == pytest.approx(504800.0)


def test_enrich_locations_offsets(spark):
    s = spark.createDataFrame([("a", 10.0, 75.0), ("b", 10.0, -45.0), ("c", 95.0, 3.0), ("d", None, None)],
                              "site_id STRING, lat DOUBLE, lon DOUBLE")
    got = {r["site_id"]: (r["is_valid"], r["timezone"]) for r in clean.enrich_locations(s).collect()}
    assert got == {"a": (True, "UTC+5"), "b": (True, "UTC-3"), "c": (False, "UTC+0"), "d": (False, None)}


def test_demand_ingest_latest_arrival_and_fill(spark):
    raw = spark.createDataFrame([
        (1, "A", h(0), 10.0, h(0)),
        (1, "A", h(0), 10.0, h(0)),            # exact resend
        (2, "A", h(0), 99.0, h(5)),            # later correction wins
        (3, "A", h(3), 30.0, h(3)),
        (4, "A", dt.datetime(2024, 1, 1, 3, 30), float("nan"), h(4)),
        (5, "A", None, 1.0, h(4)),             # no time: quarantined
    ], "reading_id BIGINT, series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, received_at TIMESTAMP_NTZ")
    out = rows(clean.clean_hourly_demand(raw), ["ts"])
    assert [r["demand_mw"] for r in out] == pytest.approx([99.0, 76.0, 53.0, 30.0])
    assert [r["is_filled"] for r in out] == [False, True, True, False]
    assert clean.null_ts_readings(raw).count() == 1


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.createDataFrame([(i, "AB"[i % 2], h(i // 2 * 3), float(i), h(i)) for i in range(60)],
                                "reading_id BIGINT, series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, received_at TIMESTAMP_NTZ")
    a = sorted(map(tuple, clean.clean_hourly_demand(raw).collect()))
    b = sorted(map(tuple, clean.clean_hourly_demand(raw.repartition(7)).collect()))
    assert a == b


def test_round_half_even_matches_python(spark):
    from gridspark.functions.core import round_half_even

    vals = [2.675, 0.125, 2.5, 3.5, -2.5, 36.325, 1.005, 123.456, -0.0, 1e-12]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    for d in (0, 1, 2):
        got = [r[0] for r in df.select(round_half_even("x", d)).collect()]
        assert got == [round(v, d) for v in vals]
    assert math.isnan(spark.range(1).select(round_half_even(F.lit(float("nan")), 2)).first()[0])


def test_nan_profile_values_count_as_missing(spark):
    nan = float("nan")
    s = spark.createDataFrame([("a", nan, nan)], "site_id STRING, lat DOUBLE, lon DOUBLE")
    r = clean.enrich_locations(s).first()
    assert (r["is_valid"], r["utc_offset_hours"], r["timezone"]) == (False, None, None)
    demand = spark.createDataFrame([(sid, dt.datetime(2024, 3, 4, k), 5000.0) for sid in ("A", "B") for k in range(8)],
                                   "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE")
    sites = spark.createDataFrame([("A", nan, 10.0, 20.0, 30.0, 5.0, 70.0, 10.0), ("B", 100.0, 10.0, 20.0, nan, nan, nan, nan)],
                                  "site_id STRING, temp_coef DOUBLE, humid_coef DOUBLE, wind_coef DOUBLE, base_temp DOUBLE, "
                                  "temp_range DOUBLE, base_humidity DOUBLE, base_wind DOUBLE")
    out = forecast.heuristic_forecast(demand, sites, dt.date(2024, 3, 4), 2).collect()
    assert {r["series_id"] for r in out} == {"B"}
    assert out[0]["temperature"] == 25.0 and out[0]["humidity"] == 55 and out[0]["wind_speed"] == 10.0


def test_weather_sensitivity_ignores_fill_values(spark):
    rows_in = [("S", 1000.0 + 20 * t, float(t)) for t in range(22, 40)] + [("S", 5000.0, -999.0), ("S", 400.0, 5.0), ("S", 450.0, 0.0)]
    out = summaries.weather_sensitivity(spark.createDataFrame(rows_in, "site_id STRING, demand_mw DOUBLE, temperature_2m DOUBLE")).first()
    assert out.cooling_slope_mw_per_c == pytest.approx(20) and out.cooling_hours == 18
    assert out.heating_slope_mw_per_c == pytest.approx(-10) and out.heating_hours == 2


def test_load_duration_ties_share_their_exceedance(spark):
    df = spark.createDataFrame([("S", h(k), v) for k, v in enumerate([5.0, 7.0, 7.0, 1.0])], "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE")
    assert [(r["rank"], r["exceedance_pct"]) for r in rows(summaries.load_duration_curve(df), ["rank"])] == [(1, 50.0), (2, 50.0), (3, 75.0), (4, 100.0)]


GENERATION = ("entity_code STRING, date DATE, series STRING, is_aggregate_series BOOLEAN, generation_twh DOUBLE, "
              "share_of_generation_pct DOUBLE, published_at TIMESTAMP_NTZ")


def test_a_null_revision_keeps_the_earlier_demand(spark):
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame([("E", d, "Demand", True, 2.0, None, h(0)), ("E", d, "Demand", True, None, None, h(1))], GENERATION)
    assert [r["demand_twh"] for r in rows(clean.monthly_demand(df, with_value=True), ["date"])] == [2.0]


def test_projected_mix_keeps_entities_without_reported_fuels(spark):
    df = spark.createDataFrame([("E", dt.date(2024, 1, 1), "Demand", True, 2.0, None, h(0))], GENERATION)
    days = spark.createDataFrame([(e, dt.date(2024, 2, 1), "rainy", 5.0) for e in "EF"],
                                 "entity_code STRING, date DATE, weather_condition STRING, wind_speed DOUBLE")
    out = rows(mix.projected_mix(df, days), ["entity_code", "fuel"])
    assert len(out) == 12 and {r["fuel"]: r["share_pct"] for r in out if r["entity_code"] == "E"} == pytest.approx(mix.FALLBACK_SHARES)


def test_demand_csv_fills_missing_hours(spark, tmp_path):
    (tmp_path / "demand.csv").write_text("series_id,ts,demand_mw\nS,2024-01-01 00:00:00,10\nS,2024-01-01 03:00:00,40\nS,,5\n")
    out = rows(readings.read_demand_csv(spark, str(tmp_path)), ["ts"])
    assert [(r["ts"], r["demand_mw"]) for r in out] == [(h(k), 10.0 * (k + 1)) for k in range(4)]


def test_weighted_weather_of_a_station_without_weight(spark):
    sites = spark.createDataFrame([("S", "E", 0.0)], "site_id STRING, entity_code STRING, station_weight DOUBLE")
    out = align.weighted_weather(sites, weather(spark, [(h(0), (20.0, 50.0, 2.0, 2.0, 1.0, 1.0, 0.0, 1000.0))])).first()
    assert out.normalized_temperature is None
