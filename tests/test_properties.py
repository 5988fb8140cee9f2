"""Properties checked over generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.operators import clean, mix

SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(2019, 2025), st.integers(1, 12), st.floats(0.001, 500.0)), min_size=1, max_size=4,
                unique_by=lambda t: (t[0], t[1])))
def test_disaggregation_conserves_monthly_energy(spark, months):
    m = spark.createDataFrame([("E", dt.date(y, mo, 1), twh) for y, mo, twh in months],
                              "entity_code STRING, date DATE, demand_twh DOUBLE")
    out = clean.disaggregate_monthly(m).toPandas()
    for y, mo, twh in months:
        part = out[(out.ts.dt.year == y) & (out.ts.dt.month == mo)]
        assert abs(part.demand_mw.sum() - twh * 1e6) <= 1e-6 * twh * 1e6


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-50, 150)), st.one_of(st.none(), st.floats(-5, 40)),
                          st.integers(0, 23), st.integers(1, 12)), min_size=1, max_size=20),
       st.floats(0, 150))
def test_mix_shares_total_one_hundred(spark, obs, water):
    w = spark.createDataFrame([(i, "S", dt.datetime(2024, mo, 1, hr), cc, v) for i, (cc, v, hr, mo) in enumerate(obs)],
                              "obs_id BIGINT, site_id STRING, ts TIMESTAMP_NTZ, cloud_cover DOUBLE, wind_speed_10m DOUBLE")
    for r in mix.weather_energy_mix(w, water).collect():
        total = r["solar"] + r["wind"] + r["hydro"] + r["thermal"]
        assert abs(total - 100.0) <= 0.021
        assert abs(r["renewable"] - (r["solar"] + r["wind"] + r["hydro"])) <= 0.021
        assert min(r["solar"], r["wind"], r["hydro"], r["thermal"]) >= 0


WEATHER_DDL = ("obs_id BIGINT, site_id STRING, ts TIMESTAMP_NTZ, temperature_2m DOUBLE, relative_humidity DOUBLE, "
               "wind_speed_10m DOUBLE, wind_speed_50m DOUBLE, solar_radiation DOUBLE, cloud_cover DOUBLE, "
               "precipitation DOUBLE, surface_pressure DOUBLE")


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 200), st.one_of(st.none(), st.floats(-50, 50))), min_size=1, max_size=25))
def test_fill_missing_is_idempotent(spark, points):
    rows = [(i, "S", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), v, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
            for i, (h, v) in enumerate(points)]
    w = spark.createDataFrame(rows, WEATHER_DDL)
    once = clean.fill_missing(w).drop("filled_count")
    twice = clean.fill_missing(once).drop("filled_count")
    a = sorted(map(tuple, once.collect()))
    b = sorted(map(tuple, twice.collect()))
    assert a == b


@SETTINGS
@given(st.dictionaries(st.sampled_from(["A", "B", "C"]), st.integers(1, 120), min_size=1))
def test_splits_are_ordered_disjoint_and_complete(spark, sizes):
    from gridspark.operators import windows

    rows = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)) for k, n in sizes.items() for h in range(n)]
    out = windows.chronological_split(spark.createDataFrame(rows, "series_id STRING, ts TIMESTAMP_NTZ")).toPandas()
    assert len(out) == len(rows)
    order = {"train": 0, "val": 1, "test": 2}
    for _, g in out.sort_values("ts").groupby("series_id"):
        ranks = [order[s] for s in g["split"]]
        assert ranks == sorted(ranks)
