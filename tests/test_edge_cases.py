"""Rows at the edges of what the jobs promise (made up here)."""

import datetime as dt
import json

from pyspark.sql.types import StructType

from gridspark.operators import quality, windows
from gridspark.sources import payloads
from gridspark.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def landed(spark, name, rows):
    """A landed table with the given values; other columns are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_change_from_zero_to_a_missing_value_is_unknown(spark):
    rows = [{"entity_code": "E", "series": "Coal", "date": dt.date(2024, m, 1), "generation_twh": v, "published_at": T0}
            for m, v in enumerate([0.0, None, 0.0, 5.0], 1)]
    found = windows.percent_change(landed(spark, "generation_monthly", rows)).orderBy("date").collect()
    assert [r.pct_change for r in found] == [None, None, None, 0.0]


def test_a_series_without_any_time_has_a_quality_row(spark):
    readings = landed(spark, "demand_readings", [{"reading_id": 1, "series_id": "S", "ts": None, "demand_mw": 1.0, "source": "ami", "received_at": T0}])
    demand = spark.createDataFrame([], "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, is_filled BOOLEAN")
    row, = quality.quality_report(landed(spark, "site_weather", []), readings, demand).collect()
    assert (row.site_id, row.demand_score, row.demand_status, row.overall_score) == ("S", 0.0, "FAIL", 0.0)


def test_a_null_in_a_forecast_array_stays_null(spark):
    daily = {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [10, None], "temperature_2m_min": [4, 5],
             "relative_humidity_2m_max": [None, 70], "wind_speed_10m_max": [None]}
    rows = [{"payload_id": 1, "feed": "weather_forecast", "site_id": "S", "http_status": 200, "payload": json.dumps({"daily": daily}),
             "request_start": T0.date(), "request_end": T0.date(), "fetched_at": T0}]
    found = payloads.weather_forecast_ingest(landed(spark, "landed_payloads", rows), landed(spark, "grid_sites", [])).orderBy("day_index").collect()
    assert [(r.temperature, r.humidity, r.wind_speed) for r in found] == [(7.0, None, None), (None, 70, 10.0)]
