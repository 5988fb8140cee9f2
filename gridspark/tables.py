"""Explicit schemas of the landed tables and a reader that applies them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridspark.session import prepare

SCHEMAS: dict[str, str] = {
    "grid_sites": (
        "site_id STRING, site_name STRING, entity_code STRING, lat DOUBLE, lon DOUBLE, station_weight DOUBLE, "
        "base_demand DOUBLE, temp_coef DOUBLE, humid_coef DOUBLE, wind_coef DOUBLE, base_temp DOUBLE, "
        "temp_range DOUBLE, base_humidity DOUBLE, base_wind DOUBLE, commissioned_on DATE, updated_at TIMESTAMP_NTZ"
    ),
    "demand_readings": (
        "reading_id BIGINT, series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, source STRING, "
        "received_at TIMESTAMP_NTZ"
    ),
    "site_weather": (
        "obs_id BIGINT, site_id STRING, ts TIMESTAMP_NTZ, temperature_2m DOUBLE, relative_humidity DOUBLE, "
        "wind_speed_10m DOUBLE, wind_speed_50m DOUBLE, solar_radiation DOUBLE, cloud_cover DOUBLE, "
        "precipitation DOUBLE, surface_pressure DOUBLE"
    ),
    "generation_monthly": (
        "entity_code STRING, date DATE, series STRING, is_aggregate_series BOOLEAN, generation_twh DOUBLE, "
        "share_of_generation_pct DOUBLE, published_at TIMESTAMP_NTZ"
    ),
    "landed_payloads": (
        "payload_id BIGINT, feed STRING, site_id STRING, entity_code STRING, request_start DATE, "
        "request_end DATE, fetched_at TIMESTAMP_NTZ, http_status INT, payload STRING"
    ),
    "accounts": "account_id BIGINT, site_id STRING, customer_type STRING, appliance STRING, opened_on DATE",
    "account_usage": "usage_id BIGINT, account_id BIGINT, ts TIMESTAMP_NTZ, kwh DOUBLE",
    "submitted_forecasts": (
        "forecast_id BIGINT, series_id STRING, model STRING, issued_at TIMESTAMP_NTZ, target_ts TIMESTAMP_NTZ, "
        "predicted_mw DOUBLE, lower_mw DOUBLE, upper_mw DOUBLE"
    ),
    "training_log": (
        "run_id STRING, model STRING, series_id STRING, epoch INT, train_loss DOUBLE, val_loss DOUBLE, "
        "params STRING, logged_at TIMESTAMP_NTZ"
    ),
}

# The eight hourly weather measures, in table order.
WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity",
    "wind_speed_10m",
    "wind_speed_50m",
    "solar_radiation",
    "cloud_cover",
    "precipitation",
    "surface_pressure",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: a Parquet file or folder named after it."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (no inference)."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
