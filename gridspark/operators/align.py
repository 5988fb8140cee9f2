"""Joins of weather and demand, station weighting and weather estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import nan_to_null, round_half_even
from gridspark.functions.weather import weather_condition
from gridspark.operators.clean import first_observation_per_hour

ALIGNED_WEATHER = [
    "temperature_2m", "relative_humidity", "wind_speed_10m", "wind_speed_50m", "solar_radiation",
    "cloud_cover", "precipitation", "surface_pressure",
]


def weather_hours(weather: DataFrame) -> DataFrame:
    """Site weather reduced to one row per (site_id, ts), the first arrival."""
    return first_observation_per_hour(weather)


def align_weather_demand(weather: DataFrame, demand: DataFrame) -> DataFrame:
    """Inner join of hourly weather and hourly demand on site and exact timestamp."""
    w = weather_hours(weather).select("site_id", "ts", *ALIGNED_WEATHER)
    d = demand.select(F.col("series_id").alias("site_id"), "ts", "demand_mw")
    return w.join(d, ["site_id", "ts"], "inner")


def align_by_position(weather: DataFrame, demand: DataFrame) -> DataFrame:
    """Pair the i-th weather row with the i-th demand row for sites with no shared timestamp.

    A fallback that pairs unrelated times on purpose; sites with any exact match
    are left out.
    """
    w = weather_hours(weather).select("site_id", "ts", "temperature_2m", "relative_humidity", "wind_speed_10m")
    d = demand.select(F.col("series_id").alias("site_id"), F.col("ts").alias("demand_ts"), "demand_mw")
    matched = w.join(d.withColumnRenamed("demand_ts", "ts"), ["site_id", "ts"], "left_semi").select("site_id").distinct()
    w = w.join(matched, "site_id", "left_anti")
    d = d.join(matched, "site_id", "left_anti")
    wp = w.withColumn("position", F.row_number().over(Window.partitionBy("site_id").orderBy("ts")).cast("bigint"))
    dp = d.withColumn("position", F.row_number().over(Window.partitionBy("site_id").orderBy("demand_ts")).cast("bigint"))
    return wp.join(dp, ["site_id", "position"], "inner").select(
        "site_id", "ts", "demand_ts", "position", "temperature_2m", "relative_humidity", "wind_speed_10m", "demand_mw")


def stations(sites: DataFrame) -> DataFrame:
    """Sites that carry a weather station weight for their grid entity."""
    return sites.where(F.col("entity_code").isNotNull() & F.col("station_weight").isNotNull()).select(
        "site_id", "entity_code", F.col("station_weight").alias("weight"))


def weighted_weather(sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Per entity and hour, the weight-summed temperature, humidity and wind.

    Missing stations and missing values add 0 and the sum is not divided by the
    weights; ``normalized_temperature`` divides by the weights actually present.
    The station table is a dimension (one row per site) joined to hourly rows.
    """
    w = weather_hours(weather).select("site_id", "ts", *[nan_to_null(c).alias(c) for c in
                                                         ("temperature_2m", "relative_humidity", "wind_speed_10m")])
    j = w.join(stations(sites), "site_id", "inner")
    wt = F.col("weight")
    agg = j.groupBy("entity_code", "ts").agg(
        F.sum(wt * F.coalesce("temperature_2m", F.lit(0.0))).alias("temperature_2m"),
        F.sum(wt * F.coalesce("relative_humidity", F.lit(0.0))).alias("relative_humidity"),
        F.sum(wt * F.coalesce("wind_speed_10m", F.lit(0.0))).alias("wind_speed_10m"),
        F.sum(wt).alias("weight_sum"),
        F.sum(F.when(F.col("temperature_2m").isNotNull(), wt)).alias("_tw"),
    )
    return agg.withColumn("normalized_temperature", F.try_divide("temperature_2m", "_tw")).drop("_tw")


# Climate profile defaults for a site whose profile value is missing.
PROFILE_DEFAULTS = {"base_temp": 25.0, "temp_range": 10.0, "base_humidity": 55.0, "base_wind": 10.0}


def seasonal_estimate_columns(month, base_temp, temp_range, base_humidity, base_wind) -> dict:
    """Temperature, humidity, wind (km/h) and condition from a climate profile and month."""
    temperature = round_half_even(base_temp + temp_range * F.sin((month - 3) * (math.pi / 6.0)), 1)
    hum = base_humidity + F.when(month.between(5, 8), F.lit(20.0)).otherwise(F.lit(0.0))
    humidity = F.least(F.lit(100), F.greatest(F.lit(20), round_half_even(hum, 0).cast("int")))
    wind = round_half_even(base_wind, 1)
    return {
        "temperature": temperature,
        "humidity": humidity,
        "wind_speed": wind,
        "weather_condition": weather_condition(humidity, wind),
    }


def seasonal_weather_estimate(sites: DataFrame, start, end) -> DataFrame:
    """Daily weather per site over start..end estimated from its profile and the month."""
    days = sites.select("site_id", *[F.coalesce(nan_to_null(k), F.lit(v)).alias(k) for k, v in PROFILE_DEFAULTS.items()],
                        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    cols = seasonal_estimate_columns(F.month("date"), F.col("base_temp"), F.col("temp_range"),
                                     F.col("base_humidity"), F.col("base_wind"))
    return days.select("site_id", "date", *[c.alias(k) for k, c in cols.items()])
