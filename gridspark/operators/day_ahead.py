"""Hourly features for day-ahead forecasts, under the same names for training and for scoring.

Everything a row holds beside its own demand was known 24 hours earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import add_hours, nan_to_null
from gridspark.operators.align import PROFILE_DEFAULTS, seasonal_estimate_columns
from gridspark.operators.features import calendar_features, holiday_features
from gridspark.operators.feeds import FILL_VALUE

LEAD = 24
LAGS = [24, 48, 168]
MEANS = [24, 168]
CALENDAR = ["hour", "day_of_week", "month", "is_weekend", "is_peak_hour", "is_holiday", "is_festival_season"]
PAST = [f"demand_lag_{n}h" for n in LAGS] + [f"demand_mean_{n}h" for n in MEANS]
WEATHER = ["temperature", "humidity", "wind_speed"]


def demand_features(demand: DataFrame, sites: DataFrame) -> DataFrame:
    """Past demand and calendar of every hour of demand (``train``) and of the next 24 (``score``).

    ``demand`` has no gaps.  Values that would reach before a site's first hour are null.
    """
    past = demand.withColumnRenamed("series_id", "site_id").join(sites.select("site_id"), "site_id", "left_semi")
    past = past.select("site_id", "ts", F.lit("train").alias("row_use"), "demand_mw", "is_filled")
    ahead = past.groupBy("site_id").agg(F.max("ts").alias("last")).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(LEAD))))
    ahead = ahead.select("site_id", add_hours("last", "step"), F.lit("score"), F.lit(None).cast("double"), F.lit(None).cast("boolean"))
    by_time = Window.partitionBy("site_id").orderBy("ts")
    rows = past.union(ahead).withColumns({f"demand_lag_{n}h": F.lag("demand_mw", n).over(by_time) for n in LAGS})
    for n in MEANS:
        window = by_time.rowsBetween(-LEAD - n + 1, -LEAD)
        rows = rows.withColumn(f"demand_mean_{n}h", F.when(F.count("ts").over(window) == n, F.avg("demand_mw").over(window)))
    return holiday_features(calendar_features(rows)).select("site_id", "ts", "row_use", "demand_mw", "is_filled", *PAST, *CALENDAR)


def day_ahead_features(demand: DataFrame, sites: DataFrame, forecasts: DataFrame) -> DataFrame:
    """``demand_features`` with the weather that was forecast for each hour a day before.

    ``forecasts`` are daily weather forecasts with their ``fetched_at``.  Hours without one take the
    site's usual weather of the month; no row is dropped.
    """
    rows = demand_features(demand, sites)
    # All forecasts of a site and day, by fetch; each hour takes the last one fetched in time.
    fetched = F.struct("fetched_at", "payload_id", (-F.col("day_index")).alias("order"), *WEATHER)
    known = forecasts.groupBy("site_id", "date").agg(F.collect_list(fetched).alias("known"))
    latest = F.array_max(F.filter("known", lambda x: x["fetched_at"] <= add_hours("ts", F.lit(-LEAD))))
    profile = sites.select("site_id", *[F.coalesce(nan_to_null(k), F.lit(v)).alias(k) for k, v in PROFILE_DEFAULTS.items()])
    usual = seasonal_estimate_columns(F.month("ts"), *[F.col(k) for k in PROFILE_DEFAULTS])
    joined = rows.withColumn("date", F.to_date("ts")).join(known, ["site_id", "date"], "left").withColumn("latest", latest).join(profile, "site_id")
    return joined.select(*rows.columns, *[F.when(F.col("latest").isNull(), usual[c]).otherwise(F.col("latest")[c]).alias(c) for c in WEATHER])


def measured_features(demand: DataFrame, sites: DataFrame, daily: DataFrame) -> DataFrame:
    """The ``train`` rows of ``demand_features`` with the weather measured on their day.

    A day's weather holds for all its hours.  Rows that lack any value are dropped, filled hours too.
    """
    def present(name):
        return F.when(nan_to_null(name) != FILL_VALUE, F.col(name))

    weather = daily.select("site_id", F.to_date("ts").alias("date"), present("temperature_2m").alias("temperature"),
                           F.rint(present("relative_humidity")).cast("int").alias("humidity"), (present("wind_speed_10m") * 3.6).alias("wind_speed"))
    rows = demand_features(demand, sites).where((F.col("row_use") == "train") & ~F.col("is_filled"))
    return rows.withColumn("date", F.to_date("ts")).join(weather, ["site_id", "date"]).select("site_id", "ts", "demand_mw", *PAST, *CALENDAR, *WEATHER).na.drop()
