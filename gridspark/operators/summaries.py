"""Per-series summaries: climatology, headline statistics, heatmaps and timelines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.calendar import day_of_week
from gridspark.functions.core import nan_to_null
from gridspark.functions.weather import cooling_degree, heating_degree
from gridspark.operators.align import weather_hours
from gridspark.operators.clean import unique_observations
from gridspark.operators.evaluate import latest_issue

CLIMATE_MEASURES = ["temperature_2m", "relative_humidity", "wind_speed_10m", "solar_radiation"]


def monthly_climatology(sites: DataFrame, weather: DataFrame, as_of, years: int = 5) -> DataFrame:
    """Mean weather by calendar month over the full years before ``as_of``'s year.

    Sites of the site table without observations in the window get a default
    sinusoidal climate.
    """
    end = F.trunc(F.lit(as_of).cast("date"), "year")
    start = F.add_months(end, -12 * years)
    # Copies of an observation have one time, so the range comes first and prunes the scan.
    w = unique_observations(weather.where((F.col("ts") >= start.cast("timestamp_ntz")) & (F.col("ts") < end.cast("timestamp_ntz"))))
    observed = w.groupBy("site_id", F.month("ts").alias("month")).agg(
        *[F.avg(m).alias(m) for m in CLIMATE_MEASURES]).withColumn("is_default", F.lit(False))
    missing = sites.select("site_id").distinct().join(observed.select("site_id").distinct(), "site_id", "left_anti")
    months = missing.select("site_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    s = F.sin(2.0 * math.pi * F.col("month") / 12.0)
    defaults = months.select("site_id", "month", (15.0 + 10.0 * s).alias("temperature_2m"),
                             (60.0 + 15.0 * s).alias("relative_humidity"), F.lit(5.0).alias("wind_speed_10m"),
                             (4.0 + 2.0 * s).alias("solar_radiation"), F.lit(True).alias("is_default"))
    return observed.unionByName(defaults)


def demand_summary(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Latest, mean, extremes, spread and count per series, plus the site's mean temperature."""
    s = demand.groupBy("series_id").agg(
        F.max_by("demand_mw", "ts").alias("latest_mw"),
        F.avg("demand_mw").alias("mean_mw"),
        F.max("demand_mw").alias("max_mw"),
        F.min("demand_mw").alias("min_mw"),
        F.stddev_samp("demand_mw").alias("std_mw"),
        F.count(F.lit(1)).alias("rows"),
    )
    t = unique_observations(weather).groupBy(F.col("site_id").alias("series_id")).agg(
        F.avg("temperature_2m").alias("mean_temperature"))
    out = s.join(t, "series_id", "left")
    pct = F.when(F.col("mean_mw") != 0, (F.col("latest_mw") - F.col("mean_mw")) / F.col("mean_mw") * 100.0)
    return out.withColumn("pct_vs_mean", pct).select(
        "series_id", "latest_mw", "mean_mw", "max_mw", "min_mw", "std_mw", "rows", "mean_temperature", "pct_vs_mean")


def monthly_average_demand(demand: DataFrame) -> DataFrame:
    return demand.groupBy("series_id", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.avg("demand_mw").alias("avg_demand_mw"), F.count(F.lit(1)).alias("hours"))


def peak_heatmap(demand: DataFrame) -> DataFrame:
    """Mean demand by weekday (rows) and hour of day (24 columns) per series."""
    d = demand.withColumn("_h", F.hour("ts"))
    wide = d.groupBy("series_id", day_of_week("ts").alias("day_of_week")).pivot("_h", list(range(24))).agg(F.avg("demand_mw"))
    return wide.select("series_id", "day_of_week", *[F.col(str(h)).alias(f"hour_{h}") for h in range(24)])


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Mean, peak and minimum of each model's latest issue per series."""
    keys = ["series_id", "model"]
    latest = forecasts.groupBy(*keys).agg(F.max("issued_at").alias("issued_at"))
    rows = forecasts.join(latest, keys + ["issued_at"], "inner")
    p = F.col("predicted_mw")
    return rows.groupBy(*keys, "issued_at").agg(
        F.avg(p).alias("mean_mw"), F.max(p).alias("peak_mw"), F.min(p).alias("min_mw"), F.count(p).alias("hours"),
        F.min_by("target_ts", F.when(p.isNotNull(), F.struct(-p, F.col("target_ts")))).alias("peak_ts"))


# Conditions reported when a site has no recent observation.
DEFAULT_CONDITIONS = {"temperature_2m": 20.0, "relative_humidity": 60.0, "wind_speed_10m": 5.0}


def current_conditions(sites: DataFrame, weather: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Latest observation per site in (as_of - lookback, as_of], else fixed defaults."""
    t_end = F.lit(as_of).cast("timestamp_ntz")
    t_start = F.timestamp_add("DAY", F.lit(-lookback_days), t_end)
    w = weather.where((F.col("ts") > t_start) & (F.col("ts") <= t_end)).select(
        "site_id", "ts", "obs_id", *[nan_to_null(c).alias(c) for c in DEFAULT_CONDITIONS])
    latest = w.groupBy("site_id").agg(F.max_by(F.struct("ts", *DEFAULT_CONDITIONS.keys()),
                                               F.struct(F.col("ts"), -F.col("obs_id"))).alias("r"))
    j = sites.select("site_id").join(latest, "site_id", "left")
    found = F.col("r").isNotNull()
    t = F.col("r.temperature_2m")
    return j.select(
        "site_id", F.col("r.ts").alias("ts"),
        *[F.when(found, F.col(f"r.{c}")).otherwise(F.lit(v)).alias(c) for c, v in DEFAULT_CONDITIONS.items()],
        F.when(found, heating_degree(t)).otherwise(F.lit(0.0)).alias("heating_degree"),
        F.when(found, cooling_degree(t)).otherwise(F.lit(0.0)).alias("cooling_degree"),
        (~found).alias("is_default"),
    )


def approx_demand_percentiles(demand: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per series from a mergeable quantile sketch."""
    q = F.percentile_approx("demand_mw", [0.5, 0.9, 0.99], accuracy)
    out = demand.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("series_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def demand_timeline(demand: DataFrame, forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """History and each model's latest forecast on one hourly axis, with bounds and temperature.

    Bounds default to the forecast itself when a model gives none.
    """
    hist = demand.select("series_id", "ts", F.lit("history").alias("kind"), F.lit(None).cast("string").alias("model"),
                         F.col("demand_mw").alias("value_mw"), F.lit(None).cast("double").alias("lower_mw"),
                         F.lit(None).cast("double").alias("upper_mw"))
    f = latest_issue(forecasts).where(F.col("predicted_mw").isNotNull())
    fc = f.select("series_id", F.col("target_ts").alias("ts"), F.lit("forecast").alias("kind"), "model",
                  F.col("predicted_mw").alias("value_mw"), F.coalesce("lower_mw", "predicted_mw").alias("lower_mw"),
                  F.coalesce("upper_mw", "predicted_mw").alias("upper_mw"))
    temp = weather_hours(weather).select(F.col("site_id").alias("series_id"), "ts",
                                         nan_to_null("temperature_2m").alias("temperature_2m"))
    return hist.unionByName(fc).join(temp, ["series_id", "ts"], "left")


def load_duration_curve(demand: DataFrame) -> DataFrame:
    """Hourly demand of each series and month in descending order, with exceedance.

    ``rank`` 1 is the month's peak hour; ``exceedance_pct`` is the share of the
    month's hours at or above that demand.  The window holds one series-month
    (at most 744 rows).
    """
    from pyspark.sql import Window

    d = demand.withColumn("month", F.date_format("ts", "yyyy-MM"))
    w = Window.partitionBy("series_id", "month")
    # Values equal to a micro-MW are ties: ranked by time, with one exceedance.
    level = F.round("demand_mw", 6).desc()
    d = d.withColumns({"rank": F.row_number().over(w.orderBy(level, F.col("ts").asc())),
                       "exceedance_pct": 100.0 * F.cume_dist().over(w.orderBy(level))})
    return d.select("series_id", "month", "rank", "ts", "demand_mw",
                    F.col("exceedance_pct"))


COOLING_BASE = 21.0
HEATING_BASE = 18.0


def weather_sensitivity(aligned: DataFrame) -> DataFrame:
    """Per site, the least-squares slope of hourly demand on temperature above the cooling
    base (21 C) and below the heating base (18 C), with the hours behind each slope."""
    # The feed's fill value and temperatures beyond -50 to 60 C are no measurements.
    t = F.when(F.col("temperature_2m").between(-50, 60), nan_to_null("temperature_2m"))
    hot, cold = t > COOLING_BASE, t < HEATING_BASE
    return aligned.groupBy("site_id").agg(
        F.regr_slope(F.when(hot, F.col("demand_mw")), F.when(hot, t)).alias("cooling_slope_mw_per_c"),
        F.count_if(hot & F.col("demand_mw").isNotNull()).alias("cooling_hours"),
        F.regr_slope(F.when(cold, F.col("demand_mw")), F.when(cold, t)).alias("heating_slope_mw_per_c"),
        F.count_if(cold & F.col("demand_mw").isNotNull()).alias("heating_hours"),
    )
