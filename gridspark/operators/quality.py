"""Data-quality checks per series: physical limits, demand sanity, completeness, seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import epoch_seconds, hours_between, nan_to_null
from gridspark.operators.clean import unique_observations

# Physical limits (inclusive) of the validated weather measures.
WEATHER_LIMITS = {
    "temperature_2m": (-30.0, 55.0),
    "relative_humidity": (0.0, 100.0),
    "wind_speed_10m": (0.0, 50.0),
    "solar_radiation": (0.0, 12.0),
}
VIOLATION_NAMES = {
    "temperature_2m": "temperature_violations",
    "relative_humidity": "humidity_violations",
    "wind_speed_10m": "wind_violations",
    "solar_radiation": "solar_violations",
}
PASS_SCORE = 80.0
PASS_COMPLETENESS = 0.95


def validate_weather(weather: DataFrame) -> DataFrame:
    """Score each site by the share of values outside physical limits."""
    w = unique_observations(weather)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, (lo, hi) in WEATHER_LIMITS.items():
        aggs.append(F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(VIOLATION_NAMES[c]))
    out = w.groupBy("site_id").agg(*aggs)
    total = sum(F.col(n) for n in VIOLATION_NAMES.values())
    score = F.greatest(F.lit(0.0), 100.0 - 100.0 * total / F.col("rows"))
    return out.withColumn("score", score).withColumn("status", F.when(F.col("score") >= PASS_SCORE, "PASS").otherwise("FAIL"))


def unique_readings(readings: DataFrame) -> DataFrame:
    """Readings with a time, each reading_id once, NaN read as null."""
    return (readings.where(F.col("ts").isNotNull()).dropDuplicates(["reading_id"])
            .withColumn("demand_mw", nan_to_null("demand_mw")))


def validate_demand(readings: DataFrame) -> DataFrame:
    """Negatives, excess zeros and abrupt jumps per series, over raw readings.

    The forward fill is skew-safe: rows are windowed per (series, day), and the
    last value of earlier days is carried in from a small per-day table, so a
    hot series never lands in a single task.
    """
    # Copies of a reading share series and time, so they meet in the (series, day) layout the
    # window needs: one shuffle of the raw readings serves both the dedup and the window.
    r = (readings.where(F.col("ts").isNotNull())
         .select("series_id", "ts", "reading_id", nan_to_null("demand_mw").alias("v"), F.to_date("ts").alias("_day"))
         .repartition("series_id", "_day").dropDuplicates(["series_id", "_day", "reading_id"]))
    order = [F.col("ts"), F.col("reading_id")]
    in_day = Window.partitionBy("series_id", "_day").orderBy(*order)
    running = in_day.rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_ff", F.last("v", True).over(running))
    r = r.withColumn("_prev_ff", F.lag("_ff").over(in_day))
    last_of_day = r.groupBy("series_id", "_day").agg(
        F.max_by(F.col("v"), F.when(F.col("v").isNotNull(), F.struct(*order))).alias("_day_last"))
    carry = last_of_day.withColumn(
        "_carry", F.last("_day_last", True).over(
            Window.partitionBy("series_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    ).select("series_id", "_day", "_carry")
    r = r.join(carry, ["series_id", "_day"], "left")
    v = F.coalesce("_ff", "_carry")
    u = F.coalesce("_prev_ff", "_carry")
    jump = v.isNotNull() & u.isNotNull() & (
        ((u != 0) & (F.abs(v - u) / F.abs(u) > 0.5)) | ((u == 0) & (v != 0)))
    out = r.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("v") < 0).alias("negatives"),
        F.count_if(F.col("v") == 0).alias("zeros"),
        F.count_if(jump).alias("jumps"),
    )
    n = F.col("n")
    zero_pen = F.when(F.col("zeros") > 0.01 * n, 50.0 * F.col("zeros") / n).otherwise(F.lit(0.0))
    score = F.greatest(F.lit(0.0), 100.0 - 100.0 * F.col("negatives") / n - zero_pen - 100.0 * F.col("jumps") / n)
    return out.withColumn("score", score).withColumn("status", F.when(F.col("score") >= PASS_SCORE, "PASS").otherwise("FAIL"))


def check_completeness(points: DataFrame, key: str = "series_id") -> DataFrame:
    """Rows against the hourly grid from each key's first to last timestamp.

    Aggregates only (no spine): the grid size comes from first and last, and
    missing points from the distinct on-grid timestamps.
    """
    stats = points.groupBy(key).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                    F.count(F.lit(1)).alias("rows"))
    stats = stats.withColumn("expected", (F.floor(hours_between("last_ts", "first_ts")) + 1).cast("bigint"))
    distinct_ts = points.select(key, "ts").distinct()
    on_grid = distinct_ts.join(stats.select(key, "first_ts"), key).where(
        ((epoch_seconds("ts") - epoch_seconds("first_ts")) % 3600.0) == 0).groupBy(key).agg(
        F.count(F.lit(1)).alias("_on_grid"))
    out = stats.join(on_grid, key, "left")
    out = out.withColumn("completeness", F.col("rows") / F.col("expected")).withColumn(
        "missing_count", (F.col("expected") - F.coalesce("_on_grid", F.lit(0))).cast("bigint"))
    out = out.withColumn("status", F.when(F.col("completeness") >= PASS_COMPLETENESS, "PASS").otherwise("FAIL"))
    return out.select(key, "first_ts", "last_ts", "rows", "expected", "completeness", "missing_count", "status")


WINTER_MONTHS = [12, 1, 2]
SPRING_MONTHS = [4, 5, 6]


def seasonal_consistency(demand: DataFrame, key: str = "series_id") -> DataFrame:
    """WARNING when the mean of winter monthly means is below that of late spring."""
    monthly = demand.groupBy(key, F.month("ts").alias("m")).agg(F.avg("demand_mw").alias("mm"))
    out = monthly.groupBy(key).agg(
        F.avg(F.when(F.col("m").isin(WINTER_MONTHS), F.col("mm"))).alias("_w"),
        F.avg(F.when(F.col("m").isin(SPRING_MONTHS), F.col("mm"))).alias("_s"),
        F.count_if(F.col("m").isin(WINTER_MONTHS + SPRING_MONTHS)).alias("_k"),
    )
    complete = F.col("_k") == 6
    return out.select(
        key,
        F.when(complete, F.col("_w")).alias("winter_mean"),
        F.when(complete, F.col("_s")).alias("spring_mean"),
        F.when(~complete, "UNKNOWN").when(F.col("_w") < F.col("_s"), "WARNING").otherwise("PASS").alias("status"),
    )


def quality_report(weather: DataFrame, readings: DataFrame, demand_hourly: DataFrame) -> DataFrame:
    """One row per site: weather and demand scores, completeness of both, seasonal status."""
    vw = validate_weather(weather).select("site_id", F.col("score").alias("weather_score"),
                                          F.col("status").alias("weather_status"))
    vd = validate_demand(readings).select(F.col("series_id").alias("site_id"), F.col("score").alias("demand_score"),
                                          F.col("status").alias("demand_status"))
    obs = weather.dropDuplicates(["obs_id"]).select("site_id", "ts")
    cw = check_completeness(obs, "site_id").select("site_id", F.col("completeness").alias("weather_completeness"))
    cd = check_completeness(unique_readings(readings).select("series_id", "ts"), "series_id").select(
        F.col("series_id").alias("site_id"), F.col("completeness").alias("demand_completeness"))
    sc = seasonal_consistency(demand_hourly).select(F.col("series_id").alias("site_id"),
                                                   F.col("status").alias("seasonal_status"))
    # Series whose readings all lack a time have no score, but a row.
    ids = readings.select(F.col("series_id").alias("site_id")).distinct()
    out = vw.join(cw, "site_id", "full").join(ids, "site_id", "full").join(vd, "site_id", "left").join(cd, "site_id", "left").join(sc, "site_id", "left")
    out = out.select(
        "site_id",
        F.coalesce("weather_score", F.lit(0.0)).alias("weather_score"),
        F.coalesce("weather_status", F.lit("FAIL")).alias("weather_status"),
        F.coalesce("demand_score", F.lit(0.0)).alias("demand_score"),
        F.coalesce("demand_status", F.lit("FAIL")).alias("demand_status"),
        F.coalesce("weather_completeness", F.lit(0.0)).alias("weather_completeness"),
        F.coalesce("demand_completeness", F.lit(0.0)).alias("demand_completeness"),
        F.coalesce("seasonal_status", F.lit("UNKNOWN")).alias("seasonal_status"),
    )
    overall = (F.col("weather_score") + F.col("demand_score") + 100.0 * F.col("weather_completeness")
               + 100.0 * F.col("demand_completeness")) / 4.0
    return out.withColumn("overall_score", overall)
