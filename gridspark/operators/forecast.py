"""Heuristic daily forecast, scaling statistics and forecast roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import hours_between, nan_to_null, trunc_long, round_half_even
from gridspark.operators.align import PROFILE_DEFAULTS, seasonal_estimate_columns
from gridspark.operators.windows import chronological_split

WEEKEND_FACTOR = 0.88
MIN_FORECAST_MW = 500
# Band and confidence for the first, second and later forecast days.
BANDS = [0.08, 0.12, 0.15]
CONFIDENCES = [92, 88, 85]


def recent_mean(demand: DataFrame, as_of, rows: int = 7) -> DataFrame:
    """Mean of each series' last ``rows`` hourly values before the day after ``as_of``."""
    cutoff = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    hist = demand.where(F.col("ts") < cutoff)
    w = Window.partitionBy("series_id").orderBy(F.col("ts").desc())
    return hist.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= rows).groupBy("series_id").agg(
        F.avg("demand_mw").alias("b"))


def heuristic_forecast(demand: DataFrame, sites: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily demand per site for the ``days`` days after ``as_of``.

    Recent mean, a weekend factor and the seasonal weather estimate weighted by the
    site's coefficients.  Bands and confidence are fixed per horizon day; they are
    not statistical intervals.
    """
    b = recent_mean(demand, as_of)
    prof = sites.select("site_id", *[nan_to_null(c).alias(c) for c in ("temp_coef", "humid_coef", "wind_coef")],
                        *[F.coalesce(nan_to_null(k), F.lit(v)).alias(k) for k, v in PROFILE_DEFAULTS.items()])
    prof = prof.where(F.col("temp_coef").isNotNull() & F.col("humid_coef").isNotNull() & F.col("wind_coef").isNotNull())
    prof = prof.withColumnRenamed("site_id", "series_id")
    j = b.join(prof, "series_id", "inner")
    j = j.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("i"))
    j = j.withColumn("date", F.date_add(F.lit(as_of).cast("date"), F.col("i") + 1))
    wx = seasonal_estimate_columns(F.month("date"), F.col("base_temp"), F.col("temp_range"), F.col("base_humidity"),
                                   F.col("base_wind"))
    j = j.withColumns(wx)
    weekend = F.when(F.weekday("date") >= 5, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    raw = (F.col("b") * weekend + (F.col("temperature") - 25.0) * F.col("temp_coef") / 10.0
           + (F.col("humidity") - 60.0) * F.col("humid_coef") / 10.0 - F.col("wind_speed") * F.col("wind_coef") / 10.0)
    j = j.withColumn("demand_mw", F.greatest(F.lit(MIN_FORECAST_MW).cast("bigint"), round_half_even(raw, 0).cast("bigint")))
    i = F.col("i")
    band = F.when(i == 0, BANDS[0]).when(i == 1, BANDS[1]).otherwise(BANDS[2])
    conf = F.when(i == 0, CONFIDENCES[0]).when(i == 1, CONFIDENCES[1]).otherwise(CONFIDENCES[2])
    mw = F.col("demand_mw").cast("double")
    return j.select(
        "series_id", "date", "demand_mw",
        trunc_long(mw * (1.0 - band)).alias("lower_bound"),
        trunc_long(mw * (1.0 + band)).alias("upper_bound"),
        conf.cast("int").alias("confidence"),
        trunc_long("b").alias("historical_avg"),
        "temperature", "humidity", "wind_speed", "weather_condition",
    )


def daily_forecast_rollup(forecasts: DataFrame, demand: DataFrame, days: int = 2) -> DataFrame:
    """Each submitted hourly issue rolled up to daily values with fixed 5% bounds.

    A day without predictions takes the mean of the series' history before the issue.
    """
    issue_keys = ["series_id", "model", "issued_at"]
    w = Window.partitionBy(*issue_keys)
    f = forecasts.withColumn("_start", F.min("target_ts").over(w))
    f = f.withColumn("day_index", F.floor(hours_between("target_ts", "_start") / 24.0).cast("int"))
    daily = f.groupBy(*issue_keys, "day_index").agg(F.avg("predicted_mw").alias("_mean"))
    issues = forecasts.select(*issue_keys).distinct()
    grid = issues.select(*issue_keys, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_index"))
    hist = mean_before(demand, issues.select("series_id", "issued_at").distinct(), "issued_at", "_hist")
    out = grid.join(daily, issue_keys + ["day_index"], "left").join(hist, ["series_id", "issued_at"], "left")
    mw = F.coalesce(F.col("_mean"), F.col("_hist"))
    out = out.withColumn("demand_mw", trunc_long(mw))
    d = F.col("demand_mw").cast("double")
    return out.select(*issue_keys, "day_index", "demand_mw", trunc_long(d * 1.05).alias("upper_bound"),
                      trunc_long(d * 0.95).alias("lower_bound"), F.lit(95).alias("confidence"))


def mean_before(demand: DataFrame, points: DataFrame, at: str, out: str) -> DataFrame:
    """Mean of each series' demand strictly before each point in time (an as-of lookup).

    Running sums over the hourly rows and the points are interleaved in one
    window per series, instead of joining every point to all earlier hours.
    """
    d = demand.select("series_id", F.col("ts").alias("_t"), F.lit(1).alias("_kind"), "demand_mw", F.lit(None).cast(points.schema[at].dataType).alias(at))
    q = points.select("series_id", F.col(at).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("double").alias("demand_mw"), F.col(at))
    w = Window.partitionBy("series_id").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    u = d.unionByName(q).withColumns({"_s": F.sum("demand_mw").over(w), "_n": F.count("demand_mw").over(w)})
    return u.where(F.col("_kind") == 0).select("series_id", at, F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias(out))


SCALED_COLUMNS = ["temperature_2m", "relative_humidity", "wind_speed_10m", "demand_mw"]


def scaler_statistics(df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS, key: str = "site_id") -> DataFrame:
    """Per key and column: mean and population deviation over training rows (long form).

    A zero or undefined deviation is stored as 1 so scaling divides by 1.
    """
    train = df.where(F.col("split") == "train")
    long = train.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("v"))
                                                 for c in columns])).alias("_c")).select(key, "_c.column", "_c.v")
    stats = long.groupBy(key, "column").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("_sd"))
    sd = F.col("_sd")
    return stats.select(key, "column", "mean", F.when(sd.isNull() | (sd == 0), 1.0).otherwise(sd).alias("scale"))


def apply_scaling(split: DataFrame, stats: DataFrame, columns: Sequence[str] = SCALED_COLUMNS,
                  key: str = "site_id") -> DataFrame:
    """(x - mean) / scale per key and column with stored statistics; nulls (and NaN) stay null."""
    wide = stats.groupBy(key).pivot("column", list(columns)).agg(F.first(F.struct("mean", "scale")))
    j = split.join(wide.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns]), key, "left")
    return j.select(key, "ts", "split", *[
        ((nan_to_null(c) - F.coalesce(F.col(f"_s_{c}.mean"), F.lit(0.0))) / F.coalesce(F.col(f"_s_{c}.scale"), F.lit(1.0))).alias(c)
        for c in columns])


def scale_features(aligned: DataFrame, columns: Sequence[str] = SCALED_COLUMNS, key: str = "site_id",
                   train: float = 0.7, val: float = 0.15) -> tuple[DataFrame, DataFrame]:
    """Standardise with per-key training statistics; returns (scaled rows, statistics)."""
    split = chronological_split(aligned, [key], train, val)
    stats = scaler_statistics(split, columns, key)
    return apply_scaling(split, stats, columns, key), stats


def inverse_scale(scaled: DataFrame, stats: DataFrame, value: str, column: str = "demand_mw", key: str = "site_id",
                  out: str | None = None) -> DataFrame:
    """Map scaled values back to original units with the stored statistics of ``column``."""
    s = stats.where(F.col("column") == column).select(key, "mean", "scale")
    j = scaled.join(s, key, "left")
    return j.withColumn(out or value, F.col(value) * F.col("scale") + F.col("mean")).drop("mean", "scale")
