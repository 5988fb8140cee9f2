"""Cleaning: deduplication, hourly resampling, gap filling, outliers and rollups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import (
    add_hours,
    day_start,
    epoch_seconds,
    first_arrival,
    hour_start,
    hours_between,
    latest_per_key,
    nan_to_null,
)
from gridspark.tables import WEATHER_MEASURES


# ---------------------------------------------------------------------------
# Demand readings
# ---------------------------------------------------------------------------

def null_ts_readings(readings: DataFrame) -> DataFrame:
    """Readings that cannot be placed in time; they go to quarantine."""
    return readings.where(F.col("ts").isNull())


def hourly_latest_means(readings: DataFrame) -> DataFrame:
    """Hourly mean of the latest value of each reading time, per series.

    Readings are shuffled once, by (series, hour): that layout serves both the
    latest-arrival pick per reading time and the hourly mean, and it spreads a
    series with very many readings over as many tasks as it has hours.
    """
    r = readings.where(F.col("ts").isNotNull()).select(
        "series_id", "ts", hour_start("ts").alias("_hour"), nan_to_null("demand_mw").alias("demand_mw"),
        "received_at", "reading_id").repartition("series_id", "_hour")
    picked = r.groupBy("series_id", "_hour", "ts").agg(
        F.max_by(F.col("demand_mw"), F.struct("received_at", "reading_id")).alias("demand_mw"))
    return picked.where(F.col("demand_mw").isNotNull()).groupBy("series_id", "_hour").agg(
        F.avg("demand_mw").alias("demand_mw")).withColumnRenamed("_hour", "ts")


def fill_hourly_gaps(hourly: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "demand_mw") -> DataFrame:
    """Give every hour between a key's first and last observed hour a row.

    Each observed hour emits itself plus the missing hours up to the next observed
    hour, linearly interpolated by elapsed time.  Only gap-sized arrays are built,
    and the window is partitioned by key over hourly rows, so per-task work is
    bounded by the hours a series spans, not by its raw reading count.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    nxt = hourly.select(
        *keys,
        "ts",
        F.col(value).alias("_v"),
        F.lead("ts").over(w).alias("_nts"),
        F.lead(value).over(w).alias("_nv"),
    )
    gap = F.coalesce(hours_between("_nts", "ts").cast("int"), F.lit(1))
    expanded = nxt.select(*keys, "ts", "_v", "_nv", gap.alias("_gap"), F.explode(F.sequence(F.lit(0), gap - 1)).alias("_k"))
    return expanded.select(
        *keys,
        add_hours("ts", "_k").alias("ts"),
        F.when(F.col("_k") == 0, F.col("_v"))
        .otherwise(F.col("_v") + (F.col("_nv") - F.col("_v")) * F.col("_k") / F.col("_gap"))
        .alias(value),
        (F.col("_k") > 0).alias("is_filled"),
    )


def clean_hourly_demand(readings: DataFrame) -> DataFrame:
    """Raw readings to one gap-filled hourly row per series.

    Columns: series_id, ts (hour start), demand_mw, is_filled.
    """
    return fill_hourly_gaps(hourly_latest_means(readings))


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Mean of raw readings per left-closed hour, every hour from first to last.

    No deduplication: every row counts.  Empty hours appear with a null mean and
    zero readings.
    """
    r = readings.where(F.col("ts").isNotNull()).select("series_id", "ts", nan_to_null("demand_mw").alias("v"))
    hourly = r.groupBy("series_id", hour_start("ts").alias("ts")).agg(
        F.avg("v").alias("demand_mw"), F.count("v").alias("readings")
    )
    w = Window.partitionBy("series_id").orderBy("ts")
    hourly = hourly.withColumn("_nts", F.lead("ts").over(w))
    gap = F.coalesce(hours_between("_nts", "ts").cast("int"), F.lit(1))
    expanded = hourly.select("series_id", "ts", "demand_mw", "readings", F.explode(F.sequence(F.lit(0), gap - 1)).alias("_k"))
    return expanded.select(
        "series_id",
        add_hours("ts", "_k").alias("ts"),
        F.when(F.col("_k") == 0, F.col("demand_mw")).alias("demand_mw"),
        F.when(F.col("_k") == 0, F.col("readings")).otherwise(F.lit(0)).cast("bigint").alias("readings"),
    )


# ---------------------------------------------------------------------------
# Outliers
# ---------------------------------------------------------------------------

def _with_bounds(df: DataFrame, q1, q3, keys, value, factor) -> DataFrame:
    w = Window.partitionBy(*keys)
    out = df.withColumns({"q1": q1.over(w), "q3": q3.over(w)})
    iqr = F.col("q3") - F.col("q1")
    out = out.withColumns({"lower_bound": F.col("q1") - factor * iqr, "upper_bound": F.col("q3") + factor * iqr})
    v = F.col(value)
    return out.withColumn(
        "is_outlier", F.coalesce((v < F.col("lower_bound")) | (v > F.col("upper_bound")), F.lit(False))
    )


def flag_outliers(df: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "demand_mw", factor: float = 3.0) -> DataFrame:
    """Flag values strictly outside [Q1 - factor*IQR, Q3 + factor*IQR] per key.

    Quartiles are exact with linear interpolation between order statistics.
    Partitioned by key only; the hourly input is already partitioned that way.
    """
    out = _with_bounds(df, F.percentile(value, 0.25), F.percentile(value, 0.75), keys, value, factor)
    return out.drop("q1", "q3")


def approx_outlier_flags(df: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "demand_mw",
                         factor: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """As ``flag_outliers`` with streaming-sketch quartiles (rank error at most 1/accuracy)."""
    return _with_bounds(df, F.percentile_approx(value, 0.25, accuracy), F.percentile_approx(value, 0.75, accuracy),
                        keys, value, factor)


# ---------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------

def weather_nan_to_null(weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    return weather.withColumns({m: nan_to_null(m) for m in measures if m in weather.columns})


def unique_observations(weather: DataFrame) -> DataFrame:
    """Rows equal in obs_id are copies: keep one, NaN read as null."""
    return weather_nan_to_null(weather.dropDuplicates(["obs_id"]))


def first_observation_per_hour(weather: DataFrame) -> DataFrame:
    """One row per (site_id, ts): the smallest obs_id (first arrival)."""
    return first_arrival(weather, ["site_id", "ts"], ["obs_id"])


def drop_incomplete_dedup(weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Drop rows with any missing measure, then keep the first arrival per site and hour."""
    complete = weather
    for m in measures:
        complete = complete.where(F.col(m).isNotNull() & ~F.isnan(m))
    return first_observation_per_hour(complete)


def fill_missing(weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES, keys: Sequence[str] = ("site_id",),
                 order: Sequence[str] = ("ts", "obs_id")) -> DataFrame:
    """Fill each measure's gaps by linear interpolation in elapsed time.

    Edges take the nearest value.  Backward neighbours come from a reversed running
    frame, not a frame ending at ``unboundedFollowing`` (which is quadratic).
    """
    fwd = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    t = epoch_seconds("ts")
    df = weather_nan_to_null(weather, measures)
    prev = {f"_p_{m}": F.last(F.when(F.col(m).isNotNull(), F.struct(t.alias("t"), F.col(m).alias("v"))), True).over(fwd) for m in measures}
    df = df.withColumns(prev)
    nxt = {f"_n_{m}": F.last(F.when(F.col(m).isNotNull(), F.struct(t.alias("t"), F.col(m).alias("v"))), True).over(bwd) for m in measures}
    df = df.withColumns(nxt)
    filled = {}
    for m in measures:
        p, n = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        interp = (
            F.when(p.isNotNull() & n.isNotNull(),
                   F.when(n["t"] == p["t"], p["v"]).otherwise(p["v"] + (n["v"] - p["v"]) * (t - p["t"]) / (n["t"] - p["t"])))
            .when(p.isNotNull(), p["v"])
            .otherwise(n["v"])
        )
        filled[m] = F.coalesce(F.col(m), interp)
    count = sum((F.col(m).isNull() & F.col(f"_p_{m}").isNotNull() | F.col(m).isNull() & F.col(f"_n_{m}").isNotNull()).cast("int") for m in measures)
    df = df.withColumn("filled_count", count).withColumns(filled)
    return df.drop(*prev.keys(), *nxt.keys())


DAILY_COLUMNS = [
    "temperature_2m", "temperature_max", "temperature_min", "relative_humidity", "wind_speed_10m",
    "wind_speed_50m", "solar_radiation", "precipitation", "cloud_cover", "surface_pressure",
]

# Fixed values for the daily measures that hourly observations do not carry.
ROLLUP_CONSTANTS = {"solar_radiation": 5.0, "precipitation": 0.0, "cloud_cover": 30.0, "surface_pressure": 1013.0}

# Daily weather imputed for a site with no observations in range.
DEFAULT_DAILY_WEATHER = {
    "temperature_2m": 25.0, "temperature_max": 30.0, "temperature_min": 20.0, "relative_humidity": 60.0,
    "wind_speed_10m": 5.0, "wind_speed_50m": 7.5, "solar_radiation": 5.0, "precipitation": 0.0,
    "cloud_cover": 30.0, "surface_pressure": 1013.0,
}


def daily_weather_rollup(weather: DataFrame, start, end) -> DataFrame:
    """Hourly site weather to daily rows in the ten-measure daily layout."""
    # Copies of an observation have one time, so the range comes first and prunes the scan.
    first, after = F.lit(start).cast("date"), F.date_add(F.lit(end).cast("date"), 1)
    w = unique_observations(weather.where((F.col("ts") >= first.cast("timestamp_ntz")) & (F.col("ts") < after.cast("timestamp_ntz"))))
    daily = w.groupBy("site_id", day_start("ts").alias("ts")).agg(
        F.avg("temperature_2m").alias("temperature_2m"),
        F.avg("relative_humidity").alias("relative_humidity"),
        F.avg("wind_speed_10m").alias("wind_speed_10m"),
    )
    daily = daily.withColumns({
        "temperature_max": F.col("temperature_2m") + 5.0,
        "temperature_min": F.col("temperature_2m") - 5.0,
        "wind_speed_50m": F.col("wind_speed_10m") * 1.5,
        **{k: F.lit(v) for k, v in ROLLUP_CONSTANTS.items()},
    })
    return daily.select("site_id", "ts", *DAILY_COLUMNS)


def default_weather_fill(sites: DataFrame, weather: DataFrame, start, end) -> DataFrame:
    """Daily weather for every site over a range, imputing defaults where none is observed."""
    observed = daily_weather_rollup(weather, start, end).withColumn("is_imputed", F.lit(False))
    missing = sites.select("site_id").distinct().join(observed.select("site_id").distinct(), "site_id", "left_anti")
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d")
    imputed = missing.select("site_id", days).select(
        "site_id", F.col("d").cast("timestamp_ntz").alias("ts"),
        *[F.lit(DEFAULT_DAILY_WEATHER[c]).alias(c) for c in DAILY_COLUMNS], F.lit(True).alias("is_imputed"),
    )
    return observed.unionByName(imputed)


# ---------------------------------------------------------------------------
# Generation and monthly demand
# ---------------------------------------------------------------------------

def latest_generation(generation: DataFrame) -> DataFrame:
    """One row per (entity_code, date, series): the latest published revision."""
    return latest_per_key(generation, ["entity_code", "date", "series"], ["published_at"])


def monthly_demand(generation: DataFrame, with_value: bool = False) -> DataFrame:
    """Monthly demand energy in TWh per entity: the latest ``Demand`` revision.

    ``with_value`` takes the latest revision that has a value, so a later null one hides nothing.
    """
    d = generation.where((F.col("series") == "Demand") & (F.col("generation_twh").isNotNull() | F.lit(not with_value)))
    d = latest_per_key(d.select("entity_code", "date", "generation_twh", "published_at"), ["entity_code", "date"], ["published_at"])
    return d.select("entity_code", "date", F.col("generation_twh").alias("demand_twh"))


def monthly_demand_mw(generation: DataFrame, hours_per_month: float = 730.0) -> DataFrame:
    """Monthly TWh to average MW, using a fixed month length of 730 hours."""
    return monthly_demand(generation).withColumn("demand_mw", F.col("demand_twh") * 1_000_000.0 / hours_per_month)


def daily_load_shape(hour_peaks: Sequence[int] = (9, 19), base: float = 0.5, amplitude: float = 0.3, width: float = 50.0) -> list[float]:
    """Hourly load factors for hours 0..23, scaled to mean 1."""
    raw = [base + amplitude * sum(math.exp(-((h - p) ** 2) / width) for p in hour_peaks) for h in range(24)]
    mean = sum(raw) / 24.0
    return [v / mean for v in raw]


def disaggregate_monthly(monthly: DataFrame, shape: Sequence[float] | None = None) -> DataFrame:
    """Spread monthly TWh over the month's hours with a daily load shape.

    Input columns entity_code, date (first of month), demand_twh.  The monthly
    energy is conserved: the hourly MW of a month sum to TWh x 1e6.
    """
    shape = list(shape) if shape is not None else daily_load_shape()
    m = monthly.where(F.col("demand_twh").isNotNull())
    days = F.dayofmonth(F.last_day("date"))
    hours = m.select("entity_code", "date", "demand_twh", days.alias("_days"),
                     F.explode(F.sequence(F.lit(0), days * 24 - 1)).alias("_k"))
    factor = F.element_at(F.array(*[F.lit(v) for v in shape]), (F.col("_k") % 24) + 1)
    return hours.select(
        "entity_code",
        add_hours(F.col("date").cast("timestamp_ntz"), "_k").alias("ts"),
        (F.col("demand_twh") * 1_000_000.0 * factor / (F.col("_days") * 24.0)).alias("demand_mw"),
    )


# ---------------------------------------------------------------------------
# Sites
# ---------------------------------------------------------------------------

def enrich_locations(sites: DataFrame) -> DataFrame:
    """Coordinate validity and the nominal UTC offset from longitude (NaN counts as missing)."""
    sites = sites.withColumns({"lat": nan_to_null("lat"), "lon": nan_to_null("lon")})
    valid = F.coalesce(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180), F.lit(False))
    offset = F.bround(F.col("lon") / 15.0, 0).cast("int")
    return sites.select(
        "site_id", "lat", "lon", valid.alias("is_valid"), offset.alias("utc_offset_hours"),
        F.when(offset.isNotNull(), F.format_string("UTC%+d", offset)).alias("timezone"),
    )


def time_range_filter(df: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Rows with start <= ts <= end; on a Parquet scan the bounds become pushed filters."""
    return df.where(F.col(ts).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def select_model_columns(df: DataFrame, target: str = "demand_mw", keys: Sequence[str] = ("site_id", "ts")) -> DataFrame:
    """Keys, the numeric feature columns and the target; a missing target is an error."""
    from pyspark.sql.types import NumericType

    if target not in df.columns:
        raise ValueError(f"target column {target!r} is missing")
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in (target, *keys)]
    return df.select(*[k for k in keys if k in df.columns], *numeric, target)


def series_head_tail(df: DataFrame, n: int, last: bool = True, keys: Sequence[str] = ("series_id",), ts: str = "ts") -> DataFrame:
    """The first or last ``n`` rows of each series in time order."""
    order = F.col(ts).desc() if last else F.col(ts).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
