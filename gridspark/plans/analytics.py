"""Batch jobs of (spark, data_dir): cleaning, features, quality, mix, advice, economics, evaluation.

Each job reads the landed tables it needs from ``data_dir`` and returns a lazy
DataFrame; parameters default to values derived from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import advice, align, clean, economics, evaluate, features, feeds, load, mix, quality, summaries, windows
from gridspark.plans.common import (
    demand_hourly,
    latest_reading_time,
    latest_weather_time,
    scalar,
    table,
    weather,
    weather_date_range,
    weather_first_per_hour,
    weather_one_per_obs,
)
from gridspark.sources import payloads

# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def monthly_demand_mw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's monthly demand in TWh as average MW (730-hour months)."""
    return clean.monthly_demand_mw(table(spark, data_dir, "generation_monthly"))


def drop_incomplete_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weather rows only, first arrival per site and hour."""
    return clean.drop_incomplete_dedup(weather(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings averaged into every hour of each series' span, empty hours null."""
    return clean.resample_hourly(table(spark, data_dir, "demand_readings"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather gaps filled by time-weighted interpolation, with the count filled per row."""
    return clean.fill_missing(weather_one_per_obs(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand flagged outside 3 IQR of its series (exact quartiles)."""
    return clean.flag_outliers(demand_hourly(spark, data_dir)).select(
        "series_id", "ts", "demand_mw", "lower_bound", "upper_bound", "is_outlier")


def approx_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """As flag_outliers with sketch quartiles, for long series."""
    return clean.approx_outlier_flags(demand_hourly(spark, data_dir)).select(
        "series_id", "ts", "demand_mw", "q1", "q3", "lower_bound", "upper_bound", "is_outlier")


def daily_weather_rollup(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Hourly weather rolled up to the ten-measure daily layout (default: the whole observed range)."""
    if start is None or end is None:
        lo, hi = weather_date_range(spark, data_dir)
        start, end = start or lo, end or hi
    return clean.daily_weather_rollup(weather(spark, data_dir), start, end)


def default_weather_fill(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily weather for every site over a range, defaults where a site has none."""
    if start is None or end is None:
        lo, hi = weather_date_range(spark, data_dir)
        start, end = start or lo, end or hi
    return clean.default_weather_fill(table(spark, data_dir, "grid_sites"), weather(spark, data_dir), start, end)


def disaggregate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand energy spread over the hours of each month with a daily load shape."""
    return clean.disaggregate_monthly(clean.monthly_demand(table(spark, data_dir, "generation_monthly"), with_value=True))


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.enrich_locations(table(spark, data_dir, "grid_sites"))


# ---------------------------------------------------------------------------
# Alignment
# ---------------------------------------------------------------------------


def align_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.align_weather_demand(weather(spark, data_dir), demand_hourly(spark, data_dir))


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.align_by_position(weather(spark, data_dir), demand_hourly(spark, data_dir))


def weighted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.weighted_weather(table(spark, data_dir, "grid_sites"), weather(spark, data_dir))


# ---------------------------------------------------------------------------
# Features
# ---------------------------------------------------------------------------


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(demand_hourly(spark, data_dir).drop("is_filled"))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.holiday_features(demand_hourly(spark, data_dir).select("series_id", "ts"))


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = features.calendar_features(demand_hourly(spark, data_dir).select("series_id", "ts"))
    cyc = features.cyclical_features(cal)
    return cyc.select("series_id", "ts", *[f"{c}_{f}" for c in features.CYCLES for f in ("sin", "cos")])


def energy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["heating_degree", "cooling_degree", "temp_deviation", "heat_index", "humidity_deficit", "humidity_stress",
            "wind_power_potential", "solar_potential", "temp_humidity_interaction"]
    return features.energy_features(weather_one_per_obs(spark, data_dir)).select("obs_id", "site_id", "ts", *cols)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.interaction_features(weather_one_per_obs(spark, data_dir)).select(
        "obs_id", "site_id", "ts", "temp_hour_interaction", "temp_peak_interaction", "wind_cloud_interaction")


def apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.apparent_temperature(weather_one_per_obs(spark, data_dir)).select(
        "obs_id", "site_id", "ts", "heat_index", "heat_index_full", "wind_chill")


def weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weather_condition_label(weather_one_per_obs(spark, data_dir)).select(
        "obs_id", "site_id", "ts", "weather_condition")


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.season_labels(demand_hourly(spark, data_dir).select("series_id", "ts"))


# ---------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------


def _weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_first_per_hour(spark, data_dir).select("site_id", "ts")


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.demand_lags(_weather_keys(spark, data_dir), demand_hourly(spark, data_dir))


def demand_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.demand_rolling(_weather_keys(spark, data_dir), demand_hourly(spark, data_dir))


def weather_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = weather_first_per_hour(spark, data_dir).select("site_id", "ts", *windows.WEATHER_ROLLING_COLUMNS)
    out = windows.weather_rolling(hours)
    return out.drop(*windows.WEATHER_ROLLING_COLUMNS)


def moving_average(spark: SparkSession, data_dir: str, k: int = 24) -> DataFrame:
    return windows.moving_average(demand_hourly(spark, data_dir), k)


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.percent_change(table(spark, data_dir, "generation_monthly")).select(
        "entity_code", "series", "date", "generation_twh", "previous_twh", "pct_change")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.chronological_split(demand_hourly(spark, data_dir)).select("series_id", "ts", "split")


def sliding_sequences(spark: SparkSession, data_dir: str, input_length: int = 168, output_length: int = 24) -> DataFrame:
    return windows.sliding_sequences(align_weather_demand(spark, data_dir), input_length, output_length)


def multiscale_pooling(spark: SparkSession, data_dir: str, input_length: int = 168) -> DataFrame:
    return windows.multiscale_pooling(sliding_sequences(spark, data_dir, input_length), input_length)


def origin_lags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Demand values and means at the forecast origin (default: the latest reading time)."""
    as_of = as_of or latest_reading_time(spark, data_dir)
    return windows.origin_lags(demand_hourly(spark, data_dir), as_of)


# ---------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_weather(weather(spark, data_dir))


def validate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_demand(table(spark, data_dir, "demand_readings"))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    r = quality.unique_readings(table(spark, data_dir, "demand_readings")).select("series_id", "ts")
    return quality.check_completeness(r)


def seasonal_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.seasonal_consistency(demand_hourly(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-site quality table, written to ``out_dir`` (default: the shared folder) and read back."""
    from gridspark.session import input_dir

    readings = table(spark, data_dir, "demand_readings")
    report = quality.quality_report(weather(spark, data_dir), readings, demand_hourly(spark, data_dir))
    path = out_dir or input_dir(spark, "quality_report", data_dir)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------


def monthly_climatology(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = as_of or latest_weather_time(spark, data_dir)
    return summaries.monthly_climatology(table(spark, data_dir, "grid_sites"), weather(spark, data_dir), as_of)


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.demand_summary(demand_hourly(spark, data_dir), weather(spark, data_dir))


def monthly_average_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_average_demand(demand_hourly(spark, data_dir))


def peak_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.peak_heatmap(demand_hourly(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.forecast_summary(table(spark, data_dir, "submitted_forecasts"))


def current_conditions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = as_of or latest_weather_time(spark, data_dir)
    return summaries.current_conditions(table(spark, data_dir, "grid_sites"), weather(spark, data_dir), as_of)


def approx_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_demand_percentiles(demand_hourly(spark, data_dir))


def demand_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.demand_timeline(demand_hourly(spark, data_dir), table(spark, data_dir, "submitted_forecasts"),
                                     weather(spark, data_dir))


# ---------------------------------------------------------------------------
# Generation mix
# ---------------------------------------------------------------------------


def weather_energy_mix(spark: SparkSession, data_dir: str, water: float = mix.DEFAULT_WATER) -> DataFrame:
    return mix.weather_energy_mix(weather_one_per_obs(spark, data_dir), water)


def grid_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix.grid_constraints(weather_energy_mix(spark, data_dir))


def generation_mw(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix.generation_mw(demand_hourly(spark, data_dir), mix.hourly_mix(weather(spark, data_dir)))


def explain_mix(spark: SparkSession, data_dir: str, water: float = mix.DEFAULT_WATER) -> DataFrame:
    return mix.explain_mix(weather_one_per_obs(spark, data_dir), water)


def carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix.carbon_intensity(weather_energy_mix(spark, data_dir))


def mix_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix.mix_breakdown(weather_energy_mix(spark, data_dir))


def mix_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix.mix_2030(weather_energy_mix(spark, data_dir))


def latest_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix.latest_generation_mix(table(spark, data_dir, "generation_monthly"))


def fuel_trend(spark: SparkSession, data_dir: str, start=None) -> DataFrame:
    """Six main fuels per entity and month from ``start`` (default: the first reported month)."""
    g = table(spark, data_dir, "generation_monthly")
    start = start or scalar(g.agg(F.min("date")))
    return mix.fuel_trend(g, start)


# ---------------------------------------------------------------------------
# Advice
# ---------------------------------------------------------------------------


def consumer_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.consumer_advisories(weather_one_per_obs(spark, data_dir))


def attach_tips(spark: SparkSession, data_dir: str, season: str = "Summer") -> DataFrame:
    return advice.attach_tips(table(spark, data_dir, "accounts"), season)


def peak_alert(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Alert levels against the forecast peaks (default as_of: the latest issue time)."""
    f = table(spark, data_dir, "submitted_forecasts")
    as_of = as_of or scalar(f.agg(F.max("issued_at")))
    return advice.peak_alert(summaries.forecast_summary(f), as_of)


# ---------------------------------------------------------------------------
# Economics
# ---------------------------------------------------------------------------


def time_of_use_price(spark: SparkSession, data_dir: str, off_peak: bool = False) -> DataFrame:
    return economics.time_of_use_price(table(spark, data_dir, "account_usage"), table(spark, data_dir, "accounts"), off_peak)


def forecast_savings(spark: SparkSession, data_dir: str, customer_type: str = "residential") -> DataFrame:
    f = evaluate.latest_issue(table(spark, data_dir, "submitted_forecasts").where(F.col("predicted_mw").isNotNull()))
    y = evaluate.observed_hours(demand_hourly(spark, data_dir))
    rows = f.join(y, ["series_id", "target_ts"], "left").withColumnRenamed("y", "actual_mw")
    return economics.forecast_savings(rows, customer_type)


def carbon_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return economics.carbon_impact(demand_hourly(spark, data_dir), mix.hourly_mix(weather(spark, data_dir)))


def renewable_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = demand_hourly(spark, data_dir).select("series_id", "ts", "demand_mw")
    m = mix.hourly_mix(weather(spark, data_dir)).select(F.col("site_id").alias("series_id"), "ts", "solar", "wind", "hydro")
    return economics.renewable_benefit(d.join(m, ["series_id", "ts"], "inner"))


def peak_shaving_value(spark: SparkSession, data_dir: str, cap_quantile: float = 0.99) -> DataFrame:
    """Value of capping each series' monthly peak at its monthly 99th percentile.

    Per series and month: the original peak, the new peak (the cap) and the
    hours the cap would have to shave, valued as infrastructure plus operations.
    """
    d = demand_hourly(spark, data_dir).withColumn("month", F.date_format("ts", "yyyy-MM"))
    caps = d.groupBy("series_id", "month").agg(
        F.max("demand_mw").alias("original_peak_mw"),
        F.percentile_approx("demand_mw", cap_quantile, 10_000).alias("new_peak_mw"))
    hours = d.join(caps, ["series_id", "month"]).groupBy("series_id", "month").agg(
        F.count_if(F.col("demand_mw") > F.col("new_peak_mw")).alias("duration_hours"))
    return economics.peak_shaving_value(caps.join(hours, ["series_id", "month"]))


def tariff_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return economics.tariff_savings(table(spark, data_dir, "account_usage"))


# ---------------------------------------------------------------------------
# Evaluation of submitted forecasts
# ---------------------------------------------------------------------------


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_pairs(table(spark, data_dir, "submitted_forecasts"), demand_hourly(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.forecast_metrics(_pairs(spark, data_dir))


def accuracy_gate(spark: SparkSession, data_dir: str, threshold: float = 85.0) -> DataFrame:
    return evaluate.accuracy_gate(forecast_metrics(spark, data_dir), threshold)


def published_metrics(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                      priority: tuple[str, ...] = ("mdl-alpha", "mdl-beta")) -> DataFrame:
    """The accuracy figures to publish for every series."""
    return evaluate.published_metrics(_pairs(spark, data_dir), records, priority)


def mape_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.mape_by_hour(_pairs(spark, data_dir))


def mape_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.mape_by_season(_pairs(spark, data_dir))


def pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = evaluate.latest_issue(table(spark, data_dir, "submitted_forecasts"))
    return evaluate.pinball_loss(latest, demand_hourly(spark, data_dir))


def peak_weighted_loss(spark: SparkSession, data_dir: str, peak_weight: float = 2.0) -> DataFrame:
    return evaluate.peak_weighted_loss(_pairs(spark, data_dir), peak_weight)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.model_comparison(_pairs(spark, data_dir), table(spark, data_dir, "submitted_forecasts"))


# ---------------------------------------------------------------------------
# Further summaries
# ---------------------------------------------------------------------------


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-duration curve of each series and month from the clean hourly demand."""
    return summaries.load_duration_curve(demand_hourly(spark, data_dir))


def forecast_bias_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and absolute error of submitted forecasts by lead time."""
    return evaluate.forecast_bias_by_horizon(table(spark, data_dir, "submitted_forecasts"), demand_hourly(spark, data_dir))


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand response to temperature per site, on the aligned hourly weather and demand."""
    return summaries.weather_sensitivity(align.align_weather_demand(weather(spark, data_dir), demand_hourly(spark, data_dir)))


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's draw in the system's monthly peak hour, to share out capacity cost."""
    return load.coincident_peaks(demand_hourly(spark, data_dir))


def holiday_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far demand on holidays and in the festival season departs from matching hours."""
    return load.holiday_load_effect(demand_hourly(spark, data_dir))


def issue_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand history that each submitted forecast could see, against what it became."""
    return load.issue_time_history(table(spark, data_dir, "submitted_forecasts"), table(spark, data_dir, "demand_readings"))


def customer_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customer bills with missing meter hours estimated, under both tariffs."""
    return economics.customer_bills(table(spark, data_dir, "account_usage"), table(spark, data_dir, "accounts"))


def payload_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch lag and repeated fetches of the landed feeds."""
    return feeds.payload_freshness(table(spark, data_dir, "landed_payloads"))


def weather_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily weather requests to send again so that no site lacks a day."""
    landed = table(spark, data_dir, "landed_payloads")
    return feeds.weather_backfill_plan(landed, payloads.daily_weather_ingest(landed))
