"""Ingestion and export jobs: clean demand, landed payloads, datasets and incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.functions.core import latest_per_key
from gridspark.operators import align, clean, day_ahead, evaluate, features, quality, windows
from gridspark.plans.common import demand_hourly, latest_weather_time, scalar, table, weather
from gridspark.session import cut_lineage, input_dir
from gridspark.sources import exports, payloads, readings, tables_io


def demand_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean hourly demand table (and the null-ts quarantine); return it read back."""
    out_dir = out_dir or input_dir(spark, "demand", data_dir)
    paths = readings.write_clean_hourly(spark, data_dir, out_dir)
    return readings.read_clean_hourly(spark, paths["hourly"])


def _incremental_payloads(spark: SparkSession, data_dir: str, out_dir: str, feed: str, parse, quarantine, keys):
    """Append the rows and the quarantine of payloads not seen before; return the merged table.

    Of several payloads for one key the latest fetch wins.  The batch counts once its log of
    payloads is complete, so a stopped run neither loses nor repeats any.
    """
    seen = tables_io.read_batches(spark, out_dir, tables_io.LOG, StructType().add("payload_id", "long"))
    landed = table(spark, data_dir, "landed_payloads").where(F.col("feed") == feed).join(seen, "payload_id", "left_anti")
    rows = parse(landed)
    if not landed.isEmpty():
        tables_io.append_batch(spark, out_dir, {"rows": rows, "quarantine": quarantine(landed)}, landed.select("payload_id"))
    merged = tables_io.read_batches(spark, out_dir, "rows", rows.schema).drop("batch")
    return latest_per_key(merged, keys, ["fetched_at", "payload_id"]).drop("fetched_at")


def daily_weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily weather payloads merged into the daily weather table, one row per site and day."""
    out_dir = out_dir or input_dir(spark, "daily_weather", data_dir)
    return _incremental_payloads(spark, data_dir, out_dir, "daily_weather", payloads.daily_weather_rows,
                                 payloads.daily_weather_quarantine, ["site_id", "ts"])


def generation_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generation payloads merged into the long monthly generation table."""
    out_dir = out_dir or input_dir(spark, "generation", data_dir)
    return _incremental_payloads(spark, data_dir, out_dir, "generation", payloads.generation_rows,
                                 payloads.generation_quarantine, ["entity_code", "date", "series"])


def current_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.current_weather_ingest(table(spark, data_dir, "landed_payloads"), table(spark, data_dir, "grid_sites"))


def weather_forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.weather_forecast_ingest(table(spark, data_dir, "landed_payloads"), table(spark, data_dir, "grid_sites"))


def export_hourly_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean hourly demand as CSV with a header; returns the folder read back."""
    path = out_dir or input_dir(spark, "export_hourly_csv", data_dir)
    exports.export_csv(demand_hourly(spark, data_dir), path)
    return exports.read_csv(spark, path, readings.HOURLY_SCHEMA)


METRICS_SCHEMA = ("series_id STRING, model STRING, n BIGINT, mae DOUBLE, rmse DOUBLE, mape DOUBLE, smape DOUBLE, "
                  "mae_pct DOUBLE, r2 DOUBLE, simple_accuracy DOUBLE, accuracy DOUBLE")


def export_metrics_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast metrics as JSON lines; returns the folder read back."""
    path = out_dir or input_dir(spark, "export_metrics_json", data_dir)
    pairs = evaluate.forecast_pairs(table(spark, data_dir, "submitted_forecasts"), demand_hourly(spark, data_dir))
    exports.export_json(evaluate.forecast_metrics(pairs), path)
    return exports.read_json(spark, path, METRICS_SCHEMA)


def regional_hourly_dataset(spark: SparkSession, data_dir: str, start=None, end=None, days: int = 1000,
                            out_dir: str | None = None) -> DataFrame:
    """Hourly demand spread from monthly energy, joined to station-weighted weather per entity.

    Default range: ``days`` days ending three days before the latest weather
    observation.  An empty result is an error; the dataset is written and read back.
    """
    if start is None or end is None:
        as_of = latest_weather_time(spark, data_dir)
        end_ts = F.timestamp_add("DAY", F.lit(-3), F.lit(as_of).cast("timestamp_ntz"))
        row = spark.range(1).select(F.timestamp_add("DAY", F.lit(-days), end_ts), end_ts).first()
        start, end = start or row[0], end or row[1]
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    monthly = clean.monthly_demand(table(spark, data_dir, "generation_monthly"), with_value=True)
    monthly = monthly.where(F.col("date").cast("timestamp_ntz").between(lo, hi))
    hourly = clean.disaggregate_monthly(monthly).where(F.col("ts").between(lo, hi))
    wx = align.weighted_weather(table(spark, data_dir, "grid_sites"), weather(spark, data_dir)).select(
        "entity_code", "ts", "temperature_2m", "relative_humidity", "wind_speed_10m")
    out = hourly.join(wx, ["entity_code", "ts"], "inner").na.drop()
    out = out.dropDuplicates(["entity_code", "ts"])
    out = cut_lineage(out)
    if out.isEmpty():  # the last good dataset stays
        raise ValueError("regional hourly dataset is empty for the requested range")
    path = out_dir or input_dir(spark, "regional_hourly", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_reading_upsert(spark: SparkSession, data_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Merge readings that arrived since the last run into the written hourly table.

    The first run builds the table from the readings received before ``cutoff`` (default: the first
    four fifths).  Every run then recomputes just the series with later arrivals and appends them as
    a batch; a series counts as its newest batch has it.  Each batch logs its series and the arrival
    time it covers, so a stopped run is simply done again and a rerun without arrivals writes nothing.
    """
    raw = table(spark, data_dir, "demand_readings")
    out_dir = out_dir or input_dir(spark, "demand_upsert", data_dir)
    log_schema = StructType().add("series_id", "string").add("received_before", "timestamp_ntz")

    def append(readings: DataFrame, series: DataFrame, before) -> None:
        log = series.select("series_id", F.lit(before).cast("timestamp_ntz").alias("received_before"))
        tables_io.append_batch(spark, out_dir, {"hourly": clean.clean_hourly_demand(readings)}, log)

    if not tables_io.batches(spark, out_dir):
        if cutoff is None:
            micros = scalar(raw.agg(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), 0.8)))
            cutoff = spark.range(1).select(F.timestamp_micros(F.lit(micros)).cast("timestamp_ntz")).first()[0]
        early = raw.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
        append(early, early.select("series_id").distinct(), cutoff)
    covered = scalar(tables_io.read_batches(spark, out_dir, tables_io.LOG, log_schema).agg(F.max("received_before")))
    # Readings without an arrival time can't be told from new ones, so their series are always redone.
    late = raw.where(F.coalesce(F.col("received_at") >= F.lit(covered).cast("timestamp_ntz"), F.lit(True)))
    touched = cut_lineage(late.select("series_id").distinct())
    if not touched.isEmpty():
        newest = scalar(raw.agg(F.max("received_at") + F.expr("INTERVAL 0.000001 SECOND")))
        append(raw.join(touched, "series_id", "left_semi"), touched, newest)
    log = tables_io.read_batches(spark, out_dir, tables_io.LOG, log_schema)
    newest_batch = log.groupBy("series_id").agg(F.max("batch").alias("batch"))
    hourly = tables_io.read_batches(spark, out_dir, "hourly", clean.clean_hourly_demand(raw).schema)
    return hourly.join(newest_batch, ["series_id", "batch"], "left_semi").drop("batch")


# ---------------------------------------------------------------------------
# Feature tables
# ---------------------------------------------------------------------------


def feature_matrix(weather_hours: DataFrame, demand: DataFrame | None, aligned: bool = False) -> DataFrame:
    """Calendar, holiday, cyclical and energy features, then demand lags and rolling
    statistics when demand is given, then weather rolling and interaction features.

    With ``aligned`` the rows already carry ``demand_mw`` and no join is needed.
    """
    df = features.calendar_features(weather_hours)
    df = features.holiday_features(df)
    df = features.cyclical_features(df)
    df = features.energy_features(df)
    if aligned:
        df = windows.aligned_demand_features(df)
    elif demand is not None:
        df = windows.demand_lags(df, demand)
        df = windows.demand_rolling(df, demand)
    df = windows.weather_rolling(df)
    return features.interaction_features(df)


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature matrix on the aligned hourly weather and demand of every site."""
    aligned = align.align_weather_demand(weather(spark, data_dir), demand_hourly(spark, data_dir))
    return feature_matrix(aligned, None, aligned=True)


def training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly training rows from daily weather payloads and clean demand.

    Quality checks are written beside the table; rows with any null are dropped.  The features have
    the names and meaning of those in ``forecast_table``.
    """
    landed, demand = table(spark, data_dir, "landed_payloads"), demand_hourly(spark, data_dir)
    report = quality.quality_report(table(spark, data_dir, "site_weather"), table(spark, data_dir, "demand_readings"), demand)
    report.write.mode("overwrite").parquet(out_dir or input_dir(spark, "training_quality", data_dir))
    return day_ahead.measured_features(demand, table(spark, data_dir, "grid_sites"), payloads.daily_weather_ingest(landed))


def day_ahead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features per site for training day-ahead models and for scoring the next 24 hours."""
    landed, sites = table(spark, data_dir, "landed_payloads"), table(spark, data_dir, "grid_sites")
    forecasts = payloads.weather_forecast_ingest(landed, sites).join(landed.select("payload_id", "fetched_at"), "payload_id")
    return day_ahead.day_ahead_features(demand_hourly(spark, data_dir), sites, forecasts)


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 hours of every site, ready to score with a model fitted on ``training_table``."""
    return day_ahead_features(spark, data_dir).where("row_use = 'score'").drop("row_use", "demand_mw", "is_filled")


def read_demand_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured hourly demand exported as CSV, read back as demand series and gap-filled.

    The CSV holds the clean table's measured hours only (interpolated hours left
    out), so reading it back fills them again from their neighbours.
    """
    path = input_dir(spark, "demand_csv", data_dir)
    measured = demand_hourly(spark, data_dir).where(~F.col("is_filled")).select("series_id", "ts", "demand_mw")
    exports.export_csv(measured, path)
    return readings.read_demand_csv(spark, path)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean hourly demand saved as a named processed table and loaded back."""
    from gridspark.sources import roundtrip

    root = input_dir(spark, "processed", data_dir)
    roundtrip.save_processed(demand_hourly(spark, data_dir), root, "demand_hourly")
    return roundtrip.load_processed(spark, root, "demand_hourly")


def time_range_filter(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Raw readings with start <= ts <= end (default: the last 30 days of readings), pushed to the scan."""
    raw = table(spark, data_dir, "demand_readings")
    if start is None or end is None:
        hi = scalar(raw.agg(F.max("ts")))
        lo = spark.range(1).select(F.timestamp_add("DAY", F.lit(-30), F.lit(hi).cast("timestamp_ntz"))).first()[0]
        start, end = start or lo, end or hi
    return clean.time_range_filter(raw, start, end)


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric model inputs of the full feature matrix, with keys and the demand target."""
    return clean.select_model_columns(all_features(spark, data_dir))


def series_head_tail(spark: SparkSession, data_dir: str, n: int = 720) -> DataFrame:
    """The last ``n`` hourly rows of each series (the history a forecaster sees)."""
    return clean.series_head_tail(demand_hourly(spark, data_dir), n)
