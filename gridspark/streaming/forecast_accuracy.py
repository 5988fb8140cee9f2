"""Forecast accuracy kept current while forecasts and readings arrive as streams.

Two streaming aggregations keep the latest forecast per (series, model,
target hour) and the winning reading per (series, ts) in the state store.
Each micro-batch appends its updated rows to point tables and recomputes the
metrics of exactly the series it touched, replacing their rows in the metrics
table (an updating sink).  A revised forecast or corrected reading replaces
its earlier contribution, however late it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.core import latest_per_key
from gridspark.operators.evaluate import forecast_metrics
from gridspark.sources import tables_io
from gridspark.streaming.hourly_demand import hourly_from_points, latest_points
from gridspark.session import cut_lineage
from gridspark.streaming.sources import read_stream, state_dir, use_rocksdb_state


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    win = F.max_by(F.struct("predicted_mw", "issued_at", "forecast_id"), F.struct("issued_at", "forecast_id"))
    return forecasts.groupBy("series_id", "model", "target_ts").agg(win.alias("w")).select(
        "series_id", "model", "target_ts", "w.predicted_mw", "w.issued_at", "w.forecast_id")


BUCKETS = 64
METRICS_SCHEMA = ("series_id STRING, model STRING, n BIGINT, mae DOUBLE, rmse DOUBLE, mape DOUBLE, smape DOUBLE, "
                  "mae_pct DOUBLE, r2 DOUBLE, simple_accuracy DOUBLE, accuracy DOUBLE")


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_bucket", tables_io.bucket_of(["series_id"], BUCKETS))


def metrics_for(spark: SparkSession, forecast_points: str, reading_points: str, series: DataFrame) -> DataFrame:
    """forecast_metrics of the given series from the stored points (only their buckets are read)."""
    touched = _with_bucket(series)

    def of(path):
        if not tables_io.table_exists(spark, path):
            return None
        stored = spark.read.parquet(path).join(F.broadcast(touched.select("_bucket").distinct()), "_bucket", "left_semi")
        return stored.join(touched.select("series_id"), "series_id", "left_semi").drop("_bucket")

    f, r = of(forecast_points), of(reading_points)
    if f is None or r is None:
        return None
    f = latest_per_key(f.drop("batch_id"), ["series_id", "model", "target_ts"], ["issued_at", "forecast_id"])
    f = f.where(F.col("predicted_mw").isNotNull())
    y = hourly_from_points(r.drop("batch_id")).where(F.col("readings") > 0).select(
        "series_id", F.col("hour_start").alias("target_ts"), F.col("demand_mw").alias("y"))
    pairs = f.join(y, ["series_id", "target_ts"]).withColumn("p", F.col("predicted_mw"))
    return forecast_metrics(pairs)


def run_forecast_accuracy_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    use_rocksdb_state(spark)
    root = root or state_dir(spark, "forecast_accuracy", data_dir)
    fpoints, rpoints = os.path.join(root, "forecast_points"), os.path.join(root, "reading_points")
    metrics_path = os.path.join(root, "metrics")

    def sink_for(points_path):
        def sink(batch: DataFrame, batch_id: int) -> None:
            # The micro-batch is used twice: materialise it once in the shared checkpoint folder.
            batch = cut_lineage(batch)
            if batch.isEmpty():
                return
            _with_bucket(batch.withColumn("batch_id", F.lit(batch_id))).write.mode("append").partitionBy(
                "_bucket").parquet(points_path)
            touched = batch.select("series_id").distinct()
            m = metrics_for(spark, fpoints, rpoints, touched)
            if m is not None:
                tables_io.replace_groups(spark, metrics_path, m, "series_id", groups=touched)
        return sink

    streams = [
        ("forecasts", latest_forecasts(read_stream(spark, data_dir, "submitted_forecasts")), fpoints),
        ("readings", latest_points(read_stream(spark, data_dir, "demand_readings")), rpoints),
    ]
    for name, df, path in streams:
        q = (df.writeStream.outputMode("update").foreachBatch(sink_for(path))
             .option("checkpointLocation", os.path.join(root, "checkpoint", name))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return metrics_path


def forecast_accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (series, model) forecast metrics after both streams have fully arrived."""
    path = run_forecast_accuracy_stream(spark, data_dir)
    return tables_io.read_table_without_buckets(spark, path, METRICS_SCHEMA)
