"""Demand readings: explicit-schema read, quarantine and the clean hourly table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.clean import clean_hourly_demand, null_ts_readings
from gridspark.tables import read_table

HOURLY_SCHEMA = "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, is_filled BOOLEAN"


def write_clean_hourly(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Ingest raw readings into the clean hourly table under ``out_dir``.

    Rows with a null ``ts`` are written to ``quarantine/`` with the reason; the
    clean table replaces any earlier output in ``hourly/``.  The result depends
    only on the input, so a rerun after a stop writes the same table.
    """
    readings = read_table(spark, data_dir, "demand_readings")
    quarantine = os.path.join(out_dir, "quarantine")
    hourly = os.path.join(out_dir, "hourly")
    null_ts_readings(readings).withColumn("reason", F.lit("null_ts")).write.mode("overwrite").parquet(quarantine)
    clean_hourly_demand(readings).write.mode("overwrite").parquet(hourly)
    return {"quarantine": quarantine, "hourly": hourly}


def read_clean_hourly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(path)


DEMAND_CSV_SCHEMA = "series_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE"


def read_demand_csv(spark: SparkSession, path: str, ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Demand series from CSV files with a header (series_id, ts, demand_mw), gaps filled.

    Read with an explicit schema (no inference).  Rows without a time or a value are dropped, then
    every hour between a series' first and last gets a row, interpolated by elapsed time.
    """
    from gridspark.operators.clean import fill_hourly_gaps

    df = (spark.read.schema(DEMAND_CSV_SCHEMA).option("header", "true").option("timestampNTZFormat", ts_format)
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    measured = df.where(F.col("ts").isNotNull() & ~F.isnan("demand_mw")).groupBy("series_id", "ts").agg(F.avg("demand_mw").alias("demand_mw"))
    return fill_hourly_gaps(measured).drop("is_filled")
