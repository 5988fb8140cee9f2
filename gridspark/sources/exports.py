"""Writers of result tables as CSV and JSON lines, with exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Quotes are doubled inside quoted fields, and text is written and read exactly (Spark's
# CSV writer trims surrounding spaces by default).
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "escape": '"',
               "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header line, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write JSON lines with every column as a key (nulls written as null)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)
