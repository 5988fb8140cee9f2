"""Named processed tables: overwrite and reload."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridspark.sources.tables_io import table_exists


def save_processed(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the table ``name`` under ``root``, replacing an earlier version."""
    path = os.path.join(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def load_processed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table ``name`` under ``root``, or None when it was never written."""
    path = os.path.join(root, name)
    return spark.read.parquet(path) if table_exists(spark, path) else None
