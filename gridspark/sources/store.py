"""Model store: fitted coefficients, scaler statistics and metadata as Parquet tables."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gridspark.sources.tables_io import table_exists

COEFFICIENT_SCHEMA = "model STRING, group STRING, scale INT, feature_index INT, step INT, coef DOUBLE"


def coefficient_frame(model: str, betas: dict) -> pd.DataFrame:
    """Long-form coefficients from {group: {scale: beta}} or {group: beta}."""
    import numpy as np

    parts = []
    for group, value in betas.items():
        items = value.items() if isinstance(value, dict) else [(0, value)]
        for scale, beta in items:
            p, q = beta.shape
            parts.append(pd.DataFrame({
                "model": model, "group": group, "scale": int(scale),
                "feature_index": np.repeat(np.arange(p, dtype="int32"), q),
                "step": np.tile(np.arange(1, q + 1, dtype="int32"), p),
                "coef": beta.ravel().astype(float),
            }))
    if not parts:
        return pd.DataFrame({"model": pd.Series(dtype=str), "group": pd.Series(dtype=str), "scale": pd.Series(dtype="int32"),
                             "feature_index": pd.Series(dtype="int32"), "step": pd.Series(dtype="int32"),
                             "coef": pd.Series(dtype=float)})
    return pd.concat(parts, ignore_index=True)


def save_model(spark: SparkSession, root: str, name: str, coefficients: pd.DataFrame, scalers: DataFrame,
               metadata: dict) -> str:
    """Write a model under ``root/name``, replacing an earlier one of that name."""
    path = os.path.join(root, name)
    spark.createDataFrame(coefficients, COEFFICIENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(path, "coefficients"))
    scalers.write.mode("overwrite").parquet(os.path.join(path, "scalers"))
    meta = {**metadata, "name": name, "saved_at": datetime.now(timezone.utc).isoformat()}
    spark.createDataFrame([(name, json.dumps(meta, sort_keys=True))], "name STRING, metadata STRING").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(path, "metadata"))
    return path


def load_model(spark: SparkSession, root: str, name: str) -> dict:
    """Reload a stored model by name; a missing model is an error."""
    path = os.path.join(root, name)
    if not table_exists(spark, os.path.join(path, "metadata")):
        raise FileNotFoundError(f"no stored model named {name!r}")
    meta = json.loads(spark.read.parquet(os.path.join(path, "metadata")).first()["metadata"])
    return {
        "coefficients": spark.read.schema(COEFFICIENT_SCHEMA).parquet(os.path.join(path, "coefficients")),
        "scalers": spark.read.parquet(os.path.join(path, "scalers")),
        "metadata": meta,
    }


def betas_from(coefficients: DataFrame) -> dict:
    """{group: {scale: beta}} from stored long-form coefficients (small: feature-sized)."""
    import numpy as np

    pdf = coefficients.toPandas()
    out: dict = {}
    for (group, scale), part in pdf.groupby(["group", "scale"]):
        p, q = part["feature_index"].max() + 1, part["step"].max()
        beta = np.zeros((p, q))
        beta[part["feature_index"].to_numpy(), part["step"].to_numpy() - 1] = part["coef"].to_numpy()
        out.setdefault(group, {})[int(scale)] = beta
    return out
