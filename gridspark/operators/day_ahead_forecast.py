"""Day-ahead demand forecasts with bounds, for the next day and for past days.

An hour's forecast starts from the middle one of the values 24, 48 and 168 hours before.  A linear
correction, fitted per site, is added.  The bounds follow the errors of the last four weeks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import add_hours, epoch_seconds, hours_between
from gridspark.operators.day_ahead import LAGS, LEAD
from gridspark.operators.windows import chronological_split
from gridspark.session import cut_lineage, ship_package

ERROR_DAYS = 28
# Inputs beyond this share of the usual demand are taken as this share: single bad readings reach tenfold values.
INPUT_LIMIT = 0.5
PENALTY = 1.0
MODEL_SCHEMA = "site_id STRING, weights ARRAY<DOUBLE>, scale DOUBLE, rows BIGINT, fitted_until TIMESTAMP_NTZ"


def forecast_hours(features: DataFrame) -> DataFrame:
    """``features`` (of day-ahead forecasts) with the ``origin`` and ``step`` that forecast each hour.

    Origins are a site's last hour and every 24th hour before it.  ``is_test`` tells the hours of
    the split's last part; nothing is fitted on them.
    """
    last = F.max(F.when(F.col("row_use") == "train", F.col("ts"))).over(Window.partitionBy("site_id"))
    # Split beside the hours to come, so that the rows stay where their site is.
    is_test = F.when(F.col("row_use") == "train", F.col("split") == "test")
    rows = chronological_split(features.withColumn("_last", last), ["site_id", "row_use"]).withColumn("is_test", is_test).drop("split")
    step = F.pmod(hours_between("ts", "_last").cast("int") - 1, F.lit(LEAD)) + 1
    return rows.withColumn("step", step).withColumn("origin", add_hours("ts", -F.col("step"))).drop("_last")


def model_inputs(hours: DataFrame) -> DataFrame:
    """``hours`` with the ``base`` of each forecast, the site's ``scale`` and the ``inputs`` of the correction."""
    lags = [F.col(f"demand_lag_{n}h") for n in LAGS]
    level = F.percentile(F.when(~F.col("is_test"), F.abs("demand_mw")), 0.5).over(Window.partitionBy("site_id"))
    found = F.array_sort(F.array_compact(F.array(*lags)))
    middle = F.when(F.size(found) > 0, F.get(found, F.floor(F.size(found) / 2).cast("int")))
    rows = hours.withColumn("scale", level).withColumns({
        "base": middle, "scale": F.when(F.col("scale") > 0, F.col("scale")).otherwise(1.0)})

    def share(change):
        within = F.greatest(F.lit(-INPUT_LIMIT), F.least(F.lit(INPUT_LIMIT), change / F.col("scale")))
        return F.coalesce(within, F.lit(0.0))

    day, week = share(lags[0] - F.col("base")), share(lags[2] - F.col("base"))
    weekday = F.weekday("ts")
    # Yesterday was another kind of day on Saturdays, Sundays and Mondays.
    other = weekday.isin(0, 5, 6).cast("double")
    warmer = F.col("temperature") - F.lag("temperature", LEAD).over(Window.partitionBy("site_id").orderBy("ts"))
    inputs = [day, share(lags[1] - F.col("base")), week, other * day, other * week,
              share(F.col("demand_mean_24h") - F.col("demand_mean_168h")), share(F.col("demand_mean_168h") - F.col("base")),
              F.coalesce(warmer, F.lit(0.0)) / 10.0, *[(weekday == k).cast("double") for k in range(7)],
              (F.col("is_holiday") + F.col("is_festival_season")).cast("double")]
    return rows.withColumn("inputs", F.array(*inputs))


def _fit_site(rows: pd.DataFrame) -> pd.DataFrame:
    """The correction with the least absolute error, by reweighted least squares."""
    x, y = np.vstack(rows["inputs"]), rows["target"].to_numpy()
    weights, share = np.zeros(x.shape[1]), np.ones(len(y))
    for _ in range(30):
        weights = np.linalg.solve((x * share[:, None]).T @ x + PENALTY * np.eye(x.shape[1]), x.T @ (share * y))
        share = 1.0 / np.maximum(np.abs(y - x @ weights), 1e-3)
    return pd.DataFrame({"site_id": rows["site_id"].iloc[:1], "weights": [weights.tolist()], "scale": rows["scale"].iloc[:1],
                         "rows": len(rows), "fitted_until": rows["ts"].max()})


def fit(rows: DataFrame) -> DataFrame:
    """One correction per site, from the measured hours before its first test hour.

    A task holds the hours that one site spans.
    """
    ship_package(rows.sparkSession)
    known = rows.where((F.col("row_use") == "train") & ~F.col("is_filled") & ~F.col("is_test") & F.col("base").isNotNull())
    known = known.select("site_id", "ts", "inputs", "scale", ((F.col("demand_mw") - F.col("base")) / F.col("scale")).alias("target"))
    return known.groupBy("site_id").applyInPandas(_fit_site, MODEL_SCHEMA)


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Forecasts with 10% and 90% quantiles for the last hour of every site and its measured test origins.

    Without a fitted correction the base is the forecast, and without that the value at the origin.
    Without past errors the bounds are the forecast itself.
    """
    added = F.aggregate(F.zip_with("inputs", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    scored = rows.join(model.select("site_id", "weights"), "site_id", "left").select(
        "site_id", "origin", "step", "ts", "is_test", F.when(~F.col("is_filled"), F.col("demand_mw")).alias("actual_mw"),
        (F.col("base") + F.coalesce(added, F.lit(0.0)) * F.col("scale")).alias("predicted_mw"))
    last = Window.partitionBy("site_id")
    origins = rows.where("row_use = 'train'").withColumn("_last", F.max("ts").over(last)).where(
        (F.col("step") == LEAD) & (F.col("is_test") & ~F.col("is_filled") | (F.col("ts") == F.col("_last")))).select(
        "site_id", F.col("ts").alias("origin"), F.col("demand_mw").alias("at_origin"))
    # The errors of the four weeks before an origin, found where the site's hours are: no error is copied to later origins.
    weeks = last.orderBy(F.floor(epoch_seconds("origin") / 3600)).rangeBetween(-ERROR_DAYS * LEAD, -LEAD)
    scored = scored.withColumn("spread", F.percentile(F.col("actual_mw") - F.col("predicted_mw"), [0.1, 0.9]).over(weeks))
    # What follows a test origin is a test hour itself or still to come.
    scored = scored.where(F.coalesce("is_test", F.lit(True)))
    predicted = F.coalesce("predicted_mw", "at_origin")
    low, high = F.coalesce(F.col("spread")[0], F.lit(0.0)), F.coalesce(F.col("spread")[1], F.lit(0.0))
    return scored.join(origins, ["site_id", "origin"]).select(
        "site_id", "origin", "step", "ts", predicted.alias("predicted_mw"), (predicted + F.least(low, F.lit(0.0))).alias("lower_mw"),
        (predicted + F.greatest(high, F.lit(0.0))).alias("upper_mw"), "actual_mw")


def prepare(features: DataFrame) -> DataFrame:
    """The rows that ``fit`` and ``predict`` take, written once."""
    return cut_lineage(model_inputs(forecast_hours(features)).select(
        "site_id", "ts", "row_use", "demand_mw", "is_filled", "is_test", "origin", "step", "base", "scale", "inputs"))
