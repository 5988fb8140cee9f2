"""Model jobs: fit, score, store and evaluate the forecasters over every site."""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import align, evaluate, forecast, models
from gridspark.plans.common import demand_hourly, latest_reading_date, table, weather, weather_first_per_hour
from gridspark.session import cut_lineage, input_dir
from gridspark.sources import exports, store

HYBRID_FIRST_STAGE_WEIGHT = float(np.exp(0.7) / (np.exp(0.7) + np.exp(0.3)))
KEYS = ["site_id", "origin", "step"]


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Stored models of the data under ``data_dir``."""
    return input_dir(spark, "models", data_dir)


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.align_weather_demand(weather(spark, data_dir), demand_hourly(spark, data_dir))


def _fit_and_store(spark: SparkSession, data_dir: str, name: str, model: models.Forecaster):
    """Stretches of the aligned rows, scaler statistics, and the coefficients fitted on them, which are stored as ``name``."""
    data, stats = models.demand_stretches(_aligned(spark, data_dir))
    return data, stats, _store_fit(spark, data_dir, name, model, data, stats)


def _store_fit(spark, data_dir, name, model, data, stats):
    betas = models.fit(data, model)
    store.save_model(spark, model_root(spark, data_dir), name, store.coefficient_frame(name, {k: b for k, b in betas.items() if not k.endswith("early")}),
                     stats, {"kind": name, "measures": model.measures, "pool_sizes": model.pools, "input_length": model.input_length,
                             "output_length": model.output_length, "group": "target and the week before which its training ends"})
    return betas


def multiscale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate forecaster averaging one predictor per pooling scale; every test origin scored."""
    model = models.multiscale()
    data, _, betas = _fit_and_store(spark, data_dir, "multiscale", model)
    return models.score(data, model, betas)


def scale_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pooling scale's own forecast (MW) at every test origin and step."""
    model = models.multiscale()
    data, _, betas = _fit_and_store(spark, data_dir, "multiscale", model)
    return models.score(data, model, betas, contributions=True)


def multivariate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecaster from demand and weather histories to the next day's demand; every test origin scored."""
    model = models.multivariate()
    data, _, betas = _fit_and_store(spark, data_dir, "multivariate", model)
    return models.score(data, model, betas)


def driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each input variable drives the fitted multivariate forecast."""
    model = models.multivariate()
    _, _, betas = _fit_and_store(spark, data_dir, "multivariate", model)
    return spark.createDataFrame(models.driver_importance(model, betas), "variable STRING, importance DOUBLE, rank INT")


def weather_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiscale forecaster of temperature, humidity and wind from their own history; test origins scored."""
    data = models.weather_stretches(weather_first_per_hour(spark, data_dir))
    scored = []
    for measure in models.WEATHER_MEASURES:
        model = models.multiscale(measure, models.WEATHER_POOL_SIZES)
        scored.append(models.score(data, model, models.fit(data, model)).select(
            "site_id", F.lit(measure).alias("measure"), "origin", "step", F.col("predicted_mw").alias("predicted"), F.col("actual_mw").alias("actual")))
    return reduce(DataFrame.union, scored)


def _solve_second_stage(batches):
    """Per site the weights of 1, the demand forecast and the mean weather from summed products."""
    for pdf in batches:
        size = 2 + len(models.WEATHER_MEASURES)
        # The penalty holds the weights near the first stage's forecast itself.
        start = np.eye(size)[1]
        out = [np.linalg.solve(np.reshape(r.xx, (size, size)) + np.eye(size), np.asarray(r.xy) + start).tolist() for r in pdf.itertuples()]
        yield pd.DataFrame({"site_id": pdf["site_id"], "weights": out})


def hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage mapping the multivariate demand forecast and the mean weather forecast to demand.

    Each site's second stage is fitted on its tuning weeks, which the first stages had not seen, and is
    blended with the first stage using softmax(0.7, 0.3) weights.  Test origins are scored; a site
    without tuning weeks keeps its first stage.
    """
    data, stats = models.demand_stretches(_aligned(spark, data_dir))
    demand = models.multivariate()
    weather_models = [models.multiscale(m, models.WEATHER_POOL_SIZES) for m in models.WEATHER_MEASURES]
    betas = {m.name: models.fit(data, m) for m in [demand, *weather_models]}
    scaler = stats.where(F.col("column") == "demand_mw").select("site_id", "mean", "scale")

    def features(part: str) -> DataFrame:
        rows = models.score(data, demand, betas[demand.name], part).join(scaler, "site_id")
        for m in weather_models:
            centre, unit = models.WEATHER_UNITS[m.name]
            mean = models.score(data, m, betas[m.name], part).groupBy("site_id", "origin").agg(((F.avg("predicted_mw") - centre) / unit).alias(m.name))
            rows = rows.join(mean, ["site_id", "origin"])
        first = (F.col("predicted_mw") - F.col("mean")) / F.col("scale")
        return rows.withColumn("x", F.array(F.lit(1.0), first, *models.WEATHER_MEASURES))

    size = 2 + len(weather_models)
    y = (F.col("actual_mw") - F.col("mean")) / F.col("scale")
    # Meter errors are no guide to demand.
    sane = F.col("actual_mw").between(F.col("predicted_mw") / models.METER_ERROR, F.col("predicted_mw") * models.METER_ERROR)
    sums = features("tune").where(sane).groupBy("site_id").agg(
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size)]).alias("xx"),
        F.array(*[F.sum(F.col("x")[i] * y) for i in range(size)]).alias("xy"))
    weights = sums.mapInPandas(_solve_second_stage, "site_id STRING, weights ARRAY<DOUBLE>")
    second = sum(F.col("weights")[i] * F.col("x")[i] for i in range(size)) * F.col("scale") + F.col("mean")
    w, first = HYBRID_FIRST_STAGE_WEIGHT, F.col("predicted_mw")
    out = features("test").join(weights, "site_id", "left").withColumn("second_stage_mw", F.coalesce(second, first))
    return out.select(*KEYS, first.alias("first_stage_mw"), "second_stage_mw", (w * first + (1 - w) * F.col("second_stage_mw")).alias("predicted_mw"), "actual_mw")


def _in_site_units(scored: DataFrame, stats: DataFrame) -> DataFrame:
    """Predicted and actual demand less the site's mean, in its deviations."""
    s = stats.where(F.col("column") == "demand_mw").select("site_id", "mean", "scale")
    return scored.join(s, "site_id").withColumns({c: (F.col(c) - F.col("mean")) / F.col("scale") for c in ("predicted_mw", "actual_mw")}).drop("mean", "scale")


def validation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MSE, MAE, RMSE, MAPE and step-averaged R^2 of the multiscale model on scaled values,
    with the Huber loss on its training windows."""
    model = models.multiscale()
    data, stats, betas = _fit_and_store(spark, data_dir, "multiscale", model)
    val = _in_site_units(models.score(data, model, betas, "val"), stats)
    e, name = F.col("actual_mw") - F.col("predicted_mw"), F.lit("multiscale").alias("model")
    # One pass: sums per step, from which the overall losses follow.
    steps = val.groupBy("step").agg(
        F.count("*").alias("n"), F.sum(e * e).alias("sse"), F.sum(F.abs(e)).alias("sae"),
        F.sum(F.abs(e) / F.greatest(F.abs("actual_mw"), F.lit(evaluate.EPS_Y))).alias("sape"), (F.var_pop("actual_mw") * F.count("*")).alias("sst"))
    total, mse = F.sum("n"), F.sum("sse") / F.sum("n")
    overall = steps.groupBy(name).agg(total.alias("n"), mse.alias("mse"), (F.sum("sae") / total).alias("mae"), F.sqrt(mse).alias("rmse"),
                                      (100 * F.sum("sape") / total).alias("mape"), F.avg(F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))).alias("r2"))
    train = _in_site_units(models.score(data, model, betas, "train"), stats)
    huber = train.groupBy(name).agg(F.avg(F.when(F.abs(e) <= 1, 0.5 * e * e).otherwise(F.abs(e) - 0.5)).alias("train_huber"))
    return overall.join(huber, "model", "left").select("model", "n", "mse", "mae", "rmse", "mape", "r2", "train_huber")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the multiscale model with its scaler statistics and metadata, then reload it by name.

    Returns the reloaded coefficients joined to the stored metadata.
    """
    _fit_and_store(spark, data_dir, "multiscale", models.multiscale())
    loaded = store.load_model(spark, model_root(spark, data_dir), "multiscale")
    return loaded["coefficients"].withColumns({c: F.lit(loaded["metadata"][c]) for c in ("input_length", "output_length")})


def batch_predict(spark: SparkSession, data_dir: str, mode: str = "all") -> DataFrame:
    """Score every window, or with ``mode="latest"`` the hours after each site's last row, in MW.

    Uses the stored multiscale model, and fits one if there is none.  Sites with no full window fall
    back to the heuristic forecast of the next day, repeated over the hourly steps.
    """
    root, model = model_root(spark, data_dir), models.multiscale()
    aligned = cut_lineage(_aligned(spark, data_dir))
    data, stats = models.demand_stretches(aligned) if mode == "all" else (None, None)
    try:
        loaded = store.load_model(spark, root, "multiscale")
    except FileNotFoundError:
        if data is None:
            data, stats = models.demand_stretches(aligned)
        _store_fit(spark, data_dir, "multiscale", model, data, stats)
        loaded = store.load_model(spark, root, "multiscale")
    betas = store.betas_from(loaded["coefficients"])
    scored = models.score(data, model, betas, None) if mode == "all" else models.score_latest(aligned, model, betas)
    sites, as_of = table(spark, data_dir, "grid_sites"), latest_reading_date(spark, data_dir)
    short = sites.join(scored.select("site_id").distinct(), "site_id", "left_anti")
    h = forecast.heuristic_forecast(demand_hourly(spark, data_dir), short, as_of, 1)
    fallback = h.select(F.col("series_id").alias("site_id"), F.lit(as_of).cast("timestamp_ntz").alias("origin"),
                        F.explode(F.sequence(F.lit(1), F.lit(model.output_length))).alias("step"),
                        F.col("demand_mw").cast("double").alias("predicted_mw"), F.lit(None).cast("double").alias("actual_mw"),
                        F.lit("heuristic").alias("method"))
    return scored.withColumn("method", F.lit("model")).unionByName(fallback)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, window and split each site; fit the multiscale and multivariate forecasters and their blend;
    score the test split in MW; store the models and the metrics (JSON).

    Each site's blend has the least squared error over its tuning weeks.
    """
    one, many = models.multiscale(), models.multivariate()
    data, stats, one_betas = _fit_and_store(spark, data_dir, "multiscale", one)
    many_betas = _store_fit(spark, data_dir, "multivariate", many, data, stats)

    def both(part: str) -> DataFrame:
        a = models.score(data, one, one_betas, part).withColumnRenamed("predicted_mw", "a")
        return a.join(models.score(data, many, many_betas, part).select(*KEYS, F.col("predicted_mw").alias("b")), KEYS)

    d = F.col("a") - F.col("b")
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(F.sum((F.col("actual_mw") - F.col("b")) * d), F.sum(d * d))))
    weights = both("tune").groupBy("site_id").agg(weight.alias("weight"))
    t = both("test").join(weights, "site_id", "left").withColumn("ensemble_weight", F.coalesce("weight", F.lit(0.5)))
    blend = F.col("ensemble_weight") * F.col("a") + (1 - F.col("ensemble_weight")) * F.col("b")
    pairs = t.select(F.col("site_id").alias("series_id"), F.col("actual_mw").alias("y"), "ensemble_weight", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), p.alias("p")) for name, p in (("multiscale", F.col("a")), ("multivariate", F.col("b")), ("ensemble", blend))])))
    pairs = cut_lineage(pairs)
    metrics = evaluate.forecast_metrics(pairs).join(pairs.select("series_id", "ensemble_weight").distinct(), "series_id")
    path = os.path.join(model_root(spark, data_dir), "metrics_json")
    exports.export_json(metrics, path)
    return spark.read.json(path, schema=metrics.schema)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned weather and demand standardised with each site's training statistics.

    The statistics are stored (long form: site_id, column, mean, scale) for later unscaling.
    """
    scaled, stats = forecast.scale_features(_aligned(spark, data_dir))
    stats.write.mode("overwrite").parquet(os.path.join(model_root(spark, data_dir), "scalers"))
    return scaled.select("site_id", "ts", "split", *forecast.SCALED_COLUMNS)


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled multiscale forecasts of the test origins mapped back to MW with the stored target statistics."""
    model = models.multiscale()
    data, stats, betas = _fit_and_store(spark, data_dir, "multiscale", model)
    scaled = _in_site_units(models.score(data, model, betas), stats).select(*KEYS, F.col("predicted_mw").alias("scaled_prediction"))
    stored = store.load_model(spark, model_root(spark, data_dir), "multiscale")["scalers"]
    return forecast.inverse_scale(scaled, stored, "scaled_prediction", out="predicted_mw")
