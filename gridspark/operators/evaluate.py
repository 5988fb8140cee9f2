"""Forecast evaluation: pairing, error metrics, breakdowns and losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.calendar import is_peak_hour, season
from gridspark.functions.core import latest_per_key

EPS_Y = 2.220446049250313e-16
EPS_SMAPE = 1e-8
METRIC_NAMES = ["mae", "rmse", "mape", "smape", "mae_pct", "r2", "simple_accuracy", "accuracy"]


def latest_issue(forecasts: DataFrame) -> DataFrame:
    """Per (series_id, model, target_ts) the row of the latest issue."""
    cols = ["series_id", "model", "target_ts", "issued_at", "forecast_id", "predicted_mw", "lower_mw", "upper_mw"]
    return latest_per_key(forecasts.select(*cols), ["series_id", "model", "target_ts"], ["issued_at", "forecast_id"])


def observed_hours(demand: DataFrame) -> DataFrame:
    """Measured (not interpolated) hourly demand."""
    return demand.where(~F.col("is_filled")).select("series_id", F.col("ts").alias("target_ts"), F.col("demand_mw").alias("y"))


def forecast_pairs(forecasts: DataFrame, demand: DataFrame, value: str = "predicted_mw") -> DataFrame:
    """(prediction, actual) pairs: latest issue per target hour, non-null prediction, measured hour."""
    f = latest_issue(forecasts).where(F.col(value).isNotNull())
    return f.join(observed_hours(demand), ["series_id", "target_ts"], "inner").withColumn("p", F.col(value))


def metric_aggs() -> list:
    y, p = F.col("y"), F.col("p")
    e = y - p
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100.0 * F.avg(F.abs(e) / F.greatest(F.abs(y), F.lit(EPS_Y)))).alias("mape"),
        F.avg(200.0 * F.abs(e) / (F.abs(y) + F.abs(p) + EPS_SMAPE)).alias("smape"),
        F.avg(y).alias("_ybar"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    r2 = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)).otherwise(1.0 - F.col("_sse") / F.col("_sst"))
    df = df.withColumns({
        "mae_pct": F.when(F.col("_ybar") <= 0, F.lit(100.0)).otherwise(100.0 * F.col("mae") / F.col("_ybar")),
        "r2": r2,
        "simple_accuracy": F.greatest(F.lit(0.0), 100.0 - F.col("mape")),
    })
    df = df.withColumn("accuracy", 0.6 * F.col("simple_accuracy")
                       + 0.4 * F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100.0 * F.col("r2"))))
    return df.drop("_ybar", "_sse", "_sst")


def forecast_metrics(pairs: DataFrame, keys: Sequence[str] = ("series_id", "model")) -> DataFrame:
    """MAE, RMSE, MAPE, sMAPE, MAE%, R^2 and combined accuracy per key; one pass, partial aggregation."""
    out = finish_metrics(pairs.groupBy(*keys).agg(*metric_aggs()))
    return out.select(*keys, "n", *METRIC_NAMES)


def accuracy_gate(metrics: DataFrame, threshold: float = 85.0) -> DataFrame:
    used = F.coalesce(F.col("accuracy"), F.lit(0.0))
    return metrics.select("series_id", "model", used.alias("accuracy_used"), F.lit(float(threshold)).alias("threshold"),
                          (used >= threshold).alias("passed"))


def _mape_only(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (100.0 * F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(EPS_Y)))).alias("mape"))


def mape_by_hour(pairs: DataFrame) -> DataFrame:
    return _mape_only(pairs.withColumn("hour", F.hour("target_ts")), ["series_id", "model", "hour"])


def mape_by_season(pairs: DataFrame) -> DataFrame:
    return _mape_only(pairs.withColumn("season", season(F.month("target_ts"), "general")), ["series_id", "model", "season"])


QUANTILE_COLUMNS = {0.1: "lower_mw", 0.5: "predicted_mw", 0.9: "upper_mw"}


def pinball_loss(latest: DataFrame, demand: DataFrame) -> DataFrame:
    """Quantile loss of the lower, median and upper forecasts against measured demand."""
    j = latest.join(observed_hours(demand), ["series_id", "target_ts"], "inner")
    aggs = []
    for q, c in QUANTILE_COLUMNS.items():
        e = F.col("y") - F.col(c)
        aggs.append(F.avg(F.greatest((q - 1.0) * e, q * e)).alias(f"loss_q{int(round(q * 100))}"))
    out = j.groupBy("series_id", "model").agg(*aggs)
    losses = F.array(*[F.col(f"loss_q{int(round(q * 100))}") for q in QUANTILE_COLUMNS])
    present = F.filter(losses, lambda x: x.isNotNull())
    mean = F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present)
    return out.withColumn("pinball", F.when(F.size(present) > 0, mean))


def peak_weighted_loss(pairs: DataFrame, peak_weight: float = 2.0) -> DataFrame:
    """Weighted mean squared error with peak hours weighted ``peak_weight``."""
    w = F.when(is_peak_hour(F.hour("target_ts")) == 1, F.lit(float(peak_weight))).otherwise(F.lit(1.0))
    e = F.col("y") - F.col("p")
    return pairs.groupBy("series_id", "model").agg(
        F.count(F.lit(1)).alias("n"), (F.sum(w * e * e) / F.sum(w)).alias("loss"))


def model_comparison(pairs: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Model x metric table on exactly the hours every model covers, pooled over series.

    ``models`` lists every model of the forecast table (default: those with pairs).
    """
    models = (models if models is not None else pairs).select("model").distinct()
    n_models = models.count()
    common = pairs.groupBy("series_id", "target_ts").agg(F.count_distinct("model").alias("_m")).where(
        F.col("_m") == n_models).drop("_m")
    kept = pairs.join(common, ["series_id", "target_ts"], "left_semi")
    metrics = forecast_metrics(kept, ["model"])
    long = models.join(metrics, "model", "left").unpivot("model", METRIC_NAMES, "metric", "value")
    return long.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))


def forecast_bias_by_horizon(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Mean signed error (actual - forecast) and mean absolute error by whole hours of lead
    time, over every issue (not only the latest), per series and model."""
    from gridspark.functions.core import hours_between

    f = forecasts.where(F.col("predicted_mw").isNotNull()).select(
        "series_id", "model", "target_ts", "predicted_mw",
        F.floor(hours_between("target_ts", "issued_at")).cast("int").alias("lead_hours"))
    j = f.join(observed_hours(demand), ["series_id", "target_ts"], "inner")
    e = F.col("y") - F.col("predicted_mw")
    return j.groupBy("series_id", "model", "lead_hours").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("bias_mw"), F.avg(F.abs(e)).alias("mae_mw"))


PUBLISHED = ["series_id", "model", "accuracy", "mape", "rmse", "mae", "r2"]


def published_metrics(pairs: DataFrame, records: DataFrame | None = None, priority: Sequence[str] = (), threshold: float = 85.0) -> DataFrame:
    """The metrics to publish per series: its explicit record, else those of the first good model.

    ``records`` holds explicit records (the columns ``PUBLISHED``, one per series); they count whatever
    their accuracy.  Models follow in the order of ``priority``, then by name; the first one with an
    accuracy (100 - MAPE) above ``threshold`` is taken, even if a later one is better.  Hours without
    demand don't count.  A series with neither gives no row.
    """
    metrics = forecast_metrics(pairs.where(F.col("y") != 0)).withColumn("accuracy", F.col("simple_accuracy")).select(*PUBLISHED)
    place = F.coalesce(*[F.when(F.col("model") == m, k) for k, m in enumerate(priority)], F.lit(len(priority)))
    candidates = metrics.where(F.col("accuracy") > threshold).withColumn("place", place)
    if records is not None:
        candidates = candidates.unionByName(records.select(*PUBLISHED).withColumn("place", F.lit(-1)))
    first = candidates.groupBy("series_id").agg(F.min_by(F.struct(*PUBLISHED[1:]), F.struct("place", "model")).alias("first"))
    return first.select("series_id", "first.*")
