"""Forecast-facing jobs: heuristic outlook, weather horizon, source choice, roll-ups and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators import advice, align, evaluate, forecast, mix, runs, summaries
from gridspark.functions.core import nan_to_null
from gridspark.plans.common import demand_hourly, latest_reading_date, scalar, table, weather
from gridspark.session import input_dir
from gridspark.sources import payloads


def heuristic_forecast(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily forecast per site for ``days`` days after ``as_of`` (default: the latest reading date)."""
    as_of = as_of or latest_reading_date(spark, data_dir)
    return forecast.heuristic_forecast(demand_hourly(spark, data_dir), table(spark, data_dir, "grid_sites"), as_of, days)


def seasonal_weather_estimate(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Estimated daily weather per site (default: the 30 days after the latest reading date)."""
    if start is None or end is None:
        as_of = latest_reading_date(spark, data_dir)
        row = spark.range(1).select(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), 30)).first()
        start, end = start or row[0], end or row[1]
    return align.seasonal_weather_estimate(table(spark, data_dir, "grid_sites"), start, end)


def source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.source_scores(heuristic_forecast(spark, data_dir))


def best_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.best_source_daily(heuristic_forecast(spark, data_dir))


def best_source_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.best_source_overall(best_source_daily(spark, data_dir))


def seven_day_outlook(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Seven-day demand outlook per site with the best-suited source per day.

    Written to the outlook table partitioned by as_of date; a rerun for the same
    date replaces only that date's partition.
    """
    as_of = as_of or latest_reading_date(spark, data_dir)
    fc = forecast.heuristic_forecast(demand_hourly(spark, data_dir), table(spark, data_dir, "grid_sites"), as_of, 7)
    out = advice.with_best_source(fc).drop("ranking")
    path = out_dir or input_dir(spark, "seven_day_outlook", data_dir)
    (out.withColumn("as_of", F.lit(as_of).cast("date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    written = spark.read.parquet(path).where(F.col("as_of") == F.lit(as_of).cast("date")).drop("as_of")
    return written.select(*out.columns)


def horizon_weather(spark: SparkSession, data_dir: str, as_of=None, days: int = 14) -> DataFrame:
    """Weather per site for the ``days`` days after ``as_of``: forecast payload days, else seasonal estimate.

    Default as_of: the date of the latest forecast fetch.
    """
    landed = table(spark, data_dir, "landed_payloads")
    sites = table(spark, data_dir, "grid_sites")
    if as_of is None:
        as_of = scalar(landed.where(F.col("feed") == "weather_forecast").agg(F.max(F.to_date("fetched_at"))))
    as_of_d = F.lit(as_of).cast("date")
    fc = payloads.weather_forecast_ingest(landed, sites)
    meta = landed.select("payload_id", "fetched_at").where(F.col("fetched_at") < F.date_add(as_of_d, 1).cast("timestamp_ntz"))
    per_payload = fc.groupBy("payload_id", "site_id").agg(F.count(F.lit(1)).alias("_rows")).join(meta, "payload_id")
    chosen = per_payload.groupBy("site_id").agg(
        F.max_by(F.struct("payload_id", "_rows"), F.struct("fetched_at", "payload_id")).alias("c")).select(
        "site_id", F.col("c.payload_id").alias("payload_id"), F.col("c._rows").alias("_rows"))
    grid = sites.select("site_id", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("offset_days"))
    grid = grid.withColumn("date", F.date_add(as_of_d, F.col("offset_days"))).join(chosen, "site_id", "left")
    grid = grid.withColumn("day_index", F.when((F.col("offset_days") < 7) & F.col("payload_id").isNotNull(),
                                               F.least(F.col("offset_days"), F.col("_rows") - 1)))
    fcr = fc.select("payload_id", "day_index", *[F.col(c).alias(f"_f_{c}") for c in
                                                   ("temperature", "humidity", "wind_speed", "weather_condition")])
    j = grid.join(fcr, ["payload_id", "day_index"], "left")
    prof = sites.select("site_id", *[F.coalesce(nan_to_null(k), F.lit(v)).alias(f"_{k}") for k, v in align.PROFILE_DEFAULTS.items()])
    j = j.join(prof, "site_id", "left")
    est = align.seasonal_estimate_columns(F.month("date"), F.col("_base_temp"), F.col("_temp_range"),
                                          F.col("_base_humidity"), F.col("_base_wind"))
    use_fc = F.col("day_index").isNotNull()
    return j.select("site_id", "date", F.col("offset_days").cast("int").alias("offset_days"),
                    *[F.when(use_fc, F.col(f"_f_{k}")).otherwise(est[k]).alias(k) for k in
                      ("temperature", "humidity", "wind_speed", "weather_condition")],
                    F.when(use_fc, "forecast").otherwise("seasonal").alias("source"))


def projected_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's entity fuel mix projected onto its latest forecast days."""
    landed = table(spark, data_dir, "landed_payloads")
    sites = table(spark, data_dir, "grid_sites")
    fc = payloads.weather_forecast_ingest(landed, sites).join(landed.select("payload_id", "fetched_at"), "payload_id")
    latest = fc.groupBy("site_id", "date").agg(F.max_by(F.struct("weather_condition", "wind_speed"),
                                                        F.struct("fetched_at", "payload_id")).alias("w"))
    days = latest.join(sites.select("site_id", "entity_code").where(F.col("entity_code").isNotNull()), "site_id")
    days = days.select("entity_code", "site_id", "date", "w.weather_condition", "w.wind_speed")
    return mix.projected_mix(table(spark, data_dir, "generation_monthly"), days)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and model: forecast period, peak and mean, error metrics and the first five advisories
    of the site's latest weather observation."""
    f = table(spark, data_dir, "submitted_forecasts")
    summ = summaries.forecast_summary(f)
    latest_rows = f.join(summ.select("series_id", "model", "issued_at"), ["series_id", "model", "issued_at"])
    period = latest_rows.groupBy("series_id", "model").agg(F.min("target_ts").alias("period_start"),
                                                           F.max("target_ts").alias("period_end"))
    metrics = evaluate.forecast_metrics(evaluate.forecast_pairs(f, demand_hourly(spark, data_dir)))
    w = weather(spark, data_dir)
    last_obs = w.groupBy("site_id").agg(F.max_by("obs_id", F.struct("ts", "obs_id")).alias("obs_id"))
    adv = advice.consumer_advisories(w.join(last_obs, ["site_id", "obs_id"], "left_semi").dropDuplicates(["obs_id"]))
    adv = adv.join(w.select("obs_id", "site_id").dropDuplicates(["obs_id"]), "obs_id").where(F.col("position") <= 5)
    top = adv.groupBy(F.col("site_id").alias("series_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "rule_id"))), lambda x: x["rule_id"]).alias("advisories"))
    out = summ.join(period, ["series_id", "model"]).join(
        metrics.select("series_id", "model", "mape", "rmse", "accuracy"), ["series_id", "model"], "left")
    return out.join(top, "series_id", "left").select(
        "series_id", "model", "period_start", "period_end", "peak_mw", "peak_ts", "mean_mw", "mape", "rmse", "accuracy",
        F.coalesce("advisories", F.array().cast("array<string>")).alias("advisories"))


def daily_forecast_rollup(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    return forecast.daily_forecast_rollup(table(spark, data_dir, "submitted_forecasts"), demand_hourly(spark, data_dir), days)


def ensemble_weights(spark: SparkSession, data_dir: str, model_a: str = "mdl-alpha", model_b: str = "mdl-beta") -> DataFrame:
    """Per series, the blend weight of two submitted models fitted on the earlier half of their paired hours."""
    latest = evaluate.latest_issue(table(spark, data_dir, "submitted_forecasts")).where(F.col("predicted_mw").isNotNull())
    a = latest.where(F.col("model") == model_a).select("series_id", "target_ts", F.col("predicted_mw").alias("pred_a"))
    b = latest.where(F.col("model") == model_b).select("series_id", "target_ts", F.col("predicted_mw").alias("pred_b"))
    y = demand_hourly(spark, data_dir).select("series_id", F.col("ts").alias("target_ts"), F.col("demand_mw").alias("actual_mw"))
    pairs = a.join(b, ["series_id", "target_ts"]).join(y, ["series_id", "target_ts"])
    w = Window.partitionBy("series_id")
    pairs = pairs.withColumns({"_rn": F.row_number().over(w.orderBy("target_ts")), "_n": F.count(F.lit(1)).over(w)})
    pairs = pairs.withColumn("is_validation", F.col("_rn") <= F.floor(F.col("_n") / 2))
    d = F.col("pred_a") - F.col("pred_b")
    num = F.sum(F.when(F.col("is_validation"), (F.col("actual_mw") - F.col("pred_b")) * d)).over(w)
    den = F.sum(F.when(F.col("is_validation"), d * d)).over(w)
    weight = F.when(den.isNull() | (den == 0), F.lit(0.5)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), num / den)))
    pairs = pairs.withColumn("weight_a", weight)
    return pairs.select("series_id", "target_ts", "pred_a", "pred_b", "actual_mw", "is_validation", "weight_a",
                        (F.col("weight_a") * F.col("pred_a") + (1 - F.col("weight_a")) * F.col("pred_b")).alias("blended_mw"))


def select_best_iteration(spark: SparkSession, data_dir: str, patience: int = 15) -> DataFrame:
    return runs.select_best_iteration(table(spark, data_dir, "training_log"), patience)


def parameter_search(spark: SparkSession, data_dir: str, patience: int = 15) -> DataFrame:
    return runs.parameter_search(table(spark, data_dir, "training_log"), patience)
