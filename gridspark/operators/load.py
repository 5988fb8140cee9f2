"""Load analysis: coincident peaks, holiday effects and what was known of demand at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.calendar import day_of_week
from gridspark.functions.core import add_hours, hour_start, nan_to_null
from gridspark.operators.clean import flag_outliers, hourly_latest_means
from gridspark.operators.features import holiday_features

SYSTEM = "SYSTEM-TOTAL"


def typical_hours(demand: DataFrame) -> DataFrame:
    """Measured hours (``series_id``, ``ts``, ``demand_mw``) without outliers."""
    return flag_outliers(demand).where(~F.col("is_filled") & ~F.col("is_outlier")).select("series_id", "ts", "demand_mw")


def coincident_peaks(demand: DataFrame) -> DataFrame:
    """What each site draws in the system's peak hour of every month, against its own peak."""
    hours = typical_hours(demand).withColumn("month", F.trunc("ts", "month"))
    first_peak = F.min_by("ts", F.struct(-F.col("demand_mw"), "ts"))
    is_system = F.col("series_id") == SYSTEM
    system = hours.where(is_system).groupBy("month").agg(first_peak.alias("system_peak_ts"), F.max("demand_mw").alias("system_peak_mw"))
    sites = hours.where(~is_system).join(system, "month").groupBy("month", "series_id", "system_peak_ts", "system_peak_mw").agg(
        first_peak.alias("site_peak_ts"), F.max("demand_mw").alias("site_peak_mw"),
        F.max(F.when(F.col("ts") == F.col("system_peak_ts"), F.col("demand_mw"))).alias("coincident_mw"))
    return sites.withColumns({
        "coincidence": F.when(F.col("site_peak_mw") > 0, F.col("coincident_mw") / F.col("site_peak_mw")),
        "share_pct": F.when(F.col("system_peak_mw") > 0, 100 * F.col("coincident_mw") / F.col("system_peak_mw")),
    })


def holiday_load_effect(demand: DataFrame) -> DataFrame:
    """Mean demand on holidays and in the festival season against matching ordinary hours.

    Holidays are matched by weekday, hour of day and month, the festival season by weekday and hour.
    Only sums per such cell are compared, never single hours.
    """
    hours = holiday_features(typical_hours(demand)).select(
        "series_id", "demand_mw", day_of_week("ts").alias("weekday"), F.hour("ts").alias("hour"), F.month("ts").alias("month"),
        F.when(F.col("is_holiday") == 1, "holiday").when(F.col("is_festival_season") == 1, "festival").otherwise("plain").alias("kind"))
    cells = hours.groupBy("series_id", "weekday", "hour", "month", "kind").agg(F.count("*").alias("n"), F.sum("demand_mw").alias("mw"))

    def effect(day_type: str, kind: str, others: list[str], match: list[str]) -> DataFrame:
        def total(column, kinds):
            return F.coalesce(F.sum(F.when(F.col("kind").isin(kinds), F.col(column))), F.lit(0))

        cell = cells.groupBy("series_id", *match).agg(
            total("n", [kind]).alias("n"), total("mw", [kind]).alias("mw"), total("n", others).alias("m"), total("mw", others).alias("other"))
        cell = cell.where("n > 0 and m > 0")
        sums = cell.groupBy("series_id").agg(F.sum("n").alias("n_hours"), F.sum("mw").alias("mw"), F.sum(F.col("n") * F.col("other") / F.col("m")).alias("matched"))
        return sums.select("series_id", F.lit(day_type).alias("day_type"), "n_hours", (F.col("mw") / F.col("n_hours")).alias("mean_mw"),
                           (F.col("matched") / F.col("n_hours")).alias("matched_mw"))

    both = effect("holiday", "holiday", ["festival", "plain"], ["weekday", "hour", "month"]).union(
        effect("festival_season", "festival", ["plain"], ["weekday", "hour"]))
    difference = F.col("mean_mw") - F.col("matched_mw")
    return both.withColumns({"effect_mw": difference, "effect_pct": F.when(F.col("matched_mw") != 0, 100 * difference / F.col("matched_mw"))})


def hourly_versions(readings: DataFrame) -> DataFrame:
    """Every hourly mean as it changed with each arriving reading.

    Columns: ``series_id``, ``ts``, ``received_at``, ``reading_id`` and ``demand_mw``, the mean once
    that reading had arrived (null if no value counted).  A reading replaces the value that its
    reading time had before, so the running sum only takes the difference.
    """
    r = readings.where(F.col("ts").isNotNull() & F.col("received_at").isNotNull()).select(
        "series_id", hour_start("ts").alias("hour"), "ts", "received_at", "reading_id", nan_to_null("demand_mw").alias("v")).repartition("series_id", "hour")
    arrival = ["received_at", "reading_id"]
    before = F.lag("v").over(Window.partitionBy("series_id", "hour", "ts").orderBy(*arrival))
    r = r.withColumns({"change": F.coalesce("v", F.lit(0.0)) - F.coalesce(before, F.lit(0.0)),
                       "counted": F.col("v").isNotNull().cast("int") - before.isNotNull().cast("int")})
    so_far = Window.partitionBy("series_id", "hour").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, 0)
    count = F.sum("counted").over(so_far)
    return r.select("series_id", F.col("hour").alias("ts"), *arrival, F.when(count > 0, F.sum("change").over(so_far) / count).alias("demand_mw"))


def issue_time_history(forecasts: DataFrame, readings: DataFrame, hours: int = 168) -> DataFrame:
    """How much of the last ``hours`` of demand was known when each forecast was issued, and how
    much of it was revised later.  One row per series and issue time, with or without readings."""
    issues = forecasts.select("series_id", "issued_at").distinct()
    window = issues.withColumn("ts", F.explode(F.sequence(F.lit(-hours), F.lit(-1)))).withColumn("ts", add_hours(hour_start("issued_at"), "ts"))
    versions = hourly_versions(readings)
    then = (window["series_id"] == versions["series_id"]) & (window["ts"] == versions["ts"]) & (versions["received_at"] <= window["issued_at"])
    known = window.join(versions, then, "left").groupBy(window["series_id"], window["issued_at"], window["ts"]).agg(
        F.max_by(versions["demand_mw"], F.struct("received_at", "reading_id")).alias("known"))
    final = hourly_latest_means(readings).withColumnRenamed("demand_mw", "final")
    both = known.join(final, ["series_id", "ts"], "left")
    revised = F.col("known").isNotNull() & (F.col("final").isNull() | (F.abs(F.col("final") - F.col("known")) > 1e-6 * F.abs("known")))
    return both.groupBy("series_id", "issued_at").agg(
        F.count("known").alias("known_hours"), F.count("final").alias("final_hours"), F.count_if(revised).alias("revised_hours"),
        F.max(F.when(F.col("known").isNotNull(), F.col("ts"))).alias("last_known_ts"),
        F.avg("known").alias("known_mean_mw"), F.avg("final").alias("final_mean_mw"))
