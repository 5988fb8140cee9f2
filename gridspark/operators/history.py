"""A site's demand history: repair, lasting changes of level, similar days, and the reaction to temperature."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import day_start, nan_to_null
from gridspark.operators.clean import flag_outliers
from gridspark.session import ship_package

TREND_HOURS = 84
SYSTEM = "SYSTEM-TOTAL"
LEAST_DAYS = 14
MAX_DELAY = 72
# Windows sorted at a time.
BLOCK = 4096


def rolling_median(values: np.ndarray, reach: int) -> np.ndarray:
    """The median of the known values from ``reach`` before each one to ``reach`` after it; NaN if none is known."""
    edge, out = np.full(reach, np.nan), np.empty(len(values))
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, values, edge]), 2 * reach + 1)
    for k in range(0, len(values), BLOCK):
        # Sorting puts NaN last.
        ordered = np.sort(windows[k:k + BLOCK], axis=1)
        known, row = (~np.isnan(ordered)).sum(axis=1), np.arange(len(ordered))
        out[k:k + BLOCK] = 0.5 * ordered[row, np.maximum(known - 1, 0) // 2] + 0.5 * ordered[row, np.minimum(known // 2, 2 * reach)]
    return out


def _trend(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("ts")
    return rows.assign(trend=rolling_median(rows["measured_mw"].to_numpy(float), TREND_HOURS))


def repair_demand(demand: DataFrame) -> DataFrame:
    """Hourly demand with missing and implausible hours replaced by what the site usually draws then.

    Expected is the median of the week around an hour plus the usual deviation of its weekday and
    hour.  Measured values far from it are anomalies; quartile bounds on the values themselves would
    miss a spike at night or flag a cold evening.  ``demand`` has a row for every hour.  A task holds
    the hours of one site.
    """
    ship_package(demand.sparkSession)
    d = demand.select(F.col("series_id").alias("site_id"), "ts", "demand_mw", F.when(~F.col("is_filled"), F.col("demand_mw")).alias("measured_mw"))
    like = Window.partitionBy("site_id", F.weekday("ts"), F.hour("ts"))
    d = d.groupBy("site_id").applyInPandas(_trend, "site_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, measured_mw DOUBLE, trend DOUBLE")
    d = d.withColumns({c: nan_to_null(c) for c in ("demand_mw", "measured_mw", "trend")})
    d = d.withColumn("expected_mw", F.col("trend") + F.percentile(F.col("measured_mw") - F.col("trend"), 0.5).over(like))
    d = flag_outliers(d.withColumn("off", F.col("measured_mw") - F.col("expected_mw")), ["site_id"], "off")
    status = F.when(F.col("measured_mw").isNull(), "missing").when(F.col("is_outlier"), "anomaly").otherwise("measured")
    d = d.withColumn("status", status)
    repaired = F.when(F.col("status") == "measured", F.col("measured_mw")).otherwise(F.coalesce("expected_mw", "demand_mw"))
    return d.select("site_id", "ts", "measured_mw", "expected_mw", "status", repaired.alias("demand_mw"))


def daily_shares(demand: DataFrame) -> DataFrame:
    """Per site and day the median share of its measured hours in system demand."""
    d = demand.where(~F.col("is_filled") & (F.col("demand_mw") > 0)).select("series_id", "ts", "demand_mw")
    system = d.where(F.col("series_id") == SYSTEM).select("ts", F.col("demand_mw").alias("system_mw"))
    sites = d.where(F.col("series_id") != SYSTEM).withColumnRenamed("series_id", "site_id")
    return sites.join(system, "ts").groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.percentile(F.col("demand_mw") / F.col("system_mw"), 0.5).alias("share"))


def segment_starts(share: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the segments of the best cut start: least squared error plus a cost per segment.

    The best cut of the first days is extended day by day.  Equal cuts count as one when they differ
    by rounding only; the one with fewer segments wins.
    """
    n = len(share)
    noise = np.median(np.abs(np.diff(share))) / 0.954
    cost = 30 * noise**2 * np.log(n)
    centred = share - np.median(share)
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    equal = 1e-12 * squares[-1]
    best, count, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        error = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = best[start] + np.maximum(error, 0.0) + cost
        ties = np.flatnonzero(total <= total.min() + equal)
        pick = ties[np.argmin(count[ties])]
        best[end], count[end], came_from[end] = total[pick], count[pick] + 1, pick
    starts = [int(came_from[n])]
    while starts[-1]:
        starts.append(int(came_from[starts[-1]]))
    return starts[::-1]


def _segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day")
    share, day = rows["share"].to_numpy(), rows["day"].to_numpy()
    starts = segment_starts(share)
    ends = [*starts[1:], len(rows)]
    out = pd.DataFrame({"site_id": rows["site_id"].iloc[0], "start_day": [day[a] for a in starts], "end_day": [day[b - 1] for b in ends],
                        "days": [b - a for a, b in zip(starts, ends)], "mean_share": [share[a:b].mean() for a, b in zip(starts, ends)]})
    out["change_pct"] = out["mean_share"].pct_change() * 100
    return out


def demand_level_changes(demand: DataFrame) -> DataFrame:
    """Periods over which a site's share of system demand stayed at one level.

    A site with fewer than 14 days gives no row.  A task holds one value per day of a site.
    """
    ship_package(demand.sparkSession)
    days = daily_shares(demand).withColumn("days", F.count("*").over(Window.partitionBy("site_id"))).where(F.col("days") >= LEAST_DAYS)
    out = days.groupBy("site_id").applyInPandas(
        _segments, "site_id STRING, start_day DATE, end_day DATE, days BIGINT, mean_share DOUBLE, change_pct DOUBLE")
    return out.withColumn("change_pct", F.nanvl("change_pct", F.lit(None).cast("double")))


def _similar_days(count: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        load, measured, day = np.vstack(rows["load"]), rows["last_measured"].to_numpy(), rows["day"].to_numpy()
        number = pd.to_datetime(rows["day"]).to_numpy().astype("datetime64[D]").astype(int)
        # Days that a complete day follows, and which.
        followed = np.flatnonzero(np.diff(number) == 1)
        out = []
        for d in np.flatnonzero(measured):
            past = followed[followed < d]
            if len(past) < count:
                continue
            distance = np.sqrt(((load[past] - load[d]) ** 2).sum(axis=1))
            near = past[np.lexsort((-past, distance))[:count]]
            out.append((rows["site_id"].iloc[0], day[d], [day[j] for j in near], np.median(load[near + 1], axis=0).tolist()))
        return pd.DataFrame(out, columns=["site_id", "day", "similar_days", "next_load"])
    return run


def similar_day_forecast(demand: DataFrame, count: int = 5) -> DataFrame:
    """Each day's hourly demand from what followed the ``count`` most similar earlier days.

    Days are compared by their 24 hourly values, exactly.  A task holds the days of one site.
    """
    ship_package(demand.sparkSession)
    days = demand.groupBy(F.col("series_id").alias("site_id"), F.to_date("ts").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "demand_mw")))["demand_mw"].alias("load"), (~F.max_by("is_filled", "ts")).alias("last_measured"))
    found = days.where(F.size("load") == 24).groupBy("site_id").applyInPandas(
        _similar_days(count), "site_id STRING, day DATE, similar_days ARRAY<DATE>, next_load ARRAY<DOUBLE>")
    hours = found.select("site_id", "day", "similar_days", F.posexplode("next_load").alias("hour", "predicted_mw"))
    hours = hours.withColumn("ts", F.timestamp_add("HOUR", F.col("hour") + 24, day_start("day")))
    actual = demand.select(F.col("series_id").alias("site_id"), "ts", F.when(~F.col("is_filled"), F.col("demand_mw")).alias("actual_mw"))
    return hours.join(actual, ["site_id", "ts"], "left").select("site_id", "ts", "similar_days", "predicted_mw", "actual_mw")


def _delays(rows: pd.DataFrame) -> pd.DataFrame:
    hours = pd.date_range(rows["ts"].min(), rows["ts"].max(), freq="h")
    series = rows.set_index("ts").reindex(hours)
    demand, warmer = (series[c].diff(24).to_numpy() for c in ("demand_mw", "temperature"))
    out = []
    for delay in range(MAX_DELAY + 1):
        y, x = demand[delay:], warmer[:len(warmer) - delay] if delay < len(warmer) else warmer[:0]
        both = ~np.isnan(y) & ~np.isnan(x)
        y, x = y[both], x[both]
        varies = len(y) >= 3 and np.ptp(y) > 0 and np.ptp(x) > 0
        out.append((rows["site_id"].iloc[0], delay, len(y), float(np.corrcoef(x, y)[0, 1]) if varies else None))
    return pd.DataFrame(out, columns=["site_id", "delay_hours", "pairs", "correlation"])


def temperature_response_delay(repaired: DataFrame, temperature: DataFrame) -> DataFrame:
    """How demand follows temperature after 0 to 72 hours, by the changes of both within a day.

    ``temperature`` has site_id, ts and temperature.  Sites without either side give no row.  A task
    holds the hours of one site.
    """
    ship_package(repaired.sparkSession)
    measured = repaired.where("status = 'measured'").select("site_id", "ts", "demand_mw")
    both = measured.join(temperature, ["site_id", "ts"], "full")
    known = measured.select("site_id").distinct().join(temperature.select("site_id").distinct(), "site_id")
    out = both.join(known, "site_id", "left_semi").groupBy("site_id").applyInPandas(
        _delays, "site_id STRING, delay_hours INT, pairs BIGINT, correlation DOUBLE")
    out = out.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
    first = F.row_number().over(Window.partitionBy("site_id").orderBy(F.abs("correlation").desc_nulls_last(), "delay_hours")) == 1
    return out.withColumn("is_strongest", first & F.col("correlation").isNotNull())
