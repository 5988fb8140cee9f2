"""Monitoring of landed feeds: how fresh they are and what has to be requested again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import hours_between, nan_to_null

FILL_VALUE = -999.0


def payload_freshness(payloads: DataFrame) -> DataFrame:
    """Fetch lag and share of repeated fetches per feed, site and grid entity."""
    source, request = ["feed", "site_id", "entity_code"], ["request_start", "request_end"]
    lag = hours_between("fetched_at", F.col("request_end").cast("timestamp_ntz"))
    # By request first: the requests of a source are then the rows left, and a busy source is spread out.
    requests = payloads.withColumn("lag", lag).groupBy(*source, *request).agg(
        F.count("*").alias("n"), F.sum("lag").alias("lag"), F.max("lag").alias("most"), F.max("fetched_at").alias("last"))
    fetches = F.sum("n")
    return requests.groupBy(*source).agg(
        fetches.alias("fetches"), (F.sum("lag") / fetches).alias("mean_lag_hours"), F.max("most").alias("max_lag_hours"),
        ((fetches - F.count("*")) / fetches).alias("refetch_share"), F.max("last").alias("last_fetched_at"))


def weather_backfill_plan(payloads: DataFrame, daily: DataFrame) -> DataFrame:
    """The longest runs of days without complete weather in each site's requested span.

    ``daily`` holds the days already ingested.  ``attempts`` counts the payloads whose range met the run.
    """
    asked = payloads.where((F.col("feed") == "daily_weather") & F.col("site_id").isNotNull())
    asked = asked.groupBy("site_id", "request_start", "request_end").agg(F.count("*").alias("n"))
    span = asked.groupBy("site_id").agg(F.min("request_start").alias("first"), F.max("request_end").alias("last"))
    present = [F.coalesce(nan_to_null(c) != FILL_VALUE, F.lit(False)) for c in ("temperature_2m", "relative_humidity", "wind_speed_10m")]
    covered = daily.where(present[0] & present[1] & present[2]).select("site_id", F.to_date("ts").alias("day")).join(span, "site_id")
    covered = covered.where(F.col("day").between(F.col("first"), F.col("last"))).select("site_id", "day")
    # The days just outside the span close its first and last run.
    edges = span.select("site_id", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("site_id").orderBy("day"))
    runs = covered.union(edges).withColumn("next", following).where(F.datediff("next", "day") > 1).select(
        "site_id", F.date_add("day", 1).alias("begin"), F.date_sub("next", 1).alias("end"))
    meets = (runs["site_id"] == asked["site_id"]) & (asked["request_start"] <= runs["end"]) & (asked["request_end"] >= runs["begin"]) & (asked["request_start"] <= asked["request_end"])
    return runs.join(asked, meets, "left").groupBy(runs["site_id"], "begin", "end").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("attempts")).select(
        "site_id", F.col("begin").alias("request_start"), F.col("end").alias("request_end"), (F.datediff("end", "begin") + 1).alias("days"), "attempts")


def joint_outages(demand: DataFrame, sites: DataFrame, least: int = 2) -> DataFrame:
    """Runs of hours in which ``least`` or more sites of an entity reported nothing.

    Hours are counted per entity before runs are formed, so the window over an entity holds at most
    one row per hour, however many of its sites are out.
    """
    entities = sites.where(F.col("entity_code").isNotNull()).select("entity_code", F.col("site_id").alias("series_id"))
    out = demand.where("is_filled").select("series_id", "ts").join(entities, "series_id")
    hours = out.groupBy("entity_code", "ts").agg(F.count("*").alias("out")).where(F.col("out") >= least)
    place = F.row_number().over(Window.partitionBy("entity_code").orderBy("ts"))
    # Consecutive hours keep their distance to their place in the list.
    hours = hours.withColumn("run", F.timestamp_add("HOUR", -place, F.col("ts")))
    runs = hours.groupBy("entity_code", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours"), F.max("out").alias("most_sites_out"),
        F.sum("out").alias("lost_site_hours"))
    members = out.join(hours, ["entity_code", "ts"]).select("entity_code", "run", "series_id").distinct()
    members = members.groupBy("entity_code", "run").agg(F.count("*").alias("sites"))
    return runs.join(members, ["entity_code", "run"]).select(
        "entity_code", "start_ts", "end_ts", "hours", "sites", "most_sites_out", "lost_site_hours")
