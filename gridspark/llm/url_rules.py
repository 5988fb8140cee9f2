"""Allow and block rules for URLs, joined by one sorted sweep over ranges.

A rule names a host and the start of a path, and holds for subdomains too.  Written with the host's
labels reversed (``org.example./en/``) a rule covers exactly the keys that start with it, so rules
are nested intervals.  URLs and the ends of the intervals are sorted together; the running number of
open intervals is the height of a stack, and the rule last opened at that height is the innermost
one that still holds.  The order is cut into ranges that are swept in parallel, each starting with
the stack that the ranges before it leave open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = "^(?s).*?://([^/?#]*)([^?#]*)"
OPEN, POINT, CLOSE = 0, 1, 2


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A table of (``host``, ``path``, ``verdict``) rules."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules])
    return spark.range(1).select(F.inline(rows)) if rules else spark.range(0).selectExpr("'' as host", "'' as path", "'' as verdict")


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _LOWER), F.regexp_extract(text, _URL, 2)


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path).cast("binary")


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sweep(events: DataFrame) -> DataFrame:
    """The innermost rule open at each point: ``host``, ``path``, ``rule`` of the points inside one."""
    # Many hosts share a key such as ``com./``; the host spreads them over several ranges.
    ranged = cut_lineage(events.repartitionByRange("key", "kind", "host").withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    height = ranged.groupBy("range").agg(F.sum("step").alias("steps")).select("range", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("below"))
    here = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    stacked = ranged.withColumn("height", F.sum("step").over(here)).join(height, "range").withColumn("height", F.col("height") + F.col("below")).where(F.col("kind") != CLOSE)
    # What each range leaves at each height of the stack; one row per range and height.
    opened = F.when(F.col("kind") == OPEN, F.col("key"))
    last = stacked.groupBy("range", "height").agg(F.max_by("rule", opened).alias("left"))
    before = Window.partitionBy("height").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("range", "height", F.last("left", ignorenulls=True).over(before).alias("carried"))
    slot = Window.partitionBy("range", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    held = stacked.withColumn("slot", F.last("rule", ignorenulls=True).over(slot)).where((F.col("kind") == POINT) & (F.col("height") > 0))
    return held.join(carried, ["range", "height"]).select("host", "path", F.coalesce("slot", "carried").alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, or null) and
    ``verdict`` (the rule's, or ``default``).  A null URL or one without ``://`` has an empty host
    and path, which no rule fits.  Of equal rules the one with the greater verdict counts (``block``
    over ``allow``); rules without a host are ignored; without rules all pages get the default.
    Repeated rows are judged alike, row by row.
    """
    host, path = split_url()
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.where("host <> ''").select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", _key(_labels(F.col("host")), F.col("path")))
    deepest = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0))).first()[0]
    if not deepest:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("name"), "verdict")
    none = F.lit(None).cast("string")
    opens = rules.select("key", F.lit(OPEN).alias("kind"), F.lit(1).alias("step"), none.alias("host"), none.alias("path"), rule.alias("rule"))
    # No text holds the byte FF, so this key follows all that start with the rule's.
    closes = opens.select(F.expr("concat(key, X'FF')"), F.lit(CLOSE), F.lit(-1), "host", "path", F.lit(None).cast(opens.schema["rule"].dataType))
    # Each URL once, under its host and each parent domain that a rule could name.
    urls = pages.where("host <> ''").select("host", "path").distinct().withColumn("labels", _labels(F.col("host")))
    points = urls.withColumn("depth", F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest)))))
    points = points.select(_key(F.slice("labels", 1, F.col("depth")), F.col("path")), F.lit(POINT), F.lit(0), "host", "path", F.lit(None).cast(opens.schema["rule"].dataType))
    best = _sweep(opens.union(closes).union(points)).groupBy("host", "path").agg(F.max("rule").alias("best"))
    return pages.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
