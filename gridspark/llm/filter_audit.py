"""How document filters overlap: what each removes in every order, and what each removes for itself."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Filters by letter; a document's failures are kept as the sum of these bits.
BITS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}


def _text_failures(text: Column) -> Column:
    """The bits of the filters A to D, which look at one text only.

    A: under 50 words.  B: under 65% distinct words.  C: over 5% capitals.  D: a sign of #$%&*|.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = {
        "A": count < 50,
        "B": 100 * distinct < 65 * count,
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return sum((F.when(f, BITS[k]).otherwise(0) for k, f in fails.items()), F.lit(0))


def repeated_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text_hash, text) whose very text also has a smaller doc_id.

    A semi-join on the hash, the exact text and a smaller id.  One row per text, with its smallest
    id, is enough on the other side; these are combined before the shuffle, so that thousands of
    copies don't meet each other.
    """
    first = docs.groupBy("text_hash", "text").agg(F.min("doc_id").alias("doc_id"))
    d, f = docs.alias("d"), first.alias("f")
    same = (F.col("d.text_hash") == F.col("f.text_hash")) & (F.col("d.text") == F.col("f.text"))
    return d.join(f, same & (F.col("f.doc_id") < F.col("d.doc_id")), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (source) and combination of failed filters: ``n``, ``good`` and ``toxic``."""
    d = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                    F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    own = d.select("doc_id", "part", "text_hash", _text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    repeated = repeated_documents(d).select("doc_id", "part", "text_hash", F.lit(BITS["E"]).alias("failed"), F.lit(0).alias("n"))
    # The hash keeps different rows of one id apart, should an id not be unique.
    rows = own.union(repeated).groupBy("doc_id", "part", "text_hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return rows.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])


def _steps() -> list[tuple[str, int, int, int]]:
    """(order, step, bit of the filter, bits of the filters before it) for all orders of the filters."""
    return [("".join(order), k + 1, BITS[f], sum(BITS[g] for g in order[:k]))
            for order in permutations(BITS) for k, f in enumerate(order)]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters to ``docs`` in every order and count what each step keeps and removes.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic; other columns are
    ignored.  Filters: under 50 words (A), few distinct words (B), many capitals (C), odd signs (D),
    text of a smaller doc_id (E).  One row per ``part``, ``filter_order`` and ``step`` with document
    counts: ``kept`` and ``removed`` by the step; ``redundant``, failing but removed before;
    ``unique_fails``, failing no other filter; ``good_lost`` and ``toxic_lost`` among the removed;
    ``shapley``, what the filter removes summed over all orders.

    A null text is empty and a null source the part ''.  Every row counts as a document: repeated
    rows too, and none of them is the other's copy, as their id is the same.  Rows without doc_id
    count, but never fail E, nor does another row because of them.  An id with several labels is
    good (toxic) if one of them says so.  Without documents there are no parts and no rows.
    """
    counts = failure_counts(docs, labels)
    spark = counts.sparkSession
    steps = spark.createDataFrame(_steps(), "filter_order string, step int, filter int, earlier int")
    situations = F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(e).alias("earlier"))
                           for f, e in sorted({s[2:] for s in _steps()})])
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    before = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    removed = fails & ~before

    def count(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    # In the orders of its failed filters each is first equally often, and the first one removes.
    share = F.lit(len(list(permutations(BITS)))) / F.bit_count("failed")
    by_situation = counts.select("*", F.inline(situations)).groupBy("part", "filter", "earlier").agg(
        count(~fails & ~before).alias("kept"),
        count(removed).alias("removed"),
        count(fails & before).alias("redundant"),
        count(F.col("failed") == F.col("filter")).alias("unique_fails"),
        count(removed, "good").alias("good_lost"),
        count(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).alias("shapley"),
    )
    return by_situation.join(F.broadcast(steps), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
