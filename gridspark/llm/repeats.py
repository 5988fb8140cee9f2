"""Removal of text that occurs more than once, to the byte, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes around it also starts anywhere else in the corpus.
Every such string holds ``LENGTH - ANCHOR + 1`` shorter ones of ``ANCHOR`` bytes; the one with the
smallest hash is its anchor.  Equal strings have equal anchors, so only text around an anchor that
occurs again can hold a repeat, and it is compared only with text around the same anchor.  Texts
around one anchor that are not all equal are sorted with a suffix array, in which equal strings
become neighbours.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_columns, map_rows, text_bytes
from gridspark.llm.suffix_groups import suffix_array
from gridspark.session import output_path

LENGTH = 200
ANCHOR = 100
# More different texts around one anchor are not sorted in one task but dealt out string by string.
SORTED_TEXTS = 1000
BLOCK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random codes of the bytes, and the powers of the multiplier and of its inverse modulo 2^64."""
    codes = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)

    def powers(base: int) -> np.ndarray:
        steps = np.full(BLOCK + LENGTH + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return codes, powers(_MULTIPLIER), powers(pow(_MULTIPLIER, -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MULTIPLIER)
    return x ^ (x >> np.uint64(29))


def _slide(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def anchored_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``LENGTH``-byte strings with the same anchor.

    Returns the anchor's hash, the hash of the run's text, the run's first byte, the anchor's
    position, the end of the text, and whether the anchor may occur in it more than once.
    """
    blocks = [_runs(text[k : k + BLOCK + LENGTH - 1], k) for k in range(0, max(1, len(text) - LENGTH + 1), BLOCK)]
    return tuple(np.concatenate(c) for c in zip(*blocks, strict=True))


def _runs(text: bytes, shift: int) -> tuple[np.ndarray, ...]:
    n, empty = len(text), np.empty(0, np.int64)
    if n < LENGTH:
        return empty, empty, empty, empty, empty, empty.astype(bool)
    codes, power, inverse = _tables()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[np.frombuffer(text, np.uint8)] * power[:n])))
    grams = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
    width = LENGTH - ANCHOR + 1
    least = _slide(np.minimum, grams, width)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    anchors, ends = least[starts], np.append(starts[1:], len(least)) - 1 + LENGTH
    around = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(grams == _slide(np.maximum, np.concatenate((around, least, around)), width))
    twice = (grams[places[1:]] == grams[places[:-1]]) & (np.diff(places) <= width)
    again = np.isin(anchors, grams[places[1:][twice]])
    at = np.searchsorted(places, starts)
    while len(wrong := np.flatnonzero(grams[places[at]] != anchors)):
        at[wrong] += 1
    span = _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return anchors.view(np.int64), span.view(np.int64), starts + shift, places[at] + shift, ends + shift, again


def repeated_starts(texts: list[str], length: int) -> list[list[int]]:
    """For each of several different texts, where strings of ``length`` start that start elsewhere too."""
    # Between the texts stand symbols that occur nowhere else.
    joined = "".join(text + chr(0x200 + k) for k, text in enumerate(texts))
    order = suffix_array(joined)
    found = set()
    for i, j in zip(order, order[1:], strict=False):
        if joined[i : i + length] == joined[j : j + length]:
            found.update((i, j))
    out, start = [], 0
    for text in texts:
        out.append([i for i in range(len(text) - length + 1) if start + i in found])
        start += len(text) + 1
    return out


def _ranges(starts: list[int]) -> Iterator[tuple[int, int]]:
    """Bytes covered by the strings at ``starts`` (ascending), as joined ranges."""
    k = 0
    while k < len(starts):
        first = k
        while k + 1 < len(starts) and starts[k + 1] <= starts[k] + LENGTH:
            k += 1
        yield starts[first], starts[k] + LENGTH
        k += 1


def _sorted_groups(batches: Iterator[dict]) -> Iterator[tuple]:
    for batch in batches:
        for anchor, again, texts in zip(batch["anchor"], batch["again"], batch["texts"], strict=True):
            # The anchor is the same in all texts, so one symbol stands for it unless it may overlap itself.
            strings = [t["left"].decode("latin-1") + (t["middle"].decode("latin-1") if again else "Ā") + t["right"].decode("latin-1") for t in texts]
            for text, starts in zip(texts, repeated_starts(strings, LENGTH if again else LENGTH - ANCHOR + 1), strict=True):
                for begin, end in _ranges(starts):
                    yield anchor, text["span"], begin, end


def _strings(batches: Iterator[dict]) -> Iterator[tuple]:
    """Every string of ``LENGTH`` bytes of a text by its hash."""
    for batch in batches:
        for anchor, span, *parts in zip(*(batch[c] for c in ("anchor", "span", "left", "middle", "right")), strict=True):
            text = b"".join(parts)
            for start in range(len(text) - LENGTH + 1):
                yield anchor, span, start, xxhash.xxh3_128_digest(text[start : start + LENGTH])


def _cut(begin: str, end: str) -> str:
    """SQL for the bytes of ``text`` from ``begin`` up to ``end``."""
    return f"substring(text, cast({begin} + 1 as int), cast({end} - ({begin}) as int))"


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``key``, ``begin`` and ``end`` of all repeated bytes; ``docs`` has ``key`` and ``text`` (bytes)."""
    spark = docs.sparkSession
    folder = output_path(spark, "repeats", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    def find(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                if len(text) >= LENGTH:
                    runs = anchored_runs(text)
                    yield np.full(len(runs[0]), key), *runs

    runs = written(map_columns(docs, find, "key long, anchor long, span long, begin long, place long, end long, again boolean"), "runs")
    groups = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("differ"), F.max("again").alias("overlaps"))
    groups = groups.where("n > 1 or overlaps").select("anchor", (F.col("differ") | F.col("overlaps")).alias("mixed"), "overlaps")
    hits = written(runs.drop("again").join(groups, "anchor"), "hits")
    mixed = hits.where("mixed")

    # One copy of each different text around a mixed anchor, cut from the document it was seen in.
    place = F.struct("key", "begin", "place", "end")
    copies = mixed.groupBy("anchor", "span", "overlaps").agg(F.min(place).alias("at"), F.count("*").alias("n"))
    per_document = copies.groupBy("at.key").agg(F.collect_list(F.struct("anchor", "span", "overlaps", "n", "at")).alias("copies"))
    texts = docs.dropDuplicates(["key"]).join(per_document, "key").select(F.inline(F.expr(
        "transform(copies, c -> struct(c.anchor as anchor, c.span as span, c.overlaps as again, c.n as n, "
        f"{_cut('c.at.begin', 'c.at.place')} as left, {_cut('c.at.place', f'c.at.place + {ANCHOR}')} as middle, "
        f"{_cut(f'c.at.place + {ANCHOR}', 'c.at.end')} as right))"
    )))
    texts = written(texts.join(copies.groupBy("anchor").agg(F.count("*").alias("different")), "anchor"), "texts")
    small = texts.where(F.col("different") <= SORTED_TEXTS).groupBy("anchor", "again").agg(F.collect_list(F.struct("span", "left", F.when(F.col("again"), F.col("middle")).alias("middle"), "right")).alias("texts"))
    ranges = "anchor long, span long, from long, to long"
    by_order = map_rows(small, _sorted_groups, ranges)
    strings = written(map_rows(texts.where(F.col("different") > SORTED_TEXTS), _strings, "anchor long, span long, from long, string binary"), "strings")
    common = strings.groupBy("string").count().where("count > 1").select("string")
    by_string = strings.join(common, "string").select("anchor", "span", "from", (F.col("from") + LENGTH).alias("to"))
    # A text that occurs several times repeats as a whole.
    whole = texts.where("n > 1").select("anchor", "span", F.lit(0).cast("long").alias("from"), F.expr("cast(length(left) + length(middle) + length(right) as long)").alias("to"))
    parts = by_order.union(by_string).union(whole)
    found = mixed.join(parts, ["anchor", "span"]).select("key", (F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to")).alias("end"))
    return found.union(hits.where("not mixed").select("key", "begin", "end"))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Remove from every document all bytes of repeated strings.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and, if asked for, ``kept`` (the bytes left).  Strings are judged on the input
    and never cross documents; strings may overlap and repeat within one document.  A null text is
    an empty one.  Rows that are repeated as a whole count as documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(texts.select("key", "text")).groupBy("key").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text, begins, ends in zip(batch["doc_id"], batch["text"], batch["begins"], batch["ends"], strict=True):
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, np.array(begins or [], np.int64), 1)
                np.add.at(change, np.array(ends or [], np.int64), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                row = (doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest())
                yield (*row, kept) if with_text else row

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return map_rows(texts.join(ranges, "key", "left").select("doc_id", "text", "begins", "ends"), cut, schema)
