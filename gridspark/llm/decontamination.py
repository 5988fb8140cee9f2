"""Benchmark items that reappear inside documents: MinHash containment search with exact checks.

An item is contained in a document if at least ``threshold`` of its distinct word shingles occur
there.  MinHash signatures of whole documents say little about a short item in a long text, so the
search is one-sided and partitioned by size: an item with n shingles may miss at most
m = n - ceil(threshold * n) of them, hence any document that contains it has one of the item's m + 1
smallest shingle hashes.  Those are the item's signature, its length set by the item's size.  A
shared signature hash makes a candidate, and an exact count of shared shingles decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows
from gridspark.session import cut_lineage

_WORD = re.compile(r"[^\W_]+")
_MULTIPLIER = 0x9E3779B97F4A7C15
FILTER_BITS = 24
CACHED_WORDS = 400_000


class WordHasher:
    """64-bit hashes of word sequences in texts; case and punctuation do not count."""

    def __init__(self) -> None:
        self._known = {}

    def codes(self, text: str | None) -> np.ndarray:
        """A hash for each word of the text."""
        words = _WORD.findall((text or "").lower())
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def distinct_shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes (signed, ascending) of all runs of ``size`` words; none for shorter texts."""
    if len(codes) < size:
        return np.empty(0, np.int64)
    hashes = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_MULTIPLIER) + codes[k : k + len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    return np.unique((hashes * np.uint64(_MULTIPLIER)).view(np.int64))


def item_shingles(items: DataFrame, size: int, threshold: float) -> DataFrame:
    """A row per distinct shingle of each item text; a text with fewer words is one shingle.

    ``item`` (a key of the text), ``item_id``, ``hash``, ``words`` (in a shingle), ``n`` (shingles of
    the text), ``needed`` (how many of them a document must have) and ``signature`` (does the hash
    belong to the signature?).
    """

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        hasher = WordHasher()
        for batch in batches:
            for item, item_id, text in zip(batch["item"], batch["item_id"], batch["text"], strict=True):
                codes = hasher.codes(text)
                words = min(size, len(codes))
                hashes = distinct_shingles(codes, words) if words else []
                needed = int(np.ceil(threshold * len(hashes) - 1e-9))
                for k, value in enumerate(hashes):
                    yield item, item_id, int(value), words, len(hashes), needed, k <= len(hashes) - needed

    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    schema = "item long, item_id long, hash long, words int, n int, needed int, signature boolean"
    return map_rows(texts.withColumn("item", F.xxhash64("item_id", "text")), run, schema)


def _membership(hashes: DataFrame) -> np.ndarray:
    """A bit for every hash prefix in use: at most 2 MB, however many items there are."""
    prefix = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = hashes.groupBy(F.shiftright(prefix, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.toLocalIterator():
        table[row.word] = row.bits
    return table


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The benchmark items that each document contains: ``doc_id``, ``item_id``, ``containment``.

    Whole documents are searched.  An item of fewer than ``size`` words is contained where all its words
    follow each other.  Documents or items without words match nothing.  Repeated rows count once; several texts under one ``item_id`` count as
    one item each and report the best.  Rows with a null id match like others.
    """
    shingles = cut_lineage(item_shingles(items, size, threshold))
    table = _membership(shingles)
    lengths = [row.words for row in shingles.select("words").distinct().collect()]  # at most ``size``

    def search(batches: Iterator[dict]) -> Iterator[tuple]:
        hasher = WordHasher()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                codes = hasher.codes(text)
                hashes = np.concatenate([np.empty(0, np.int64), *[distinct_shingles(codes, n) for n in lengths]])
                prefix = (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                for value in hashes[(table[prefix >> 6] >> (prefix & 63)) & 1 == 1].tolist():
                    yield doc_id, value

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = cut_lineage(map_rows(texts, search, "doc_id long, hash long"))
    candidates = found.join(shingles.where("signature"), "hash").select("doc_id", "item").distinct()
    wanted = candidates.join(shingles, "item")
    held = found.distinct().withColumnsRenamed({"doc_id": "holder", "hash": "held"})
    shared = wanted.join(held, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("hash") == F.col("held"))).groupBy("doc_id", "item_id", "item", "n", "needed").count()
    return shared.where("count >= needed").groupBy("doc_id", "item_id").agg(F.max(F.col("count") / F.col("n")).alias("containment"))
