"""Repetition rules for documents, from suffix arrays over their words.

For every position of a document the suffix array and its longest common prefixes tell how long a
run of words starting there occurs again in the same document.  The spans of all maximal repeats of
at least ``min_repeat`` words are united; a document fails if they cover too much of it or if the
longest repeat is too long.  Many documents share one array: a word of one document never equals a
word of another, so nothing repeats across documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows, text_bytes

SYMBOLS = b"#*$%&|<>"
BREAKS = b" \t\n\r\x0b\x0c"
WORDS_PER_ARRAY = 1 << 19


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict.  ``min_words`` and ``max_window_share`` are the base rule."""

    min_words: int = 50
    max_window_share: float = 0.5
    min_repeat: int = 8
    max_covered: float = 0.3
    max_repeat: int = 100


def _classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the keys by value (a rank is the number of smaller keys), and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    ranks, counts = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    ranks[order] = starts[group]
    counts[order] = np.diff(np.append(starts, len(keys)))[group]
    return ranks, counts


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    Only suffixes that still share their rank are sorted again.  The last symbol must be unique.
    """
    ranks, counts = _classes(symbols)
    levels, open_ = [ranks], np.flatnonzero(counts > 1)
    length, total = 1, len(symbols)
    while len(open_):
        following = ranks[np.minimum(open_ + length, total - 1)]
        # A suffix keeps the first place of its group and moves up by its rank within the group.
        order = np.lexsort((following, ranks[open_]))
        group, second = ranks[open_][order], following[order]
        first = np.concatenate(([True], group[1:] != group[:-1]))
        new = first | np.concatenate(([True], second[1:] != second[:-1]))
        place = np.arange(len(order))
        within = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(first, place, 0))
        ranks = ranks.copy()
        ranks[open_[order]] = group + within
        sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
        levels.append(ranks)
        open_ = np.sort(open_[order][np.repeat(sizes, sizes) > 1])
        length *= 2
    return levels


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere."""
    levels = suffix_ranks(symbols)
    order = np.empty(len(symbols), np.int64)
    order[levels[-1]] = np.arange(len(symbols))
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    pairs = np.flatnonzero(levels[0][a] == levels[0][b])
    for level in range(len(levels) - 1, -1, -1):
        x, y = a[pairs] + common[pairs], b[pairs] + common[pairs]
        same = levels[level][np.minimum(x, len(symbols) - 1)] == levels[level][np.minimum(y, len(symbols) - 1)]
        common[pairs[same]] += 1 << level
    longest = np.zeros(len(symbols), np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def repetition(documents: list[list[bytes]], min_repeat: int) -> list[tuple[int, int, int]]:
    """Per document: words in 3-word windows that occur again, words in maximal repeats of at least
    ``min_repeat`` words, and the longest repeat."""
    sizes = np.array([len(d) + 1 for d in documents])
    ends = np.cumsum(sizes)
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for d in documents for w in (*d, b" ")), np.int64, int(ends[-1]))
    # Each document's symbols are its own, and each document ends with a symbol found nowhere else.
    symbols = codes + np.repeat(np.arange(len(documents)), sizes) * len(known)
    longest = longest_repeats(symbols)

    def covered(spans: np.ndarray) -> np.ndarray:
        change = np.zeros(len(symbols) + 1, np.int64)
        starts = np.flatnonzero(spans)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + spans[starts], -1)
        return np.add.reduceat(np.cumsum(change[:-1]) > 0, ends - sizes, dtype=np.int64)

    windows = covered(np.where(longest >= 3, 3, 0))
    repeats = covered(np.where(longest >= min_repeat, longest, 0))
    return list(zip(windows.tolist(), repeats.tolist(), np.maximum.reduceat(longest, ends - sizes).tolist(), strict=True))


def _counts(text: bytes) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that equal an earlier line."""
    letters = len(text.decode("utf-8", "replace")) - sum(map(text.count, (bytes([c]) for c in BREAKS)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return letters, sum(map(text.count, (bytes([c]) for c in SYMBOLS))), len(lines) - len(set(lines))


def judge(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Measure and judge every document.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in 3-word windows found twice or more), ``covered_words`` and
    ``longest_repeat`` (maximal repeats), ``base_failed`` and ``kept``.  Null and empty texts have
    no words and fail the base rule.  Repeated rows are judged alike, row by row.
    """
    rules = rules or Rules()

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        held: list[tuple] = []
        documents: list[list[bytes]] = []

        def flush() -> Iterator[tuple]:
            for row, found in zip(held, repetition(documents, rules.min_repeat) if documents else [], strict=True):
                yield (*row, *found)
            held.clear()
            documents.clear()

        total = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = text.split()
                if total and total + len(words) > WORDS_PER_ARRAY:
                    yield from flush()
                    total = 0
                held.append((doc_id, len(words), *_counts(text)))
                documents.append(words)
                total += len(words) + 1
        yield from flush()

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"
    measured = map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")), run, schema)
    failed = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_window_share * F.col("n_words"))
    fine = (F.col("covered_words") <= rules.max_covered * F.col("n_words")) & (F.col("longest_repeat") <= rules.max_repeat)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
