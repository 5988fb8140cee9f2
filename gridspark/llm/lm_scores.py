"""Log-likelihood of whole documents under a recurrent language model with class-factored output.

The probability of a word is that of its class given everything before it in the document, times
that of the word within its class.  The most frequent words have classes of their own; other words
are classed by their endings, so unseen words have a class too.  A gated recurrent network predicts
the classes.  The counts within classes come from all training documents.

Training: the network starts on a bounded sample, then every task continues from there over all
training documents of its partition, and the weights are averaged by tokens.  Scoring carries the
state across windows, from the first word of a document to its end.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows, text_bytes
from gridspark.llm.gru import Gru
from gridspark.session import output_path

END = b" "  # the end of a document as a word: no text holds a word with a blank
OWN_CLASS = 31
CLASSES = 64
ENDINGS = CLASSES - OWN_CLASS - 1
COMMON_WORDS = 1 << 16
START_DOCUMENTS, START_LENGTH = 1000, 20_000
SMOOTH = 0.1
COUNTED_WORDS = 500_000
STREAM_TOKENS = 1 << 19


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A-Z in lower case, and the end of the document."""
    return [*text.lower().split(), END]


def _ending(word: bytes) -> int:
    return OWN_CLASS + 1 + zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """What tasks need of the word counts: at most ``COMMON_WORDS`` words and the class totals."""

    common: dict[bytes, int]
    classes: np.ndarray
    counts: np.ndarray
    within: np.ndarray
    tokens: int
    words: int

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Of a text: positions of its words in ``counts`` (-1: not common), classes, other words."""
        words = words_of(text)
        found = np.fromiter((self.common.get(w, -1) for w in words), np.int64, len(words))
        classes = self.classes[found]
        rare = np.flatnonzero(found < 0)
        others = [words[k] for k in rare.tolist()]
        classes[rare] = [_ending(w) for w in others]
        return found, classes, others


def count_words(training: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all training documents, the end of a document included."""

    def count(batches: Iterator[dict]) -> Iterator[tuple]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                if len(counts) > COUNTED_WORDS:
                    yield from counts.items()
                    counts.clear()
        yield from counts.items()

    return map_rows(training.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    # The counts alone settle which words are common, so that few others are sent here.
    least = counts.select("n").orderBy(F.desc("n")).limit(COMMON_WORDS).agg(F.min("n")).first()[0]
    top = [(bytes(r.word), r.n) for r in counts.where(F.col("n") >= F.lit(least)).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    own = {w: k for k, (w, _) in enumerate([x for x in top if x[0] != END][:OWN_CLASS])} | {END: OWN_CLASS}
    common = {w: k for k, (w, _) in enumerate(top)}
    if END not in common:  # only without training documents
        common[END] = len(top)
        top.append((END, 0))
    classes = np.array([own[w] if w in own else _ending(w) for w, _ in top])

    def total(batches: Iterator[dict]) -> Iterator[tuple]:
        tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            of = [own[w] if w in own else _ending(w) for w in batch["word"]]
            tokens += np.bincount(of, batch["n"], CLASSES).astype(np.int64)
            words += np.bincount(of, minlength=CLASSES)
        yield from zip(range(CLASSES), tokens.tolist(), words.tolist(), strict=True)

    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in map_rows(counts, total, "class int, tokens long, words long").groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        tokens[row["class"]], words[row["class"]] = row.tokens, row.words
    within = np.log10(tokens + SMOOTH * (words + 1))
    return Vocabulary(common, classes, np.array([n for _, n in top], np.float64), within, int(tokens.sum()), int(words.sum()))


def _streams(texts: Iterator[bytes], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Classes of whole documents, joined to streams of about ``STREAM_TOKENS``."""
    held: list[np.ndarray] = []
    total = 0
    for text in texts:
        held.append(vocabulary.read(text)[1])
        total += len(held[-1])
        if total >= STREAM_TOKENS:
            yield np.concatenate(held)
            held, total = [], 0
    if held:
        yield np.concatenate(held)


def train_network(training: DataFrame, vocabulary: Vocabulary) -> Gru:
    """Fit the network to all training documents."""
    spark = training.sparkSession
    short = training.where(F.length("text").between(1, START_LENGTH)).select("text", F.xxhash64("text").alias("pick"))
    # The hashes alone settle where the sample ends, so that no partition sends texts outside it.
    last = short.select("pick").orderBy("pick").limit(START_DOCUMENTS).agg(F.max("pick")).first()[0]
    sample = [bytes(r.text) for r in short.where(F.col("pick") <= F.lit(last)).orderBy("pick", "text").limit(START_DOCUMENTS).collect()]
    network = Gru(CLASSES, OWN_CLASS)
    for rate in (0.01, 0.01, 0.005, 0.002):
        for stream in _streams(iter(sample), vocabulary):
            network.train(stream, rate, lanes=64)
    shared, start = spark.sparkContext.broadcast(vocabulary), network.weights

    def train(batches: Iterator[dict]) -> Iterator[tuple]:
        local, seen = Gru(CLASSES, OWN_CLASS, start), 0
        for stream in _streams((text for batch in batches for text in batch["text"]), shared.value):
            local.train(stream, 0.002)
            seen += len(stream)
        if seen:
            for k, weight in enumerate(local.weights.tolist()):
                yield k, weight * seen, seen

    parts = map_rows(training.select("text"), train, "place int, weight double, seen long")
    averaged = parts.groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).orderBy("place").collect()
    return Gru(CLASSES, OWN_CLASS, np.array([r.weight for r in averaged])) if averaged else network


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model learnt from those that are not ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10-probability from smoothed word counts alone)
    and ``score`` (log10-probability by the recurrent model).  A null text is an empty document,
    which has only its end.  Repeated rows are scored alike, row by row.  If no document is left to
    learn from, all words count as unseen.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"), held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    folder = output_path(spark, "word-counts", uuid.uuid4().hex)
    count_words(training).write.parquet(f"{folder}/counts.parquet")
    counts = spark.read.parquet(f"{folder}/counts.parquet")
    vocabulary = _vocabulary(counts)
    network = train_network(training, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, network.weights))

    def score(batches: Iterator[dict]) -> Iterator[tuple]:
        vocabulary, weights = shared.value
        network, log_counts = Gru(CLASSES, OWN_CLASS, weights), np.log10(vocabulary.counts + SMOOTH)
        held: list[tuple] = []
        streams: list[np.ndarray] = []

        def flush() -> Iterator[tuple]:
            for row, chance in zip(held, network.score(streams) / math.log(10) if streams else [], strict=True):
                yield (*row[:5], row[5] + float(chance), *row[6:])
            held.clear()
            streams.clear()

        total = 0
        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"], strict=True):
                found, classes, others = vocabulary.read(text)
                common = found[found >= 0]
                known = int((vocabulary.counts[common] > 0).sum())
                rare = Counter(others)
                hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in rare], np.uint64).view(np.int64)
                held.append((doc_id, out, len(found), known, float(log_counts[common].sum()), -float(vocabulary.within[classes].sum()), hashes, list(rare.values())))
                streams.append(classes)
                total += len(classes)
                if total >= STREAM_TOKENS:
                    yield from flush()
                    total = 0
        yield from flush()

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, common double, network double, others array<long>, times array<int>"
    # Rows are numbered as they are written: every rare word of a document carries this number through two shuffles.
    map_rows(docs, score, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents.parquet")
    scored = spark.read.parquet(f"{folder}/documents.parquet")
    # Words beyond the common ones meet their counts in a join.
    others = scored.select("row", F.explode(F.arrays_zip(F.col("others").alias("hash"), F.col("times").alias("times"))).alias("o")).select("row", "o.*")
    rare = others.join(counts.select(F.xxhash64("word").alias("hash"), "n"), "hash", "left")
    rest = rare.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTH))).alias("rare"),
                                  F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"))
    words = F.col("common") + F.coalesce("rare", F.lit(0.0))
    whole = math.log10(vocabulary.tokens + SMOOTH * (vocabulary.words + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * whole).alias("base_score"), (words + F.col("network")).alias("score"),
    )
