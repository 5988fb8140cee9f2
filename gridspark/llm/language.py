"""Language of documents as a mixture, estimated by expectation-maximisation.

Each language is a distribution over letter trigrams, learnt from labelled documents.  A document is
a mixture of languages: EM finds the shares that make its trigrams most likely, and the set of
languages is the one with the best penalised likelihood, so a language is only added if the text
needs it.  The language with the largest share is the prediction, the share its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows

BUCKETS = 1 << 16
ROUNDS = 15
# Trigrams overlap, so a text holds about a third as much evidence as it has trigrams.
PENALTY = 3.0
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def trigrams(text: str) -> np.ndarray:
    """Hash buckets of the letter trigrams of a text, word borders included; empty without letters."""
    letters = _NO_LETTERS.sub(" ", text.lower()).strip()
    # Signs such as ½ or ² are left, but no letters.
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x1F123BB5) + codes[1:-1]) * np.uint64(0x9E3779B1) + codes[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    scores: np.ndarray

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text and their shares, largest first; empty without letters."""
        if not self.languages or text is None or not len(found := trigrams(text)):
            return []
        counts = np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        weights, scores = counts[used].astype(np.float64), self.scores[used].astype(np.float64)
        single = weights @ scores
        best = int(np.argmax(single))
        top = scores.max(1)
        likelihood = np.exp(scores - top[:, None])
        base, cost = float(weights @ top), PENALTY * np.log(weights.sum() + 1)
        chosen, shares = [best], np.ones(1)
        value = float(single[best])
        members = list(range(len(self.languages)))
        while len(members) > 1:
            part, fit = _mix(weights, likelihood[:, members])
            # No smaller set is more likely than this one: stop if even one language more isn't worth it.
            if base + fit - cost <= single[best]:
                break
            if base + fit - cost * (len(members) - 1) > value:
                chosen, shares, value = list(members), part, base + fit - cost * (len(members) - 1)
            members.pop(int(np.argmin(part)))
        order = np.argsort(-shares, kind="stable")
        return [(self.languages[chosen[k]], float(shares[k])) for k in order]


def _mix(weights: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the columns after EM, and the log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = weights.sum()
    for _ in range(ROUNDS):
        shares = shares * ((weights / (likelihood @ shares)) @ likelihood) / total
    return shares, float(weights @ np.log(likelihood @ shares))


def learn(labelled: DataFrame) -> LanguageModel:
    """Trigram statistics of all rows with ``text`` and ``lang``; null values are left out.

    The model holds ``BUCKETS`` numbers for each language, whatever the size of the corpus.
    """

    def count(batches: Iterator[dict]) -> Iterator[tuple]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if len(found := trigrams(text)):
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(found, minlength=BUCKETS)
        for lang, total in totals.items():
            for bucket in np.flatnonzero(total).tolist():
                yield lang, bucket, int(total[bucket])

    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    table = map_rows(rows, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, codes = np.unique(np.array(table["lang"].to_pylist(), object), return_inverse=True) if len(table) else (np.empty(0, object), np.empty(0, int))
    counts = np.zeros((BUCKETS, len(names)))
    counts[table["bucket"].to_numpy(), codes] = table["n"].to_numpy()
    return LanguageModel(names.tolist(), np.log((counts + 0.1) / (counts.sum(0) + 0.1 * BUCKETS)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares`` (language to share) of every document.

    The prediction uses the text only.  It is ``und`` with score 0 for texts that are null or have
    no letter, and for every text if the model knows no language.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        known = shared.value
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                mixture = known.mixture(text)
                top, score = mixture[0] if mixture else (UNKNOWN, 0.0)
                yield doc_id, top, min(1.0, score), mixture

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_rows(texts, run, "doc_id long, lang_pred string, score double, shares map<string,double>")


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: the crc32 of its id as text leaves no remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
