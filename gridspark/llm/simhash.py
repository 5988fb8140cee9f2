"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two fingerprints within ``distance`` bits agree, up to one bit, in at least one of
``distance // 2 + 1`` segments.  So every fingerprint is indexed under each of its segments with
each single bit left out, an equality join finds all pairs that share such a signature, and the join
itself checks the exact distance.  No pair within the distance is missed, and each is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows, text_bytes
from gridspark.llm.components import connected_components
from gridspark.session import cut_lineage

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text, over all its word shingles with repeats.

    A-Z count as lower case, words end at ASCII white space.  A text with fewer words is one
    shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size]))
    hash64, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), BLOCK):
        spans = zip(starts[k : k + BLOCK].tolist(), (ends[size - 1 :][k : k + BLOCK] - 1).tolist(), strict=True)
        hashes = np.array([hash64(joined[a:b], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document; a null text has no words."""

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                yield doc_id, fingerprint(text, words_per_shingle)

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")), run, "doc_id long, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and end of each segment."""
    count = distance // 2 + 1
    return [(64 * k // count, 64 * (k + 1) // count) for k in range(count)]


def _mask(start: int, end: int, without: int | None = None) -> Column:
    """The bits from ``start`` up to ``end`` as a long."""
    bits = (1 << end) - (1 << start) - (0 if without is None else 1 << without)
    return F.lit(bits - (1 << 64 if bits >> 63 else 0)).cast("long")


def _signatures(distance: int) -> Column:
    """For each of the 64 bits: the bit's segment without that bit."""
    return F.array(*[F.col("fingerprint").bitwiseAND(_mask(a, b, bit)) for a, b in _segments(distance) for bit in range(a, b)])


def _first_match(bit: Column, differing: Column, distance: int) -> Column:
    """Whether a pair shares no signature of a lower bit than this one, so that it is found once.

    Earlier segments must differ in two bits or more; in its own segment the pair differs in just
    this bit, or nowhere and this is the segment's first bit.
    """
    found = F.lit(True)
    for a, b in _segments(distance):
        here = differing.bitwiseAND(_mask(a, b))
        found &= F.when(bit >= b, F.bit_count(here) > 1).when(bit > a, here != 0).otherwise(True)
    return found


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """All pairs (a < b) of different fingerprints that differ in at most ``distance`` bits."""
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(_signatures(distance)).alias("bit", "rest"))
    a, b = (variants.withColumnRenamed("fingerprint", x) for x in "ab")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= distance) & _first_match(F.col("bit"), differing, distance)
    # Each fingerprint has 64 variants, which size estimates miss: without the hint, millions of them are broadcast.
    return a.hint("merge").join(b.withColumnsRenamed({"bit": "bit_b", "rest": "rest_b"}), (F.col("bit") == F.col("bit_b")) & (F.col("rest") == F.col("rest_b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` of its group.  Equal fingerprints are linked once, not pair by pair.
    Texts without words (null and empty ones too) form one group.  Repeated rows stay repeated; an
    empty table gives an empty result; a null ``doc_id`` is ignored when a group is named.
    """
    prints = cut_lineage(fingerprints(docs, words_per_shingle))
    # These tables have up to a row per document, so the joins sort and nothing is broadcast.
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).hint("merge")
    groups = connected_components(links(prints, distance))
    member = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = cut_lineage(member.hint("merge").join(member.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("fingerprint", "component_id"))
    return prints.join(named.hint("merge"), "fingerprint", "left").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
