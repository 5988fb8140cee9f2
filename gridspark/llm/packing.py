"""Packing token pieces into as few fixed-length training sequences as possible.

Pieces differ only by length, so the packing is solved on the histogram of lengths (at most one
entry per length up to the capacity, whatever the corpus size) and then dealt out to the pieces in
parallel.  The solver first applies the dominance reduction of Martello and Toth: for the longest
remaining piece it looks for a small set that dominates every other way to fill that sequence and
fixes it for good.  What no longer reduces goes by best fit, longest pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows
from gridspark.llm.tokens import word_encoder
from gridspark.session import cut_lineage

# Pieces of one length are numbered in this many parts, and in more if a part would exceed so many rows.
SALTS = 64
ROWS_PER_SALT = 500_000


@dataclass
class Layout:
    """Runs of equal pieces: the n-th piece of ``length`` (``first`` <= n) goes to sequence
    ``sequence + n - first`` at ``offset``."""

    sequences: int = 0
    runs: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)
    placed: dict[int, int] = field(default_factory=dict)

    def add(self, length: int, count: int, sequence: int, offset: int) -> None:
        first = self.placed.get(length, 0)
        self.runs.setdefault(length, []).append((first, sequence, offset))
        self.placed[length] = first + count


def _largest(lengths: list[int], limit: int) -> int | None:
    k = bisect_left(lengths, limit + 1)
    return lengths[k - 1] if k else None


def _dominating_set(left: dict[int, int], lengths: list[int], capacity: int) -> list[int] | None:
    """A set with the longest piece that dominates all others, or None.

    A set dominates another if the other's pieces can be swapped for its own without needing more
    room anywhere.  ``lengths`` are the distinct remaining lengths, ascending.
    """
    top = lengths[-1]
    left[top] -= 1
    rest = lengths if left[top] else lengths[:-1]
    try:
        room = capacity - top
        best = _largest(rest, room)
        if best is None:
            return [top]
        smallest_two = 2 * rest[0] if left[rest[0]] > 1 else rest[0] + (rest[1] if len(rest) > 1 else capacity)
        if best == room or smallest_two > room:
            return [top, best]
        smallest_three = 3 * rest[0] if left[rest[0]] > 2 else smallest_two + rest[0]
        if smallest_three <= room:
            return None
        # At most two more pieces fit.  The pair of the longest that fits and its longest partner
        # dominates if no other pair has a longer second piece.
        partner = _largest(rest, room - best)
        if partner is None or (partner == best and left[best] < 2):
            return None
        half = _largest(rest, room // 2)
        second = half if half is None or left[half] > 1 or _largest([x for x in rest if x > half], room - half) else _largest(rest, half - 1)
        return [top, best, partner] if second is None or partner >= second else None
    finally:
        left[top] += 1


def pack_lengths(counts: dict[int, int], capacity: int) -> Layout:
    """Pack ``counts[length]`` pieces of each length (1 to ``capacity``) into sequences."""
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left)
    layout = Layout()

    def take(length: int, count: int) -> None:
        left[length] -= count
        if not left[length]:
            del left[length]
            lengths.remove(length)

    while lengths and (chosen := _dominating_set(left, lengths, capacity)):
        needs = {x: chosen.count(x) for x in chosen}
        # The reasons for the choice still hold after the first time, so it is repeated in one step.
        times = min(left[x] // n for x, n in needs.items())
        offset = 0
        for x in chosen:
            layout.add(x, times, layout.sequences, offset)
            offset += x
        for x, n in needs.items():
            take(x, n * times)
        layout.sequences += times

    # Open sequences by free room: runs of (first sequence, how many), each filled to the same point.
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}

    def put_back(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, count))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, many = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[k]
            else:
                room, first = capacity, layout.sequences
                many = -(-count // (capacity // length))
                layout.sequences += many
            each = min(room // length, count)
            full = min(many, count // each)
            for j in range(each):
                layout.add(length, full, first, capacity - room + j * length)
            put_back(room - each * length, first, full)
            put_back(room, first + full, many - full)
            count -= each * full
    return layout


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode documents and cut only those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids``.  Every document ends with ``end_id``.  Of
    a long document all pieces but the first are full; the first takes what is left.  A null text is
    the empty document.  ``tokenizer`` is the content of a tokenizer file.
    """

    def cut(batches: Iterator[dict]) -> Iterator[tuple]:
        encoder, end = word_encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            for doc_id, encoded in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                ids = encoded + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    part = ids[4 * start : 4 * stop]
                    row = (doc_id, piece, start, stop - start, zlib.crc32(part))
                    yield (*row, np.frombuffer(part, "<u4").tolist()) if with_ids else row

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return map_rows(texts, cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The sequences are gapless from offset 0.  Rows of any one length, however many, are numbered in
    parallel: within a salt by a window, across salts by the salts' counts.  An empty table stays
    empty.  Columns called ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = cut_lineage(pieces.select(*kept))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most one per length
    many = F.lit(SALTS)
    for length, count in counts.items():
        if count > SALTS * ROWS_PER_SALT:
            many = F.when(F.col("length") == length, -(-count // ROWS_PER_SALT)).otherwise(many)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in kept if dict(pieces.dtypes)[c] in ("bigint", "int", "string")]), many))
    sizes: dict[int, dict[int, int]] = {}
    for row in salted.groupBy("length", "_salt").count().collect():  # at most capacity x SALTS + rows / ROWS_PER_SALT
        sizes.setdefault(row["length"], {})[row["_salt"]] = row["count"]
    layout = pack_lengths({n: sum(s.values()) for n, s in sizes.items()}, capacity)
    before = {(n, salt): sum_before for n, by in sizes.items()
              for salt, sum_before in zip(sorted(by), accumulate((by[s] for s in sorted(by)), initial=0))}
    runs = {n: tuple(np.array(x) for x in zip(*r, strict=True)) for n, r in layout.runs.items()}

    def place(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for *row, length, salt, rank in zip(*(batch[c] for c in kept), batch["length"], batch["_salt"], batch["_rank"], strict=True):
                n = before[length, salt] + rank - 1
                first, sequence, offset = runs[length]
                k = int(np.searchsorted(first, n, "right")) - 1
                yield (*row, int(sequence[k] + n - first[k]), int(offset[k]))

    order = Window.partitionBy("length", "_salt").orderBy(*[c for c in kept if c in ("doc_id", "piece")] or ["length"])
    ranked = salted.withColumn("_rank", F.row_number().over(order))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)
    return map_rows(ranked, place, f"{schema}, sequence_id long, offset long") if sizes else spark.createDataFrame([], f"{schema}, sequence_id long, offset long")
