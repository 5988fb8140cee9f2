"""Binary token files: one zstandard frame per document, a shared dictionary and an offset index.

A dataset folder holds

* ``dictionary.parquet``: the zstandard dictionary, trained on serialised id arrays, and its hash;
* ``shards/*.tok``: documents in ascending ``doc_id`` order.  A shard is a header (magic, id width,
  dictionary hash), one frame per document, then the index (ids of the documents, frame offsets,
  token counts) and its position.  One short document is read with two small reads;
* ``manifest.parquet``: the shards in order, each with its documents and tokens.

Tasks write shards under names of their own, and only the shards of successful attempts enter the
manifest, so a lost executor or a repeated task never duplicates a document.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.arrow import map_rows
from gridspark.llm.tokens import word_encoder

MAGIC = b"GTOKENS1"
HEADER = "<8sQQ"
FOOTER = "<QQ"
NULL_ID = -(2**63)
DICTIONARY_DOCUMENTS = 500
DICTIONARY_TEXT = 20_000
DICTIONARY_BYTES = 64 * 1024


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _hash(dictionary: bytes) -> int:
    return xxhash.xxh64_intdigest(dictionary)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary for the frames of short documents, from serialised ids.

    Trained on ``DICTIONARY_DOCUMENTS`` documents of at most ``DICTIONARY_TEXT`` characters, picked
    by hash.  With too little text to train on, the dictionary is the raw sample itself.
    """
    short = docs.where(F.length("text").between(1, DICTIONARY_TEXT)).select("text", F.xxhash64("text").alias("pick"))
    # The hashes alone settle where the sample ends, so that no partition sends texts outside it.
    last = short.select("pick").orderBy("pick").limit(DICTIONARY_DOCUMENTS).agg(F.max("pick")).first()[0]
    sample = [r.text for r in short.where(F.col("pick") <= F.lit(last)).orderBy("pick", "text").limit(DICTIONARY_DOCUMENTS).collect()]
    encoder = word_encoder(tokenizer)
    width = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    arrays = [_narrow(ids, end_id, width) for ids in encoder.encode(sample)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def _narrow(ids: bytes, end_id: int, width: int) -> bytes:
    full = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
    return full.astype(f"<u{width}").tobytes()


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the dataset to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file.  Returns the manifest.  A null text is an empty document (its end id only); documents with a
    null ``doc_id`` come first; repeated rows are all kept; without documents there are no shards.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer, end_id)
    spark.createDataFrame([(f"{_hash(dictionary):016x}", bytearray(dictionary))], "hash string, content binary").write.parquet(f"{path}/dictionary.parquet")
    _open(path)[0].create_dir(f"{_open(path)[1]}/shards", recursive=True)

    def write(batches: Iterator[dict]) -> Iterator[tuple]:
        encoder = word_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        name = f"{path}/shards/{uuid.uuid4().hex}.tok"
        store, file = _open(name)
        doc_ids, offsets, counts, out = [], [struct.calcsize(HEADER)], [], None
        for batch in batches:
            if out is None:
                out = store.open_output_stream(file)
                out.write(struct.pack(HEADER, MAGIC, width, _hash(dictionary)))
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                frame = compressor.compress(_narrow(ids, end_id, width))
                out.write(frame)
                doc_ids.append(NULL_ID if doc_id is None else doc_id)
                offsets.append(offsets[-1] + len(frame))
                counts.append(len(ids) // 4 + 1)
        if out is not None:
            out.write(np.array(doc_ids, "<i8").tobytes() + np.array(offsets, "<u8").tobytes() + np.array(counts, "<u8").tobytes())
            out.write(struct.pack(FOOTER, len(doc_ids), offsets[-1]))
            out.close()
            yield name, doc_ids[0], doc_ids[-1], len(doc_ids), sum(counts)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = map_rows(ordered, write, "shard string, first_id long, last_id long, documents long, tokens long")
    shards.write.parquet(f"{path}/manifest.parquet")
    return spark.read.parquet(f"{path}/manifest.parquet")


class ShardReader:
    """Random access to the documents of one shard."""

    def __init__(self, shard: str, dictionary: bytes) -> None:
        store, file = _open(shard)
        self._file = store.open_input_file(file)
        size = self._file.size()
        magic, self._width, used = struct.unpack(HEADER, self._file.read_at(struct.calcsize(HEADER), 0))
        if magic != MAGIC or used != _hash(dictionary):
            raise ValueError(f"{shard} is no token shard written with this dictionary")
        count, index = struct.unpack(FOOTER, self._file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        table = self._file.read_at(size - struct.calcsize(FOOTER) - index, index)
        self.doc_ids = np.frombuffer(table, "<i8", count)
        self._offsets = np.frombuffer(table, "<u8", count + 1, 8 * count).astype(np.int64)
        self.counts = np.frombuffer(table, "<u8", count, 8 * (2 * count + 1)).astype(np.int64)
        self._zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position``, with its end id; reads only its frame."""
        start, end = self._offsets[position], self._offsets[position + 1]
        frame = self._file.read_at(int(end - start), int(start))
        return np.frombuffer(self._zstd.decompress(frame), f"<u{self._width}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document by its id, or None if this shard lacks it."""
        k = int(np.searchsorted(self.doc_ids, doc_id))
        return self.ids(k) if k < len(self.doc_ids) and self.doc_ids[k] == doc_id else None


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary.parquet").first().content)


def read_shards(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a dataset back: one row per document in file order.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers) and, if asked for, ``ids``.
    """
    dictionary = read_dictionary(spark, path)
    manifest = spark.read.parquet(f"{path}/manifest.parquet")
    # One row per shard, so the running total over all of them is small.
    before = Window.orderBy("first_id", "last_id", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for shard, start in zip(batch["shard"], batch["start"], strict=True):
                reader = ShardReader(shard, dictionary)
                for k, (doc_id, count) in enumerate(zip(reader.doc_ids.tolist(), reader.counts.tolist(), strict=True)):
                    ids = reader.ids(k)
                    row = (None if doc_id == NULL_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
                    yield (*row, ids.tolist()) if with_ids else row
                    start += count

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return map_rows(shards.repartition(max(1, manifest.count())), read, schema)
