"""From raw documents to packed training sequences, in five stages.

Each stage reads what the stage before it kept and returns the table it leaves behind; ``run``
writes that table to the shared folder and hands it on, so a failed run loses one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import decontamination, language, packing, queries, secrets, simhash
from gridspark.session import cut_lineage, output_path


def _id(docs: DataFrame) -> str:
    """The column that holds the documents' own ids while ``doc_id`` is a key of the row."""
    return secrets.free_name(docs, "own_id")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the whole row as ``doc_id``, and the id itself under a free name, see ``_id``.

    Ids can be null or shared by different texts; the hash tells such rows apart.  Only equal rows
    share it.  With n rows, the chance that any two different ones do is about n^2 / 2^65.
    """
    # The hash passes over nulls, so it also covers where they are.
    key = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    return docs.withColumns({_id(docs): F.col("doc_id"), "doc_id": key})


def _with_ids(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Keyed rows with the columns of ``docs`` and their own ids again."""
    return rows.select(*[F.col(_id(docs)).alias(c) if c == "doc_id" else F.col(c) for c in docs.columns])


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The keyed rows whose key is not in ``dropped``."""
    return rows.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language makes up half of the text.

    Languages are learnt from the labelled documents.  Without any label no language can be told, and
    all documents with letters stay.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _keyed(docs)
    judged = language.predict(rows, model)
    return _with_ids(_without(rows, judged.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5))), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Null ids come last.  Of equal rows one stays.
    """
    rows = _keyed(docs)
    groups = cut_lineage(simhash.near_duplicates(rows, words_per_shingle=4, distance=4))
    others = groups.where("doc_id != component_id").select("doc_id", "component_id").distinct()
    members = others.union(others.select("component_id", "component_id").distinct())
    first = F.min(F.struct(F.col("own_id").isNull().alias("last"), "own_id", "doc_id"))["doc_id"]
    stay = members.join(rows.select("doc_id", F.col(_id(docs)).alias("own_id")).distinct(), "doc_id").groupBy("component_id").agg(first.alias("doc_id"))
    kept = _without(rows, cut_lineage(members.join(stay.select("doc_id"), "doc_id", "left_anti")))
    repeated = cut_lineage(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return _with_ids(kept, docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _keyed(docs)
    return _with_ids(_without(rows, decontamination.contained_items(rows, benchmark)), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    rows = _keyed(docs)
    masked = _with_ids(secrets.mask_secrets(rows, secrets.find_secrets(rows)), docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack them into sequences of 1,024 tokens."""
    pieces = packing.cut_pieces(docs, queries.tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack_pieces(pieces, capacity=1024)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = spark.read.parquet(f"{folder}/{name}.parquet")
    return docs
