"""Jobs over the ``documents``, ``pages`` and ``benchmark`` tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import decontamination, filter_audit, language, lm_scores, manifest, packing, quality, repeats, secrets, simhash, token_automaton, token_shards, url_rules
from gridspark.llm.tokens import read_tokenizer
from gridspark.session import output_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as compressed token shards and read every document back from them."""
    path = output_path(spark, "token-shards", uuid.uuid4().hex)
    token_shards.write_shards(_table(spark, data_dir, "documents"), path, tokenizer("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return token_shards.read_shards(spark, path, with_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", language.held_out(5))
    model = language.learn(docs.where(~F.col("held_out")))
    return language.predict(docs, model).select("doc_id", language.held_out(5).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens; one row per piece."""
    pieces = packing.cut_pieces(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json", tokenizer_dir), end_id=2, capacity=1024)
    return packing.pack_pieces(pieces, capacity=1024)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints over 4-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words_per_shingle=4, distance=4)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs again in any document; report per document."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), with_text=False)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in all documents."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a recurrent language model learnt from nine tenths of them."""
    return lm_scores.score_documents(_table(spark, data_dir, "documents"), language.held_out(10))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by length and repetition."""
    return quality.judge(_table(spark, data_dir, "documents"))


def lowered_ascii(column: str) -> Column:
    """A text column with A-Z as lower case and every other character as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest of the dataset, after every third one lost its capitals."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(hit, lowered_ascii("text")).otherwise(F.col("text"))
    return manifest.prove_documents(_table(spark, data_dir, "documents"), text)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what five document filters remove per source, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the token automaton, decode the ids again, and report both as digests."""
    definition = tokenizer("word_bpe_49k.json", tokenizer_dir)
    decoded = token_automaton.decode_documents(token_automaton.encode_documents(_table(spark, data_dir, "documents"), definition), definition)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
