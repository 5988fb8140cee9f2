"""A Merkle tree over documents: one digest for a dataset, and a proof for each document in it.

Documents are the leaves of one tree per language, in order of their ids.  The digests of these
trees are in turn the leaves of a last tree.  A parent stands over ``FAN_OUT`` consecutive nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the languages' trees.  Those are named '' (no language) or ':' and the language.
TOP = "top"

# A level of at most this many nodes is sent to every task with the ways from there to the root, about 4 MB.
SHARED_NODES = 2_000


def digest(value: Column) -> Column:
    """SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(value, 256))


def hex_text(digests: Column) -> Column:
    """Digests as lowercase hex text; this text is what parents hash."""
    return F.lower(F.hex(digests))


def document_digest(**changed: Column) -> Column:
    """The digest of a document's fields: each as its length in bytes, ':' and its value, or '-' if null.

    ``changed`` gives other values for some of the fields.
    """
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def number_rows(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``row``, a number of its own, ``pos``, its place in the group from 0, and ``size``, the group's rows.

    Ranges of the sorted rows are numbered by themselves and shifted by what lies before them, so
    many tasks share a group that has most of the rows.
    """
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # Ranges are sampled and can differ when a task runs again, so they are written before use.
    ordered = cut_lineage(ordered.select("*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ordered.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    ranges = ranges.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    # The lowest parents and the proofs both read these rows, so they are joined once.
    return cut_lineage(ordered.join(ranges, [group, "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "shift"))


def build_levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``nodes`` (tree, pos, size, digest), the given one first.

    Every ``FAN_OUT`` nodes of a tree get a parent, which also holds their digests as ``children``,
    until the tree has one node.
    """
    left, levels = nodes.agg(F.max("size")).first()[0] or 0, [nodes.withColumn("children", F.lit(None).cast("binary"))]
    while left > 1:
        left = -(-left // FAN_OUT)
        run = F.array_sort(F.collect_list(F.struct("pos", F.hex("digest").alias("digest"))))
        parents = levels[-1].where("size > 1").groupBy("tree", "size", F.floor(F.col("pos") / FAN_OUT).alias("pos")).agg(
            F.unhex(F.array_join(run["digest"], "")).alias("children"))
        levels.append(cut_lineage(parents.select("tree", "pos", F.ceil(F.col("size") / FAN_OUT).alias("size"),
                                                 digest(hex_text(F.col("children"))).alias("digest"), "children")))
    return levels


def _above(nodes: DataFrame) -> DataFrame:
    """``nodes`` as the parents that ``_ways`` takes."""
    return nodes.select("tree", F.col("pos").alias("parent"), F.col("children").alias("run"), "way", "subroot")


def _ways(nodes: DataFrame, parents: DataFrame, shared: bool) -> DataFrame:
    """``nodes`` with their ``way`` to the root: per level, the siblings to the ``left`` and to the ``right``.

    A node's way is its place in its parent's ``run`` of children, then the way of the parent.  The
    last node of a tree has no such run and takes the way as it is.
    """
    slot, run = (F.col("pos") % FAN_OUT).cast("int"), F.col("run")
    here = F.struct(F.substr(run, F.lit(1), 32 * slot).alias("left"), F.substr(run, 32 * slot + 33).alias("right"))
    found = nodes.withColumn("parent", F.floor(F.col("pos") / FAN_OUT)).join(F.broadcast(parents) if shared else parents, ["tree", "parent"])
    return found.withColumn("way", F.when(run.isNull(), F.col("way")).otherwise(F.concat(F.array(here), "way"))).drop("parent", "run")


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the ``way`` and ``subroot`` of every node.

    ``roots`` (tree, height, way, subroot) are the last nodes of the trees and their levels.  Ways are
    handed down from parent to children, so only parents with their ways are shuffled, an eighth
    of the nodes below them.
    """
    last = lambda k: roots.where(F.col("height") == k).select("tree", F.lit(0).cast("long").alias("parent"), F.lit(None).cast("binary").alias("run"), "way", "subroot")
    parents, count = last(len(levels) - 1), roots.count()
    held = count
    for k in range(len(levels) - 1, 0, -1):
        ways = _ways(levels[k], parents, held <= SHARED_NODES)
        parents, held = _above(ways).union(last(k - 1)), count + levels[k].count()
    return _ways(levels[0], parents, held <= SHARED_NODES)


def prove_documents(docs: DataFrame, received_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check every document, as received, against it.

    Per document: doc_id; its digest ``leaf``; ``subroot``, the digest of its language's tree; ``root``,
    the digest of the dataset; ``proof_sha256``, the digest of all siblings on the way up, from left to
    right; ``folded_root``, the root that follows from the siblings and the document with
    ``received_text``; and ``verified``, whether that is the root.

    ``docs`` has the columns ``FIELDS``; others are ignored.  Null fields, and documents without text,
    language or id, have digests of their own.  Equal ids of a language are ordered by digest; repeated
    rows are leaves side by side.  Without documents there are no rows.
    """
    leaves = docs.select(F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("")).alias("tree"), F.col("doc_id"),
                         document_digest().alias("digest"), document_digest(text=received_text).alias("folded"))
    levels = build_levels(number_rows(leaves, "tree", "doc_id", "digest"))
    tops = reduce(DataFrame.union, [level.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), F.lit(k).alias("height"), "digest")
                                    for k, level in enumerate(levels)])
    over = build_levels(number_rows(tops, "tree", "name"))
    top = over[-1].first()
    root = hex_text(F.lit(bytes(top["digest"]) if top else None))

    whole = over[-1].select("tree", F.lit(len(over) - 1).alias("height"), F.expr("CAST(array() AS ARRAY<STRUCT<left: BINARY, right: BINARY>>)").alias("way"),
                            F.lit(None).cast("binary").alias("subroot"))
    languages = _descend(over, whole).select(F.col("name").alias("tree"), "height", "way", F.col("digest").alias("subroot"))
    documents = _descend(levels, cut_lineage(languages))

    siblings = F.aggregate("way", F.lit(b""), lambda done, level: F.concat(done, level["left"], level["right"]))
    reached = F.aggregate("way", F.col("folded"), lambda node, level: digest(hex_text(F.concat(level["left"], node, level["right"]))))
    proved = documents.select("doc_id", "digest", "subroot", digest(hex_text(siblings)).alias("proof"), hex_text(reached).alias("folded_root"))
    return proved.select("doc_id", hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"), root.alias("root"),
                         hex_text(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))
