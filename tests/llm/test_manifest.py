"""The document manifest against a direct computation with hashlib."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gridspark.llm import manifest
from gridspark.llm.manifest import prove_documents
from gridspark.llm.queries import lowered_ascii
from tests.test_plans import plan_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, row string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k:k + 8]) for k in range(0, len(out[-1]), 8)])
    return out


def climb(tree, pos, digest):
    """(siblings in order, root that follows from digest)"""
    siblings = []
    for nodes in tree[:-1]:
        run = nodes[pos // 8 * 8:pos // 8 * 8 + 8]
        at = pos % 8
        siblings += run[:at] + run[at + 1:]
        digest, pos = sha(*run[:at], digest, *run[at + 1:]), pos // 8
    return siblings, digest


def direct(rows, lower):
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[2])]
    trees = [levels([leaf(r) for r in g]) for g in groups]
    top = levels([t[-1][0] for t in trees])
    out = []
    for k, (group, tree) in enumerate(zip(groups, trees)):
        for pos, row in enumerate(group):
            received = (*row[:4], row[4].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) if row[4] else row[4])
            below, digest = climb(tree, pos, leaf(received if lower(row) else row))
            above, digest = climb(top, k, digest)
            out.append((row[0], leaf(row), tree[-1][0], top[-1][0], sha(*below, *above), digest, digest == top[-1][0]))
    return out


def odd_rows():
    rows = [(k, "web", "en", 3, f"Text {k}", "clash", "clash") for k in range(75)]
    rows += [(k, None, "de", None, "straße" * k, "", None) for k in range(100, 109)]
    rows += [(200, "a", None, 1, "NULL language", "", ""), (201, "a", None, 1, None, "", ""), (202, "a", "", 1, "", "", ""),
             (203, "a", "fr", 1, "ÄÖ Lone", "", ""), (204, "b", "Ünï", 1, "X" * 200_000, "", "")]
    rows += [(3, "web", "en", 3, "Text 3", "clash", "clash")] * 2 + [(None, None, None, None, None, None, None), (None, "x", "en", 1, "No Id", "", "")]
    return rows + [(300 + k, "m", f"l{k}", k, f"Many {k}", "", "") for k in range(9)]


@pytest.mark.parametrize("rows", [odd_rows(), odd_rows()[:1], odd_rows()[:9], odd_rows()[70:78], []], ids=["odd", "one", "nine", "two", "none"])
def test_manifest_equals_direct_hashing(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = prove_documents(docs, F.when(F.col("doc_id") % 3 == 0, lowered_ascii("text")).otherwise(F.col("text")))
    expected = direct(rows, lambda r: r[0] is not None and r[0] % 3 == 0)
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, result.collect()), key=order) == sorted(expected, key=order)


def test_levels_below_the_shared_ones_are_joined_by_node(spark, monkeypatch):
    monkeypatch.setattr(manifest, "SHARED_NODES", 3)
    test_manifest_equals_direct_hashing(spark, odd_rows())


def test_a_document_is_shuffled_to_its_parent_only(spark):
    """Ways come down from the parents, so no plan carries documents through the levels above."""
    rows = [(k, "web", "en", 3, f"Text {k}", "", "") for k in range(600)]
    plan = plan_text(prove_documents(spark.createDataFrame(rows, SCHEMA), F.col("text")))
    assert "Recursive" not in plan and "UnionLoop" not in plan
