"""The filter audit against applying the filters in every order, document by document."""

import re
from collections import defaultdict
from itertools import permutations

from gridspark.llm.filter_audit import audit_filters


def failures(rows):
    out = []
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        same = any(doc_id is not None and other[0] is not None and other[0] < doc_id and (other[1] or "") == text for other in rows)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), same)
        out.append((doc_id, source or "", {f for f, c in zip("ABCDE", checks) if c}))
    return out


def direct(rows, good, toxic):
    out = {}
    judged = failures(rows)
    total = defaultdict(int)
    for part in {r[1] for r in judged}:
        mine = [r for r in judged if r[1] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[2]]
                left = [r for r in left if f not in r[2]]
                total[part, f] += len(gone)
                out[part, order, step] = [len(left), len(gone), len([r for r in mine if f in r[2]]) - len(gone), sum(r[2] == {f} for r in mine),
                                          sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def odd_rows():
    plain = " ".join(f"word{k}" for k in range(60))
    dull = "same old words " * 30
    rows = [(1, plain, "web", "x"), (2, plain, "web", "x"), (3, plain, None, "x"), (4, plain, "", "x"), (5, dull, "web", "x"), (6, dull, "code", "x"),
            (7, plain.upper(), "web", "x"), (8, plain + " 5 %", "code", "x"), (9, "A #", "code", "x"), (10, "A #", "code", "x"), (11, None, "web", "x"),
            (12, "", "web", "x"), (13, "\t\n ", "web", "x"), (14, "é" * 50 + "ABC", "ünï", "x"), (15, " ".join(f"w{k % 40000}" for k in range(60000)), "web", "x"),
            (16, plain + "\x0b\x0c|", "web", "x"), (17, plain + "\xa0end", "web", "x")]
    return rows + [(2, plain, "web", "x")] * 2 + [(None, plain, "web", "x"), (None, plain, "web", "x")]


def test_audit_equals_applying_every_order(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(3)
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, 0, 1), (7, None, 1), (9, 1, None), (10, 0, 0), (None, 1, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    result = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert result == direct(rows, good={1, 2, 9}, toxic={2, 7})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
