"""Suffix arrays and removal of repeated text against brute force, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm import repeats
from gridspark.llm.suffix_groups import suffix_array


@settings(max_examples=500, deadline=None)
@given(st.text("abc", max_size=40))
def test_suffix_array_equals_sorting(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(texts):
    size = repeats.LENGTH
    counts = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if counts[t[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    draw = random.Random(4)
    def letters(n):
        return "".join(draw.choice("abcdefgh é") for _ in range(n))

    shared, common = letters(450), letters(230)
    texts = ["", None, "short", letters(199), letters(1000), "a" * 700, "ab" * 300, letters(150) * 4, shared, shared]
    texts += [letters(draw.randint(0, 300)) + shared[draw.randint(0, 200) :][: draw.randint(150, 450)] + letters(draw.randint(0, 300)) for _ in range(25)]
    texts += [letters(draw.randint(0, 120)) + common + letters(draw.randint(0, 120)) for _ in range(25)]
    edited = letters(1500)
    for k in range(6):
        at = draw.randint(0, 1400)
        texts.append(edited[:at] + "#" * k + edited[at + 3 :])
    return texts


@pytest.mark.parametrize("sorted_texts", [repeats.SORTED_TEXTS, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, sorted_texts):
    monkeypatch.setattr(repeats, "SORTED_TEXTS", sorted_texts)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(8, texts[8], "x")], "doc_id long, text string, key string")
    rows = sorted(repeats.remove_repeats(docs).collect())
    wanted = brute([(t or "").encode() for t in texts] + [texts[8].encode()])
    assert [tuple(r)[1:5] for r in rows] == wanted[:9] + wanted[-1:] + wanted[9:-1]
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_cut_into_overlapping_blocks(monkeypatch):
    text = ("".join(random.Random(9).choice("abcd") for _ in range(3000))).encode()
    whole = repeats.anchored_runs(text)
    monkeypatch.setattr(repeats, "BLOCK", 500)
    parts = repeats.anchored_runs(text)
    covered = lambda runs: sorted((a, i) for a, b, e in zip(runs[0], runs[2], runs[4], strict=True) for i in range(b, e - repeats.LENGTH + 1))
    assert covered(parts) == covered(whole)
