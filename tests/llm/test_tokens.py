"""Token shards and sequence packing against direct use of the tokenizers library."""

import os
import random
import uuid
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm import packing, token_shards
from gridspark.llm.tokens import WordEncoder, read_tokenizer
from gridspark.session import output_path

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    "", None, " ", "\n\n", "A  b\t c\n\nd ", "naïve Ünï don't 12,345!", "x  y z !\x1c ?", "́ a ́b é", "<|endoftext|> a", "x<|endoftext|>.",
    "日本語 テスト", "word " * 3000, "a" * 5000, "twice", "twice",
]


def definition(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def direct(name, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_word_encoder_equals_the_tokenizer(name):
    encoder = WordEncoder(definition(name))

    @settings(max_examples=150, deadline=None)
    @given(st.text(st.sampled_from("ab'Ét1!́ \n\t\r\x0b\x1c\x85  .") | st.characters(exclude_categories=["Cs"]), max_size=30))
    def check(text):
        assert np.frombuffer(next(iter(encoder.encode([text]))), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition(name))
    check()


@pytest.mark.parametrize("name", FILES)
def test_plain_words_skip_the_preparation_of_the_library(name, monkeypatch):
    encoder, text = WordEncoder(definition(name)), "Zwölf große Boxkämpfer jagen Viktor ÀÉÎÕÜ ßÿ naïve word"
    monkeypatch.setattr(encoder, "_encode", None)
    assert np.frombuffer(next(iter(encoder.encode([text]))), "<u4").tolist() == direct(name, text)


def documents(spark):
    rows = [(None if i == 13 else 50 - i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string"), {r[0]: r[1] for r in rows}


def test_shards_round_trip(spark):
    docs, texts = documents(spark)
    path = output_path(spark, "shards-test", uuid.uuid4().hex)
    token_shards.write_shards(docs, path, definition(FILES[0]), end_id=1)
    rows = token_shards.read_shards(spark, path).collect()
    assert len(rows) == len(TEXTS)
    start = 0
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = [*direct(FILES[0], texts[row.doc_id]), 1]
        assert row.ids == ids and row.start == start and row.n_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    dictionary = token_shards.read_dictionary(spark, path)
    shards = [r.shard for r in spark.read.parquet(f"{path}/manifest.parquet").collect()]
    found = [x for s in shards if (x := token_shards.ShardReader(s, dictionary).find(45)) is not None]
    assert [x.tolist() for x in found] == [[*direct(FILES[0], TEXTS[5]), 1]]
    with pytest.raises(ValueError):
        token_shards.ShardReader(shards[0], b"another dictionary")


def test_shards_of_an_empty_table(spark):
    path = output_path(spark, "shards-test", uuid.uuid4().hex)
    token_shards.write_shards(documents(spark)[0].limit(0), path, definition(FILES[0]), end_id=1)
    assert token_shards.read_shards(spark, path).count() == 0


def test_packed_pieces_are_gapless_and_complete(spark):
    docs, texts = documents(spark)
    pieces = packing.cut_pieces(docs, definition(FILES[1]), 2, 64, with_ids=True)
    rows = packing.pack_pieces(pieces, 64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        parts.sort(key=lambda r: r.piece)
        assert [i for p in parts for i in p.ids] == [*direct(FILES[1], texts[doc_id]), 2]
        assert all(p.length == 64 for p in parts[1:])
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= 64
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying every assignment."""
    best = len(lengths)

    def go(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[k] <= capacity and bins[i] not in bins[:i]:
                go(k + 1, [*bins[:i], bins[i] + lengths[k], *bins[i + 1 :]])
        go(k + 1, [*bins, lengths[k]])

    go(0, [])
    return best


def test_reduction_and_best_fit_are_near_the_optimum():
    draw = random.Random(5)
    excess = 0
    for _ in range(300):
        lengths = sorted((draw.randint(1, 20) for _ in range(draw.randint(0, 9))), reverse=True)
        layout = packing.pack_lengths({n: lengths.count(n) for n in lengths}, 20)
        assert {n: lengths.count(n) for n in lengths} == layout.placed
        least = fewest(lengths, 20) if lengths else 0
        assert least <= layout.sequences <= least + 1
        excess += layout.sequences - least
    assert excess <= 3


def test_fixed_sets_never_cost_a_sequence():
    """With a dominating set fixed, the rest still packs into one sequence fewer than the optimum."""
    draw = random.Random(6)
    for _ in range(300):
        lengths = sorted((draw.randint(2, 20) for _ in range(draw.randint(1, 8))), reverse=True)
        counts = {n: lengths.count(n) for n in lengths}
        if chosen := packing._dominating_set(counts, sorted(counts), 20):
            rest = list(lengths)
            for x in chosen:
                rest.remove(x)
            assert (fewest(rest, 20) if rest else 0) == fewest(lengths, 20) - 1


def test_lengths_with_many_pieces_get_more_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SALTS", 2)
    monkeypatch.setattr(packing, "ROWS_PER_SALT", 5)
    pieces = spark.range(300).selectExpr("id AS doc_id", "if(id % 10 = 0, 7, 64) AS length")
    rows = packing.pack_pieces(pieces, 64).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert len(places) == 300 and len({p[0] for p in places}) == 270 + 4
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(places, places[1:]))
