"""The token automaton against the tokenizers library and against plain merging."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm import token_automaton
from gridspark.llm.token_automaton import AutomatonTokenizer, TokenAutomaton, TokenLabels, decode_documents, encode_documents
from gridspark.llm.tokens import read_tokenizer

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def definition(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition(name))


def merged(word, merges):
    """Byte-pair encoding as it is defined: join the pair of the earliest merge, leftmost first."""
    tokens = list(word)
    while True:
        places = [(merges.index((a, b)), k) for k, (a, b) in enumerate(zip(tokens, tokens[1:])) if (a, b) in merges]
        if not places:
            return tokens
        _, k = min(places)
        tokens[k:k + 2] = [tokens[k] + tokens[k + 1]]


def test_automaton_equals_merging_for_random_merges():
    rng = random.Random(5)
    for _ in range(150):
        tokens, merges = list("abc"), []
        while len(merges) < 9:
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = TokenAutomaton({t: k for k, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = "".join(rng.choices("abc", weights=(4, 2, 1), k=rng.randint(1, 14)))
            assert [automaton.labels[t] for t in automaton.read(word)] == merged(word, merges), (word, merges)


def test_two_merges_for_one_token_are_refused():
    with pytest.raises(ValueError):
        TokenAutomaton({t: k for k, t in enumerate(["a", "aa", "aaa"])}, [("a", "a"), ("aa", "a"), ("a", "aa")])


@pytest.mark.parametrize("name", FILES)
def test_equals_the_library(name):
    mine, labels, theirs = AutomatonTokenizer(definition(name)), TokenLabels(definition(name)), library(name)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from("abeinorstß'Éİ1!́ \n\t\r\x0b\x1c\x85  .") | st.characters(exclude_categories=["Cs"]), max_size=15)
                    | st.sampled_from(["<|endoftext|>", "<|startoftext|>", "internationalization", "don't", "  aaaaaaaa"]), max_size=5))
    def check(parts):
        text = "".join(parts)
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == ids
        assert labels.decode(np.array(ids, "<u4").tobytes()) == theirs.decode(ids, skip_special_tokens=False)

    check()


def test_decoding_needs_no_automaton(monkeypatch):
    monkeypatch.setattr(token_automaton, "TokenAutomaton", None)
    labels, ids = TokenLabels(definition(FILES[0])), library(FILES[0]).encode("Some words", add_special_tokens=False).ids
    assert labels.decode(np.array(ids, "<u4").tobytes()) == library(FILES[0]).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
def test_documents(spark, name):
    texts = ["", None, " ", "Some  text\n\nof TWO lines", "naïve Ünï don't 12,345!", "日本語 テスト", "word " * 30_000, "a" * 50_000, "twice", "twice", "x<|endoftext|>y"]
    rows = [(None if k == 3 else k, t, b"clash", "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, word string").repartition(3)
    theirs, expected = library(name), []
    for doc_id, text, *_ in rows:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        expected.append((str(doc_id), np.array(ids, "<u4").tobytes(), theirs.decode(ids, skip_special_tokens=False)))
    result = decode_documents(encode_documents(docs, definition(name)), definition(name)).collect()
    assert sorted((str(r[0]), bytes(r[1]), r[2]) for r in result) == sorted(expected)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs, definition(FILES[0])), definition(FILES[0])).collect() == []
