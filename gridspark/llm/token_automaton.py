"""Byte-pair encoding with a deterministic automaton over tokens.

The automaton reads tokens, and the token sequences that it can read are those that byte-pair
encoding produces.  A word therefore has one path, which is found from left to right without
merging anything.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from gridspark.llm.arrow import map_columns
from gridspark.llm.tokens import _OTHER_SPACE, _WORD, Kept, Preparation

# Arcs that a worker keeps at hand, about 150 bytes each.
KEPT_ARCS = 300_000


class TokenAutomaton:
    """The automaton of a list of merges.

    At first there is one state, in which every symbol can follow every other.  Each merge ``u v -> w``
    adds a gadget, in the order of the merges: an arc ``w`` starts wherever ``u`` could be read and ends
    where ``v`` ended, and the state after ``u`` loses its arc ``v``.  So a token's state is known by the
    token itself.  For 50,000 merges the arcs would number over a billion; a gadget is therefore kept
    as what it changed, and ``follows`` carries an arc through the gadgets when it is first needed.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.labels = {number: label for label, number in vocabulary.items()}
        self._tokens = dict(vocabulary)
        self._arcs: dict[tuple[int, int], bool] = {}
        self._merged: dict[tuple[int, int], int] = {}
        # Per token made by a merge: the merge's place in the list, and its two parts.
        self._made: dict[int, tuple[int, int, int]] = {}
        for place, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if w in self._made:
                raise ValueError(f"two merges make the token {left + right!r}")
            if not (left in self._tokens and right in self._tokens and self._carried(u, v, place)):
                # Earlier merges never leave v after u, so the gadget adds no arc.
                del self._tokens[left + right]
            self._merged[u, v] = place
            self._made[w] = (place, u, v)
        self._longest = max(map(len, self._tokens), default=1)

    def follows(self, x: int, y: int) -> bool:
        """Whether the state after token ``x`` has an arc ``y``."""
        known = self._arcs.get((x, y))
        if known is None:
            if len(self._arcs) >= KEPT_ARCS:
                self._arcs.clear()
            known = self._arcs[x, y] = self._carried(x, y, len(self._merged))
        return known

    def _carried(self, x: int, y: int, last: int) -> bool:
        """Whether that arc exists once the first ``last`` gadgets are in place."""
        while True:
            if self._merged.get((x, y), last) < last:
                return False
            made_x, made_y = self._made.get(x), self._made.get(y)
            if made_x is None and made_y is None:
                return True
            if made_y is None or (made_x is not None and made_x[0] > made_y[0]):
                # The state after x is that after its second part, as it was before the gadget.
                last, x = made_x[0], made_x[2]
            else:
                # Arc y starts where its first part could be read.  When a merge joins equal tokens,
                # the leftmost two join, so the gadget itself counts.
                last, y = made_y[0] + 1, made_y[1]

    def read(self, word: str, end: str = "") -> list[int]:
        """The tokens on the one path that spells ``word``; ``end`` marks the last symbol of words.

        Longer arcs are tried first.  A beginning of the word has one path as well, so a place from
        which the rest can't be read is never tried twice.
        """
        size, at, path, places, dead = len(word), 0, [], [], set()
        stop = min(size, self._longest)
        while at < size:
            while stop > at:
                token = self._tokens.get(word[at:] + end if stop == size else word[at:stop])
                if token is not None and stop not in dead and (not path or self.follows(path[-1], token)):
                    break
                stop -= 1
            if stop > at:
                path.append(token)
                places.append(at)
                at, stop = stop, min(size, stop + self._longest)
            else:
                dead.add(at)
                path.pop()
                at, stop = places.pop(), at - 1
        return path


class TokenLabels:
    """Decodes as the tokenizer of a ``tokenizers`` BPE file does, from the labels of the arcs alone."""

    def __init__(self, definition: str) -> None:
        """``definition``: the content of a tokenizer file."""
        spec = json.loads(definition)
        texts = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self._labels, self._decoder = {number: text for text, number in texts.items()}, Tokenizer.from_str(definition).decoder

    def decode(self, ids: bytes) -> str:
        """The text of ids: the labels of the arcs they stand for, joined as the file says."""
        labels = [self._labels[i] for i in array("I", ids)]
        return self._decoder.decode(labels) if self._decoder else " ".join(labels)


class AutomatonTokenizer:
    """Encodes as the tokenizer of a ``tokenizers`` BPE file does.

    The library normalises texts and splits them into words; the automaton turns words into ids.
    Strings of special tokens in a text become those tokens.
    """

    def __init__(self, definition: str) -> None:
        """``definition``: the content of a tokenizer file."""
        spec = json.loads(definition)
        model, added = spec["model"], spec["added_tokens"]
        end = model.get("end_of_word_suffix") or ""
        symbols = pre_tokenizers.ByteLevel.alphabet()
        unsupported = [k for k in ("dropout", "continuing_subword_prefix", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unsupported or not all({s, s + end} <= model["vocab"].keys() for s in symbols):
            raise ValueError("only plain BPE files with a symbol for every byte are supported")
        if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("only added tokens that match their very text are supported")
        automaton = TokenAutomaton(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self._special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self._prepared = Preparation(Tokenizer.from_str(definition))
        self._read = lambda word: array("I", automaton.read(word, end)).tobytes()
        # Plain words are kept as pieces; these are the words of all other pieces.
        self._words = Kept(self._read)
        self._pieces = Kept(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        word = self._prepared.plain(piece)
        return b"".join([self._words[w] for w in self._prepared.words(piece)]) if word is None else self._read(word)

    def _encode_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens, piece by piece where it can be cut."""
        return self._encode_piece(text) if _OTHER_SPACE.search(text) else b"".join(map(self._pieces.__getitem__, _WORD.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._cut.split(text) if self._cut else [text]
        return b"".join(array("I", [self._special[part]]).tobytes() if k % 2 else self._encode_plain(part) for k, part in enumerate(parts))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> AutomatonTokenizer:
    """The tokenizer of this worker process; later tasks find the words of earlier ones."""
    return AutomatonTokenizer(definition)


@lru_cache(maxsize=2)
def _token_labels(definition: str) -> TokenLabels:
    """The labels for this worker process, which needs no automaton to decode."""
    return TokenLabels(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``.

    A null text is empty.  Whole texts are encoded, whatever their length.  Repeated rows and rows
    without doc_id stay as they are; other columns are ignored.
    """
    def encode(batches: Iterator[dict]) -> Iterator[tuple]:
        tokenizer = _tokenizer(definition)
        for b in batches:
            yield b["doc_id"], [tokenizer.encode(t or "") for t in b["text"]]

    return map_columns(docs.select("doc_id", "text"), encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that its ids stand for; null ids give a null text."""
    def decode(batches: Iterator[dict]) -> Iterator[tuple]:
        labels = _token_labels(definition)
        for b in batches:
            yield b["doc_id"], b["ids"], [None if i is None else labels.decode(i) for i in b["ids"]]

    return map_columns(encoded.select("doc_id", "ids"), decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
