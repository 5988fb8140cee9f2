"""Fast exact encoding with BPE tokenizer files: each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer

# Words of each of two lists that a worker keeps at hand, about 200 bytes each.
KEPT_WORDS = 200_000
# A token may start with white space but never holds a character followed by white space, so a text
# can be cut before every run of white space.  Nor does a token hold a letter or digit with a sign
# after it, so the signs that end a word are cut off too: "word", "word," and "word." share an entry.
# The cut only uses these four characters ...
_WORD = re.compile(
    r"[ \t\n\r]*[^ \t\n\r]*[0-9A-Za-zÀ-ÖØ-öø-ÿ](?=[!-/:-@\[-`{-~]*(?:[ \t\n\r]|\Z))"
    r"|[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+"
)
# ... and texts with any other white space or control separator are encoded in one piece.
_OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
# Letters that the library prepares one by one, whatever stands next to them.
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
_PLAIN = re.compile(f" ?[{_LETTERS}]+")


class Kept(dict):
    """Results of ``make`` by argument.  Those not asked for in a while are forgotten."""

    def __init__(self, make: Callable) -> None:
        self._make, self._older = make, {}

    def __missing__(self, key: str):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= KEPT_WORDS:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class Preparation:
    """What a tokenizer file does to a text before its model reads it: normalising and splitting.

    The library takes longer for that than for the merges, so words of plain letters are spelled from
    a table of what it makes of each letter.
    """

    def __init__(self, library: Tokenizer) -> None:
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        letters = {c: "".join(self.words(c)) for c in _LETTERS}
        letters[" "] = "".join(self.words(" a")).removesuffix(letters["a"])
        self._table = str.maketrans(letters)
        probe = _LETTERS + _LETTERS[::-1]
        self._spells = all(self.words(t) == [t.translate(self._table)] for t in (probe, f" {probe}"))

    def words(self, text: str) -> list[str]:
        """The words that the model reads."""
        normal = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normal)] if self._splitter else [normal]

    def plain(self, piece: str) -> str | None:
        """The one word that a piece of plain letters becomes; None for any other piece."""
        return piece.translate(self._table) if self._spells and _PLAIN.fullmatch(piece) else None


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a ``tokenizers`` file.

    Results equal ``Tokenizer.encode(text, add_special_tokens=False)`` for tokenizers that split
    texts at white space, as byte-level and word-end BPE do.  Strings of special tokens inside a
    text become those tokens, as they do there.
    """

    def __init__(self, definition: str) -> None:
        """``definition``: the content of a tokenizer file (see ``read_tokenizer``)."""
        # Spark runs a task per core, so the library's own threads only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._model, self._prepared = self._tokenizer.model, Preparation(self._tokenizer)
        # Texts that hold such a string are encoded in one piece.
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = Kept(self._encode_word)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _encode_word(self, piece: str) -> bytes:
        word = self._prepared.plain(piece)
        return self._encode(piece) if word is None else array("I", [t.id for t in self._model.tokenize(word)]).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterable[bytes]:
        """The ids of each text, in order."""
        for text in texts:
            if _OTHER_SPACE.search(text) or any(s in text for s in self._special):
                yield self._encode(text)
            else:
                yield b"".join(map(self._words.__getitem__, _WORD.findall(text)))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process; later tasks of a worker find the words of earlier ones."""
    return WordEncoder(definition)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, which tasks receive with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
