"""Tokenizing whole texts through a cache of their words.

Both encoders cut a text only where the tokenizer itself always cuts it, so the joined parts equal the
encoding of the whole text. A text with spacing for which that isn't certain is encoded in one piece.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Mapping
from functools import lru_cache

import numpy as np

#: Words an encoder remembers before it starts afresh, about 200 bytes each.
CACHE_WORDS = 1_000_000


#: A word with any punctuation after it but an apostrophe: two units for the tokenizers used here.
_PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]*)")
#: Latin letters that keep to one character in lower case, and a word of them with such punctuation.
_LATIN = "".join(c for c in map(chr, range(65, 0x250)) if c.isalpha() and len(c.lower()) == 1 and c not in "ªº")
_LATIN_WORD = re.compile(f"([{_LATIN}]+)([!-&(-/:-@\\[-^`{{-~]*)").fullmatch
#: Byte-level vocabularies write a byte as the character with its number if that is visible in Latin-1, and
#: the other bytes, in order, as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class IrregularSpacing(Exception):
    """The text can't be cut at its spaces."""


class WordCache(dict):
    """Word -> encoding, filled on demand and emptied when full.

    Words that are empty, or begin or end with white space (or with `edge`), are never cached: they
    raise `IrregularSpacing`, unless `any_word` says that the tokenizer drops white space.
    """

    def __init__(self, encode, frequent: Mapping | None = None, edge: str = "", any_word: bool = False):
        super().__init__(frequent or {})
        self.encode, self.frequent, self.edge, self.any_word = encode, frequent or {}, edge, any_word

    def __missing__(self, word: str):
        if not self.any_word and (not word or word[0].isspace() or word[-1].isspace() or word[-1] == self.edge):
            raise IrregularSpacing
        value = self.encode(word)
        if len(word) <= 200:
            if len(self) >= CACHE_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = value
        return value


class PieceCounter:
    """Counts a text's pieces under a sentencepiece model.

    The model marks a word's start by the space before it and has no piece that runs over such a
    mark, so the words between single spaces are counted one by one.
    """

    def __init__(self, model_file: str, frequent: Mapping[str, int] | None = None):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.whole = lambda text: len(model.encode(text))
        self.lengths = WordCache(self.whole, frequent, edge="▁")

    def count(self, text: str) -> int:
        if not text:
            return 0
        try:
            return sum(map(self.lengths.__getitem__, text.split(" ")))
        except IrregularSpacing:
            return self.whole(text)


class IdEncoder:
    """Token ids of whole texts, as little-endian bytes of `dtype`, without special tokens added.

    `spacing` says what the tokenizer does with white space:
      "dropped"   it only separates words;
      "leading"   one space before a word belongs to that word, a line end stands alone.
    """

    def __init__(self, tokenizer_file: str, spacing: str, dtype: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        if spacing not in ("dropped", "leading"):
            raise ValueError(f"unknown spacing {spacing!r}")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.spacing, self.dtype = spacing, np.dtype(dtype)
        normalizer = self.tokenizer.normalizer
        letters = normalizer.normalize_str(_LATIN) if normalizer else _LATIN
        self.lowers = letters != _LATIN
        #: Whether the normalizer does no more to Latin letters than put them in lower case.
        self.keeps_latin = letters in (_LATIN, _LATIN.lower())
        self.byte_lead = {"": "", " ": " ".translate(_BYTE_CHARS)}
        self.marks = WordCache(self.unit, any_word=True)
        self.bare = WordCache(self.word, any_word=spacing == "dropped")
        self.spaced = WordCache(lambda word: self.word(word, " "))
        self.line_end = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def unit(self, word: str, lead: str = "") -> bytes:
        """The ids of letters or marks that the tokenizer's model always sees as one unit."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array(self.dtype.char, [t.id for t in self.model.tokenize(self.byte_lead[lead] + word)]).tobytes()

    def word(self, word: str, lead: str = "") -> bytes:
        """The ids of one word, by the tokenizer's model alone if no other step of it can matter."""
        latin = _LATIN_WORD(word) if self.keeps_latin else None
        if latin:
            stem, marks = latin.groups()
            small = stem.lower() if self.lowers else stem
            if small is word or small == word:
                return self.unit(word, lead)
            ids = (self.spaced if lead else self.bare)[small]
            return ids + self.marks[marks] if marks else ids
        plain = _PLAIN.fullmatch(word)
        if plain and self.tokenizer.normalizer:
            plain = _PLAIN.fullmatch(self.tokenizer.normalizer.normalize_str(word))
        if not plain or not plain[1].isalpha():
            return self.whole(lead + word)
        return self.unit(plain[1], lead) + (self.marks[plain[2]] if plain[2] else b"")

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.spacing == "dropped":
            return b"".join(map(self.bare.__getitem__, text.replace("\n", " ").split(" ")))
        try:
            lines = []
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                lines.append(self.bare[first] + b"".join(map(self.spaced.__getitem__, rest)))
            return self.line_end.join(lines)
        except IrregularSpacing:
            return self.whole(text)


@lru_cache(maxsize=2)
def id_encoder(tokenizer_file: str, spacing: str, dtype: str = "<u4") -> IdEncoder:
    """The encoder of this process, kept from task to task with the words it has seen."""
    return IdEncoder(tokenizer_file, spacing, dtype)
