"""Restoring disguised words: look-alike characters, letters spaced apart, letters repeated.

A noisy-channel decoder: a disguised stretch is read as a lattice of the letters that each character may
stand for, and the path that a character model of the corpus finds likeliest is taken (Viterbi).
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.wordcodes import Words, character_tables, in_batches

#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Log-probabilities of the channel: a look-alike, a double letter that stands for one, a gap between
#: spaced letters that is a real word end.
SUBSTITUTED, SHORTENED, WORD_END = -1.0, -2.5, -4.0
#: Letters of the character model: none, a to z, any other.
LETTERS = 28
#: Longest stretch whose reading is remembered, in characters.
REMEMBERED = 48

_SYMBOL = "0-9@$!|+€*"
_SPACED = re.compile(rf"(?<![^\W_])(?:[^\W_]|[@$!|+€])(?:[ ._*-](?:[^\W_]|[@$!|+€])){{3,}}(?![^\W_])")
_TOKEN = re.compile(rf"[^\s,;:.?\"'()\[\]{{}}<>=/\\#%&_-]+")
_LOOK = re.compile(rf"[{_SYMBOL}][^\W\d_]|[^\W\d_][0-9$@]|([^\W\d_])\1\1")


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Letter of the model for each of the first 65,536 characters; accents are ignored."""
    table = np.zeros(1 << 16, np.int64)
    for i in range(1 << 16):
        c = chr(i)
        if c.isalpha():
            base = unicodedata.normalize("NFD", c.lower())[0]
            table[i] = ord(base) - 96 if "a" <= base <= "z" else 27
    return table


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after the two before it, from all texts of `docs` (text).

    Every task counts its own texts; what comes together is one count per sequence of three letters.
    """

    def count(batches):
        table, total = letter_table(), np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for _, found in in_batches(batch.column(0).to_pylist()):
                letters = table[np.minimum(found.chars, 0xFFFF)]
                letters = letters[(letters > 0) | np.concatenate([[True], letters[:-1] > 0])]
                if len(letters) > 2:
                    total += np.bincount((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.full(LETTERS ** 3, 0.1)
    for r in (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "gram long, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).collect()):
        counts[r.gram] += r.n
    grid = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(grid / grid.sum(axis=2, keepdims=True))


def suspects(found: Words) -> np.ndarray:
    """Numbers of the texts that may hold a disguised word: all in which `Restorer` would read a stretch."""
    chars = found.chars
    plain = np.minimum(chars, 0xFFFF)
    digit = (chars >= 48) & (chars <= 57)
    alnum = (character_tables()[1][plain] > 0) | (chars > 0xFFFF)
    letter = alnum & ~digit
    symbol = np.isin(chars, [ord(c) for c in LOOKALIKES]) | digit
    marks = np.zeros(len(chars), bool)
    marks[:-1] |= (symbol[:-1] & letter[1:]) | (letter[:-1] & symbol[1:] & (chars[1:] != 33) & (chars[1:] != 42))
    marks[:-2] |= letter[:-2] & (chars[:-2] == chars[1:-1]) & (chars[1:-1] == chars[2:])
    # Four letters or look-alikes with one character between them, and no further letter at either end.
    single, gap = alnum | np.isin(chars, [ord(c) for c in "@$!|+€"]), np.isin(chars, [ord(c) for c in " ._*-"])
    n = len(chars) - 7
    if n > 0:
        spaced = ~alnum[7:] & single[6:-1]
        for j in range(0, 6, 2):
            spaced &= single[j:j + n] & gap[j + 1:j + 1 + n]
        spaced[1:] &= ~alnum[:n - 1]
        marks[:n] |= spaced
    return np.unique(np.searchsorted(np.flatnonzero(chars == 0), np.flatnonzero(marks)))


class Restorer:
    """Restores disguised words under a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.known: dict[str, str] = {}

    def restore(self, text: str) -> str:
        """The text in which each disguised stretch is replaced by its likeliest reading."""
        text = _SPACED.sub(lambda m: self._read(m[0], spaced=True), text)
        return _TOKEN.sub(lambda m: self._read(m[0], spaced=False) if _LOOK.search(m[0]) else m[0], text)

    def _read(self, stretch: str, spaced: bool) -> str:
        if stretch in self.known:
            return self.known[stretch]
        reading = self._decode(stretch[::2] if spaced else stretch.rstrip("!*+|"), spaced) or stretch
        if len(stretch) <= REMEMBERED * (1 + spaced):
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[stretch] = reading
        return reading

    def _decode(self, seen: str, spaced: bool) -> str:
        seen = seen.lower()
        if not any(c.isalpha() for c in seen):
            return ""
        table = letter_table()
        # A path holds its last reading and the path before it, so a stretch of any length takes time in proportion.
        paths = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", seen, re.DOTALL):
            c, n = run[1], len(run[0])
            letters = [(c, 0.0)] if c.isalpha() else [(x, SUBSTITUTED) for x in LOOKALIKES.get(c, "")]
            readings = [(x * k, cost * k + (SHORTENED if k < n == 2 else 0.0)) for x, cost in letters for k in {min(n, 2), 1}]
            if not readings:
                readings = [(run[0], 0.0)]
            longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in paths.items():
                starts = [(a, b, score, path)]
                if spaced and path and b:
                    starts.append((b, 0, score + WORD_END + self.model[a][b][0], (path, " ")))
                for p, q, total, before in starts:
                    for reading, cost in readings:
                        x, y, value = p, q, total + cost
                        for letter in reading:
                            z = int(table[min(ord(letter), 0xFFFF)])
                            value += self.model[x][y][z]
                            x, y = y, z
                        if (x, y) not in longer or value > longer[x, y][0]:
                            longer[x, y] = (value, (before, reading))
            paths = longer
        ends = [(score + self.model[a][b][0], path) for (a, b), (score, path) in paths.items()]
        likeliest = max(score for score, _ in ends)
        return max(_spelled(path) for score, path in ends if score == likeliest)


def _spelled(path: tuple | None) -> str:
    """The readings along a path."""
    readings = []
    while path:
        path, reading = path
        readings.append(reading)
    return "".join(reversed(readings))
