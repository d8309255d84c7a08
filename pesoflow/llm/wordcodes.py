"""Words of texts as 64-bit codes, for whole batches at a time.

A word is a run of letters, digits and marks, in lower case; in scripts that are written without spaces
every character is a word. Codes are polynomial hashes of the characters, taken from running sums over
the batch, so the cost per character does not depend on the number of texts or words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

U64 = np.uint64
#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Characters handled in one go. Working on them takes about 60 bytes each, in every task at once.
BATCH_CHARS = 1 << 18
#: First and last characters of blocks written without spaces: Thai to Lao, Myanmar, Khmer, kana and Han.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF))


class Words(NamedTuple):
    codes: np.ndarray     # of every word of every text
    bounds: np.ndarray    # text i has words bounds[i] to bounds[i + 1]
    starts: np.ndarray    # first character of each word, counted over the joined texts
    ends: np.ndarray      # and the one after its last
    chars: np.ndarray     # the joined texts' characters, one separator after each text

    def of(self, i: int) -> np.ndarray:
        return self.codes[self.bounds[i]:self.bounds[i + 1]]


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For the first 65,536 characters: the lower-case form, and 0 (separator), 1 (part of a word) or 2 (a word)."""
    lower = np.arange(1 << 16, dtype=np.uint32)
    kind = np.zeros(1 << 16, np.uint8)
    for i in range(1 << 16):
        c = chr(i)
        if c.isalnum() or unicodedata.category(c)[0] == "M":
            kind[i] = 1
            if len(c.lower()) == 1:
                lower[i] = ord(c.lower())
    for first, last in UNSPACED:
        kind[first:last + 1] *= 2
    return lower, kind


def table_size(n: int) -> int:
    """A size for tables of `powers` with `n` entries or more: the same one for all batches but those with a very long text."""
    return max(2 * BATCH_CHARS, 1 << n.bit_length())


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit codes."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def words_of(texts: list[str]) -> Words:
    """The words of `texts`, which should be of about `BATCH_CHARS` characters together."""
    lower, kind = character_tables()
    joined = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = np.minimum(joined, 0xFFFF)
    is_word = kind[plain]
    is_word[joined > 0xFFFF] = 1
    codes = np.where(joined > 0xFFFF, joined, lower[plain])
    inside = np.concatenate([[0], is_word, [0]]).astype(np.int8)
    begins = (inside[1:-1] > 0) & ((inside[:-2] != 1) | (inside[1:-1] == 2))
    closes = (inside[1:-1] > 0) & ((inside[2:] != 1) | (inside[1:-1] == 2))
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    size = table_size(len(joined))
    sums = np.zeros(len(joined) + 1, U64)
    np.cumsum((codes.astype(U64) + U64(1)) * powers(BASE, size)[:len(joined)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(hashes, bounds, starts, ends, joined)


def in_batches(texts: list[str | None]) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) of consecutive groups of texts; a null text is empty."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append(text or "")
        size += len(group[-1]) + 1
        if size >= BATCH_CHARS:
            yield first, words_of(group)
            first, group, size = i + 1, [], 0
    if group:
        yield first, words_of(group)


def runs(codes: np.ndarray, k: int) -> np.ndarray:
    """One code for every `k` consecutive codes."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.zeros(n, U64)
    for j in range(k):
        total = total * U64(BASE) + codes[j:j + n]
    return mixed(total)


def occurrences(codes: np.ndarray) -> np.ndarray:
    """Codes that also tell the first occurrence of a code from its second, third and so on."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(codes) else np.zeros(0, bool)
    if new.all():
        return codes
    at = np.arange(len(codes))
    times = np.empty(len(codes), U64)
    times[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(times > 0, mixed(codes + times * U64(BASE)), codes)


def in_step(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Codes that also tell a code's first occurrence in its text from its second and so on."""
    own = codes + mixed(text.astype(U64))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    place, times = np.arange(len(own)), np.empty(len(own), U64)
    times[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(times > 0, mixed(codes + times * U64(BASE)), codes)
