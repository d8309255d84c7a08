"""Invented texts for the corpus operators."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice(("ta", "re", "mi", "lo", "sun", "ke", "dra")) for _ in range(rng.randint(2, 4))) for _ in range(words)]
