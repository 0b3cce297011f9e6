"""Fingerprints of any stretch of a text from sums over the bytes before it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Odd bases, so that they have inverses; two polynomials tell more apart than one.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: Bytes of text read together, unless one text is longer.
TOGETHER = 1 << 20


class Polynomial:
    """Fingerprints of ranges of values by sums over all values before a place."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One fingerprint for each range from ``starts`` up to ``ends`` (exclusive)."""
        if len(self.powers) <= len(values):
            self.powers, self.inverses = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(values), b)]), dtype=np.uint64)
                for b in (self.base, self.inverse))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        found = (sums[ends] - sums[starts]) * self.inverses[starts]
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(29))


def stretches(texts: list[bytes], together: int = TOGETHER) -> Iterator[slice]:
    """Cut a list of texts into stretches of about ``together`` bytes."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > together:
            yield slice(first, i)
            first, size = i, 0
        size += len(text) + 1
    if size:
        yield slice(first, len(texts))
