"""The words of many texts at once, as numpy arrays.

A batch of texts becomes one byte array with a line break after each text.  Words, lines
and windows of words are then found and hashed for the whole batch, so a job does its work
on text in a few passes over arrays and not in a loop over words.
"""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(7)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = int(_rng.integers(1 << 40, 1 << 62)) * 8 + 3
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; different values stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash for each stretch of bytes; ``lower`` ignores the case of A to Z."""
    if len(_powers[0]) < len(data) + 1:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(len(data) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _VALUES)[data] * _powers[0][: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


class Texts:
    """``data`` holds the texts; text i is data[text_starts[i]:text_starts[i + 1] - 1].

    Word j is data[starts[j]:ends[j]] and belongs to text ``of[j]``; text i has the words
    from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() for t in texts]
        self.data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        self.text_starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)])
        self.white = WHITE[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], self.white]).view(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.count = np.diff(self.first)
        self.of = np.repeat(np.arange(len(parts)), self.count)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, lower)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.add.reduceat(values, self.text_starts[:-1], dtype=np.int64) if len(self.text_starts) > 1 else np.zeros(0, np.int64)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` words in a row; window i begins at word i."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total = mixed(total) + hashes[k : n + k]
    return mixed(total)


def text_blocks(texts: list[str | None], size: int = 1 << 18):
    """(first, texts) for stretches of ``texts`` of about ``size`` characters, or one longer text."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > first and held + n > size:
            yield first, texts[first:i]
            first, held = i, 0
        held += n
    if first < len(texts):
        yield first, texts[first:]
