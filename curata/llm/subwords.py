"""Supervised subword embeddings: a text classifier over hashed words and character n-grams.

Every word and every run of three or four characters within a word, its borders included,
has a learned vector.  A document is the mean of the vectors of all it contains, and a
softmax layer turns the mean into class probabilities.
"""

from __future__ import annotations

import numpy as np

BITS = 17
NGRAMS = (3, 4)
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)
_STEP = 0x9E3779B97F4A7C15


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, one array for all, and the text that each belongs to."""
    sizes = np.array([len(t or "") + 1 for t in texts])
    codes = np.frombuffer(" ".join([*[t or "" for t in texts], ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes = np.where(white, np.uint32(32), codes)
    of = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    found, owner = [], []
    for n in NGRAMS:
        if len(codes) < n:
            continue
        m = len(codes) - n + 1
        h = np.full(m, n, np.uint32)
        inside = np.ones(m, bool)
        for k in range(n):
            h += codes[k : m + k] * _FACTORS[k]
            if 0 < k < n - 1:
                inside &= ~white[k : m + k]
        h ^= h >> np.uint32(15)
        found.append((h * np.uint32(2654435769) >> np.uint32(32 - BITS))[inside])
        owner.append(of[:m][inside])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the sum over its characters of a value that depends on their place.
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes)))) if len(starts) and starts[0] == 0 else np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    values = (codes.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(_STEP)
    values ^= values >> np.uint64(29)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    word = (sums[ends] - sums[starts]) * np.uint64(_STEP)
    found.append((word >> np.uint64(64 - BITS)).astype(np.uint32))
    owner.append(of[starts])
    return np.concatenate(found), np.concatenate(owner)


class SubwordClassifier:
    """``weights[f]`` is what feature f adds to the mean that decides between classes 1 and 0."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], size: int = 16, epochs: int = 6, rate: float = 20.0, seed: int = 5) -> SubwordClassifier:
        """Stochastic gradient descent, a document a step, with a falling learning rate."""
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 1 / size, (1 << BITS, size)).astype(np.float32)
        output, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
        rows = []
        for text in texts:
            ids, n = np.unique(features([text])[0], return_counts=True)
            rows.append((ids, (n / max(1, n.sum())).astype(np.float32)))
        step, steps = 0, max(1, epochs * len(rows))
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                ids, share = rows[i]
                now = rate * (1 - step / steps)
                step += 1
                held = vectors[ids]
                mean = share @ held
                logits = output @ mean + bias
                p = np.exp(logits - logits.max())
                error = p / p.sum()
                error[labels[i]] -= 1
                back = error @ output
                output -= 0.05 * now * np.outer(error, mean)
                bias -= 0.001 * now * error
                vectors[ids] = held - now * np.outer(share, back)
        return cls(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of class 1 for each text; an empty or null one has only the bias."""
        found, owner = features(texts)
        total = np.bincount(owner, weights=self.weights[found], minlength=len(texts))
        logit = total / np.maximum(1, np.bincount(owner, minlength=len(texts))) + self.bias
        return 1 / (1 + np.exp(-logit))
