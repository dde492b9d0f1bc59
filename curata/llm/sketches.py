"""Sets of word shingles, and the parity sketches that find similar ones."""

from __future__ import annotations

import numpy as np

from curata.llm.words import Texts, mixed, windows

#: Keys of a set for one size band, and bits of the sketch that is compared whole.
KEYS, SKETCH_BITS = 32, 2048
_RATIO = np.log(4 / 3)


def shingle_sets(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all texts' ``width``-word shingles, and where each text's begin.

    A text with fewer words has the whole of them as its one shingle; without words, none.
    """
    t = Texts(texts)
    hashes = t.hashes(lower=True)
    grams = windows(hashes, width)
    inside = np.flatnonzero(t.of[: len(grams)] == t.of[width - 1 :]) if len(grams) else np.zeros(0, int)
    grams, of = grams[inside], t.of[inside]
    short = np.flatnonzero((t.count > 0) & (t.count < width))
    whole = np.array([windows(hashes[t.first[i] : t.first[i + 1]], int(t.count[i]))[0] + np.uint64(t.count[i]) for i in short], np.uint64)
    grams, of = np.concatenate([grams, whole]), np.concatenate([of, short])
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def band_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """The keys by which a set meets others in a size band: parities of parts of its sketch.

    The sketch has a bit for every value of a shingle's hash, and each part of it is held as
    the XOR of the hashes that set its bits, so two sets with no difference in a part have the
    same key there.  There are at least as many parts as similar sets of the band have
    differences for every three shingles, and the first ``KEYS`` parts are used.  Sets of the
    lowest bands have a part, and so a key, for every shingle.
    """
    size = np.exp(band * _RATIO)
    salt = mixed(np.array([band + 1], np.uint64))[0]
    if size <= KEYS:
        return mixed(shingles ^ salt)
    parts = max(KEYS, int(size / 3.5))
    part = (shingles >> np.uint64(20)) % np.uint64(parts)
    used = part < KEYS
    part, held = part[used].astype(int), shingles[used]
    order = np.argsort(part, kind="stable")
    part, held = part[order], held[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return mixed(mixed(np.bitwise_xor.reduceat(held, starts)) ^ salt ^ part[starts].astype(np.uint64)) if len(starts) else held


def keys(shingles: np.ndarray) -> list[np.ndarray]:
    """Keys for the set's own size band and for the next, where it meets sets up to a third larger."""
    band = int(np.log(len(shingles)) / _RATIO + 1e-9)
    return [band_keys(shingles, band), band_keys(shingles, band + 1)]


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of ``SKETCH_BITS`` classes of shingles: is their number odd.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    return np.packbits(np.bincount(shingles % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes()
