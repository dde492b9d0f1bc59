"""Sorting words into classes by exchange, and the class bigram model that follows."""

from __future__ import annotations

import numpy as np


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, turns: int = 8) -> np.ndarray:
    """The class of each word type, from how often type a comes before type b in ``pairs``.

    Starts from the types dealt in order of frequency.  Every turn takes each type out of its
    class and puts it where the likelihood of the class bigrams is highest, and the work ends
    when a turn moves none.
    """
    types = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    of = np.empty(types, int)
    of[order] = np.arange(types) % classes
    member = np.eye(classes)[of]
    grid = member.T @ pairs @ member
    for _ in range(turns):
        moved = 0
        for w in order:
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            now = of[w]
            after[now] -= own
            before[now] -= own
            grid[now] -= after
            grid[:, now] -= before
            grid[now, now] -= own
            rows, columns, corner = grid.sum(1), grid.sum(0), np.diag(grid)
            gain = (_f(grid + after) - _f(grid)).sum(1) - (_f(corner + after) - _f(corner))
            gain += (_f(grid + before[:, None]) - _f(grid)).sum(0) - (_f(corner + before) - _f(corner))
            gain += _f(corner + after + before + own) - _f(corner)
            gain -= _f(rows + after.sum() + own) - _f(rows) + _f(columns + before.sum() + own) - _f(columns)
            best = int(np.argmax(gain))
            best = now if gain[best] <= gain[now] + 1e-9 else best
            moved += best != now
            member[w, now], member[w, best], of[w] = 0, 1, best
            grid[best] += after
            grid[:, best] += before
            grid[best, best] += own
        if not moved:
            break
    return of


def best_classes(grid: np.ndarray, after: np.ndarray, before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """The class where each word raises the likelihood of the class bigrams most, the others staying.

    Row w of ``after`` and ``before`` counts the classes that follow word w and come before
    it, and ``now`` is its class.  A word beside itself counts as one beside its class.
    """
    words = np.arange(len(now))
    mine = now[:, None] == np.arange(len(grid))
    # The cells that a word changes from both sides: each class with itself, and with the class it leaves.
    corner, both = np.diag(grid) - mine * (after + before), after + before
    gain = _f(corner + both) - _f(corner)
    for cells, near, other in ((grid.T, after, before), (grid, before, after)):
        left = cells[now] - other
        gain += np.where(mine, 0, _f(left + near[words, now][:, None]) - _f(left))
        w, c = np.nonzero(near * ~mine)
        n, rest = near[w, c], cells[c]
        rest[np.arange(len(w)), now[w]] -= n
        each = _f(rest + n[:, None]) - _f(rest)
        each[np.arange(len(w)), c] = 0
        first = np.flatnonzero(np.diff(w, prepend=-1))
        gain[w[first]] += np.add.reduceat(each, first) if len(first) else 0
        total = near.sum(1, keepdims=True)
        sums = cells.sum(0) - mine * total
        gain -= _f(sums + total) - _f(sums)
    best = gain.argmax(1)
    return np.where(gain[words, best] > gain[words, now] + 1e-9, best, now)


def moves_log10(grid: np.ndarray, prior: float = 5.0) -> np.ndarray:
    """log10 of the probability that a class follows another, from how often it does in ``grid``."""
    share = (grid.sum(0) + 1) / (grid.sum() + len(grid))
    return np.log10((grid + prior * share) / (grid.sum(1, keepdims=True) + prior))
