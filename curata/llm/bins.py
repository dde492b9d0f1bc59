"""Planning how many sequences hold which lengths, from a count for each length.

Linear grouping: the large lengths are cut into groups of equally many documents, each
length is rounded up to the largest of its group, and a linear programme over the ways to
fill a sequence with the few rounded sizes says how often to use each way.  The actual,
shorter documents then take the places of the rounded ones, and small documents go where
they fit best.  All of this works on counts, so its cost depends on the capacity and not on
the number of documents.
"""

from __future__ import annotations

import numpy as np


def fill_patterns(sizes: list[int], demand: list[float], capacity: int) -> list[tuple[np.ndarray, float]]:
    """Ways to fill a sequence and how often to use each, as the linear programme has it.

    Starts with sequences of one size each and adds, turn by turn, the way that is worth
    most at the prices of the present solution, until none is worth more than a sequence.
    """
    count, order = len(sizes), np.argsort(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    used = np.linalg.solve(basis, np.array(demand, float))
    for _ in range(10 * count):
        prices = np.linalg.solve(basis.T, np.ones(count))
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        small = np.array(sizes)[order]
        for room in range(small[0], capacity + 1):
            fits = order[: np.searchsorted(small, room, "right")]
            values = worth[room - np.array(sizes)[fits]] + prices[fits]
            best = int(np.argmax(values))
            worth[room], last[room] = (values[best], fits[best]) if values[best] > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(count), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        step = np.linalg.solve(basis, column)
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratios))
        used = np.maximum(used - ratios[out] * step, 0)
        used[out] = ratios[out]
        basis[:, out] = column
    return [(basis[:, i].astype(int), float(used[i])) for i in range(count)]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 40, small=(0.15, 0.33, 0.5)) -> list[tuple[int, list[tuple[int, int]]]]:
    """(how many sequences, [(length, how many of it in each)]) for ``counts`` documents of each length.

    Where large documents begin decides how much rounding up costs, so each bound in
    ``small``, a share of the capacity, is tried and the plan with the fewest sequences kept.
    """
    return min((_plan(counts, capacity, groups, share) for share in small), key=lambda plan: sum(many for many, _ in plan))


def _plan(counts: dict[int, int], capacity: int, groups: int, small: float) -> list[tuple[int, list[tuple[int, int]]]]:
    left = dict(counts)
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    if left.get(capacity):
        plan.append((left.pop(capacity), [(capacity, 1)]))
    large = sorted((n for n in left if n > small * capacity and left[n]), reverse=True)
    total = sum(left[n] for n in large)
    open_: dict[int, list[list]] = {}  # by free room: [how many sequences, what each holds]
    if total:
        runs: list[list[list[int]]] = [[]]
        share = -(-total // groups)
        filled = 0
        for length in large:
            n = left.pop(length)
            while n:
                if filled == share:
                    runs.append([])
                    filled = 0
                take = min(n, share - filled)
                runs[-1].append([length, take])
                n, filled = n - take, filled + take
        by_size: dict[int, list[list[int]]] = {}
        for run in runs:
            by_size.setdefault(run[0][0], []).extend(run)
        sizes = list(by_size)
        for pattern, used in fill_patterns(sizes, [sum(n for _, n in by_size[s]) for s in sizes], capacity):
            again = int(used + 1e-6)
            places = [s for s, n in zip(sizes, pattern) for _ in range(n)]
            while places and again:
                # As many sequences as have the same actual lengths at every place.
                need = {s: places.count(s) for s in places}
                take = again
                for s, n in need.items():
                    take = min(take, by_size[s][0][1] // n if by_size[s] else 0)
                held = []
                if take:
                    for s, n in need.items():
                        held.append((by_size[s][0][0], n))
                        by_size[s][0][1] -= take * n
                else:
                    take = 1
                    for s in places:
                        if by_size[s]:
                            held.append((by_size[s][0][0], 1))
                            by_size[s][0][1] -= 1
                            if not by_size[s][0][1]:
                                by_size[s].pop(0)
                for s in need:
                    if by_size[s] and not by_size[s][0][1]:
                        by_size[s].pop(0)
                if not held:
                    break
                open_.setdefault(capacity - sum(a * n for a, n in held), []).append([take, held])
                again -= take
        for run in by_size.values():
            for length, n in run:
                left[length] = left.get(length, 0) + n
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = next((r for r in range(length, capacity) if open_.get(r)), None)
            many, held = open_[room].pop() if room is not None else (n, [])
            room = capacity if room is None else room
            each = min(room // length, n)
            full = min(many, n // each)
            if held and many > full:
                open_.setdefault(room, []).append([many - full, held])
            open_.setdefault(room - each * length, []).append([full, [*held, (length, each)]])
            n -= full * each
    return plan + [(many, held) for part in open_.values() for many, held in part]
