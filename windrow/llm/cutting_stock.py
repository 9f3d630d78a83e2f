"""Cutting-stock patterns by column generation.

Pieces of given lengths are to be laid into bins of one capacity with few bins.
A pattern says how many pieces of each length one bin takes.  The linear program
over patterns starts with one-length patterns; a knapsack over the program's
prices finds the pattern that would help most, until none helps.  The solution
is rounded down, and the few pieces left over are laid first-fit, longest first.

The size of the problem is the capacity, whatever the number of pieces.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest total price; ``prices[k]`` belongs to length k + 1."""
    worth = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = worth[room - 1::-1][:len(prices)] + prices[:room]
        pick = int(np.argmax(values))
        if values[pick] > worth[room - 1]:
            worth[room], last[room] = values[pick], pick + 1
        else:
            worth[room] = worth[room - 1]
    pattern, room = np.zeros(len(prices), np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(worth[capacity]), pattern


def relaxed_patterns(demand: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[np.ndarray, float]]:
    """Patterns and fractional bin counts that meet ``demand`` within ``gap`` of the least number of bins."""
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    m = len(lengths)
    columns = np.zeros((m, m))
    columns[np.arange(m), np.arange(m)] = capacity // (lengths + 1)
    inverse = np.diag(1.0 / np.diag(columns))
    used = inverse @ demand[lengths].astype(float)
    while True:
        prices = np.zeros(capacity)
        prices[lengths] = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + gap:
            break
        column = pattern[lengths].astype(float)
        change = inverse @ column
        rising = change > 1e-9
        steps = np.where(rising, used / np.where(rising, change, 1), np.inf)
        out = int(np.argmin(steps))
        used = np.maximum(used - steps[out] * change, 0)
        used[out] = steps[out]
        columns[:, out] = column
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    found = []
    for k in range(m):
        pattern = np.zeros(capacity, np.int64)
        pattern[lengths] = columns[:, k].astype(np.int64)
        found.append((pattern, float(used[k])))
    return found


def leftover_patterns(demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    """First-fit patterns, longest pieces first, for the few pieces that rounding leaves."""
    bins: list[list] = []
    for k in np.flatnonzero(demand)[::-1]:
        for _ in range(int(demand[k])):
            for one in bins:
                if one[0] >= k + 1:
                    break
            else:
                bins.append(one := [capacity, np.zeros(capacity, np.int64)])
            one[0] -= k + 1
            one[1][k] += 1
    return [one[1] for one in bins]


def whole_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole bin counts that take every piece; ``demand[k]`` pieces have length k + 1."""
    left, plan = demand.astype(np.int64).copy(), []
    for pattern, bins in relaxed_patterns(demand, capacity):
        held = pattern > 0
        count = min(int(bins + 1e-6), int((left[held] // pattern[held]).min())) if held.any() else 0
        if count:
            plan.append((pattern, count))
            left -= pattern * count
    return plan + [(pattern, 1) for pattern in leftover_patterns(left, capacity)]
