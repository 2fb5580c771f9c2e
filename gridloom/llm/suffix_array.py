"""Suffix arrays by grouping, in linear time and without recursion.

Suffixes are first put into groups, one for each longest Lyndon word that a
suffix begins with.  Groups are handled from the highest down: what a
group's suffixes begin with is appended to the words of the suffixes before
them, which splits those suffixes' groups.  A second pass, upwards, then
puts each suffix in its final place within its group, as the suffix behind
its Lyndon word is already in place.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """Start places of all suffixes in order.  ``text`` is an array of numbers from 0 whose last one is its only 0."""
    n = len(text)
    if n < 2 or text[-1] or np.count_nonzero(text) != n - 1:
        if n == 1 and not text[0]:
            return [0]
        raise ValueError("the text must end with its only 0")
    # Suffixes by group, each one's place among them, the first place of its group, and the size of the group there.
    order = np.argsort(text, kind="stable")
    first = np.searchsorted(text[order], text)
    where = np.empty(n, np.int64)
    where[order] = np.arange(n)
    order, where, group = order.tolist(), where.tolist(), first.tolist()
    size = np.bincount(first, minlength=n).tolist()
    before = [-1] * n  # the nearest earlier suffix of a lower group

    end = n - 1
    while end > 0:
        start = group[order[end]]
        members = order[start : end + 1] if start == end else sorted(order[start : end + 1])
        end = start - 1
        times: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        if not times:
            continue
        most = max(times.values())
        for count in range(most, 0, -1):  # more repeats of this word stand higher
            longer = times if most == 1 else [p for p, c in times.items() if c == count]
            for p in longer:
                g = group[p]
                size[g] -= 1
                last, at = g + size[g], where[p]
                if last != at:
                    other = order[last]
                    order[at], where[other] = other, at
                    order[last], where[p] = p, last
            starts = [group[p] + size[group[p]] for p in longer]
            for p, g in zip(longer, starts):
                group[p] = g
                size[g] += 1

    free = list(range(n))  # the next free place of each group
    result, placed = [-1] * n, bytearray(n)
    result[0], placed[n - 1], free[0] = n - 1, 1, 1
    for i in range(n):
        s = result[i] - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            result[free[g]] = s
            free[g] += 1
            placed[s] = 1
            s = before[s]
    return result
