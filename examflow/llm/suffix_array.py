"""Suffix array of a string by linear grouping, without recursive renaming.

A suffix's Lyndon prefix is its longest prefix that is smaller than all of that prefix's
own suffixes. Suffixes with the same Lyndon prefix form a group. The first phase refines
groups from the largest down: each group extends the prefixes of the suffixes that
precede it, found through pointers to the previous suffix of a smaller group. The second
phase walks the array from its smallest suffix, and puts each suffix that a sorted one
completes at the next free place of its group.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions in lexicographic order; the last symbol must be smaller than all others."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n  # where a suffix stands in order
    group = [0] * n  # where its group begins, so smaller groups have smaller numbers
    size = [0] * n  # of the group that begins here
    start = 0
    for at, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[start]]:
            start = at
        place[suffix], group[suffix] = at, start
        size[start] += 1

    previous = [-1] * n
    end = n
    while end > 0:
        first = group[order[end - 1]]
        members = sorted(order[first:end])
        extended: dict[int, int] = {}
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= first:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                extended[before] = extended.get(before, 0) + 1
        end = first
        by_times: dict[int, list[int]] = {}
        for suffix, times in extended.items():
            by_times.setdefault(times, []).append(suffix)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for suffix in by_times[times]:
                old = group[suffix]
                moved[old] = moved.get(old, 0) + 1
                # Swap the suffix with the last one that stays in its group.
                last = old + size[old] - moved[old]
                other, at = order[last], place[suffix]
                order[at], order[last] = other, suffix
                place[other], place[suffix] = at, last
            for old, count in moved.items():
                new = old + size[old] - count
                if new != old:
                    size[old] -= count
                    size[new] = count
                    for at in range(new, new + count):
                        group[order[at]] = new

    result = [-1] * n
    free = group[:]
    sorted_in = [False] * n
    next_free = list(range(n))
    result[0] = n - 1
    sorted_in[n - 1] = True
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not sorted_in[suffix]:
            begin = free[suffix]
            result[next_free[begin]] = suffix
            next_free[begin] += 1
            sorted_in[suffix] = True
            suffix = previous[suffix]
    return result
