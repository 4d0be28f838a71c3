"""A suffix array in one pass over groups of suffixes, without recursion."""

from __future__ import annotations

from collections import Counter


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order.

    A suffix's Lyndon prefix ends where the next smaller suffix begins. Suffixes are first grouped
    by these prefixes: groups begin as the suffixes with the same first byte, and are settled from
    the highest down. Each member of a settled group points to the previous smaller suffix, whose
    prefix it extends, so those suffixes leave their group for one just above it. Then each
    group's order follows from the order of the suffixes behind its prefixes.
    """
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)  # groups are intervals of this list
    place = [0] * size
    group = [0] * size  # where the suffix's group begins
    ends: dict[int, int] = {}
    begin = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[begin]]:
            ends[begin] = at
            begin = at
        place[suffix], group[suffix] = at, begin
    ends[begin] = size

    smaller = [-1] * size  # the previous smaller suffix
    top = size
    while top:
        low = group[order[top - 1]]
        members = sorted(order[low:top])
        extended: Counter[int] = Counter()
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= low:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                extended[before] += 1
        by_times: dict[int, list[int]] = {}
        for suffix, times in extended.items():
            by_times.setdefault(times, []).append(suffix)
        for times in sorted(by_times, reverse=True):  # more repeats sort higher
            was: dict[int, int] = {}
            for suffix in by_times[times]:
                old = group[suffix]
                was.setdefault(old, ends[old])
                last = ends[old] = ends[old] - 1
                other, at = order[last], place[suffix]
                order[at], order[last] = other, suffix
                place[other], place[suffix] = at, last
            starts = {old: ends[old] for old in was}
            for old, end in was.items():
                ends[starts[old]] = end
            for suffix in by_times[times]:
                group[suffix] = starts[group[suffix]]
        top = low

    # The suffixes whose prefix ends at ``end`` are those between it and its previous smaller one.
    result, free = [0] * size, dict.fromkeys(ends, 0)
    for rank in range(-1, size):
        end = size if rank < 0 else result[rank]
        stop = -1 if rank < 0 else smaller[end]
        suffix = end - 1
        while suffix != stop:
            low = group[suffix]
            result[low + free[low]] = suffix
            free[low] += 1
            suffix = smaller[suffix]
    return result
