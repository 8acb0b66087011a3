"""Suffix arrays by linear grouping, for sequences of small integers.

A suffix's Lyndon prefix runs up to the next smaller suffix. Suffixes with the same Lyndon
prefix form a group, and groups are ordered like their prefixes. Groups are found from the
greatest down: each member extends the prefix of the previous smaller suffix, which moves up
within its group. Afterwards the suffixes are emitted in order: once a suffix has its place, all
suffixes whose Lyndon prefix ends where it starts take the next places of their groups.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in ascending order (a prefix sorts first)."""
    n = len(symbols)
    members: list[list[int]] = []
    by_symbol: dict[int, list[int]] = {}
    for i, s in enumerate(symbols):
        by_symbol.setdefault(s, []).append(i)
    group = [0] * n
    for g, s in enumerate(sorted(by_symbol)):
        members.append(by_symbol[s])
        for i in by_symbol[s]:
            group[i] = g
    # Neighbours of each group in ascending order; group -1 lies below all.
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1:] = [-1] if members else []
    length = [1] * n
    # The nearest position before i that belongs to no finished group (-1: none), or one on the way.
    before = list(range(-1, n - 1))
    finished = bytearray(n)
    order = []

    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = own
        order.append(current)
        for i in own:
            finished[i] = 1
        times: dict[int, int] = {}
        for i in own:
            p = before[i]
            while p >= 0 and finished[p]:
                p = before[p]
            q = i
            while before[q] != p:  # shorten the way for later searches
                before[q], q = p, before[q]
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        # The more often the prefix follows, the greater; those that it doesn't follow stay below.
        size = length[own[0]] if own else 0
        if len(times) == 1:
            (p, count), = times.items()
            length[p] += size * count
            old, new = group[p], len(members)
            upper = above[old]
            members.append([p])
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper >= 0:
                below[upper] = new
            group[p] = new
        elif times:
            moved: dict[tuple[int, int], list[int]] = {}
            for p, count in times.items():
                moved.setdefault((group[p], count), []).append(p)
                length[p] += size * count
            for (old, _), positions in sorted(moved.items(), key=lambda x: (x[0][0], -x[0][1])):
                new, upper = len(members), above[old]
                members.append(positions)
                below.append(old)
                above.append(upper)
                above[old] = new
                if upper >= 0:
                    below[upper] = new
                for p in positions:
                    group[p] = new
        current = below[current]

    free, place = {}, 0
    for g in reversed(order):
        free[g] = place
        place += len(members[g])
    # Suffixes by the place where their Lyndon prefix ends; n is the empty suffix.
    ending: list[list[int] | None] = [None] * (n + 1)
    for i in range(n):
        end = i + length[i]
        if ending[end] is None:
            ending[end] = [i]
        else:
            ending[end].append(i)
    result = [0] * n

    def emit(start: int) -> None:
        for i in ending[start] or ():
            g = group[i]
            result[free[g]] = i
            free[g] += 1

    emit(n)
    for k in range(n):
        emit(result[k])
    return result
