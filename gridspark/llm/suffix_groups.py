"""Linear-time suffix sorting by groups of equal Lyndon prefixes.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all of its own proper
suffixes.  Suffixes are first grouped by first symbol.  Groups are then taken in descending order:
each member looks up the nearest earlier suffix in a smaller group, and those earlier suffixes move
up into new groups, the more members point at them the higher.  In the end a group holds exactly the
suffixes with one Lyndon prefix, and the groups are in order.  The order within the groups follows in
one ascending pass: after a suffix, the next places of their groups go to those suffixes whose Lyndon
prefix ends where it starts.  No text is renamed and no shorter text is sorted recursively.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: str) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order by code points."""
    n = len(text)
    group, size, at_end, members = [0] * n, {}, {}, {}
    start = 0
    counts = Counter(text)
    first = {}
    for symbol in sorted(counts):
        first[symbol] = start
        size[start] = counts[symbol]
        members[start] = []
        start += counts[symbol]
        at_end[start] = first[symbol]
    for i, symbol in enumerate(text):
        group[i] = first[symbol]
        members[group[i]].append(i)

    smaller = [-1] * n
    end = n
    while end:
        here = at_end[end]
        pointed: dict[int, int] = {}
        for i in sorted(members.pop(here)):
            if group[i] != here:  # it moved up meanwhile
                continue
            j = i - 1
            while j >= 0 and group[j] >= here:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        # Suffixes of one old group that are pointed at equally often stay together.
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((times, group[j]), []).append(j)
        for (_, old), moved in sorted(moves.items(), reverse=True) if len(moves) > 1 else moves.items():
            left = size[old] - len(moved)
            if left:
                new = old + left
                at_end[new + len(moved)], at_end[new] = new, old
                size[old], size[new] = left, len(moved)
                members[new] = moved
                for j in moved:
                    group[j] = new
        end = here

    # A Lyndon prefix covers the suffixes that lead back to its own start.
    reach = [1] * n
    for i in range(n - 1, -1, -1):
        if smaller[i] >= 0:
            reach[smaller[i]] += reach[i]
    order, place = [0] * n, group
    free = {g: g for g in size}
    for k in range(-1, n):
        after = order[k] if k >= 0 else n
        i = after - 1
        while i >= 0 and i + reach[i] == after:
            g = place[i]
            order[free[g]] = i
            free[g] += 1
            i = smaller[i]
    return order
