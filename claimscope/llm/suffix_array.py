"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Group suffixes by their longest Lyndon prefix.

    Returns each suffix's group (0 is the highest), each suffix's previous suffix with a smaller
    group (-1 if there is none), and the sizes of the groups.

    Suffixes start out grouped by first symbol. Groups are taken from the highest down. A suffix that
    the members of the group in hand point back to has a prefix that ends where they begin, so the
    group's prefix now extends it, once for each member pointing to it: such suffixes leave their
    group for a new one right above it, the more pointers the higher.
    """
    n = len(text)
    first: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        first.setdefault(symbol, []).append(i)
    order = sorted(first)
    members = [first[symbol] for symbol in order]
    group = [0] * n
    for g, suffixes in enumerate(members):
        for i in suffixes:
            group[i] = g
    above = list(range(1, len(order) + 1))
    below = list(range(-1, len(order) - 1))
    if above:
        above[-1] = -1
    final, previous, sizes = [-1] * n, [-1] * n, []
    hand = len(order) - 1
    while hand >= 0:
        own = [i for i in members[hand] if group[i] == hand]
        if own:
            rank = len(sizes)
            sizes.append(len(own))
            for i in own:
                final[i] = rank
            pointed: dict[int, int] = {}
            for i in own:
                j = i - 1
                while j >= 0 and final[j] >= 0:
                    j = previous[j]
                previous[i] = j
                if j >= 0:
                    pointed[j] = pointed.get(j, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for j, times in pointed.items():
                moved.setdefault((times, group[j]), []).append(j)
            for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                new, top = len(members), above[old]
                members.append(moved[times, old])
                above.append(top)
                below.append(old)
                above[old] = below[top] = new
                for j in members[new]:
                    group[j] = new
        hand = below[hand]
    return final, previous, sizes


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order; a suffix precedes those that it is a prefix of.

    The smallest suffix comes first and settles the place of every suffix whose Lyndon prefix ends
    where it begins: next in that suffix's group. Taking each settled suffix in turn orders them all.
    """
    group, previous, sizes = lyndon_groups(text)
    n = len(group)
    place, end = [0] * len(sizes), n
    for g, size in enumerate(sizes):
        end -= size
        place[g] = end
    array, settled = [-1] * n, [False] * n
    at = n
    for i in range(-1, n):
        if i >= 0:
            at = array[i]
        j = at - 1
        while j >= 0 and not settled[j]:
            settled[j] = True
            g = group[j]
            array[place[g]] = j
            place[g] += 1
            j = previous[j]
    return array
