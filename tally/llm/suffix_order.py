"""Suffix arrays built from groups of suffixes, without renaming or recursion.

Suffixes start out grouped by their first symbol. Groups are taken from the greatest down.
Each member points to the nearest suffix before it that lies in a smaller group, and the
suffixes pointed to rise above the rest of their group: further, the more members point to
them. In the end a group holds the suffixes that begin with the same Lyndon word, extended as
far as they need, and one pass over the groups writes the suffixes in order.
"""

from __future__ import annotations


def suffix_order(text: list[int]) -> list[int]:
    """Starts of the suffixes of `text` in ascending order.

    The last symbol must be smaller than all others.
    """
    size = len(text)
    members: list[list[int]] = []
    names: dict[int, int] = {symbol: i for i, symbol in enumerate(sorted(set(text)))}
    members = [[] for _ in names]
    group = [names[symbol] for symbol in text]
    for place, name in enumerate(group):
        members[name].append(place)
    below = list(range(-1, len(names) - 1))
    above = [*range(1, len(names)), -1]
    smaller = [-1] * size
    passed = bytearray(size)

    current = len(names) - 1
    while current >= 0:
        inside = [i for i in members[current] if group[i] == current]
        members[current] = inside
        for i in inside:
            passed[i] = 1
        pointed: dict[int, int] = {}
        for i in inside:
            j = i - 1
            while j >= 0 and passed[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        for count in sorted(set(pointed.values()), reverse=True):
            rising: dict[int, list[int]] = {}
            for j, times in pointed.items():
                if times == count:
                    rising.setdefault(group[j], []).append(j)
            for old, places in rising.items():
                new = len(members)
                members.append(places)
                for j in places:
                    group[j] = new
                up = above[old]
                above.append(up)
                below.append(old)
                above[old] = new
                if up >= 0:
                    below[up] = new
        current = below[current]

    free = [0] * len(members)
    total, current = 0, 0
    while current >= 0:
        free[current] = total
        total += len(members[current])
        current = above[current]
    order = [-1] * size
    placed = bytearray(size)
    if size:
        order[0] = size - 1
        placed[size - 1] = 1
    for i in range(size):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            name = group[j]
            order[free[name]] = j
            free[name] += 1
            placed[j] = 1
            j = smaller[j]
    return order


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """How many symbols each suffix in `order` shares with the one before it; 0 for the first."""
    size = len(text)
    rank = [0] * size
    for i, start in enumerate(order):
        rank[start] = i
    shared = [0] * size
    length = 0
    for start in range(size):
        if rank[start]:
            other = order[rank[start] - 1]
            while text[start + length] == text[other + length]:
                length += 1
            shared[rank[start]] = length
            if length:
                length -= 1
        else:
            length = 0
    return shared
