"""Suffix arrays of many texts at once by linear grouping.

A suffix belongs to the group of its Lyndon prefix, the longest prefix that is smaller than all
its own suffixes. Groups are finished in descending order. When one is, each of its suffixes extends
the prefix of its previous smaller suffix: the nearest one to the left that is still unfinished. Those
suffixes move up within their own group, the more copies they absorbed the further. In the end, a
suffix comes after another one of its group if what follows its Lyndon prefix does; that is known
when groups are emitted in ascending order. No names are sorted recursively.

All texts take a step together, so that each step is a few array operations.
"""

from __future__ import annotations

import numpy as np


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the given half-open ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def suffix_arrays(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The suffixes of each text in ascending order, text after text.

    ``symbols`` holds non-negative integers and ``starts`` where each text begins. A text that is a
    prefix of a suffix's rest counts as smaller, as if a least symbol ended every text.
    """
    n, texts = len(symbols), len(starts)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    text = np.repeat(np.arange(texts), ends - starts)
    order = np.lexsort((symbols, text))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    key = text[order] * (int(symbols.max()) + 1) + symbols[order]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    group_end = np.zeros(n + 1, np.int64)
    group_end[new] = np.append(new[1:], n)
    group = np.empty(n, np.int64)
    group[order] = np.repeat(new, group_end[new] - new)
    length = np.ones(n, np.int64)
    # Unfinished suffixes are linked in both directions; n stands for either end of a text.
    left, right = np.arange(-1, n), np.arange(1, n + 2)
    left[starts], right[ends - 1] = n, n
    current, marked = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    top = ends.copy()
    while len(top):
        lowest = group[order[top - 1]]
        members = order[spread(lowest, top)]
        alive = lowest > starts
        top, starts = lowest[alive], starts[alive]
        current[members] = True
        before, after = left[members], right[members]
        while (again := current[before]).any():  # skips copies of the same prefix side by side
            left[members] = before = np.where(again, left[before], before)
        last = ~current[after]
        left[after[last]], right[before[last]] = before[last], after[last]
        current[members] = False
        inside = before < n
        parents, first, copies = np.unique(before[inside], return_index=True, return_counts=True)
        if not len(parents):
            continue
        length[parents] += copies * length[members[inside][first]]
        by_group = np.lexsort((copies, group[parents]))
        parents, copies = parents[by_group], copies[by_group]
        own = group[parents]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        counts = np.diff(np.append(heads, len(own)))
        rest = group_end[own[heads]] - counts  # where the part that moved up begins
        target = np.repeat(rest - heads, counts) + np.arange(len(own))
        marked[parents] = True
        displaced = order[target]
        displaced = displaced[~marked[displaced]]
        vacated = place[parents]
        vacated = vacated[vacated < np.repeat(rest, counts)]
        order[vacated], place[displaced] = displaced, vacated
        order[target], place[parents] = parents, target
        marked[parents] = False
        parts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (copies[1:] != copies[:-1])))
        sizes = np.diff(np.append(parts, len(own)))
        group_end[own[heads]] = rest
        group_end[target[parts]] = target[parts] + sizes
        group[parents] = np.repeat(target[parts], sizes)
    return emit(order, place, group, length, ends)


def emit(order: np.ndarray, place: np.ndarray, group: np.ndarray, length: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Puts the suffixes of each group in order, the smallest group of every text first."""
    n = len(order)
    heads = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
    sizes = np.diff(np.append(heads, n))
    heads, sizes = heads[sizes > 1], sizes[sizes > 1]
    text = np.searchsorted(ends, heads, side="right")
    turn = np.arange(len(heads)) - np.searchsorted(text, text)
    by_turn = np.argsort(turn, kind="stable")
    rank, own_group = np.append(place, -1), np.append(group, -1)
    end_of = np.repeat(ends, np.diff(np.append(0, ends)))
    for chosen in np.split(by_turn, np.flatnonzero(np.diff(turn[by_turn])) + 1):
        if not len(chosen):
            continue
        members = order[spread(heads[chosen], heads[chosen] + sizes[chosen])]
        follows, copies = members, np.zeros(len(members), np.int64)
        going = np.ones(len(members), bool)
        while going.any():  # past further copies of the same prefix
            ahead = follows + length[members]
            follows = np.where(going, np.where(ahead >= end_of[members], n, ahead), follows)
            going &= own_group[follows] == group[members]
            copies += going
        ordered = members[np.lexsort((rank[follows], copies, group[members]))]
        at = spread(heads[chosen], heads[chosen] + sizes[chosen])
        order[at], rank[ordered] = ordered, at
    return order
