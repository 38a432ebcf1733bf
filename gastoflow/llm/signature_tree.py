"""Groups of similar sets, found with a tree of signatures.

The leaves hold a few dozen sets each.  Every node has the combined bitmap of
its sets' tokens and the range of their sizes, which bound how much any two sets
below two nodes can have in common.  A traversal of pairs of nodes leaves out
those where that is too little, and those whose sets are in one group already.
"""

from __future__ import annotations

import numpy as np

LEAF = 48
MOST_BITS = 1 << 16


class _Node:
    def __init__(self, first, end, bits, small, large, clash, parts=()):
        self.first, self.end, self.bits, self.small, self.large, self.clash, self.parts = \
            first, end, bits, small, large, clash, parts


def _tree(leaves: list[_Node]) -> _Node:
    while len(leaves) > 1:
        leaves = [a if b is None else _Node(a.first, b.end, a.bits | b.bits, min(a.small, b.small),
                                            max(a.large, b.large), max(a.clash, b.clash), (a, b))
                  for a, b in zip(leaves[::2], [*leaves[1::2], None])]
    return leaves[0]


def similar_groups(tokens: np.ndarray, bounds: np.ndarray, percent: int, split: int = 0) -> np.ndarray:
    """Group sets linked by a Jaccard similarity of at least ``percent`` hundredths.

    ``tokens`` holds the distinct tokens of one set after the other, ``bounds``
    the offsets between sets.  With ``split``, sets before that index are only
    compared with those from it on.  Returns the group of each set: the index of
    one of its members.
    """
    n = len(bounds) - 1
    # neighbours in the order of their smallest tokens are likely to be similar
    least = np.minimum.reduceat(tokens, bounds[:-1])
    order = np.lexsort((least, np.arange(n) >= split))
    sizes = np.diff(bounds)[order]
    names, tokens = np.unique(tokens, return_inverse=True)
    tokens = np.concatenate([tokens[bounds[i]:bounds[i + 1]] for i in order])
    bounds = np.append(0, np.cumsum(sizes))
    group = np.arange(n)
    place = np.zeros(len(names), np.int32)

    def compare(a: _Node, b: _Node) -> None:
        """Count what the sets of two leaves have in common, and join the groups of similar ones."""
        own = tokens[bounds[b.first]:bounds[b.end]]
        seen = np.unique(own)
        place[seen] = np.arange(1, len(seen) + 1)
        member = np.zeros((len(seen) + 1, b.end - b.first), np.uint8)
        member[place[own], np.repeat(np.arange(b.end - b.first), sizes[b.first:b.end])] = 1
        rows = member[place[tokens[bounds[a.first]:bounds[a.end]]]]
        common = np.add.reduceat(rows, bounds[a.first:a.end] - bounds[a.first], axis=0, dtype=np.int64)
        place[seen] = 0
        union = sizes[a.first:a.end, None] + sizes[None, b.first:b.end] - common
        for i, linked in enumerate(100 * common >= percent * union):
            joined = np.unique(np.append(group[b.first:b.end][linked], group[a.first + i]))
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]

    if n <= LEAF:
        whole = _Node(0, n, None, 0, 0, 0)
        compare(whole, whole)
    else:
        width = min(MOST_BITS, 1 << int(4 * sizes.max()).bit_length())
        leaves = []
        for first in [*range(0, split, LEAF), *range(split, n, LEAF)]:
            end = min(first + LEAF, split if first < split else n)
            bits = np.zeros((end - first, width), bool)
            bits[np.repeat(np.arange(end - first), sizes[first:end]), tokens[bounds[first]:bounds[end]] % width] = True
            clash = int((sizes[first:end] - bits.sum(1)).max())
            leaves.append(_Node(first, end, np.packbits(bits.any(0)), sizes[first:end].min(), sizes[first:end].max(), clash))
        sides = [_tree(side) for side in ([x for x in leaves if x.end <= split], [x for x in leaves if x.end > split]) if side]
        pairs = [(sides[0], sides[-1])]
        while pairs:
            a, b = pairs.pop()
            least_common = percent * max(a.small, b.small)
            if a is not b and (100 * min(a.large, b.large) < least_common
                               or 100 * (int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.clash, b.clash)) < least_common
                               or (group[a.first:a.end] == group[a.first]).all()
                               and (group[b.first:b.end] == group[a.first]).all()):
                continue
            if a is b and a.parts:
                pairs += [(a.parts[0], a.parts[1]), (a.parts[1], a.parts[1]), (a.parts[0], a.parts[0])]
            elif a.parts or b.parts:
                pairs += [(x, y) for x in a.parts or (a,) for y in b.parts or (b,)]
            else:
                compare(a, b)
    result = np.empty(n, np.int64)
    result[order] = order[group]
    return result
