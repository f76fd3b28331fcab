"""A segment tree that sums character and token counts over the segments of one text."""

from collections.abc import Sequence
from operator import add
from typing import NamedTuple

# The (character count, token count) of one segment.
Leaf = tuple[int, int]


class SegmentTree(NamedTuple):
    """Two sum trees in binary heap layout: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    The second half of each list holds the leaves. Empty leaves provide spare capacity.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        capacity = 1 << max(0, len(leaves) - 1).bit_length()
        heaps = []
        for level in zip(*leaves, *[(0, 0)] * (capacity - len(leaves))):
            heap = list(level)
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                heap[:0] = level
            heaps.append([0, *heap])
        return cls(*heaps)

    @property
    def n_chars(self) -> int:
        return self.chars[1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and its segment's start and end offsets."""
        offset = max(0, min(offset, self.n_chars - 1))
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start, start + self.chars[node]

    def replace(self, changes: Sequence[tuple[range, Sequence[Leaf]]]) -> "SegmentTree":
        """Replace ranges of leaves with new leaves. The ranges must be sorted and non-overlapping.

        Only those leaves and their ancestors are updated, in place. If the new leaves do not fit, a new tree
        is built from the leaf counts, without re-tokenizing any text.
        """
        if any(len(leaves) > len(nodes) for nodes, leaves in changes):
            merged, cursor = [], len(self.chars) // 2
            for nodes, leaves in changes:
                merged += [
                    *zip(
                        self.chars[cursor : nodes.start],
                        self.tokens[cursor : nodes.start],
                    ),
                    *leaves,
                ]
                cursor = nodes.stop
            merged += zip(self.chars[cursor:], self.tokens[cursor:])
            return SegmentTree.of([leaf for leaf in merged if leaf[0]])
        for nodes, leaves in changes:
            for node, (chars, tokens) in zip(nodes, [*leaves, *[(0, 0)] * len(nodes)]):
                char_delta = chars - self.chars[node]
                token_delta = tokens - self.tokens[node]
                while node:
                    self.chars[node] += char_delta
                    self.tokens[node] += token_delta
                    node //= 2
        return self
