"""Per-task logic for the Jaccard join: posting list skipping and incremental overlap computation from anchor sets.

Both follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from sensorlens.llm.batches import find_run_boundaries
from sensorlens.llm.shingles import find_sorted

_COLUMN_BATCH_SIZE = 4096


class Threshold(NamedTuple):
    """The minimum Jaccard similarity for a match, stored as an integer ratio so that comparisons are exact."""

    shared: int
    among: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size shares with any matching set."""
        return -(-self.shared * size // self.among)

    def needed_overlap(self, size, other_size):
        """Return the overlap required for two sets of these sizes to match. Accepts scalars or arrays."""
        return -(-self.shared * (size + other_size) // (self.shared + self.among))

    def slack(self, overlap, size):
        """Return a set's overlap with an anchor minus its share of the required overlap, scaled to an integer."""
        return (self.shared + self.among) * overlap - self.shared * size

    def surely_link(self, slack, other_slack, union_size):
        """Check whether two sets are guaranteed to match, given the size of the union of their anchors.

        Both sets' overlaps with their anchors lie within that union, so inclusion-exclusion gives a lower bound
        on their intersection. Also accepts arrays or columns.
        """
        return slack + other_slack >= (self.shared + self.among) * union_size


class Member(NamedTuple):
    """A shingle set, excluding shingles that occur in no other set.

    ``shingles`` are in global order, rarest first. For each shingle in the set's prefix, ``frequencies``
    holds an upper bound on the number of sets that contain it.
    """

    node: int
    copies: int
    size: int
    shingles: np.ndarray
    frequencies: np.ndarray


def find_consensus_shingles(members: Sequence[Member]) -> np.ndarray:
    """Return the sorted shingles that occur in a majority of members.

    Any large subset of a near-duplicate group gives the same result.
    """
    all_shingles = np.sort(np.concatenate([member.shingles for member in members]))
    bounds = find_run_boundaries(all_shingles)
    return all_shingles[bounds[:-1][2 * np.diff(bounds) > len(members)]]


class Family(NamedTuple):
    """A group of highly similar sets, delta-encoded against an anchor set (by default the largest member).

    Relative to the anchor, member ``owners[i]`` adds shingle ``changes[i]`` if ``signs[i]`` is 1, and omits
    it if ``signs[i]`` is -1.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls, members: Sequence[Member], anchor: np.ndarray | None = None
    ) -> "Family":
        shingle_sets = [np.sort(member.shingles) for member in members]
        anchor = max(shingle_sets, key=len) if anchor is None else anchor
        deltas = [
            np.setxor1d(anchor, shingles, assume_unique=True)
            for shingles in shingle_sets
        ]
        changes = np.concatenate(deltas)
        owners = np.repeat(
            np.arange(len(shingle_sets)), [len(delta) for delta in deltas]
        )
        signs = np.where(find_sorted(anchor, changes)[0], -1, 1)
        nodes, copies, sizes = np.array(
            [(member.node, member.copies, member.size) for member in members]
        ).T
        return cls(nodes, copies, sizes, anchor, changes, owners, signs)

    def overlaps(self, other: "Family") -> np.ndarray:
        """Compute the exact intersection size of each member with each member of ``other``.

        Only the two anchors are intersected in full. This anchor's overlaps with all members of ``other`` are
        derived from that, then adjusted for the few shingles in which each member differs from the anchor.
        """
        anchor_overlaps = find_sorted(other.anchor, self.anchor)[
            0
        ].sum() + other._gains_on(self.anchor)
        return (
            anchor_overlaps
            + self._gains_on(other.anchor)[:, None]
            + self._joint_changes(other)
        )

    def _gains_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``shingles`` minus the anchor's overlap with them."""
        found, _ = find_sorted(shingles, self.changes)
        return np.bincount(
            self.owners[found], self.signs[found], len(self.nodes)
        ).astype(np.int64)

    def _joint_changes(self, other: "Family") -> np.ndarray:
        """Compute the overlap correction for shingles in which both members of a pair differ from their anchors."""
        correction = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        common_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common_changes), _COLUMN_BATCH_SIZE):
            columns = common_changes[start : start + _COLUMN_BATCH_SIZE]
            correction += (
                self._sign_matrix(columns) @ other._sign_matrix(columns).T
            ).astype(np.int64)
        return correction

    def _sign_matrix(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.nodes), len(shingles)), np.float32)
        found, indices = find_sorted(shingles, self.changes)
        matrix[self.owners[found], indices] = self.signs[found]
        return matrix


def build_index_entries(
    members: Sequence[Member],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a family's inverted index entries: its prefix shingles, each with a set size and a tail length.

    The tail length is the number of shingles from this one to the end of the set, inclusive. Each entry takes
    the minimum size and maximum tail length across members, so it passes any filter that a member would.
    Shingles that occur only within the family are not indexed.
    """
    prefix_lengths = [len(member.frequencies) for member in members]
    shingles = np.concatenate(
        [member.shingles[:n] for member, n in zip(members, prefix_lengths)]
    )
    tails = np.concatenate(
        [
            len(member.shingles) - np.arange(n)
            for member, n in zip(members, prefix_lengths)
        ]
    )
    sizes = np.repeat([member.size for member in members], prefix_lengths)
    order = np.argsort(shingles)
    bounds = find_run_boundaries(shingles[order])
    starts = bounds[:-1]
    occurs_outside = np.concatenate([member.frequencies for member in members])[
        order[starts]
    ] > np.diff(bounds)
    return (
        shingles[order[starts]][occurs_outside],
        np.minimum.reduceat(sizes[order], starts)[occurs_outside],
        np.maximum.reduceat(tails[order], starts)[occurs_outside],
    )


class IndexEntry(NamedTuple):
    size: int
    tail: int
    family: int


def probe_posting_list(
    probes: Sequence[IndexEntry], postings: Sequence[IndexEntry], threshold: Threshold
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs of families that could match if this posting list's shingle is the first they share.

    Postings are grouped into blocks by set size and sorted by descending tail length. All entries in a block
    require the same overlap, so once an entry's tail is too short, the rest of the block is skipped.
    """
    sorted_postings = sorted(postings, key=lambda entry: (entry.size, -entry.tail))
    blocks = [
        (size, list(block))
        for size, block in groupby(sorted_postings, key=lambda entry: entry.size)
    ]
    for probe in probes:
        for size, block in blocks:
            required_overlap = threshold.needed_overlap(probe.size, size)
            if probe.tail < required_overlap:
                break
            for entry in block:
                if entry.tail < required_overlap:
                    break
                if entry.family != probe.family:
                    yield min(probe.family, entry.family), max(
                        probe.family, entry.family
                    )
