"""R-tree index over one page of sets, and a dual-tree search for similar pairs.

Each set is represented as a vector of shingle counts per group. Within a group, two sets share at
most the smaller count, so the sum of element-wise minima is an upper bound on their overlap. The
upper corners of two bounding boxes give such a bound for all the sets they contain
(Zhang et al., "A transformation-based framework for KNN set similarity search", 2020).
"""

import math
from typing import NamedTuple

import numpy as np

from gamelake.llm.jaccard.shingles import Similarity
from gamelake.llm.support.arrays import parent_indices

FAN_OUT = 8
ELEMENTS_PER_BATCH = 1 << 20


class Boxes(NamedTuple):
    """Bounding boxes for one tree level: each node's upper corner and range of set sizes."""

    corner: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray

    def parents(self) -> "Boxes":
        child_starts = np.arange(0, len(self.corner), FAN_OUT)
        return Boxes(
            np.maximum.reduceat(self.corner, child_starts),
            np.minimum.reduceat(self.least_size, child_starts),
            np.maximum.reduceat(self.greatest_size, child_starts),
        )


class RTree(NamedTuple):
    """A packed R-tree, stored root first. The children of node ``i`` start at ``i * FAN_OUT``."""

    members: np.ndarray
    levels: list[Boxes]

    @classmethod
    def load(cls, points: np.ndarray, members: np.ndarray) -> "RTree":
        """Bulk-load ``points[members]``. All trees over the same ``points`` have equal height."""
        height = math.ceil(math.log2(len(points)) / math.log2(FAN_OUT))
        members = _sort_for_packing(points, members)
        sizes = points[members].sum(axis=1)
        levels = [Boxes(points[members], sizes, sizes)]
        for _ in range(height):
            levels.insert(0, levels[0].parents())
        return cls(members, levels)


def find_candidate_pairs(
    left: RTree, right: RTree, similarity: Similarity
) -> np.ndarray:
    """Return a (2, n) array of member pairs that survive pruning. Self-joins emit each pair once."""
    pairs = np.zeros((2, 1), np.int64)
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    for left_boxes, right_boxes in zip(left.levels, right.levels, strict=True):
        pairs = (pairs[:, :, None] * FAN_OUT + child_offsets).reshape(2, -1)
        in_bounds = (pairs[0] < len(left_boxes.corner)) & (
            pairs[1] < len(right_boxes.corner)
        )
        pairs = pairs[
            :, in_bounds & (pairs[0] <= pairs[1]) if left is right else in_bounds
        ]
        batches = _split_into_batches(pairs, left_boxes.corner.shape[1])
        pairs = np.hstack(
            [
                batch[
                    :, _may_reach_threshold(left_boxes, right_boxes, batch, similarity)
                ]
                for batch in batches
            ]
        )
    pairs = np.stack([left.members[pairs[0]], right.members[pairs[1]]])
    return pairs[:, pairs[0] != pairs[1]]


def compute_overlaps(
    shingles: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact overlap, using bitsets of the shingles found in multiple sets."""
    _, shingle_ids, set_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (set_counts > 1)[shingle_ids]
    bit_indices = (np.cumsum(set_counts > 1) - 1)[shingle_ids[is_shared]].astype(
        np.uint64
    )
    bitsets = np.zeros(
        (len(offsets) - 1, 1 + np.count_nonzero(set_counts > 1) // 64), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (parent_indices(offsets)[is_shared], bit_indices // 64),
        np.uint64(1) << bit_indices % 64,
    )
    batches = _split_into_batches(pairs, bitsets.shape[1])
    overlaps = [
        np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
        for a, b in batches
    ]
    return np.concatenate(overlaps)


def _may_reach_threshold(
    left: Boxes, right: Boxes, pairs: np.ndarray, similarity: Similarity
) -> np.ndarray:
    a, b = pairs
    max_overlap = np.minimum(left.corner[a], right.corner[b]).sum(axis=1)
    max_overlap = np.minimum(
        max_overlap, np.minimum(left.greatest_size[a], right.greatest_size[b])
    )
    return similarity.is_reached(max_overlap, left.least_size[a] + right.least_size[b])


def _split_into_batches(pairs: np.ndarray, width: int) -> list[np.ndarray]:
    return np.array_split(
        pairs, 1 + pairs.shape[1] * width // ELEMENTS_PER_BATCH, axis=1
    )


def _sort_for_packing(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Order members for packing by recursively splitting on the dimension with the widest range."""
    if len(members) <= FAN_OUT:
        return members
    member_points = points[members]
    members = members[
        np.argsort(
            member_points[:, np.ptp(member_points, axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << (len(members) - 1).bit_length() - 1
    return np.concatenate(
        [
            _sort_for_packing(points, members[:split]),
            _sort_for_packing(points, members[split:]),
        ]
    )
