"""An R-tree over the count vectors of token sets (Zhang et al., ICDE 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Two sets share at most
the smaller count in each bucket, so the sum of element-wise minima is an upper bound on their overlap. The upper
corner of a bounding box gives the same bound for all the vectors it contains.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64
_FANOUT = 4

# The bound is tight when each hash bucket (group) holds few tokens, so larger sets get more buckets.
_TOKENS_PER_GROUP = 4
_MIN_GROUPS = 16
_MAX_GROUPS = 2048


def meets_jaccard_threshold(overlap, left_size, right_size, percent: int):
    """Check whether the Jaccard similarity is at least ``percent``, using integer arithmetic."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def build_count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with one row of bucket counts for each set of 64-bit token hashes."""
    num_buckets = int(
        np.clip(
            np.mean(list(map(len, token_sets))) // _TOKENS_PER_GROUP,
            _MIN_GROUPS,
            _MAX_GROUPS,
        )
    )
    return np.array(
        [
            np.bincount((tokens >> 16) % num_buckets, minlength=num_buckets)
            for tokens in token_sets
        ],
        np.int32,
    )


@dataclass(frozen=True)
class Node:
    """An R-tree node that bounds the points indexed by ``rows`` with an upper ``corner`` and a range of set sizes."""

    rows: np.ndarray
    corner: np.ndarray
    smallest: int
    largest: int
    children: Sequence["Node"]

    @classmethod
    def build(cls, points: np.ndarray, rows: np.ndarray) -> "Node":
        """Bulk-load a tree top-down, splitting on the widest dimension. Set size counts as an extra dimension."""
        node_points = points[rows]
        sizes, children = node_points.sum(axis=1), []
        if len(rows) > LEAF_SIZE:
            coords = np.column_stack([sizes, node_points])
            sorted_rows = rows[
                np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
            ]
            step = LEAF_SIZE * -(-len(rows) // (LEAF_SIZE * _FANOUT))
            children = [
                cls.build(points, sorted_rows[start : start + step])
                for start in range(0, len(rows), step)
            ]
        return cls(
            rows, node_points.max(axis=0), int(sizes.min()), int(sizes.max()), children
        )

    def leaves(self) -> Iterator["Node"]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def leaves_near(self, query_node: "Node", percent: int) -> Iterator["Node"]:
        """Yield the leaves that may contain a set similar to one in ``query_node``, pruning all other branches."""
        max_overlap = min(
            int(np.minimum(self.corner, query_node.corner).sum()),
            self.largest,
            query_node.largest,
        )
        if not meets_jaccard_threshold(
            max_overlap,
            max(self.smallest, max_overlap),
            max(query_node.smallest, max_overlap),
            percent,
        ):
            return
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves_near(query_node, percent)


def may_meet_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Return a mask of the (``left``, ``right``) vector pairs whose Jaccard upper bound is at least ``percent``."""
    max_overlaps = np.minimum(left[:, None], right).sum(axis=2)
    return meets_jaccard_threshold(
        max_overlaps, left.sum(axis=1)[:, None], right.sum(axis=1), percent
    )
