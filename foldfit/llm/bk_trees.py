"""Vectorized BK-trees over 64-bit fingerprints, with many trees stored in shared flat arrays.

Each edge is labelled with the Hamming distance between parent and child. By the triangle
inequality, a query at distance d from a node only needs to follow edges d - radius to d + radius.

A tree is an array of distinct fingerprints, root first, and an array of their *slots*, encoded as
``parent_index * 65 + edge_label``. ``offsets`` holds each tree's start and the last tree's end.
"""

import numpy as np

_EDGES_PER_NODE = 65


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the trees level by level, returning the same slots as sequential insertion would."""
    roots = np.repeat(offsets[:-1], np.diff(offsets)).astype(np.int64)
    slots = roots * _EDGES_PER_NODE
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    while len(pending):
        target_slots = parents * _EDGES_PER_NODE + _hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_slots, first_indices, inverse = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        slots[pending[first_indices]] = unique_slots
        slot_nodes = pending[first_indices][inverse]
        has_collision = slot_nodes != pending
        pending = pending[has_collision]
        parents = slot_nodes[has_collision]
    return slots - roots * _EDGES_PER_NODE


class BKForest:
    """A searchable collection of prebuilt BK-trees."""

    def __init__(
        self, fingerprints: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ):
        self._fingerprints = fingerprints
        self._roots = offsets[:-1].astype(np.int64)
        slots = slots + np.repeat(self._roots, np.diff(offsets)) * _EDGES_PER_NODE
        self._nodes = np.argsort(slots)
        self._slots = slots[self._nodes]

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree within ``radius``. Returns query and neighbour indices."""
        active_queries = np.arange(len(queries))
        nodes = self._roots[tree_indices]
        matches = [np.empty((2, 0), np.int64)]
        while len(active_queries):
            distance = _hamming_distance(
                queries[active_queries], self._fingerprints[nodes]
            )
            within_radius = distance <= radius
            matches.append(
                np.stack([active_queries[within_radius], nodes[within_radius]])
            )

            min_slots = nodes * _EDGES_PER_NODE + np.maximum(distance - radius, 1)
            max_slots = nodes * _EDGES_PER_NODE + np.minimum(
                distance + radius, _EDGES_PER_NODE - 1
            )
            starts = np.searchsorted(self._slots, min_slots)
            counts = np.searchsorted(self._slots, max_slots, side="right") - starts
            active_queries = np.repeat(active_queries, counts)
            child_offsets = np.repeat(starts - (np.cumsum(counts) - counts), counts)
            nodes = self._nodes[child_offsets + np.arange(len(active_queries))]
        query_indices, node_indices = np.concatenate(matches, axis=1)
        return query_indices, node_indices


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
