"""An R-tree over count vectors for set similarity search, pruned by an upper bound on overlap.

Each set's elements are hashed into buckets, and the set is represented by its bucket counts. The
overlap of two sets is at most the sum of the element-wise minima of their vectors. The same sum,
computed with the upper corner of a node's bounding box, bounds the overlap with every set in that
node's subtree (Zhang et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FANOUT = 8
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Points:
    """Sets represented as rows of bucket `counts`, with their full `sizes` and class `labels`.

    The counts may omit elements that occur in only one set.
    """

    counts: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class _Level:
    """Bounding boxes for the nodes of one tree level, limited to the bounds needed for pruning."""

    upper_counts: np.ndarray
    least_size: np.ndarray
    least_label: np.ndarray
    greatest_label: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.least_size), _FANOUT)
        return _Level(
            np.maximum.reduceat(self.upper_counts, offsets),
            np.minimum.reduceat(self.least_size, offsets),
            np.minimum.reduceat(self.least_label, offsets),
            np.maximum.reduceat(self.greatest_label, offsets),
        )


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting each node on its highest-variance axis."""

    def __init__(self, points: Points):
        self._order = order = _packing_order(points, np.arange(len(points.sizes)))
        labels = points.labels[order]
        self._levels = [
            _Level(points.counts[order], points.sizes[order], labels, labels)
        ]
        while len(self._levels[-1].least_size) > 1:
            self._levels.append(self._levels[-1].parents())

    def search(
        self, probes: Points, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (probe indices, point indices).

        Candidates have different labels and a Jaccard similarity upper bound of at least
        `threshold_pct` percent.
        """
        all_probe_idx = np.arange(len(probes.sizes))
        stack = [(len(self._levels) - 1, all_probe_idx, np.zeros_like(all_probe_idx))]
        while stack:
            height, probe_idx, node_idx = stack.pop()
            is_candidate = _may_match(
                probes, probe_idx, self._levels[height], node_idx, threshold_pct
            )
            probe_idx = probe_idx[is_candidate]
            node_idx = node_idx[is_candidate]
            if height == 0:
                yield probe_idx, self._order[node_idx]
                continue
            child_idx = (node_idx[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            in_bounds = child_idx < len(self._levels[height - 1].least_size)
            probe_idx = np.repeat(probe_idx, _FANOUT)[in_bounds]
            child_idx = child_idx[in_bounds]
            for start in range(0, len(child_idx), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((height - 1, probe_idx[batch], child_idx[batch]))


def _may_match(
    probes: Points,
    probe_idx: np.ndarray,
    level: _Level,
    node_idx: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    overlap = np.minimum(probes.counts[probe_idx], level.upper_counts[node_idx]).sum(
        axis=1, dtype=np.int64
    )
    union = probes.sizes[probe_idx] + np.maximum(
        level.least_size[node_idx] - overlap, 0
    )
    label = probes.labels[probe_idx]
    has_other_label = (level.least_label[node_idx] != label) | (
        level.greatest_label[node_idx] != label
    )
    return has_other_label & (100 * overlap >= threshold_pct * union)


def _packing_order(points: Points, row_idx: np.ndarray) -> np.ndarray:
    """Order row indices so that each aligned block of `_FANOUT**k` rows forms a compact node."""
    if len(row_idx) <= _FANOUT:
        return row_idx
    coordinates = np.column_stack([points.sizes[row_idx], points.counts[row_idx]])
    row_idx = row_idx[
        np.argsort(coordinates[:, coordinates.var(axis=0).argmax()], kind="stable")
    ]
    rows_per_child = _FANOUT
    while rows_per_child * _FANOUT < len(row_idx):
        rows_per_child *= _FANOUT
    children = np.split(row_idx, range(rows_per_child, len(row_idx), rows_per_child))
    return np.concatenate([_packing_order(points, child) for child in children])
