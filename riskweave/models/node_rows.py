"""Store the sampled rows at open nodes during branch training, laid out for fast counting.

Each node's rows are contiguous and include their bin codes. A tree level can therefore be scanned
sequentially, in spans that fit the CPU cache, regardless of branch size.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskweave.models.gini import NodeCounts, count_classes

ROWS_PER_SPAN = 12_000
# At or above this mean node size, slicing a column per node is faster than indexing it per row.
_MIN_ROWS_PER_SLICE = 250
_LABEL, _DRAWS = -2, -1


class BootstrapSample(NamedTuple):
    """Concatenated bootstrap samples of the given ``sizes``, with row weights in ``draws``."""

    sizes: np.ndarray
    row: np.ndarray
    label: np.ndarray
    draws: np.ndarray


class _NodeSpan(NamedTuple):
    """A contiguous range of ``nodes`` with their ``sizes``, ``rows`` and offsets (``bounds``)."""

    nodes: slice
    sizes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    def codes(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the rows' bin codes per candidate, given ``features`` by candidate and node."""
        if len(self.rows) < _MIN_ROWS_PER_SLICE * len(self.sizes):
            row_offsets = np.arange(0, self.rows.size, self.rows.shape[1])
            return [
                self.rows.take(row_offsets + node_features.repeat(self.sizes))
                for node_features in features
            ]
        columns_by_node = [
            self.rows[start:end].T for start, end in pairwise(self.bounds.tolist())
        ]
        return [
            np.concatenate(
                [
                    columns[feature]
                    for columns, feature in zip(columns_by_node, node_features)
                ]
            )
            for node_features in features.tolist()
        ]


class NodeRows:
    """Sampled rows of ``codes`` grouped by node, starting with one node per bootstrap sample."""

    def __init__(self, codes: np.ndarray, sample: BootstrapSample):
        self._sizes = sample.sizes
        self._rows = np.column_stack([codes[sample.row], sample.label, sample.draws])

    def count(self, candidates: np.ndarray, num_bins: int) -> NodeCounts:
        """Compute class counts for the features in ``candidates``, which has a column per node."""
        class_counts = np.empty((*candidates.shape, 2, num_bins))
        for span in self._spans():
            node_class_ids = (
                np.arange(0, 2 * len(span.sizes), 2).repeat(span.sizes)
                + span.rows[:, _LABEL]
            )
            codes = span.codes(candidates[:, span.nodes])
            count_classes(
                node_class_ids, span.rows[:, _DRAWS], codes, class_counts[:, span.nodes]
            )
        return NodeCounts(class_counts, self._sizes, self._sizes)

    def descend(
        self, features: np.ndarray, split_bins: np.ndarray, children: np.ndarray
    ) -> np.ndarray:
        """Partition each node's rows between its two ``children``, dropping rows whose child is -1.

        Returns the non-empty children in their new storage order.
        """
        child_nodes, sizes, write_offset = [], [], 0
        for span in self._spans():
            [feature_codes] = span.codes(features[None, span.nodes])
            goes_left = feature_codes <= split_bins[span.nodes].repeat(span.sizes)
            child_row_indices = []
            for side_mask, child in zip(
                (goes_left, ~goes_left), children[span.nodes].T
            ):
                child_row_indices += (
                    side_mask & (child >= 0).repeat(span.sizes)
                ).nonzero()
                bounds = child_row_indices[-1].searchsorted(span.bounds)
                sizes.append(bounds[1:] - bounds[:-1])
                child_nodes.append(child)
            partitioned_rows = span.rows.take(np.concatenate(child_row_indices), axis=0)
            self._rows[write_offset : write_offset + len(partitioned_rows)] = (
                partitioned_rows
            )
            write_offset += len(partitioned_rows)
        sizes = np.concatenate(sizes)
        self._sizes = sizes[sizes > 0]
        return np.concatenate(child_nodes)[sizes > 0]

    def _spans(self) -> Iterator[_NodeSpan]:
        bounds = np.concatenate([[0], self._sizes.cumsum()])
        span_ids = (bounds[:-1] + bounds[1:]) // (2 * ROWS_PER_SPAN)
        [break_indices] = (span_ids[1:] != span_ids[:-1]).nonzero()
        for start, end in pairwise(
            [0, *(break_indices + 1).tolist(), len(self._sizes)]
        ):
            nodes = slice(start, end)
            rows = self._rows[bounds[start] : bounds[end]]
            yield _NodeSpan(
                nodes, self._sizes[nodes], rows, bounds[start : end + 1] - bounds[start]
            )
