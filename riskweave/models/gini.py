"""Find the splits that minimize Gini impurity for many tree nodes at once, using class counts."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

# A joint histogram is only worthwhile when it has far fewer bins than there are rows.
_ROWS_PER_JOINT_COUNT = 8
# Number of counts per chunk, sized to stay in the CPU cache while splits are compared.
_COUNTS_PER_STEP = 40_000


class NodeCounts(NamedTuple):
    """Per-node class and row counts, additive across batches of rows.

    ``classes`` holds bootstrap-weighted counts by candidate feature, node, class and bin.
    ``drawn_rows`` counts rows sampled at least once; ``all_rows`` also includes the held-out fold.
    """

    classes: np.ndarray
    drawn_rows: np.ndarray
    all_rows: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        """Weighted counts by class and node."""
        return np.einsum("ncl->cn", self.classes[0], order="C")


class BestSplits(NamedTuple):
    """The best split per node: whether it ``exists``, its ``candidate`` feature, and its ``cut``.

    ``cut`` is the highest bin sent left. ``sides`` holds weighted counts by class, node and side.
    """

    exists: np.ndarray
    candidate: np.ndarray
    cut: np.ndarray
    sides: np.ndarray


def count_classes(
    node_class_ids: np.ndarray,
    sample_weights: np.ndarray,
    codes: Sequence[np.ndarray],
    class_counts: np.ndarray,
) -> None:
    """Fill ``class_counts`` in place from the one-byte bin ``codes`` of each candidate feature.

    The output has the layout of ``NodeCounts.classes``. ``node_class_ids`` holds
    ``2 * node position + label`` for each row. For large nodes, one pass builds a joint histogram
    of several candidates, which is then marginalized to get the counts for each.
    """
    _, num_nodes, _, num_bins = class_counts.shape
    max_joint_bins = min(
        256, len(node_class_ids) // (2 * num_nodes * _ROWS_PER_JOINT_COUNT)
    )
    group_size = 1 + (num_bins**2 <= max_joint_bins) + (num_bins**3 <= max_joint_bins)
    weights = sample_weights.astype(float)
    offsets = node_class_ids * num_bins**group_size
    histogram_size = 2 * num_nodes * num_bins**group_size
    for start in range(0, len(codes), group_size):
        group_codes = codes[start : start + group_size]
        joint_codes = reduce(lambda acc, x: acc * num_bins + x, group_codes[::-1])
        histogram = np.bincount(offsets + joint_codes, weights, histogram_size)
        for i in range(len(group_codes)):
            joint_counts = histogram.reshape(num_nodes, 2, -1, num_bins, num_bins**i)
            class_counts[start + i] = np.einsum("nchld->ncl", joint_counts)


def find_best_splits(counts: NodeCounts) -> BestSplits:
    """Find each node's best split with samples on both sides, choosing the first on ties."""
    chunk_size = max(_COUNTS_PER_STEP // counts.classes[:, 0].size, 1)
    offsets = range(0, len(counts.all_rows), chunk_size)
    *split_fields, sides = zip(
        *(
            _find_best_splits(counts.classes[:, start : start + chunk_size])
            for start in offsets
        )
    )
    return BestSplits(*map(np.concatenate, split_fields), np.concatenate(sides, axis=1))


def _find_best_splits(class_counts: np.ndarray) -> BestSplits:
    _, num_nodes, _, num_bins = class_counts.shape
    cumulative_counts = np.array(class_counts.transpose(2, 0, 3, 1), float, order="C")
    for bin_idx in range(1, num_bins):
        cumulative_counts[:, :, bin_idx] += cumulative_counts[:, :, bin_idx - 1]
    left = cumulative_counts[:, :, :-1]
    right = cumulative_counts[:, :, -1:] - left
    purity = np.fmax(_gini_purity(left) + _gini_purity(right), -1).reshape(
        -1, num_nodes
    )
    best_idx = purity.argmax(axis=0)
    node_idx = np.arange(num_nodes)
    candidate, split_bin = np.divmod(best_idx, num_bins - 1)
    sides = np.stack(
        [side[:, candidate, split_bin, node_idx] for side in (left, right)], axis=2
    )
    return BestSplits(purity[best_idx, node_idx] >= 0, candidate, split_bin, sides)


def bad_rate(class_counts: np.ndarray) -> np.ndarray:
    """Return the bad rate from weighted (good, bad) counts, or 0.5 where both are zero."""
    good, bad = class_counts
    return np.where(good + bad > 0, bad / np.maximum(good + bad, 1), 0.5)


def _gini_purity(class_counts: np.ndarray) -> np.ndarray:
    """Score one side of a split (NaN if empty). Maximizing the sum minimizes Gini impurity."""
    good, bad = class_counts
    with np.errstate(invalid="ignore"):
        return bad * bad / (good + bad)
