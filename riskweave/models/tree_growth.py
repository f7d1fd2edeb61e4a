"""Level-wise decision tree growth from class counts.

The counts come from a Spark pass over all rows, or from the rows of one subtree within a task.
Random choices are derived by hashing the seed, tree, node and row, so both methods produce the same
trees and task retries are deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from riskweave.models.gini import NodeCounts, bad_rate, find_best_splits
from riskweave.models.node_rows import ROWS_PER_SPAN, NodeRows, BootstrapSample
from riskweave.models.trees import ForestParams, Splits, quantize_votes

_FEATURE_ORDERS = 1 << 10
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# A row's bootstrap weight (number of draws), for each of 2^16 equally likely hashes.
_POISSON_DRAW_TABLE = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_MAX_CODE = np.uint8(255)

# The decision path to a node. Each split is (feature, highest code that goes left, side taken).
Route = tuple[tuple[int, int, int], ...]


def record_dtype(width: int) -> np.dtype:
    """Return the training row dtype: unique id, sampling hash, label, fold and feature codes.

    A 16-bit hash keeps the row small. Rows that share a hash are an arbitrary 1 in 65,536, so
    sampling them together does not change the variance of a bootstrap sample.
    """
    codes_field = ("codes", np.uint8, (width,))
    return np.dtype(
        [("id", "i8"), ("hash", "u2"), ("label", "u1"), ("fold", "u1"), codes_field]
    )


class GrowthConfig:
    """Growth settings covering all of ``param_grid``, for ``width`` features of ``levels`` codes.

    A smaller forest consists of the first trees of the ``largest``, pruned to its own *limit*:
    a pair of ``max_depth`` and ``min_samples_split``.
    """

    def __init__(
        self, param_grid: Sequence[ForestParams], width: int, levels: int, seed: int
    ):
        self.width = width
        self.levels = levels
        self.seed = seed
        self.candidates_per_split = math.isqrt(width)
        permutations = _splitmix64(
            np.arange(_FEATURE_ORDERS)[:, None], np.arange(width)
        ).argsort()
        # A node's last attempt may run past the end of its permutation, so wrap around.
        self.feature_orders = np.hstack(
            [permutations, permutations[:, : self.candidates_per_split]]
        )
        self._draws_by_hash: dict[int, np.ndarray] = {}

        max_depths, min_samples, self.tree_counts = np.array(param_grid).T
        self.largest = ForestParams(
            max_depths.max(), min_samples.min(), self.tree_counts.max()
        )
        self.limits = list(
            dict.fromkeys(params[:2] for params in (self.largest, *param_grid))
        )
        self.limit_of_shape = [self.limits.index(params[:2]) for params in param_grid]

    def left_out(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return each tree's held-out fold. Folds are 1-based, so the first forest uses all rows."""
        return tree_ids // self.largest.n_estimators

    def rank(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return each tree's index within its own forest, which seeds its sampling."""
        return tree_ids % self.largest.n_estimators

    def draws(
        self, hashes: np.ndarray, folds: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bootstrap weights and the held-out mask, both indexed by tree and row."""
        ranks = self.rank(tree_ids).tolist()
        for rank in set(ranks) - self._draws_by_hash.keys():
            random_bits = _splitmix64(np.arange(len(_POISSON_DRAW_TABLE)), rank) >> 48
            self._draws_by_hash[rank] = _POISSON_DRAW_TABLE.take(
                random_bits.view(np.intp)
            )
        weights = {rank: self._draws_by_hash[rank].take(hashes) for rank in set(ranks)}
        is_held_out = np.ascontiguousarray(folds) == self.left_out(
            tree_ids[:, None]
        ).astype(np.int16)
        return np.stack([weights[rank] for rank in ranks]) * ~is_held_out, is_held_out

    def may_split(self, node_numbers: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
        """Return whether each node may split under each limit, the largest forest's first."""
        max_depths, min_samples = np.array(self.limits).T[:, :, None]
        return ((node_numbers >> max_depths == 0) & (row_counts >= min_samples)).T


class Growth:
    """The nodes of several trees or subtrees under construction, starting with the roots (``tops``).

    Nodes use heap numbering: a tree's root is 1, and node n has children 2n and 2n + 1. ``shares``
    holds the prediction under each limit for a traversal that ends at a node. ``open`` lists the
    nodes still to be evaluated, and ``pending`` those deferred to another task.
    """

    def __init__(
        self,
        rules: GrowthConfig,
        tree_ids: np.ndarray,
        number: np.ndarray,
        shares: np.ndarray,
    ):
        self.rules = rules
        self.tree = tree_ids.copy()
        self.number = number.copy()
        self.shares = shares.copy()
        self.tops = self.open = np.arange(len(tree_ids))
        self.pending = np.arange(0)
        self.splits = _make_leaf_splits(self.tops)
        self._attempts = np.zeros_like(self.tops)

    @classmethod
    def of_trees(cls, rules: GrowthConfig, tree_ids: np.ndarray) -> "Growth":
        priors = np.full((len(tree_ids), len(rules.limits)), 0.5)
        return cls(rules, tree_ids, np.ones_like(tree_ids), priors)

    def below(self, nodes: np.ndarray) -> "Growth":
        """Return the subtrees rooted at the pending ``nodes``."""
        return Growth(
            self.rules, self.tree[nodes], self.number[nodes], self.shares[nodes]
        )

    def sample(self, records: np.ndarray, roots: np.ndarray) -> BootstrapSample:
        """Draw the bootstrap samples for the trees that ``roots`` belong to."""
        draws, _ = self.rules.draws(records["hash"], records["fold"], self.tree[roots])
        rows_by_tree = [np.flatnonzero(tree_draws > 0) for tree_draws in draws]
        rows = np.concatenate(rows_by_tree)
        weights = np.concatenate(list(map(np.take, draws, rows_by_tree)))
        return BootstrapSample(
            np.array(list(map(len, rows_by_tree))),
            rows,
            records["label"][rows],
            weights,
        )

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return every node's index in ``nodes``, or -1 if it is not included."""
        indices = np.full(len(self.tree), -1)
        indices[nodes] = np.arange(len(nodes))
        return indices

    def routes(self, nodes: np.ndarray) -> dict[Route, np.ndarray]:
        """Group ``nodes`` by decision path, with each group ordered by tree id."""
        features, cuts, children = (column.tolist() for column in self.splits)
        node_routes: list[Route] = [()] * len(features)
        for node, pair in enumerate(children):
            for side, child in enumerate(pair if pair[0] != node else ()):
                node_routes[child] = (
                    *node_routes[node],
                    (features[node], cuts[node], side),
                )
        nodes_by_route = defaultdict(list)
        for node in nodes[self.tree[nodes].argsort(kind="stable")].tolist():
            nodes_by_route[tuple(sorted(node_routes[node]))].append(node)
        return {route: np.array(group) for route, group in nodes_by_route.items()}

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return one column per node: the next features to try from its random permutation."""
        rules = self.rules
        num_candidates = self.rules.candidates_per_split
        node_hashes = _splitmix64(
            _splitmix64(rules.rank(self.tree[nodes]), rules.seed), self.number[nodes]
        )
        offsets = (node_hashes % _FEATURE_ORDERS).view(
            np.intp
        ) * rules.feature_orders.shape[1]
        starts = offsets + self._attempts[nodes] * num_candidates
        return rules.feature_orders.take(starts + np.arange(num_candidates)[:, None])

    def split(
        self, candidates: np.ndarray, counts: NodeCounts, hand_over: int = 0
    ) -> None:
        """Split or finalize the first open nodes, given the ``counts`` of their ``candidates``.

        A node whose candidates are all constant stays open to retry with other features. A node
        with at most ``hand_over`` rows becomes pending; for a root, its children do instead.
        """
        nodes, remaining = np.split(self.open, [len(counts.all_rows)])
        totals = counts.totals
        best = find_best_splits(counts)
        is_root = self.number[nodes] == 1
        self.shares[nodes[is_root]] = bad_rate(totals[:, is_root])[:, None]

        may_split = self.rules.may_split(self.number[nodes], counts.drawn_rows)
        is_deferred = (counts.all_rows <= hand_over) & ~is_root
        should_split = may_split[:, 0] & totals.all(axis=0) & ~is_deferred
        selected = np.flatnonzero(should_split & best.exists)
        parents = nodes[selected]
        child_counts = best.sides[:, selected]
        child_rates = bad_rate(child_counts)[:, :, None]
        parent_rates = self.shares[parents, None]
        children = self._add_children(
            parents,
            feature=candidates[best.candidate[selected], selected],
            cut=best.cut[selected],
            shares=np.where(may_split[selected, None], child_rates, parent_rates),
        )

        self._attempts[nodes] += 1
        has_untried = (
            self._attempts[nodes] * self.rules.candidates_per_split < self.rules.width
        )
        retry_nodes = nodes[should_split & ~best.exists & has_untried]
        is_impure = child_counts.all(axis=0)
        is_small = counts.all_rows[selected, None] <= hand_over
        still_open = np.concatenate(
            [remaining, retry_nodes, children[is_impure & ~is_small]]
        )
        self.open = still_open[self.tree[still_open].argsort(kind="stable")]
        deferred = nodes[is_deferred], children[is_impure & is_small]
        self.pending = np.concatenate([self.pending, *deferred])

    def finish(self, records: np.ndarray) -> "Growth":
        """Grow the subtrees to completion. ``records`` must hold all rows that reach their roots."""
        rows = NodeRows(records["codes"], self.sample(records, self.tops))
        while len(nodes := self.open):
            candidates = self.candidates(nodes)
            self.split(candidates, rows.count(candidates, self.rules.levels))
            features, cuts, children = (
                column.take(nodes, axis=0) for column in self.splits
            )
            # A node being retried is its own child, so its rows must all stay on one side.
            cuts[children[:, 0] == nodes] = _MAX_CODE
            is_open = np.zeros(len(self.tree), bool)
            is_open[self.open] = True
            self.open = rows.descend(
                features, cuts, np.where(is_open[children], children, -1)
            )
        return self

    def add_votes(self, root: int, codes: np.ndarray, votes: np.ndarray) -> None:
        """Score ``codes`` with the subtree at ``root``, adding to ``votes`` per parameter set."""
        rules = self.rules
        is_in_forest = rules.rank(self.tree[root]) < rules.tree_counts
        is_pending = np.zeros(len(self.tree), bool)
        is_pending[self.pending] = True
        for start in range(0, len(codes), ROWS_PER_SPAN):
            span = slice(start, start + ROWS_PER_SPAN)
            leaves = self.splits.walk(codes[span], np.arange(len(codes[span])), root)
            if not is_pending[leaves].all():
                votes_by_limit = quantize_votes(self.shares.take(leaves, axis=0))
                votes_by_limit[is_pending[leaves]] = 0
                for grid_index in np.flatnonzero(is_in_forest):
                    votes[grid_index, span] += votes_by_limit[
                        :, rules.limit_of_shape[grid_index]
                    ]

    def voters(self) -> np.ndarray:
        """Return the roots whose tree has at least one leaf that is not pending."""
        is_final = self.splits.children[:, 0] == np.arange(len(self.tree))
        is_final[self.pending] = False
        return self.tops[np.isin(self.tree[self.tops], self.tree[is_final])]

    def to_table(self) -> pa.Table:
        """Return the non-pending nodes as an Arrow table.

        Each split is stored as the feature's ``slot`` and ``cut``, the highest code that goes left.
        """
        is_leaf = self.splits.children[:, 0] == np.arange(len(self.tree))
        columns = {
            "tree_id": self.tree,
            "number": self.number,
            "slot": pa.array(self.splits.feature, pa.int32(), mask=is_leaf),
            "cut": pa.array(self.splits.threshold, pa.int32(), mask=is_leaf),
            "risk_share": self.shares[:, 0],
        }
        return pa.table(columns).filter(self.places(self.pending) < 0)

    def _add_children(
        self,
        parents: np.ndarray,
        feature: np.ndarray,
        cut: np.ndarray,
        shares: np.ndarray,
    ) -> np.ndarray:
        """Set each parent's split, append two leaves, and return the (left, right) index pairs."""
        children = len(self.tree) + np.arange(2 * len(parents))
        for column, values in zip(self.splits, (feature, cut, children.reshape(-1, 2))):
            column[parents] = values
        child_numbers = 2 * self.number[parents, None] + [0, 1]
        self.splits = Splits(
            *map(_append_with_capacity, self.splits, _make_leaf_splits(children))
        )
        self.tree = _append_with_capacity(self.tree, self.tree[parents].repeat(2))
        self.number = _append_with_capacity(self.number, child_numbers.ravel())
        self.shares = _append_with_capacity(
            self.shares, shares.reshape(-1, len(self.rules.limits))
        )
        self._attempts = _append_with_capacity(self._attempts, np.zeros_like(children))
        return children.reshape(-1, 2)


def _append_with_capacity(array: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Append ``more`` to ``array``, over-allocating the buffer for later appends.

    ``array`` must own its memory or have been returned by this function.
    """
    size, buffer = len(array) + len(more), array.base
    if buffer is None or len(buffer) < size:
        buffer = np.empty((size * 3 // 2, *array.shape[1:]), array.dtype)
        buffer[: len(array)] = array
    buffer[len(array) : size] = more
    return buffer[:size]


def _splitmix64(seeds: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the output at ``index`` of each seed's SplitMix64 stream (Steele et al., 2014)."""
    x = (
        seeds.astype(np.uint64)
        + (np.atleast_1d(index).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)


def _make_leaf_splits(nodes: np.ndarray) -> Splits:
    return Splits(
        np.zeros_like(nodes), np.zeros_like(nodes, np.uint8), np.stack([nodes] * 2, 1)
    )
