"""Array-based decision trees for vectorized traversal of a batch of rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROOT_PATH = "T"
# Votes are integer multiples of this unit, so their sum does not depend on summation order.
VOTE_UNIT = 2.0**-44
_STEPS_BETWEEN_CHECKS = 3


class ForestParams(NamedTuple):
    """Forest hyperparameters: maximum depth, minimum rows to split a node, and number of trees."""

    max_depth: int = 20
    min_samples_split: int = 5
    n_estimators: int = 100


class Splits(NamedTuple):
    """Each node's split condition and two ``children``. A terminal node is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    def step(
        self, values: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Move ``rows`` one level down from ``nodes``, going left where value <= threshold."""
        split_values = values.take(rows * values.shape[1] + self.feature.take(nodes))
        return self.children.take(
            2 * nodes + (split_values > self.threshold.take(nodes))
        )

    def walk(
        self, values: np.ndarray, rows: np.ndarray, start: np.ndarray | int
    ) -> np.ndarray:
        """Traverse from ``start`` and return the terminal node for each of ``rows``."""
        nodes = terminal_nodes = np.full(len(rows), start)
        active = np.arange(len(rows))
        while len(active):
            for _ in range(_STEPS_BETWEEN_CHECKS):
                previous_nodes = nodes
                nodes = self.step(values, rows, nodes)
            terminal_nodes[active] = nodes
            moved = np.flatnonzero(nodes != previous_nodes)
            active = active.take(moved)
            rows = rows.take(moved)
            nodes = nodes.take(moved)
        return terminal_nodes


class Trees(NamedTuple):
    """A node table linked by index: its ``splits``, each node's ``votes``, and the ``roots``."""

    splits: Splits
    votes: np.ndarray
    roots: np.ndarray

    @classmethod
    def link(cls, nodes: pa.Table, names: Sequence[str]) -> "Trees":
        """Build trees from a node table by linking each node to its children.

        Traversal stops at a node if it has no threshold, its feature is not in ``names``, or the
        selected child is missing.
        """
        feature = positions(nodes["feature"], pa.array(names, pa.string()))
        threshold = nodes["threshold"].to_numpy()
        keys = node_keys(nodes)
        children = np.column_stack(
            [positions(node_keys(nodes, side), keys) for side in "LR"]
        )
        can_descend = (children >= 0) & ((feature >= 0) & ~np.isnan(threshold))[:, None]
        children = np.where(can_descend, children, np.arange(len(nodes))[:, None])
        return cls(
            Splits(feature.clip(0), threshold, children),
            quantize_votes(nodes["risk_share"].to_numpy()),
            np.flatnonzero(pc.equal(nodes["node_path"], ROOT_PATH).to_numpy()),
        )

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the nodes of all ``parts``, offsetting their indices."""
        offsets = np.cumsum([0, *(len(part.votes) for part in parts)]).tolist()
        shifted = (
            (*splits._replace(children=splits.children + offset), votes, roots + offset)
            for (splits, votes, roots), offset in zip(parts, offsets)
        )
        *splits, votes, roots = map(np.concatenate, zip(*shifted))
        return cls(Splits(*splits), votes, roots)

    def ends(self, values: np.ndarray, root: int) -> np.ndarray:
        """Return each row's terminal node in the tree at ``root``."""
        return self.splits.walk(values, np.arange(len(values)), root)

    def gains(
        self, values: np.ndarray, rows: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return each row's change in votes from ``start`` to its terminal node, as one column."""
        return (self.votes[self.splits.walk(values, rows, start)] - self.votes[start])[
            :, None
        ]

    def gains_by_feature(
        self, values: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Like ``gains``, but attribute each step's change to the column of its split feature."""
        gains = np.zeros((len(rows), values.shape[1]), np.int64)
        output_rows = np.arange(len(rows))
        while ((next_nodes := self.splits.step(values, rows, nodes)) != nodes).any():
            gains[output_rows, self.splits.feature[nodes]] += (
                self.votes[next_nodes] - self.votes[nodes]
            )
            nodes = next_nodes
        return gains


def quantize_votes(probabilities: np.ndarray) -> np.ndarray:
    """Convert high-risk probabilities to fixed-point integers in units of ``VOTE_UNIT``."""
    return np.rint(probabilities / VOTE_UNIT).astype(np.int64)


def mean_vote_sql(vote_sum: str, num_trees: int) -> str:
    """Return SQL that converts ``vote_sum`` to a mean probability, rounded to 12 decimal places."""
    return f"rint({vote_sum} * {VOTE_UNIT}D / {num_trees} * 1e12) / 1e12"


def node_keys(nodes: pa.Table, side: str = "") -> pa.ChunkedArray:
    """Return a unique string key for each node, or for its child if ``side`` is "L" or "R"."""
    parts = (nodes[column].cast(pa.string()) for column in ("tree_id", "node_path"))
    return pc.binary_join_element_wise(
        pc.binary_join_element_wise(*parts, ":"), side, ""
    )


def positions(
    values: pa.ChunkedArray, value_set: pa.ChunkedArray | pa.Array
) -> np.ndarray:
    """Return the index in ``value_set`` of each string in ``values``, or -1 if not found."""
    indices = pc.index_in(values.cast(pa.string()), value_set=value_set)
    return indices.fill_null(-1).to_numpy().astype(np.intp)
