"""Train random forests on binned features.

A forest of depth 20 has about twenty nodes per training row. Spark ML builds all of them on one
machine, and cannot limit the size of a node that may split. This module follows PLANET (Panda et
al., 2009) instead:

1. The upper nodes of all trees, the *crown*, are split using class counts aggregated in a pass over
   the rows. Passes continue until every node is small.
2. The rows are then shuffled to the nodes they reach. Each group has a bounded size and is used to
   train a subtree, or *branch*, locally on its executor. Branches are written directly to storage.

A large node that cannot be split, such as one with many identical customers, remains a leaf of the
crown, and its rows are never shuffled to a single task.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.errors import TooLargeError
from riskweave.execution import (
    broadcast_model,
    materialize,
    sum_over_batches,
    compute_num_partitions,
)
from riskweave.functions.constants import by_slot
from riskweave.models.ballots import VOTE_PAGE_DDL, pack_votes, sum_votes
from riskweave.models.forest import IN_CROWN, MAX_CROWN_NODES
from riskweave.models.gini import NodeCounts, count_classes
from riskweave.models.tree_growth import Growth, Route, GrowthConfig, record_dtype
from riskweave.models.trees import ROOT_PATH, ForestParams, mean_vote_sql
from riskweave.operators.feature_set import FeatureSet, to_arrow_lists, to_numpy_matrix
from riskweave.operators.woe import WoeCoding
from riskweave.schemas import LABEL, SEED

log = logging.getLogger(__name__)

# Bounds worker memory usage. Does not affect the trained trees.
ROWS_PER_BRANCH = 400_000
# Number of rows a task decompresses at once, regardless of partition size.
ROWS_PER_READ = 120_000
MAX_LEVELS = 256
MAX_DEPTH = 62
MAX_COUNTS_PER_PASS = 2_000_000
# A row's sampling signature within a group must fit in 64 bits, at four bits per branch.
_MAX_BRANCHES_PER_GROUP = 16
_SAMPLE_ROWS_PER_TASK = 2_000_000
# Small samples from several trees are batched into arrays of about this length.
_ROWS_PER_STEP = 300_000
_VOTE_KEYS = ("id", "fold", "label")
_GROUP_BLOCK_SCHEMA = pa.schema(
    {"group_no": pa.int32(), "size": pa.int64(), "records": pa.binary()}
)

# A route (a sequence of split conditions) and a batch of pending nodes that share it.
NodeGroup = tuple[Route, np.ndarray]
GrowthReporter = Callable[[Iterable[Growth], np.ndarray], Iterator[pa.RecordBatch]]


class ForestTrainer:
    """Train forests on labelled, WoE-encoded customers, stored in blocks at one byte per feature.

    Results depend on the customers and the seed, not on partitioning.
    """

    def __init__(self, features: FeatureSet, encoding: WoeCoding, seed: int = SEED):
        self._names, self._seed = features.names, seed
        self._thresholds = [
            [
                (low + high) / 2
                for low, high in pairwise(sorted(set(feature_encoding.woes)))
            ]
            for feature_encoding in encoding.of(features.names)
        ]
        self._levels = max([1, *map(len, self._thresholds)]) + 1
        if self._levels > MAX_LEVELS:
            raise ValueError(f"A forest's features can have {MAX_LEVELS} bins at most.")
        self._blocks = materialize(
            _encode_record_blocks(features, self._thresholds, seed)
        )
        self._rows = self._blocks.selectExpr("coalesce(sum(size), 0)").first()[0]
        if not self._rows:
            log.warning(
                "There are no customers to train on; every tree will give even odds"
            )

    def grow(self, params: ForestParams = ForestParams()) -> DataFrame:
        """Train on all customers and return the node table; see ``Forest`` for its schema."""
        crown = self._grow_crown([params], np.arange(params.n_estimators))
        schema = "tree_id bigint, number bigint, slot int, cut int, risk_share double"
        crown_df = self._blocks.sparkSession.createDataFrame(crown.to_table(), schema)
        branches_df = self._grow_branches(
            crown, _emit_node_batches, f"{schema}, top bigint"
        )
        return branches_df.unionByName(crown_df, allowMissingColumns=True).selectExpr(
            "tree_id",
            f"{_path('number')} AS node_path",
            f"{by_slot(self._names, 'string')} AS feature",
            f"{by_slot(self._thresholds, 'array<double>')}[cut] AS threshold",
            "risk_share",
            f"coalesce({_path('top')}, '{IN_CROWN}') AS branch",
        )

    def cross_validate(
        self, param_grid: Sequence[ForestParams], folds: int
    ) -> DataFrame:
        """Return each customer's out-of-fold ``probabilities``, one per parameter set.

        All folds and parameter sets share the same passes. Held-out rows are shuffled to the
        branches with the training samples and scored there, so these forests are never stored.
        """
        trees_per_fold = max(params.n_estimators for params in param_grid)
        crown = self._grow_crown(
            param_grid, np.arange(trees_per_fold, (folds + 1) * trees_per_fold)
        )
        get_model = broadcast_model(self._blocks.sparkSession, crown)

        def emit_crown_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_crown = get_model()
            voting_nodes = local_crown.voters()
            for records in _read(batches, local_crown.rules.width):
                for fold in range(1, folds + 1):
                    roots = voting_nodes[
                        local_crown.rules.left_out(local_crown.tree[voting_nodes])
                        == fold
                    ]
                    yield _sum_fold_votes(
                        local_crown.rules,
                        ((local_crown, root) for root in roots),
                        records,
                        fold,
                    )

        votes_df = self._grow_branches(crown, _emit_held_out_votes, VOTE_PAGE_DDL)
        votes_df = votes_df.unionByName(
            self._blocks.mapInArrow(emit_crown_votes, VOTE_PAGE_DDL)
        )
        mean_exprs = (
            mean_vote_sql(f"votes[{i}]", params.n_estimators)
            for i, params in enumerate(param_grid)
        )
        return sum_votes(votes_df, _VOTE_KEYS, len(param_grid), self._rows).selectExpr(
            "id",
            "int(fold) AS fold",
            f"int(label) AS {LABEL}",
            f"array({', '.join(mean_exprs)}) AS probabilities",
        )

    def _grow_crown(
        self, param_grid: Sequence[ForestParams], tree_ids: np.ndarray
    ) -> Growth:
        config = GrowthConfig(
            param_grid, max(len(self._names), 1), self._levels, self._seed
        )
        if config.largest.max_depth > MAX_DEPTH:
            raise ValueError(f"Trees can be {MAX_DEPTH} levels deep at most.")
        crown = Growth.of_trees(config, tree_ids)
        counts_per_node = 2 * config.levels * config.candidates_per_split
        nodes_per_pass = max(MAX_COUNTS_PER_PASS // counts_per_node, 1)
        while self._rows and len(crown.open):
            if len(crown.tree) > MAX_CROWN_NODES:
                raise TooLargeError(
                    f"The forest's crown exceeds {MAX_CROWN_NODES:,} nodes."
                )
            nodes = crown.open[:nodes_per_pass]
            counts = _count_in_crown(self._blocks, crown, nodes)
            crown.split(crown.candidates(nodes), counts, hand_over=ROWS_PER_BRANCH)
        return crown

    def _grow_branches(
        self, crown: Growth, emit: GrowthReporter, schema: str
    ) -> DataFrame:
        """Shuffle rows to the crown's pending nodes, train branches, and ``emit`` the results."""
        spark = self._blocks.sparkSession
        groups = _group_pending_nodes(crown)
        get_model = broadcast_model(spark, (crown, groups))

        def route_to_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_crown, local_groups = get_model()
            for records in _read(batches, local_crown.rules.width):
                yield from _build_group_blocks(local_crown, local_groups, records)

        def train_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (local_crown, local_groups), blocks = get_model(), pa.Table.from_batches(
                batches
            )
            _, nodes = local_groups[blocks["group_no"][0].as_py()]
            records = _decompress_records(blocks, local_crown.rules.width)
            root_batches = _batch_subtree_roots(nodes, len(records))
            yield from emit(
                (local_crown.below(roots).finish(records) for roots in root_batches),
                records,
            )

        target_partitions = compute_num_partitions(
            spark, self._rows * len(crown.tops), _SAMPLE_ROWS_PER_TASK
        )
        num_partitions = max(min(target_partitions, len(groups)), 1)
        group_blocks_df = self._blocks.mapInArrow(
            route_to_groups, "group_no int, size bigint, records binary"
        )
        partitioned_df = group_blocks_df.repartitionById(num_partitions, "group_no")
        return partitioned_df.groupBy("group_no").applyInArrow(train_group, schema)


def _encode_record_blocks(
    features: FeatureSet, thresholds: Sequence[Sequence[float]], seed: int
) -> DataFrame:
    """Encode rows as ``records`` blocks. A value's bin code is the count of thresholds below it."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.zeros(len(batch), record_dtype(max(len(thresholds), 1)))
            for column in ("id", "hash", "label", "fold"):
                records[column] = batch[column].to_numpy()
            for feature_idx, values in enumerate(
                to_numpy_matrix(batch["features"], len(thresholds)).T
            ):
                records["codes"][:, feature_idx] = np.searchsorted(
                    thresholds[feature_idx], values
                )
            # Sort similar rows together and reassign IDs in ascending order to improve compression.
            records = records[
                np.lexsort(
                    [*records["codes"].T[::-1], records["label"], records["fold"]]
                )
            ]
            records["id"].sort()
            yield pa.record_batch(
                {"size": [len(records)], "records": [_compress_records(records)]}
            )

    input_df = features.rows.selectExpr(
        "monotonically_increasing_id() AS id",
        f"xxhash64(customer_id, {seed}) AS hash",
        f"{LABEL} AS label",
        "fold" if "fold" in features.rows.columns else "1 AS fold",
        "features",
    )
    return input_df.mapInArrow(encode_batches, "size bigint, records binary")


def _compress_records(records: np.ndarray) -> bytes:
    """Compress ``records`` in columnar order; entropy coding uses about two bits per bin code."""
    columns = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return pa.compress(columns.tobytes(), "zstd", asbytes=True)


def _decompress_records(
    blocks: pa.RecordBatch | pa.Table, num_features: int
) -> np.ndarray:
    sizes = blocks["size"].to_numpy()
    records = np.empty(sizes.sum(), record_dtype(num_features))
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    for chunk, payload in zip(
        np.split(record_bytes, sizes.cumsum()), blocks["records"]
    ):
        columns = pa.decompress(payload.as_buffer(), chunk.size, "zstd", asbytes=True)
        chunk[:] = np.frombuffer(columns, np.uint8).reshape(chunk.shape[::-1]).T
    return records


def _read(batches: Iterable[pa.RecordBatch], num_features: int) -> Iterator[np.ndarray]:
    """Decompress ``batches`` of blocks, yielding about ``ROWS_PER_READ`` records at a time."""
    for batch in batches:
        chunk_ids = (batch["size"].to_numpy().cumsum() - 1) // ROWS_PER_READ
        _, offsets = np.unique(chunk_ids, return_index=True)
        for start, end in pairwise([*offsets.tolist(), len(batch)]):
            yield _decompress_records(batch[start:end], num_features)


def _batch_subtree_roots(roots: np.ndarray, num_rows: int) -> list[np.ndarray]:
    return np.array_split(
        roots, min(len(roots) * num_rows // _ROWS_PER_STEP + 1, len(roots))
    )


def _count_in_crown(
    blocks_df: DataFrame, crown: Growth, nodes: np.ndarray
) -> NodeCounts:
    """Aggregate class counts for the open ``nodes`` in a single pass over all rows."""
    get_model = broadcast_model(
        blocks_df.sparkSession, (crown, nodes, crown.routes(nodes))
    )

    def count_batch(batch: pa.RecordBatch) -> NodeCounts:
        local_crown, open_nodes, routes = get_model()
        chunks = _read([batch], local_crown.rules.width)
        counts = (
            _count_on_routes(local_crown, open_nodes, routes, records)
            for records in chunks
        )
        return reduce(lambda acc, x: NodeCounts(*map(np.add, acc, x)), counts)

    return NodeCounts(*sum_over_batches(blocks_df, count_batch))


def _count_on_routes(
    crown: Growth,
    nodes: np.ndarray,
    routes: dict[Route, np.ndarray],
    records: np.ndarray,
) -> NodeCounts:
    """Count the ``records`` at ``nodes``, filtering the rows only once per route."""
    config = crown.rules
    candidates = crown.candidates(nodes)
    positions = crown.places(nodes)
    codes, hashes, labels, folds = _to_contiguous_columns(
        records, "codes", "hash", "label", "fold"
    )
    class_counts = np.empty((*candidates.shape, 2, config.levels))
    sampled_counts, held_out_counts = np.empty((2, len(nodes)), np.int64)
    for route, route_nodes in routes.items():
        row_indices = _rows_on(route, codes)
        route_labels = labels.take(row_indices).astype(np.intp)
        sampling_keys = (hashes.take(row_indices), folds.take(row_indices))
        codes_by_feature = {
            feature: codes[feature].take(row_indices)
            for feature in set(candidates[:, positions[route_nodes]].flat)
        }
        for node_batch in _batch_subtree_roots(route_nodes, len(row_indices)):
            for pos, weights, is_held_out in zip(
                positions[node_batch],
                *config.draws(*sampling_keys, crown.tree[node_batch]),
            ):
                candidate_codes = [
                    codes_by_feature[feature] for feature in candidates[:, pos]
                ]
                count_classes(
                    route_labels,
                    weights,
                    candidate_codes,
                    class_counts[:, pos : pos + 1],
                )
                sampled_counts[pos], held_out_counts[pos] = map(
                    np.count_nonzero, (weights, is_held_out)
                )
    return NodeCounts(class_counts, sampled_counts, sampled_counts + held_out_counts)


def _to_contiguous_columns(records: np.ndarray, *fields: str) -> list[np.ndarray]:
    """Return each field as a contiguous array, with codes transposed to one row per feature."""
    return [np.ascontiguousarray(records[field].T) for field in fields]


def _rows_on(route: Route, codes: np.ndarray) -> np.ndarray:
    """Return the indices of rows that match ``route``. ``codes`` is indexed by feature and row."""
    is_on_route = np.ones(codes.shape[1], bool)
    for feature, split_bin, goes_right in route:
        is_on_route &= (
            codes[feature] > split_bin if goes_right else codes[feature] <= split_bin
        )
    return np.flatnonzero(is_on_route)


def _group_pending_nodes(crown: Growth) -> list[NodeGroup]:
    """Group pending nodes by route, so that the nodes in a group share one copy of their rows."""
    return [
        (route, nodes[start : start + _MAX_BRANCHES_PER_GROUP])
        for route, nodes in crown.routes(crown.pending).items()
        for start in range(0, len(nodes), _MAX_BRANCHES_PER_GROUP)
    ]


def _build_group_blocks(
    crown: Growth, groups: list[NodeGroup], records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield compressed blocks of the ``records`` that reach each group and that its trees need."""
    [codes], blocks, num_buffered_rows = _to_contiguous_columns(records, "codes"), [], 0
    for group_no, (route, nodes) in enumerate(groups):
        group_records = _select_required_records(
            crown.rules, crown.tree[nodes], records.take(_rows_on(route, codes))
        )
        if len(group_records):
            blocks.append(
                {
                    "group_no": group_no,
                    "size": len(group_records),
                    "records": _compress_records(group_records),
                }
            )
            num_buffered_rows += len(group_records)
        if num_buffered_rows >= _ROWS_PER_STEP or (
            blocks and group_no == len(groups) - 1
        ):
            yield pa.RecordBatch.from_pylist(blocks, _GROUP_BLOCK_SCHEMA)
            blocks, num_buffered_rows = [], 0


def _select_required_records(
    config: GrowthConfig, tree_ids: np.ndarray, records: np.ndarray
) -> np.ndarray:
    """Return the ``records`` that are sampled or held out by any of the given trees.

    To improve compression, only held-out rows keep their ID, and rows with the same sampling
    signature (bootstrap weight or held-out status in each tree) share one hash.
    """
    weights, is_held_out = config.draws(records["hash"], records["fold"], tree_ids)
    nibbles = np.where(is_held_out, 15, weights)
    signatures = (nibbles << 4 * np.arange(len(tree_ids))[:, None]).sum(axis=0)
    _, first_indices, inverse_indices = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    records["hash"] = records["hash"][first_indices][inverse_indices]
    records["id"] *= is_held_out.any(axis=0)
    return records.compress(signatures != 0)


def _emit_node_batches(
    growths: Iterable[Growth], records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of trained branches, with the heap index of each branch's root in ``top``."""
    for growth in growths:
        nodes = growth.to_table()
        root_indices = growth.tree[growth.tops].searchsorted(
            nodes["tree_id"].to_numpy()
        )
        yield from nodes.append_column(
            "top", [growth.number[root_indices]]
        ).to_batches()


def _emit_held_out_votes(
    growths: Iterable[Growth], records: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield vote batches, fold by fold, for the ``records`` held out by any of the trees."""

    def get_config_and_fold(branch: tuple[Growth, int]) -> tuple[GrowthConfig, int]:
        growth, root = branch
        return growth.rules, int(growth.rules.left_out(growth.tree[root]))

    branches = ((growth, root) for growth in growths for root in growth.tops)
    for (config, fold), fold_branches in groupby(branches, get_config_and_fold):
        yield _sum_fold_votes(config, fold_branches, records, fold)


def _sum_fold_votes(
    config: GrowthConfig,
    subtrees: Iterable[tuple[Growth, int]],
    records: np.ndarray,
    fold: int,
) -> pa.RecordBatch:
    """Sum votes for the ``records`` in ``fold`` over ``subtrees``, given as (growth, root) pairs."""
    held_out = records.compress(records["fold"] == fold)
    codes = np.ascontiguousarray(held_out["codes"])
    votes = np.zeros((len(config.tree_counts), len(held_out)), np.int64)
    for growth, root in subtrees:
        growth.add_votes(root, codes, votes)
    return pack_votes(
        _to_contiguous_columns(held_out, *_VOTE_KEYS), np.ascontiguousarray(votes.T)
    )


def _path(heap_index_col: str) -> str:
    """Build SQL that converts a heap index to a node path by mapping its bits to L and R."""
    return f"concat('{ROOT_PATH}', replace(replace(substring(bin({heap_index_col}), 2), '0', 'L'), '1', 'R'))"
