"""Score rows with a random forest that is stored as a table of nodes.

The table has one row per ``tree_id`` and ``node_path``: ``T`` is a root, and a node's children add
``L`` and ``R``. A row's probability is the mean ``risk_share`` of the terminal nodes it reaches.

A forest within the size limit is broadcast, so scoring needs no shuffle. Deep forests grow with
their training data and can exceed that limit. In that case only the *crown* is broadcast: the nodes
above the *branches*, which are subtrees of bounded size. The branches stay distributed, grouped
into *bundles*. Rows traverse the crown and are then shuffled to the bundles they reach. They are
sent in compressed blocks because each row can be replicated once per tree.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.errors import ModelUnavailableError, TooLargeError
from riskweave.execution import (
    aggregate,
    broadcast_if_small,
    broadcast_model,
    materialize,
    compute_num_partitions,
)
from riskweave.functions.constants import constant
from riskweave.models.ballots import (
    VOTE_PAGE_SCHEMA,
    VOTE_PAGE_DDL,
    pack_votes,
    sum_votes,
)
from riskweave.models.trees import ROOT_PATH, Splits, Trees, mean_vote_sql
from riskweave.operators.feature_set import FeatureSet, to_arrow_lists, to_numpy_matrix
from riskweave.operators.running_totals import with_running_totals

# A linked node takes 40 bytes, and a broadcast forest is limited to 128 MB.
MAX_BROADCAST_NODES = (128 << 20) // 40
MAX_CROWN_NODES = 8_000_000
NODES_PER_BUNDLE = 500_000
NODES_PER_TASK = 1_000_000
ROWS_PER_BUNDLE_COPY = 500_000
# Sentinel ``branch`` value for crown nodes; other nodes store the path of their branch's root.
IN_CROWN = ""
_NODE_COLUMNS = ("tree_id", "node_path", "feature", "threshold", "risk_share")

# Maps (trees, feature values, row indices, start nodes) to per-row vote sums.
VoteAggregator = Callable[[Trees, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class _CrownIndex(NamedTuple):
    """Each crown node's ``node_no`` (ascending), ``tree_id`` and ``bundle`` (-1 if none)."""

    node_no: np.ndarray
    tree_id: np.ndarray
    bundle: np.ndarray


class Forest:
    """A random forest over the features in ``names``, backed by a stored node table."""

    def __init__(self, nodes_df: DataFrame, names: Sequence[str]):
        self.names = tuple(names)
        self.nodes = (
            nodes_df
            if "branch" in nodes_df.columns
            else nodes_df.withColumn("branch", F.lit(ROOT_PATH))
        )
        self._crown = (
            None
            if nodes_df.count() <= MAX_BROADCAST_NODES
            else _build_validated_crown(self.nodes)
        )
        if self._crown is None:
            node_table, index = nodes_df.select(*_NODE_COLUMNS).toArrow(), None
        else:
            node_table = self._crown.toArrow().sort_by("node_no")
            index = _CrownIndex(
                *(node_table[column].to_numpy() for column in _CrownIndex._fields)
            )
        if node_table["risk_share"].null_count:
            raise ModelUnavailableError("a node has no risk share")
        trees = Trees.link(node_table, self.names)
        self.tree_count = len(trees.roots)
        self._root_votes = int(trees.votes[trees.roots].sum())
        self._shared = broadcast_model(nodes_df.sparkSession, (trees, index))

    def probabilities(self, features: FeatureSet) -> DataFrame:
        """Replace each row's features with its ``probability`` of high risk."""
        probability_sql = mean_vote_sql(
            f"({self._root_votes} + gains[0])", self.tree_count
        )
        gains_df = self._walk(features, Trees.gains, 1)
        return gains_df.selectExpr(
            *features.other_columns, f"{probability_sql} AS probability"
        )

    def contributions(self, features: FeatureSet) -> DataFrame:
        """Replace each row's features with their ``contributions``, then the mean root value."""
        num_features = len(self.names)
        votes_sql = (
            f"array_append(slice(gains, 1, {num_features}), {self._root_votes}L)"
        )
        contributions_sql = f"transform({votes_sql}, votes -> {mean_vote_sql('votes', self.tree_count)})"
        gains_df = self._walk(features, Trees.gains_by_feature, max(num_features, 1))
        return gains_df.selectExpr(
            *features.other_columns, f"{contributions_sql} AS contributions"
        )

    def _walk(
        self, features: FeatureSet, aggregator: VoteAggregator, num_outputs: int
    ) -> DataFrame:
        """Add a ``gains`` array column with the outputs of ``aggregator`` summed over all trees."""
        get_model = self._shared
        num_features = len(self.names)

        @F.arrow_udf("array<bigint>")
        def score_broadcast_nodes(batch: pa.Array) -> pa.Array:
            (trees, _), values, row_indices = (
                get_model(),
                _to_feature_matrix(batch, num_features),
                np.arange(len(batch)),
            )
            start_nodes = (np.full(len(row_indices), root) for root in trees.roots)
            return to_arrow_lists(
                sum(
                    aggregator(trees, values, row_indices, start)
                    for start in start_nodes
                )
            )

        gains_df = features.select(self.names).rows.withColumn(
            "gains", score_broadcast_nodes("features")
        )
        return (
            gains_df
            if self._crown is None
            else self._walk_branches(gains_df, aggregator, num_outputs)
        )

    def _walk_branches(
        self, df: DataFrame, aggregator: VoteAggregator, num_outputs: int
    ) -> DataFrame:
        get_model = self._shared

        def score_bundle(row_blocks: pa.Table, branches: pa.Table) -> pa.Table:
            crown, index = get_model()
            branch_arrays = (
                _deserialize_arrays(branch) for branch in branches["nodes"]
            )
            bundle = Trees.joined(
                [Trees(Splits(*arrays[:3]), *arrays[3:]) for arrays in branch_arrays]
            )
            stub_indices = index.node_no.searchsorted(branches["node_no"].to_numpy())
            branch_root_by_node = np.full(len(crown.votes), -1)
            branch_root_by_node[stub_indices] = bundle.roots
            roots = crown.roots[
                np.isin(index.tree_id[crown.roots], index.tree_id[stub_indices])
            ]
            vote_batches = []
            for row_ids, codes, offsets, dictionary in map(
                _deserialize_arrays, row_blocks["rows"]
            ):
                values = dictionary.take(np.ascontiguousarray(codes.T) + offsets)
                gains = np.zeros((len(values), num_outputs), np.int64)
                for root in roots:
                    start_nodes = branch_root_by_node[crown.ends(values, root)]
                    row_indices = np.flatnonzero(start_nodes >= 0)
                    gains[row_indices] += aggregator(
                        bundle, values, row_indices, start_nodes[row_indices]
                    )
                vote_batches.append(pack_votes([row_ids], gains))
            return pa.Table.from_batches(
                vote_batches, VOTE_PAGE_SCHEMA
            ).combine_chunks()

        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        cogrouped = self._meet_bundles(indexed_df.select("_row", "features"))
        votes_df = cogrouped.applyInArrow(score_bundle, VOTE_PAGE_DDL)
        branch_gains_df = sum_votes(
            votes_df, ["_row"], num_outputs, indexed_df.count()
        ).toDF("_row", "below")
        total_gains = F.expr(
            "coalesce(zip_with(gains, below, (top, rest) -> top + rest), gains)"
        )
        return indexed_df.join(branch_gains_df, "_row", "left").withColumn(
            "gains", total_gains
        )

    @cached_property
    def _bundled(self) -> DataFrame:
        """One row per branch with its ``bundle`` and linked ``nodes``, materialized for reuse."""
        names = self.names

        def serialize_branch(nodes: pa.Table) -> pa.Table:
            splits, votes, _ = Trees.link(nodes, names)
            root_index = np.array([pc.index(nodes["is_top"], True).as_py()])
            stub = nodes.select(["bundle", "node_no"]).take([0])
            return stub.append_column(
                "nodes", [[_serialize_arrays(*splits, votes, root_index)]]
            )

        stubs_df = self._crown.where("bundle >= 0")
        num_branches, num_nodes = stubs_df.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        branch_roots_df = stubs_df.selectExpr(
            "tree_id", "node_path AS branch", "bundle", "node_no"
        )
        nodes_df = self.nodes.join(
            broadcast_if_small(branch_roots_df, num_branches), ["tree_id", "branch"]
        )
        partitioned_df = nodes_df.selectExpr(
            *_NODE_COLUMNS, "bundle", "node_no", "node_path = branch AS is_top"
        ).repartition(
            compute_num_partitions(nodes_df.sparkSession, num_nodes, NODES_PER_TASK),
            "node_no",
        )
        schema = "bundle bigint, node_no bigint, nodes binary"
        return materialize(
            partitioned_df.groupBy("node_no").applyInArrow(serialize_branch, schema)
        )

    def _meet_bundles(self, df: DataFrame):
        """Cogroup row blocks with the bundles they reach, salting hot bundles to reduce skew."""
        get_model = self._shared
        num_features = len(self.names)

        def count_rows_per_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bundles, bundle_rows = _route_rows_to_bundles(
                    *get_model(), _to_feature_matrix(batch["features"], num_features)
                )
                sizes = np.array(list(map(len, bundle_rows)), np.int64)
                yield pa.record_batch({"bundle": bundles, "size": sizes})

        def build_row_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_ids, values = batch["_row"].to_numpy(), _to_feature_matrix(
                    batch["features"], num_features
                )
                bundles, bundle_rows = _route_rows_to_bundles(*get_model(), values)
                codes, *lookup_arrays = _dictionary_encode(values)
                payloads = (
                    _serialize_arrays(
                        row_ids[indices], codes.take(indices, axis=1), *lookup_arrays
                    )
                    for indices in bundle_rows
                )
                columns = [
                    bundles,
                    row_ids[:1].repeat(len(bundles)),
                    pa.array(payloads, pa.binary()),
                ]
                yield pa.record_batch(columns, names=["bundle", "batch", "rows"])

        block_sizes_df = df.mapInArrow(
            count_rows_per_bundle, "bundle bigint, size bigint"
        )
        # Safe to collect: there are fewer bundles than nodes in the size-validated crown.
        bundle_stats = aggregate(
            block_sizes_df, ["bundle"], rows="sum(size)", parcels="count(*)"
        ).collect()
        replica_counts = {
            bundle: min(math.ceil(num_rows / ROWS_PER_BUNDLE_COPY), num_blocks)
            for bundle, num_rows, num_blocks in bundle_stats
        }
        replica_count_sql = (
            f"{constant(replica_counts, 'map<string, int>')}[string(bundle)]"
        )
        replicated_df = self._bundled.selectExpr(
            "*", f"explode(sequence(0, {replica_count_sql} - 1)) AS copy"
        )
        blocks_df = df.mapInArrow(
            build_row_blocks, "bundle bigint, batch bigint, rows binary"
        )
        salted_df = blocks_df.selectExpr(
            "*", f"int(pmod(xxhash64(batch), {replica_count_sql})) AS copy"
        )
        num_shuffled_nodes = sum(replica_counts.values()) * NODES_PER_BUNDLE
        keys = ("bundle", "copy")
        num_partitions = compute_num_partitions(
            df.sparkSession, num_shuffled_nodes, NODES_PER_TASK
        )
        left, right = (
            side.repartition(num_partitions, *keys).groupBy(*keys)
            for side in (salted_df, replicated_df)
        )
        return left.cogroup(right)


def _route_rows_to_bundles(
    crown: Trees, index: _CrownIndex, values: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the bundles reached through any tree, and the distinct row indices for each."""
    packed_keys = np.empty((len(crown.roots), len(values)), np.int64)
    row_indices = np.arange(len(values))
    for tree_keys, root in zip(packed_keys, crown.roots):
        tree_keys[:] = index.bundle[crown.ends(values, root)] << 32 | row_indices
    packed_keys = np.sort(packed_keys[packed_keys >= 0])
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    offsets = np.flatnonzero(np.diff(packed_keys >> 32, prepend=-1))
    return packed_keys[offsets] >> 32, np.split(packed_keys & 0xFFFFFFFF, offsets)[1:]


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return compact codes by feature and row, per-feature offsets, and the combined dictionary."""
    dictionaries, codes = zip(
        *(np.unique(column, return_inverse=True) for column in values.T)
    )
    sizes = np.array(list(map(len, dictionaries)))
    codes = np.array(codes, np.min_scalar_type(sizes.max()))
    return codes, sizes.cumsum() - sizes, np.concatenate(dictionaries)


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    pickled = pickle.dumps(arrays)
    return len(pickled).to_bytes(8, "little") + pa.compress(
        pickled, "zstd", asbytes=True
    )


def _deserialize_arrays(cell: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
    payload = cell.as_buffer()
    size = int.from_bytes(payload[:8], "little")
    return pickle.loads(pa.decompress(payload[8:], size, "zstd", asbytes=True))


def _build_validated_crown(nodes_df: DataFrame) -> DataFrame:
    """Return the crown nodes plus a stub per branch: its root as a leaf with a ``bundle`` ID."""
    in_crown_sql = f"branch = '{IN_CROWN}'"
    branches_df = aggregate(
        nodes_df.where(f"NOT {in_crown_sql}"),
        ["tree_id", "branch"],
        size="count(*)",
        has_top="any(node_path = branch)",
        risk_share="max(risk_share) FILTER (WHERE node_path = branch)",
    ).where("has_top")
    stubs_df = with_running_totals(
        branches_df, [], ["tree_id", "branch"], ["size"]
    ).selectExpr(
        "tree_id",
        "branch AS node_path",
        "risk_share",
        "size",
        f"(size_running - size) div {NODES_PER_BUNDLE} AS bundle",
    )
    upper_nodes_df = nodes_df.where(in_crown_sql).selectExpr(
        *_NODE_COLUMNS, "1L AS size", "-1L AS bundle"
    )
    crown_df = upper_nodes_df.unionByName(stubs_df, allowMissingColumns=True)
    crown_df = materialize(
        crown_df.withColumn("node_no", F.monotonically_increasing_id())
    )
    if max(crown_df.selectExpr("count(*)", "max(size)").first()) > MAX_CROWN_NODES:
        raise TooLargeError(
            f"A forest's crown or branch exceeds {MAX_CROWN_NODES:,} nodes."
        )
    return crown_df


def _to_feature_matrix(features: pa.Array, num_features: int) -> np.ndarray:
    """Convert a batch to a matrix with at least one column, since even leaves read column 0."""
    return (
        to_numpy_matrix(features, num_features)
        if num_features
        else np.zeros((len(features), 1))
    )
