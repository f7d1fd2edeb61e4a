"""Distributed connected components for graphs that need not fit on one machine.

Each task contracts the edges in its own partition. Conflicting labels for the same node form a much
smaller graph, which is solved recursively (Łącki et al., 2018).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, broadcast_if_small
from riskweave.llm.corpus import materialize
from riskweave.llm.ragged import coalesce_batches

LINKS_PER_TASK = 500_000
LABELS_SCHEMA = "node long, label long"


def local_labels(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its local component, as ``LABELS_SCHEMA`` rows."""
    for batch in coalesce_batches(LINKS_PER_TASK, links):
        nodes, edges = np.unique(
            [col.to_numpy() for col in batch.columns], return_inverse=True
        )
        parent = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
        yield pa.record_batch({"node": nodes, "label": nodes[parent]})


def merge_component_labels(labels: DataFrame, depth: int = 0) -> DataFrame:
    """Merge materialized local labels into one row per node with its component's smallest node."""
    min_labels = materialize(
        aggregate(labels, ["node"], least="min(label)", most="max(label)")
    )
    conflicts = min_labels.where("least < most").drop("most")
    if conflicts.isEmpty():
        return min_labels.selectExpr("node", "least AS label")

    labels_to_merge = labels.join(broadcast_if_small(conflicts), "node").where(
        "label > least"
    )
    edges = materialize(labels_to_merge.select("label", "least").distinct())
    num_tasks = math.ceil(edges.count() / LINKS_PER_TASK)
    # Partition edges by their lower endpoint hash, so even long chains shrink by a constant factor.
    partition_key = F.expr(f"least(xxhash64(label, {depth}), xxhash64(least, {depth}))")
    edges = (
        edges.repartition(num_tasks, partition_key)
        if num_tasks > 1
        else edges.coalesce(1)
    )
    merged = merge_component_labels(
        materialize(edges.mapInArrow(local_labels, LABELS_SCHEMA)), depth + 1
    )
    relabelled = min_labels.join(
        broadcast_if_small(merged.withColumnRenamed("node", "least")), "least", "left"
    )
    return materialize(relabelled.selectExpr("node", "coalesce(label, least) AS label"))
