"""Tests for shuffle volume when scoring with a forest that is too large to broadcast."""

import numpy as np
import pandas as pd

from riskweave.execution import create_single_partition_df
from riskweave.models.forest import Forest
from tests.support import assert_same_rows, make_feature_set, count_shuffled_rows


def test_rows_are_not_shuffled_individually_to_every_bundle(spark, monkeypatch):
    feature_names = [f"x{slot}" for slot in range(20)]
    values = np.random.default_rng(0).choice(
        [-1.5, 0.0, 2.5, np.nan], (2000, len(feature_names))
    )
    customers = make_feature_set(spark, pd.DataFrame(values, columns=feature_names))
    stumps = [
        (tree_id, path, name if path == "T" else None, 0.0, risk_share + tree_id / 100)
        for tree_id, name in enumerate(feature_names)
        for path, risk_share in (("T", 0.4), ("TL", 0.1), ("TR", 0.7))
    ]
    schema = "tree_id long, node_path string, feature string, threshold double, risk_share double"
    nodes_df = create_single_partition_df(spark, stumps, schema)
    broadcast_forest = Forest(nodes_df, feature_names)
    monkeypatch.setattr("riskweave.models.forest.MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr("riskweave.models.forest.NODES_PER_BUNDLE", 3)
    bundled_forest = Forest(nodes_df, feature_names)

    assert count_shuffled_rows(bundled_forest.probabilities(customers)) < 5 * len(
        values
    )
    assert_same_rows(
        bundled_forest.probabilities(customers),
        broadcast_forest.probabilities(customers),
    )
    contributions = (
        sorted(forest.contributions(customers).collect())
        for forest in (bundled_forest, broadcast_forest)
    )
    assert next(contributions) == next(contributions)
