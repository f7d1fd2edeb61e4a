"""Test the random forest against a brute-force reference and across partitioning strategies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.execution import materialize
from riskweave.models.forest import Forest
from riskweave.models.forest_training import ForestTrainer
from riskweave.models.tree_growth import Growth, GrowthConfig, record_dtype
from riskweave.models.trees import ForestParams
from riskweave.operators.woe import FeatureCode, WoeCoding
from riskweave.schemas import LABEL
from tests.support import assert_same_rows, make_feature_set, pairwise_auc

_SHAPE = ForestParams(max_depth=7, min_samples_split=3, n_estimators=6)
_FEATURE_CODE = FeatureCode([0, 1, 2, 3], [0, 1, 2, 3])


@pytest.fixture(scope="module")
def customers(spark):
    """Customers labelled by a noisy XOR of two features. A third have identical feature values."""
    rng = np.random.default_rng(0)
    features = pd.DataFrame(
        rng.integers(0, 4, (1200, 5)), columns=list("abcde")
    ).assign(e=2)
    features.iloc[:400] = 2
    labels = ((features.a > 1) ^ (features.b > 1) ^ (rng.random(1200) < 0.1)).astype(
        int
    )
    feature_set = make_feature_set(spark, features, labels)
    return feature_set.with_column(
        "fold", F.expr("pmod(hash(customer_id), 3) + 1")
    ).materialized()


def _make_trainer(feature_set, seed: int = 42) -> ForestTrainer:
    return ForestTrainer(
        feature_set, WoeCoding(dict.fromkeys(feature_set.names, _FEATURE_CODE)), seed
    )


def _limit_counts_per_pass(monkeypatch) -> None:
    monkeypatch.setattr("riskweave.models.forest_training.ROWS_PER_BRANCH", 150)
    monkeypatch.setattr("riskweave.models.forest_training.MAX_COUNTS_PER_PASS", 700)


def test_splits_minimize_impurity_for_their_feature_and_respect_stopping_criteria():
    rng = np.random.default_rng(1)
    records = np.zeros(500, record_dtype(4))
    records["hash"], records["fold"] = rng.integers(0, 2**62, 500), 1
    records["codes"] = rng.integers(0, [4, 4, 1, 2], (500, 4))
    records["label"] = rng.random(500) < records["codes"][:, 0] / 4
    growth = Growth.of_trees(
        GrowthConfig([_SHAPE], width=4, levels=4, seed=0), np.arange(1)
    )
    sample = growth.sample(records, growth.tops)
    nodes = growth.finish(records).to_table().to_pylist()
    codes = records["codes"][sample.row]
    assert len(sample.row) / 500 == pytest.approx(1 - np.exp(-1), abs=0.05)

    def positive_rate(mask):
        return np.average(sample.label[mask], weights=sample.draws[mask])

    def impurity(mask, slot, threshold):
        children = [
            mask & (codes[:, slot] <= threshold),
            mask & (codes[:, slot] > threshold),
        ]
        if not all(child.any() for child in children):
            return np.inf
        return sum(
            sample.draws[child].sum()
            * positive_rate(child)
            * (1 - positive_rate(child))
            for child in children
        )

    node_masks = {1: np.ones(len(codes), bool)}
    for node in sorted(nodes, key=lambda node: node["number"]):
        node_id, slot, threshold = node["number"], node["slot"], node["cut"]
        mask = node_masks[node_id]
        assert node["risk_share"] == pytest.approx(positive_rate(mask))
        is_within_limits = (
            node_id < 2 ** _SHAPE.max_depth and mask.sum() >= _SHAPE.min_samples_split
        )
        is_splittable = (
            0 < positive_rate(mask) < 1 and len(np.unique(codes[mask], axis=0)) > 1
        )
        assert (slot is not None) == (is_within_limits and is_splittable)
        if slot is not None:
            min_impurity = min(
                impurity(mask, slot, candidate) for candidate in range(3)
            )
            assert impurity(mask, slot, threshold) == pytest.approx(min_impurity)
            node_masks[2 * node_id] = mask & (codes[:, slot] <= threshold)
            node_masks[2 * node_id + 1] = mask & (codes[:, slot] > threshold)
    assert len(nodes) == len(node_masks) > 20


def test_forest_learns_feature_interactions(customers):
    nodes_df = materialize(_make_trainer(customers.where("fold != 1")).grow())
    scores = (
        Forest(nodes_df, customers.names)
        .probabilities(customers.where("fold = 1"))
        .toPandas()
    )
    assert pairwise_auc(scores[LABEL], scores.probability) > 0.85


def test_trees_depend_on_seed_but_not_on_partitioning(customers, monkeypatch):
    expected = _make_trainer(customers).grow(_SHAPE).drop("branch").toArrow()
    assert _make_trainer(customers, seed=1).grow(_SHAPE).count() != len(expected)
    _limit_counts_per_pass(monkeypatch)
    actual_df = materialize(
        _make_trainer(customers.with_rows(customers.rows.repartition(3))).grow(_SHAPE)
    )
    assert actual_df.select("branch").distinct().count() > 5
    assert_same_rows(actual_df.drop("branch"), expected)


def test_scores_match_with_and_without_broadcast(customers, monkeypatch):
    _limit_counts_per_pass(monkeypatch)
    nodes_df = materialize(_make_trainer(customers).grow(_SHAPE))
    expected = Forest(nodes_df, customers.names).probabilities(customers).toArrow()
    monkeypatch.setattr("riskweave.models.forest.MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr("riskweave.models.forest.NODES_PER_BUNDLE", 60)
    monkeypatch.setattr("riskweave.models.forest.ROWS_PER_BUNDLE_COPY", 200)
    assert_same_rows(
        Forest(nodes_df, customers.names).probabilities(customers), expected
    )


@pytest.mark.parametrize("deep_crown", [False, True])
def test_shared_cross_validation_matches_separately_trained_forests(
    customers, monkeypatch, deep_crown
):
    param_grid = [ForestParams(2, 2, 6), ForestParams(7, 40, 3), ForestParams(5, 3, 4)]
    trainer = _make_trainer(customers.where("fold != 2"))
    held_out = customers.where("fold = 2")
    forests = [
        Forest(materialize(trainer.grow(params)), customers.names)
        for params in param_grid
    ]
    if deep_crown:
        _limit_counts_per_pass(monkeypatch)
    cv_scores_df = materialize(
        _make_trainer(customers).cross_validate(param_grid, folds=3)
    )
    assert cv_scores_df.count() == customers.rows.count()
    for index, forest in enumerate(forests):
        actual_df = cv_scores_df.where("fold = 2").selectExpr(
            f"probabilities[{index}] AS probability"
        )
        assert_same_rows(
            actual_df, forest.probabilities(held_out).select("probability")
        )


def test_forest_without_features_predicts_the_base_rate(customers):
    featureless = customers.select([])
    scores = (
        Forest(materialize(_make_trainer(featureless).grow()), ())
        .probabilities(featureless)
        .toPandas()
    )
    assert scores.probability.nunique() == 1
    assert scores.probability[0] == pytest.approx(scores[LABEL].mean(), abs=0.01)
