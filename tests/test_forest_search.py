"""Tests for shuffle volume during random forest cross-validation."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskweave.models.forest_training import ForestTrainer
from riskweave.models.trees import ForestParams
from riskweave.operators.woe import FeatureCode, WoeCoding
from tests.support import make_feature_set, count_shuffled_rows


def test_out_of_fold_tree_predictions_are_not_shuffled_individually(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.integers(0, 2, (8000, 4)), columns=list("abcd"))
    feature_set = make_feature_set(spark, features, rng.integers(0, 2, len(features)))
    fold = F.expr("pmod(hash(customer_id), 3) + 1")
    feature_set = feature_set.with_rows(
        feature_set.rows.coalesce(2).withColumn("fold", fold)
    )
    encoding = WoeCoding(dict.fromkeys(feature_set.names, FeatureCode([0, 1], [0, 1])))
    scores_df = ForestTrainer(feature_set, encoding).cross_validate(
        [ForestParams(4, 2, 10)], folds=3
    )
    assert count_shuffled_rows(scores_df) < len(features) / 10
    assert len(scores_df.collect()) == len(features)
