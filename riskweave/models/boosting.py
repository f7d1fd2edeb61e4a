"""Gradient-boosted challenger model on Spark ML. Its hyperparameters determine the model size."""

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from riskweave.execution import materialize
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.splits import require_both_classes
from riskweave.schemas import LABEL, SEED

_ROWS_PER_PARTITION = 50_000
_MIN_PARTITIONS, _MAX_PARTITIONS = 8, 20_000


def fit_boosted_trees(
    training: FeatureSet,
    num_trees: int = 15,
    max_depth: int = 3,
    learning_rate: float = 0.4,
    seed: int = SEED,
) -> GBTClassificationModel:
    """Fit a gradient-boosted tree classifier on labelled customers.

    Spark ML samples split candidates per partition, so rows are first partitioned and sorted by
    ``customer_id`` alone. This makes the fitted trees reproducible on any cluster.
    """
    num_rows = require_both_classes(training.rows)
    num_partitions = min(
        max(num_rows // _ROWS_PER_PARTITION, _MIN_PARTITIONS), _MAX_PARTITIONS
    )
    examples = materialize(
        training.rows.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .select(LABEL, array_to_vector("features").alias("features"))
    )
    return GBTClassifier(
        labelCol=LABEL,
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=seed,
    ).fit(examples)


def predict_boosted_probabilities(
    model: GBTClassificationModel, features: FeatureSet
) -> DataFrame:
    """Score each row, replacing its features with the predicted ``probability`` of high risk."""
    scored = model.transform(
        features.rows.withColumn("features", array_to_vector("features"))
    )
    risk_probability = vector_to_array("probability")[1].alias("probability")
    return scored.select(*features.other_columns, risk_probability)
