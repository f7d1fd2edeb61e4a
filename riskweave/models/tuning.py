"""Grid search by cross-validated ROC-AUC, on encoded customer features with a ``fold`` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.models.forest_training import ForestTrainer
from riskweave.models.logistic import (
    LogisticFit,
    LogisticSettings,
    fit_logistic,
    sigmoid,
    with_intercept,
)
from riskweave.models.trees import ForestParams
from riskweave.operators.feature_set import FeatureSet, to_arrow_lists
from riskweave.operators.metrics import roc_auc
from riskweave.operators.splits import FOLDS, require_both_classes
from riskweave.operators.woe import WoeCoding
from riskweave.schemas import LABEL

# Hyperparameter grids for both searches. A depth of 30 represents unlimited depth.
LOGISTIC_GRID = tuple(
    LogisticSettings(*params)
    for params in product((0.001, 0.01, 0.1, 1.0, 10.0), (100, 200))
)
FOREST_GRID = tuple(
    ForestParams(*params) for params in product((10, 20, 30), (2, 5), (50, 100))
)

_FOLD_NUMBERS = range(1, FOLDS + 1)

Settings = TypeVar("Settings", LogisticSettings, ForestParams)


@dataclass(frozen=True)
class GridSearchResult(Generic[Settings]):
    """Per-fold held-out ROC-AUC for every candidate, and the fold sizes."""

    fold_aucs: dict[Settings, list[float]]
    fold_sizes: list[int]

    def mean_auc(self, candidate: Settings) -> float:
        return fmean(self.fold_aucs[candidate])

    @property
    def best(self) -> Settings:
        """The candidate with the highest mean ROC-AUC, breaking ties by the smallest settings."""
        return min(
            self.fold_aucs, key=lambda candidate: (-self.mean_auc(candidate), candidate)
        )


def tune_logistic(
    train_set: FeatureSet, grid: Sequence[LogisticSettings] = LOGISTIC_GRID
) -> tuple[GridSearchResult[LogisticSettings], LogisticFit]:
    """Return the grid search result and the best candidate fitted on all folds.

    Every candidate is also fitted on all folds, since that needs no extra pass over the data.
    """
    train_set = train_set.keeping(LABEL, "fold").materialized()
    require_both_classes(train_set.rows, at_least=FOLDS)
    fit_specs = list(product(grid, (*_FOLD_NUMBERS, None)))
    fits = dict(zip(fit_specs, fit_logistic(train_set, fit_specs)))
    # Deduplicate candidates with identical coefficients so that each model is scored once.
    coefficients = [
        [fits[settings, f].coefficients for f in _FOLD_NUMBERS] for settings in grid
    ]
    models, model_indices = np.unique(coefficients, axis=0, return_inverse=True)

    @F.arrow_udf("array<double>")
    def predict_out_of_fold(features: pa.Array, folds: pa.Array) -> pa.Array:
        x = with_intercept(features, models.shape[2])
        log_odds = np.empty((len(x), len(models)))
        for fold_index in range(models.shape[1]):
            fold_mask = folds.to_numpy() == fold_index + 1
            log_odds[fold_mask] = np.einsum(
                "rf,mf->rm", x[fold_mask], models[:, fold_index]
            )
        return to_arrow_lists(sigmoid(log_odds))

    scores_df = train_set.rows.withColumn(
        "probabilities", predict_out_of_fold("features", "fold")
    )
    result = _evaluate_candidates(
        scores_df, dict(zip(grid, model_indices.ravel().tolist()))
    )
    return result, fits[result.best, None]


def tune_forest(
    train_set: FeatureSet,
    encoding: WoeCoding,
    grid: Sequence[ForestParams] = FOREST_GRID,
) -> tuple[GridSearchResult[ForestParams], DataFrame]:
    """Return the grid search result and the node table of the best forest trained on all folds."""
    require_both_classes(train_set.rows, at_least=FOLDS)
    trainer = ForestTrainer(train_set, encoding)
    scores_df = trainer.cross_validate(grid, FOLDS)
    result = _evaluate_candidates(
        scores_df, {params: index for index, params in enumerate(grid)}
    )
    return result, trainer.grow(result.best)


def _evaluate_candidates(
    scores_df: DataFrame, positions: dict[Settings, int]
) -> GridSearchResult[Settings]:
    """Compute each candidate's per-fold ROC-AUC from out-of-fold predictions.

    ``positions`` maps each candidate to its index in the ``probabilities`` array.
    """
    probabilities = F.posexplode_outer("probabilities").alias("position", "probability")
    auc_df = roc_auc(
        scores_df.select("fold", LABEL, probabilities), ["position", "fold"]
    )
    metrics = {(row.position, row.fold): row for row in auc_df.collect()}
    return GridSearchResult(
        {
            c: [metrics[pos, fold].roc_auc for fold in _FOLD_NUMBERS]
            for c, pos in positions.items()
        },
        [
            metrics[0, fold].positives + metrics[0, fold].negatives
            for fold in _FOLD_NUMBERS
        ],
    )
