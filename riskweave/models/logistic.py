"""L2-regularized logistic regression using Newton's method, fitting many models in shared passes.

Scorecards have a few dozen features, so a pass over the rows can return each fit's full Hessian.
All candidates and folds of a grid search then converge together in about ten passes, where separate
quasi-Newton fits would take over a thousand.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.execution import Sums, TooLargeError, sum_over_batches
from riskweave.operators.feature_set import FeatureSet, to_numpy_matrix
from riskweave.schemas import LABEL

MAX_FEATURES = 1_400
MAX_SUMS_PER_PASS = 2_000_000
_TOLERANCE = 1e-12


class LogisticSettings(NamedTuple):
    """The inverse regularization strength ``C`` and the iteration limit."""

    C: float = 1.0
    max_iter: int = 100


@dataclass
class LogisticFit:
    """Solver state for a model fitted on all rows except the held-out fold ``left_out``.

    ``coefficients`` are the feature weights followed by the intercept. ``objective`` is the summed
    log-loss at those coefficients, plus the sum of squared feature weights divided by ``2 * C``.
    """

    settings: LogisticSettings
    left_out: int | None
    coefficients: np.ndarray
    objective: float = np.inf
    iterations: int = 0
    trial: np.ndarray | None = None

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, backtrack or stop, given the loss and derivatives at ``trial``."""
        penalty = np.append(np.full(len(gradient) - 1, 1 / self.settings.C), 0)
        objective = loss + penalty @ self.trial**2 / 2
        if objective > self.objective * (1 + _TOLERANCE):
            self.trial = (self.coefficients + self.trial) / 2
        else:
            self.coefficients, self.objective = self.trial, float(objective)
            objective_grad = gradient + penalty * self.coefficients
            step = np.linalg.solve(hessian + np.diag(penalty), objective_grad)
            self.trial = (
                self.coefficients - step
                if objective_grad @ step > _TOLERANCE * objective
                else None
            )
        self.iterations += 1
        if self.iterations > self.settings.max_iter:
            self.trial = None


def fit_logistic(
    training_set: FeatureSet, fit_specs: Sequence[tuple[LogisticSettings, int | None]]
) -> list[LogisticFit]:
    """Fit a model per (settings, held-out fold or ``None``) pair on materialized, labelled rows."""
    if len(training_set.names) > MAX_FEATURES:
        raise TooLargeError(f"A scorecard can have {MAX_FEATURES:,} features at most.")
    training_df = training_set.rows.select(
        "features", LABEL, *({"fold"} & set(training_set.other_columns))
    )
    initial_coefs = np.zeros(len(training_set.names) + 1)
    fits = [
        LogisticFit(settings, held_out_fold, initial_coefs, trial=initial_coefs)
        for settings, held_out_fold in fit_specs
    ]
    fits_per_pass = MAX_SUMS_PER_PASS // len(initial_coefs) ** 2
    while active_fits := [fit for fit in fits if fit.trial is not None][:fits_per_pass]:
        # Deduplicate evaluation points to share sums, e.g. between fits differing only in max_iter.
        points = list(dict.fromkeys((fit.left_out, *fit.trial) for fit in active_fits))
        sums_by_point = dict(
            zip(points, zip(*_loss_and_derivatives(training_df, points)))
        )
        for fit in active_fits:
            fit.advance(*sums_by_point[(fit.left_out, *fit.trial)])
    return fits


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def with_intercept(features: pa.Array, num_coefficients: int) -> np.ndarray:
    """Convert a batch of feature arrays to a design matrix with a trailing column of ones."""
    return np.column_stack(
        [to_numpy_matrix(features, num_coefficients - 1), np.ones(len(features))]
    )


def _loss_and_derivatives(df: DataFrame, points: Sequence[tuple]) -> Sums:
    """Compute the loss, gradient and Hessian at each ``(held-out fold, *coefficients)`` point."""
    folds = [point[0] for point in points]
    trials = np.array([point[1:] for point in points])

    def evaluate_point(
        x: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
    ) -> tuple:
        log_odds = x @ coefficients
        losses = np.logaddexp(0, np.where(labels, -log_odds, log_odds))
        abs_residuals = -np.expm1(-losses)
        weighted_x = x * np.sqrt(abs_residuals * (1 - abs_residuals))[:, None]
        return (
            losses.sum(),
            np.where(labels, -abs_residuals, abs_residuals) @ x,
            weighted_x.T @ weighted_x,
        )

    def evaluate_batch(batch: pa.RecordBatch) -> Sums:
        x = with_intercept(batch["features"], trials.shape[1])
        labels = batch[LABEL].to_numpy()
        training_splits = {None: (x, labels)}
        for fold in set(folds) - {None}:
            train_mask = batch["fold"].to_numpy() != fold
            training_splits[fold] = x[train_mask], labels[train_mask]
        results = (
            evaluate_point(*training_splits[fold], trial)
            for fold, trial in zip(folds, trials)
        )
        return [np.array(values) for values in zip(*results)]

    return sum_over_batches(df, evaluate_batch)
