"""K-means on standardised recency, frequency and monetary value.

Spark ML's k-means initialises from a sample that depends on partitioning, so a rerun on another
Spark cluster could label customers differently. This implementation aggregates all customers into
a bounded grid in one pass, picks initial centres on the grid, and refines them on the full data.
The result depends only on the data and the seed, and takes a few passes instead of dozens.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import run_in_parallel
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.rfm import MEASURES
from riskweave.operators.scaling import FeatureScale, Scaler
from riskweave.operators.segments import (
    MAX_ITERATIONS,
    Assignment,
    Centres,
    Point,
    run_kmeans_iteration,
)
from riskweave.schemas import SEED

log = logging.getLogger(__name__)

DEFAULT_NUM_SEGMENTS = 3
MAX_GRID_CELLS = 20_000
_CELLS_PER_STDDEV = 12.0
_NUM_INITS = 4
# Convergence tolerances: centre shift in standard deviations, and fraction of customers reassigned.
_CENTRE_SHIFT_TOLERANCE = 0.01
_REASSIGNMENT_TOLERANCE = 0.005


@dataclass(frozen=True)
class StandardisedSpace:
    """Converts points between a customer table's original and standardised scales."""

    scales: tuple[FeatureScale, ...]

    def standardise(self, point: Point) -> Point:
        return tuple(
            (x - s.mean) / s.std if s.std else 0.0 for x, s in zip(point, self.scales)
        )

    def restore(self, point: Sequence[float]) -> Point:
        return tuple(s.mean + float(z) * s.std for z, s in zip(point, self.scales))

    def centres(self, positions: Sequence[Point]) -> Centres:
        """Build centres at unscaled ``positions``.

        Constant measures get an infinite scale, so they contribute 0 to distances.
        """
        scale = tuple(s.std or math.inf for s in self.scales)
        return Centres(
            tuple(range(len(positions))), tuple(positions), (scale,) * len(positions)
        )


def fit_kmeans(
    customers: DataFrame,
    k_values: Sequence[int] = (DEFAULT_NUM_SEGMENTS,),
    seed: int = SEED,
) -> tuple[StandardisedSpace, list[Assignment]]:
    """Fit k-means to materialized ``customers`` for each cluster count in ``k_values``.

    No cluster is empty. A fit has fewer than k clusters only if there are fewer distinct points.
    """
    features = FeatureSet.from_columns(customers, MEASURES)
    scaler = Scaler.fit(features)
    space = StandardisedSpace(
        tuple(scaler.scales.get(measure, FeatureScale()) for measure in MEASURES)
    )
    cells, weights = _aggregate_to_grid(scaler.transform(features))

    def fit_for_k(k: int) -> Assignment:
        initial_centres = space.centres(
            [space.restore(point) for point in _init_centres(cells, weights, k, seed)]
        )
        fit = run_kmeans_iteration(customers, initial_centres, initial_centres)
        for _ in range(MAX_ITERATIONS):
            next_fit = run_kmeans_iteration(
                customers, fit.centres, _update_centres(customers, space, fit, k)
            )
            if _has_converged(space, fit, next_fit):
                return fit
            fit = next_fit
        log.warning("K-means has not settled after %d iterations", MAX_ITERATIONS)
        return fit

    return space, run_in_parallel(
        customers.sparkSession, *(partial(fit_for_k, k) for k in k_values)
    )


def _has_converged(
    space: StandardisedSpace, fit: Assignment, next_fit: Assignment
) -> bool:
    """Check that the centres of ``fit`` are near their cluster means, with few reassignments."""
    shifts = (
        math.dist(space.standardise(centre), space.standardise(mean))
        for centre, mean in zip(fit.centres.positions, fit.moved.positions)
    )
    return (
        next_fit.centres == fit.moved
        and next_fit.switched <= _REASSIGNMENT_TOLERANCE * sum(fit.sizes)
        and max(shifts, default=0) <= _CENTRE_SHIFT_TOLERANCE
    )


def _update_centres(
    customers: DataFrame, space: StandardisedSpace, fit: Assignment, k: int
) -> Centres:
    """Return the means of non-empty clusters, adding the farthest customer if fewer than ``k``."""
    means = [mean for mean, size in zip(fit.moved.positions, fit.sizes) if size]
    if 0 < len(means) < k:
        candidates_df = (
            space.centres(means).assign(customers).where("squared_distance > 1e-24")
        )
        farthest = (
            candidates_df.orderBy(F.desc("squared_distance"), *MEASURES)
            .select(*MEASURES)
            .take(1)
        )
        means += [tuple(map(float, customer)) for customer in farthest]
    return space.centres(means)


def _aggregate_to_grid(features: FeatureSet) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty grid cell's mean and weight, coarsening to fit ``MAX_GRID_CELLS``."""
    axes = [f"features[{axis}]" for axis in range(len(features.names))]
    resolution = _CELLS_PER_STDDEV
    while True:
        grouped = features.rows.groupBy(
            *(F.expr(f"rint(asinh({z}) * {resolution}D)") for z in axes)
        )
        cells_df = grouped.agg(
            *(F.expr(f"round(avg({z}), 9)") for z in axes), F.count("*")
        )
        rows = cells_df.take(MAX_GRID_CELLS + 1)
        if len(rows) <= MAX_GRID_CELLS:
            matrix = np.array(sorted(rows), dtype=float).reshape(-1, 2 * len(axes) + 1)
            return matrix[:, len(axes) : -1], matrix[:, -1]
        resolution /= 2


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-inertia centres from several weighted k-means++ runs on the grid cells."""
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng([seed, k])

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, [axis]] - centres[:, axis]) ** 2 for axis in range(cells.shape[1])
        )

    def fit_once() -> np.ndarray:
        centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centres) < k:
            costs = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, cells[rng.choice(len(cells), p=costs / costs.sum())]]
            )
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            prev_centres = centres
            centres = np.where(sizes, member_weights @ cells / sizes.clip(1), centres)
            if np.array_equal(prev_centres, centres):
                break
        return centres

    candidates = (fit_once() for _ in range(_NUM_INITS))
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
