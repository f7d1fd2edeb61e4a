"""Standardise features by mean and population standard deviation.

Spark ML's ``StandardScaler`` is not used because it divides by the sample standard deviation.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate
from riskweave.functions.numbers import is_finite
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.sparse_features import SparseFeatures


def _differs_beyond_tolerance(left: str, right: str) -> str:
    """Build SQL to check whether two values differ by more than floating-point summation error."""
    return f"abs({left} - {right}) > 1e-12 + 1e-14 * abs({left})"


def _z_score(value: str, mean: str, std: str) -> str:
    """Build SQL for a z-score. A feature that was constant during fitting is divided by 1."""
    centred = f"({value} - {mean})"
    return f"if({std} > 0, {centred} / {std}, if({_differs_beyond_tolerance(value, mean)}, {centred}, 0D))"


# The z-score of a ``value`` joined to its feature's row of ``scaler_statistics``.
Z_SCORE_EXPR = _z_score("value", "mean", "std")


def scaler_statistics(features: SparseFeatures) -> DataFrame:
    """Compute each feature's ``customers`` count, ``mean`` and ``std``; empty without customers.

    Customers missing a feature are pooled into its statistics as one group of implicit zeros.
    """
    n = features.customer_count
    values_df = features.values().selectExpr(
        "feature", f"if({is_finite('value')}, value, NULL) AS x"
    )
    implicit_zero = f"if(count(x) < {n}, 0D, NULL)"
    low = f"least(min(x), {implicit_zero})"
    high = f"greatest(max(x), {implicit_zero})"
    density = f"(count(x) / {max(n, 1)})"
    variance = f"{density} * (var_pop(x) + (1 - {density}) * pow(avg(x), 2))"
    return aggregate(
        values_df.where(f"{n} > 0"),
        ["feature"],
        customers=f"{n}L",
        mean=f"coalesce({density} * avg(x), 0D)",
        std=f"if({_differs_beyond_tolerance(high, low)}, sqrt({variance}), 0D)",
    )


def z_score_maps(features: SparseFeatures, scaler_df: DataFrame) -> DataFrame:
    """Return a map ``z`` of z-scores per customer, covering every feature in ``scaler_df``.

    ``scaler_df`` must be small enough to broadcast. The map is built within each row, so it needs
    no sort or shuffle. As in ``with_zeros``, a missing value or NaN is treated as 0, and features
    without a fitted scale are dropped.
    """
    scales_expr = "map_from_entries(collect_list(struct(feature, struct(mean, std))))"
    scales_df = F.broadcast(aggregate(scaler_df, [], scales=scales_expr))
    z = _z_score("nanvl(coalesce(value, 0D), 0D)", "scale.mean", "scale.std")
    z_scores = f"map_zip_with(scales, entries, (_, scale, value) -> if(scale IS NULL, NULL, {z}))"
    non_null_z_scores = f"map_filter({z_scores}, (_, z) -> z IS NOT NULL)"
    return (
        features.as_maps()
        .crossJoin(scales_df)
        .selectExpr("customer_id", f"{non_null_z_scores} AS z")
    )


class FeatureScale(NamedTuple):
    """A feature's mean and population standard deviation, which is 0 for a constant feature."""

    mean: float = 0.0
    std: float = 0.0


@dataclass(frozen=True)
class Scaler:
    """A standard scaler for a small set of dense features, with fitted scales keyed by name."""

    scales: dict[str, FeatureScale]

    @classmethod
    def fit(cls, features: FeatureSet) -> "Scaler":
        std = f"if({_differs_beyond_tolerance('max(value)', 'min(value)')}, stddev_pop(value), 0D)"
        stats = aggregate(
            features.by_slot(), ["slot"], mean="avg(value)", std=std
        ).collect()
        return cls(
            {features.names[row.slot]: FeatureScale(row.mean, row.std) for row in stats}
        )

    def transform(self, features: FeatureSet) -> FeatureSet:
        """Replace values with z-scores, or 0 for features constant or absent during fitting."""

        def z_score_expr(name: str, value: str) -> str:
            mean, std = self.scales.get(name, FeatureScale())
            return f"({value} - {mean}D) / {std}D" if std else "0D"

        return features.mapped(z_score_expr)
