"""Compute data for exploratory charts: histograms, density curves and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, create_single_partition_df
from riskweave.functions.constants import by_slot
from riskweave.operators.binning import Distribution, histogram_bins
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.profiling import numeric_columns

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
_FENCE_IN_IQRS = 1.5
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_REACH = 39
_NEGLIGIBLE_COUNT = 1e-9

Quartiles = Sequence[list[float] | None]


def numeric_values(df: DataFrame) -> Distribution:
    """Return the unaggregated values of all numeric columns."""
    return Distribution.of(FeatureSet.from_columns(df, numeric_columns(df)))


def numeric_distribution(df: DataFrame) -> Distribution:
    """Compute value counts for all numeric columns in one scan, for reuse by multi-pass charts."""
    return numeric_values(df).condensed()


def histograms(distribution: Distribution, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width histograms with a zero-based ``bin_no`` and ``transactions`` per bin."""
    return histogram_bins(distribution, num_bins).selectExpr(
        "feature AS column_name",
        "bin_no - 1 AS bin_no",
        "lower_edge",
        "upper_edge",
        "weight AS transactions",
    )


def density_curves(
    distribution: Distribution, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute Gaussian KDEs with Scott's bandwidth, as densities and expected histogram counts.

    Each distinct value is exploded only to the grid points within its kernel's cutoff.
    """
    params_df = _kde_parameters(distribution)
    x = f"low + (high - low) * point_no / {num_points - 1}"

    def grid_position_sql(offset: int) -> str:
        return f"(value + {offset} * bandwidth - low) / (high - low) * {num_points - 1}"

    first_point = f"int(greatest(floor({grid_position_sql(-_KERNEL_REACH)}), 0))"
    last_point = (
        f"int(least(ceil({grid_position_sql(_KERNEL_REACH)}), {num_points - 1}))"
    )
    exploded_df = (
        distribution.rows.join(F.broadcast(params_df), "slot")
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr("*", f"({x} - value) / bandwidth AS z")
    )
    masses_df = aggregate(
        exploded_df, ["slot", "point_no"], mass="sum(weight * exp(-z * z / 2))"
    )
    is_visible = f"expected_count >= {_NEGLIGIBLE_COUNT}"
    # Safe to broadcast: masses_df has at most one row per column and grid point.
    return (
        params_df.selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .join(F.broadcast(masses_df), ["slot", "point_no"], "left")
        .selectExpr("*", "mass / (n * bandwidth * sqrt(2 * pi())) AS density")
        .selectExpr(
            "*", f"density * n * (high - low) / {HISTOGRAM_BINS} AS expected_count"
        )
        .selectExpr(
            "column_name",
            "point_no",
            f"{x} AS x",
            f"if({is_visible}, density, 0D) AS density",
            f"if({is_visible}, expected_count, 0D) AS expected_count",
        )
    )


def box_plots(distribution: Distribution, quartiles: Quartiles) -> DataFrame:
    """Compute each column's quartiles, whiskers, and low and high outlier counts."""
    return aggregate(
        _with_fences(distribution.rows, distribution.names, quartiles),
        ["column_name", "q25", "median", "q75"],
        low_whisker="least(min(value) FILTER (WHERE value >= low_fence), q25)",
        high_whisker="greatest(max(value) FILTER (WHERE value <= high_fence), q75)",
        low_outliers="sum(if(value < low_fence, weight, 0))",
        high_outliers="sum(if(value > high_fence, weight, 0))",
    )


def find_outlier_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per value outside the IQR fences, with its source row's ``keep`` columns."""
    distribution = numeric_distribution(df)
    values_df = FeatureSet.from_columns(df, distribution.names, keep).by_slot()
    fences_df = _with_fences(values_df, distribution.names, distribution.quantiles(4))
    side_expr = "if(value < low_fence, 'low', 'high')"
    return fences_df.where("value < low_fence OR value > high_fence").selectExpr(
        *keep, "column_name", "value AS outlier_value", f"{side_expr} AS side"
    )


def _with_fences(
    df: DataFrame, names: Sequence[str], quartiles: Quartiles
) -> DataFrame:
    fence_offset = f"{_FENCE_IN_IQRS}D * (box[3] - box[1])"
    return df.selectExpr(
        "*", f"{by_slot(quartiles, 'array<double>')} AS box"
    ).selectExpr(
        "*",
        f"{by_slot(names, 'string')} AS column_name",
        "box[1] AS q25",
        "box[2] AS median",
        "box[3] AS q75",
        f"box[1] - {fence_offset} AS low_fence",
        f"box[3] + {fence_offset} AS high_fence",
    )


def _kde_parameters(distribution: Distribution) -> DataFrame:
    """Compute the count, range and bandwidth of each column with more than one distinct value."""
    means = dict(distribution.per_feature(mean="sum(weight * value) / sum(weight)"))
    mean_expr = by_slot(
        [means.get(slot) for slot in range(len(distribution.names))], "double"
    )
    column_stats = distribution.per_feature(
        n="sum(weight)",
        low="min(value)",
        high="max(value)",
        scatter=f"sum(weight * pow(value - {mean_expr}, 2))",
    )
    return create_single_partition_df(
        distribution.rows.sparkSession,
        (
            (
                slot,
                distribution.names[slot],
                n,
                low,
                high,
                math.sqrt(sum_sq_dev / (n - 1)) * n**-0.2,
            )
            for slot, n, low, high, sum_sq_dev in column_stats
            if low < high
        ),
        "slot int, column_name string, n bigint, low double, high double, bandwidth double",
    )
