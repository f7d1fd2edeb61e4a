"""Screen for features that are constant, too sparse to bin, redundant, or may leak the target."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import (
    Sums,
    aggregate,
    create_single_partition_df,
    sum_over_batches,
)
from riskweave.functions.constants import by_slot
from riskweave.operators.binning import BINS, Distribution, quantile_bins
from riskweave.operators.customer_features import round_features
from riskweave.operators.feature_set import FeatureSet, to_numpy_matrix
from riskweave.operators.metrics import roc_auc_from_counts, count_by_threshold
from riskweave.operators.sparse_features import (
    SparseFeatures,
    binnable_categories,
    with_category_counts,
)


def screen_constant_features(features: SparseFeatures) -> DataFrame:
    """Compute each rounded feature's distinct count, share of zeros and non-empty quantile bins."""
    n = features.customer_count
    features = SparseFeatures(
        round_features(features.statistics.with_rows(features.rows)).rows
    )
    counts_df = aggregate(
        features.values(), ["feature", "value"], weight="count(nullif(value, 0))"
    )
    cardinality_df = aggregate(
        counts_df.where(f"{n} > 0"),
        ["feature"],
        distinct_values=f"count_if(weight > 0) + int(sum(weight) < {n})",
        zero_share=f"({n} - sum(weight)) / {max(n, 1)}",
    )
    customer_stats = features.statistics
    binnable = with_category_counts(
        customer_stats, binnable_categories(customer_stats.rows, BINS)
    ).keeping()
    bins_df = quantile_bins(Distribution.of(binnable.materialized()))
    bin_counts_df = aggregate(
        bins_df, ["feature"], populated_bins="int(count_if(weight > 0))"
    )
    summary_df = cardinality_df.join(
        F.broadcast(bin_counts_df), "feature", "left"
    ).fillna(1, ["populated_bins"])
    return summary_df.selectExpr("*", "populated_bins = 1 AS is_constant")


def univariate_auc(labelled_features: FeatureSet) -> DataFrame:
    """Compute the exact ROC-AUC and Gini coefficient of each feature used as a standalone score."""
    counts_df = count_by_threshold(labelled_features.by_slot(), ["slot"], "value")
    return roc_auc_from_counts(counts_df, ["slot"]).selectExpr(
        f"{by_slot(labelled_features.names, 'string')} AS feature",
        "roc_auc",
        "abs(2 * roc_auc - 1) AS gini",
    )


def correlations(features: FeatureSet) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null features; null if either is constant.

    One pass computes the means and a second sums the matrix of centred cross-products, which is far
    cheaper than one aggregate per pair.
    """
    names = features.names
    num_features = len(features.names)
    means = np.zeros(num_features)
    has_variance = np.zeros(num_features, bool)
    distribution = Distribution.of(features)
    for stats in distribution.per_feature(
        mean="avg(value)", varies="min(value) < max(value)"
    ):
        means[stats.slot], has_variance[stats.slot] = stats.mean, stats.varies

    def compute_scatter_matrix(batch: pa.RecordBatch) -> Sums:
        centred = to_numpy_matrix(batch["features"], num_features) - means
        return [centred.T @ centred]

    sums = sum_over_batches(features.rows.select("features"), compute_scatter_matrix)

    def compute_correlation(a: int, b: int) -> float | None:
        if not (has_variance[a] and has_variance[b]):
            return None
        [scatter] = sums
        return float(
            np.clip(scatter[a, b] / scatter[a, a] ** 0.5 / scatter[b, b] ** 0.5, -1, 1)
        )

    pairs = combinations(sorted(range(num_features), key=names.__getitem__), 2)
    return create_single_partition_df(
        features.rows.sparkSession,
        ((names[a], names[b], compute_correlation(a, b)) for a, b in pairs),
        "column_a string, column_b string, correlation double",
    )
