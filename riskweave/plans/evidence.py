"""Binning, weight of evidence (WoE) and information value jobs, and the processed training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import run_in_parallel
from riskweave.operators import binning, rfm, screening, woe
from riskweave.operators.binning import BINS, Distribution
from riskweave.operators.customer_features import round_features
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.kmeans import DEFAULT_NUM_SEGMENTS
from riskweave.operators.requests import valid_requests
from riskweave.operators.sparse_features import (
    SparseFeatures,
    binnable_categories,
    with_category_counts,
)
from riskweave.operators.splits import FOLDS, stratified_fold_column
from riskweave.plans.features import write_sparse_scaled_features
from riskweave.plans.labels import label_by_new_segments, label_by_saved_segments
from riskweave.schemas import LABEL, REQUEST_FEATURES, SEED
from riskweave.sources.processed import ProcessedTable
from riskweave.sources.releases import Release, current_folder, publish
from riskweave.sources.tables import (
    SAVED_BINS,
    read_labelled,
    read_requests,
    read_transactions,
)


def build_processed_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = SEED,
    bins: int = BINS,
    for_requests: bool = False,
) -> DataFrame:
    """Build WoE-encoded features and a cluster-based proxy label from transactions.

    Returns one row per customer and selected feature. Publishes the processed table as CSV, with
    the selected features, their bins, the segments and the standardised features.

    Set ``for_requests`` when the model will serve scoring requests. It restricts feature selection
    to the 35 features available in a request.
    """
    transactions = read_transactions(spark, source)
    with publish(spark, output) as release:
        processed = write_processed_tables(
            release, transactions, segments, seed, bins, for_requests
        )
    return processed.long("cluster_no")


def processed_dataset_saved_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rebuild and publish the processed table, deriving labels from the saved segments."""
    binnable = _select_binnable_features(
        SparseFeatures.of(read_transactions(spark, source)), BINS
    )
    labelled = binnable.with_rows(
        label_by_saved_segments(binnable.rows, model or source)
    )
    processed = ProcessedTable.fit(labelled.keeping("customer_id", LABEL))
    with publish(spark, output) as release:
        processed.write(release)
    return processed.long()


def woe_table(
    spark: SparkSession, source: str, output: str | None = None, bins: int = BINS
) -> DataFrame:
    """Fit quantile bins for each labelled feature and compute each bin's WoE.

    Publishes the table; ``output`` can then be passed as ``model`` to the jobs that apply bins.
    """
    woe_bins = woe.woe_table(read_labelled(spark, source), bins)
    with publish(spark, output) as release:
        return release.write(SAVED_BINS.file_name, woe_bins)


def approx_woe_table(spark: SparkSession, source: str) -> DataFrame:
    """Fit the WoE table in two passes, using approximate quantile edges and exact counts."""
    return woe.compute_woe_table(
        binning.sketched_quantile_bins(Distribution.of(read_labelled(spark, source)))
    )


def information_value_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the labelled features by information value and select those above 0.02."""
    labelled = read_labelled(spark, source)
    return woe.information_values(woe.woe_table(labelled), labelled.names)


def feature_equal_width_bins(spark: SparkSession, source: str) -> DataFrame:
    """Count good and bad customers per equal-width bin, the fallback for quantile binning."""
    return binning.equal_width_bins(
        Distribution.of(read_labelled(spark, source))
    ).selectExpr(
        "feature", "bin_no", "lower_edge", "upper_edge", "weight - bad AS good", "bad"
    )


def woe_encode_selected(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """WoE-encode the labelled customers' features, selected by information value.

    Returns one row per customer and feature, and publishes the processed table as CSV.
    """
    processed = ProcessedTable.fit(read_labelled(spark, source))
    with publish(spark, output) as release:
        processed.write(release)
    return processed.long()


def woe_out_of_fold(spark: SparkSession, source: str) -> DataFrame:
    """Encode each customer with WoE values fitted on the other folds to prevent target leakage."""
    labelled = read_labelled(spark, source)
    encoded = woe.encode_out_of_fold(
        labelled.with_column("fold", stratified_fold_column(labelled.rows)), FOLDS
    )
    return encoded.select("customer_id", "feature", "fold", "woe")


def woe_apply_saved_bins(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """WoE-encode valid requests using the saved bins, without refitting."""
    request_values = valid_requests(read_requests(spark, source)).long("value")
    encoded = _load_woe_encoding(spark, model or source).with_woe(
        request_values, REQUEST_FEATURES
    )
    return encoded.selectExpr("request_id", "feature", "value AS feature_value", "woe")


def request_population_drift(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Measure population drift between labelled customers and requests, using the saved bins."""
    return woe.population_drift(
        _load_woe_encoding(spark, model or source),
        fitted=read_labelled(spark, source, REQUEST_FEATURES),
        scored=valid_requests(read_requests(spark, source)),
    )


def constant_feature_screen(spark: SparkSession, source: str) -> DataFrame:
    """Find customer features that are constant or too sparse to bin, without using labels."""
    return screening.screen_constant_features(
        SparseFeatures.of(read_transactions(spark, source))
    )


def write_processed_tables(
    release: Release,
    transactions: DataFrame,
    segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = SEED,
    bins: int = BINS,
    for_requests: bool = False,
) -> ProcessedTable:
    """Run the feature pipeline on ``transactions`` and write all output tables to ``release``.

    Each customer's features are materialised in the same row as the RFM measures used for
    labelling, which avoids an extra shuffle. Standardisation does not affect bin assignment, so
    bins are fitted on unscaled features to keep their edges interpretable.
    """
    features = SparseFeatures.of(transactions)

    def write_encoded_features() -> ProcessedTable:
        binnable = _select_binnable_features(
            features, bins, for_requests
        ).materialized()
        labelled = binnable.with_rows(
            label_by_new_segments(release, binnable.rows, segments, seed)
        )
        processed = ProcessedTable.fit(
            labelled.keeping("customer_id", "cluster_no", LABEL), bins
        )
        processed.write(release)
        return processed

    processed, _ = run_in_parallel(
        release.spark,
        write_encoded_features,
        lambda: write_sparse_scaled_features(release, features),
    )
    return processed


def _select_binnable_features(
    features: SparseFeatures, bins: int, for_requests: bool = False
) -> FeatureSet:
    """Return RFM measures and rounded binnable features for customers with a dated transaction."""
    rounded = round_features(features.statistics.where("last_start IS NOT NULL"))
    dense = with_category_counts(rounded, binnable_categories(rounded.rows, bins))
    if for_requests:
        feature_indices = zip(REQUEST_FEATURES, dense.slots_of(REQUEST_FEATURES))
        dense = dense.select(
            [name for name, index in feature_indices if index is not None]
        )
    # Clamp overflowed sums so they remain the most extreme outliers but can be squared safely.
    monetary = F.expr("greatest(least(nanvl(monetary, 0D), 1e100), -1e100)")
    with_rfm = rfm.with_recency(dense.rows, features.rows.select("last_start"))
    with_rfm = dense.with_rows(with_rfm.withColumn("monetary", monetary))
    return with_rfm.keeping("customer_id", *rfm.MEASURES)


def _load_woe_encoding(spark: SparkSession, location: str) -> woe.WoeCoding:
    return woe.WoeCoding.from_table(
        SAVED_BINS.read(spark, current_folder(spark, location))
    )
