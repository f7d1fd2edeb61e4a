"""Feature engineering jobs: calendar fields, category encoding, customer aggregates and scaling."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.execution import (
    aggregate,
    broadcast_if_small,
    can_broadcast,
    run_in_parallel,
    materialize,
    resolve_output_path,
)
from riskweave.functions.times import CALENDAR_FIELDS
from riskweave.operators import categories, customer_totals, export_records, rfm
from riskweave.operators.customer_features import build_customer_features
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.requests import build_requests
from riskweave.operators.scaling import (
    Z_SCORE_EXPR,
    Scaler,
    scaler_statistics,
    z_score_maps,
)
from riskweave.operators.sparse_features import SparseFeatures
from riskweave.schemas import REQUEST_FEATURES
from riskweave.sources.releases import Release, get_current_release, publish
from riskweave.sources.tables import read_export_lines, read_transactions


def transaction_time_features(spark: SparkSession, source: str) -> DataFrame:
    """Extract each transaction's calendar fields, which are used to build customer features."""
    calendar_exprs = (f"{expr} AS {name}" for name, expr in CALENDAR_FIELDS.items())
    transactions = read_transactions(spark, source)
    return transactions.selectExpr(
        "transaction_id", "customer_id", "start_time", *calendar_exprs
    )


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM).

    Recency is measured as of one day after the latest transaction in the dataset.
    """
    return rfm.customer_rfm(read_transactions(spark, source))


def customer_rfm_scaled(spark: SparkSession, source: str) -> DataFrame:
    """Standardise the RFM measures so they have equal weight in clustering."""
    customers = rfm.customers_with_recency(read_transactions(spark, source))
    rfm_features = FeatureSet.from_columns(
        customers, rfm.MEASURES, keep=["customer_id"]
    ).materialized()
    scaled = Scaler.fit(rfm_features).transform(rfm_features).wide()
    return scaled.withColumnsRenamed(
        {measure: f"{measure}_z" for measure in rfm.MEASURES}
    )


def rfm_monthly_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Backfill point-in-time RFM snapshots at each month end, excluding later transactions."""
    return rfm.monthly_snapshots(read_transactions(spark, source)).drop("snapshot")


def category_vocabulary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the category vocabulary for one-hot encoding and publish it as ``vocabulary``."""
    vocabulary = categories.fit_vocabulary(read_transactions(spark, source))
    with publish(spark, output) as release:
        return release.write("vocabulary", vocabulary)


def transaction_one_hot(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """One-hot encode transactions in sparse form, with one active index per categorical column.

    Uses the vocabulary published at ``model`` if given; otherwise fits one on the transactions.
    """
    transactions = read_transactions(spark, source)
    if model:
        vocabulary = get_current_release(spark, model).read("vocabulary")
    else:
        vocabulary = materialize(categories.fit_vocabulary(transactions))
    encoded = categories.one_hot_encode(transactions, vocabulary)
    return encoded.select("transaction_id", *categories.SLOT_COLUMNS.values(), "width")


def customer_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count transactions per customer and category value, omitting zero counts."""
    transactions = read_transactions(spark, source).where("customer_id IS NOT NULL")
    category_values = categories.unpivot_categories(transactions, "customer_id")
    return aggregate(
        category_values,
        ["customer_id", "column_name", "category"],
        transactions="count(*)",
    )


def customer_aggregates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 23 fixed spending, timing and fraud statistics for each customer."""
    totals = customer_totals.customer_totals(read_transactions(spark, source))
    return customer_totals.statistics(totals)


def customer_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each customer's fixed statistics and category counts, including zero counts.

    Returns one row per customer and feature. Publishes ``features``, with one row per customer and
    the counts as a sparse map, and ``feature_names``, which lists all features in order.
    """
    features = SparseFeatures.of(read_transactions(spark, source))
    with publish(spark, output) as release:
        feature_names, _ = run_in_parallel(
            spark,
            lambda: release.write("feature_names", features.dictionary()),
            lambda: release.write("features", features.per_customer()),
        )
    return features.with_zeros(feature_names).selectExpr(
        "customer_id", "feature", "feature_no", "value AS feature_value"
    )


def feature_scaler_stats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each customer feature's mean and population standard deviation; publish ``scaler``."""
    features = SparseFeatures.of(read_transactions(spark, source))
    with publish(spark, output) as release:
        return release.write("scaler", scaler_statistics(features))


def customer_features_scaled(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Build standardised customer features from transactions.

    Returns one row per customer and feature, and publishes ``scaled_features`` with one row per
    customer. Uses the scaler published at ``model`` if given; otherwise fits and publishes one.
    """
    features = SparseFeatures.of(read_transactions(spark, source))
    with publish(spark, output) as release:
        if not model:
            release.write("scaler", scaler_statistics(features))
        scaler = (get_current_release(spark, model) if model else release).read(
            "scaler"
        )
        return _write_dense_scaled_features(release, features, scaler).drop(
            "feature_value"
        )


def scale_later_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Standardise customer features from the CSV export with a pre-fitted vocabulary and scaler.

    Unseen category values are ignored. Publishes ``scaled_features`` under ``<output>/features``.
    If ``model`` is omitted, one is first fitted on the transaction table and published under
    ``<output>/model``; otherwise the transaction table is not required.
    """
    output = resolve_output_path(spark, output)
    if not model:
        model = f"{output}/model"
        training_transactions = read_transactions(spark, source)
        with publish(spark, model) as release:
            run_in_parallel(
                spark,
                lambda: release.write(
                    "vocabulary", categories.fit_vocabulary(training_transactions)
                ),
                lambda: release.write(
                    "scaler",
                    scaler_statistics(SparseFeatures.of(training_transactions)),
                ),
            )
    new_transactions = export_records.select_accepted(
        export_records.validate_lines(read_export_lines(spark, source))
    )
    features = SparseFeatures.of(materialize(new_transactions))
    scaler = get_current_release(spark, model).read("scaler")
    with publish(spark, f"{output}/features") as release:
        return _write_dense_scaled_features(release, features, scaler)


def customer_request_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each customer's scoring request and publish ``requests`` with a JSON ``body`` column."""
    customers = build_customer_features(
        read_transactions(spark, source), REQUEST_FEATURES
    )
    with publish(spark, output) as release:
        return release.write(
            "requests", build_requests(customers.keeping("customer_id"))
        ).drop("body")


def write_sparse_scaled_features(release: Release, features: SparseFeatures) -> None:
    """Write ``scaler`` and sparse ``scaled_features`` to ``release``.

    Zero category counts are omitted because their z-score is the same for every customer and can
    be derived from the scaler.
    """
    scaler = release.write("scaler", scaler_statistics(features))
    sparse_values = features.values().where("customer_id IS NOT NULL")
    _write_scaled_features(
        release, sparse_values.join(broadcast_if_small(scaler), "feature")
    )


def _write_dense_scaled_features(
    release: Release, features: SparseFeatures, scaler: DataFrame
) -> DataFrame:
    """Scale every feature in a stored ``scaler`` and write one map per customer to ``release``."""
    num_features = scaler.count()
    customer_maps = (
        z_score_maps(features, scaler)
        if num_features and can_broadcast(num_features)
        else None
    )
    return _write_scaled_features(release, features.with_zeros(scaler), customer_maps)


def _write_scaled_features(
    release: Release, values: DataFrame, customer_maps: DataFrame | None = None
) -> DataFrame:
    """Standardise ``values`` and write one z-score map per customer to ``release``.

    ``values`` must already be joined to the scaler statistics. If ``customer_maps`` is omitted,
    the maps are aggregated from the scaled values, which requires a shuffle.
    """
    scaled = values.selectExpr(
        "customer_id", "feature", "value AS feature_value", f"{Z_SCORE_EXPR} AS z"
    )
    if customer_maps is None:
        map_expr = "map_from_entries(collect_list(struct(feature, z)))"
        customer_maps = aggregate(scaled, ["customer_id"], z=map_expr)
    release.write("scaled_features", customer_maps)
    return scaled
