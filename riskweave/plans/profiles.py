"""Data profiling reports for transactions and labelled features."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskweave.execution import run_in_parallel, materialize, create_single_partition_df
from riskweave.operators import binning, charts, profiling, screening, sketches
from riskweave.operators.csv_profile import CsvProfile
from riskweave.schemas import LABEL, LABELLED_FEATURES
from riskweave.sources import files
from riskweave.sources.releases import Release, publish
from riskweave.sources.tables import read_export_lines, read_labelled, read_transactions

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
ESTIMATED_PERCENTS = (20, 25, 40, 50, 60, 75, 80)


def profile_transactions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile each transaction column's data type, missing values and summary statistics.

    Publishes the ``summary``, a ``preview``, the data for each chart, and ``report.txt`` with
    the table's shape and null counts.
    """
    transactions = read_transactions(spark, source)
    with publish(spark, output) as release:
        quartiles, overview = run_in_parallel(
            spark,
            lambda: _write_chart_data(release, transactions),
            lambda: _write_overview(release, transactions),
        )
        return release.write("summary", profiling.with_quartiles(overview, quartiles))


def profile_csv_columns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile each column's type, nulls and statistics in CSV files with no declared schema.

    ``source`` points to the files or to a table of their lines. Publishes the ``profile``, and
    ``report.txt`` with counts of records, columns and skipped lines.
    """
    csv_profile = CsvProfile.of(read_export_lines(spark, source))
    with publish(spark, output) as release:
        profile = release.write("profile", csv_profile.columns)
        report = (
            f"{csv_profile.records:,} records and {profile.count():,} columns under "
            f"{csv_profile.headers:,} headers; {csv_profile.skipped_lines:,} lines skipped"
        )
        files.create_text_atomically(spark, release.path("report.txt"), f"{report}\n")
    log.info("%s", report)
    return profile


def missing_value_report(spark: SparkSession, source: str) -> DataFrame:
    """List the transaction columns that have missing values, ranked by descending null count."""
    return profiling.missing_values(
        profiling.column_overview(read_transactions(spark, source))
    )


def numeric_summary_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the monetary columns by product category, including exact quartiles."""
    transactions = read_transactions(spark, source)
    return profiling.summarise_by_group(
        transactions, "product_category", ["amount", "txn_value"]
    )


def transaction_quantile_bins(spark: SparkSession, source: str) -> DataFrame:
    """Split each numeric transaction column into five exact quantile bins; ties share a bin."""
    bins = binning.quantile_bins(_numbers(spark, source)).drop("bad")
    return bins.withColumnsRenamed({"feature": "column_name", "weight": "transactions"})


def numeric_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 30-bin histogram for each numeric transaction column."""
    return charts.histograms(charts.numeric_values(read_transactions(spark, source)))


def numeric_density_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric column, using all transactions."""
    return charts.density_curves(_numbers(spark, source))


def boxplot_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric transaction column."""
    distribution = _numbers(spark, source)
    return charts.box_plots(distribution, distribution.quantiles(4))


def boxplot_outlier_rows(spark: SparkSession, source: str) -> DataFrame:
    """List the transactions that are box plot outliers, for manual review."""
    transactions = read_transactions(spark, source)
    return charts.find_outlier_rows(
        transactions, keep=["transaction_id", "customer_id"]
    )


def numeric_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric transaction columns."""
    return profiling.pairwise_correlations(read_transactions(spark, source))


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate features with each other and the label to detect redundancy and target leakage."""
    return screening.correlations(
        read_labelled(spark, source, (*LABELLED_FEATURES, LABEL))
    )


def approx_numeric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quartiles and bin edges in one pass, with a rank error of at most 0.1%."""
    return profiling.estimate_quantiles(
        read_transactions(spark, source), ESTIMATED_PERCENTS
    )


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's cardinality to find constant columns and size one-hot encodings."""
    return sketches.sketched_distinct_counts(read_transactions(spark, source))


def _numbers(spark: SparkSession, source: str) -> binning.Distribution:
    return charts.numeric_distribution(read_transactions(spark, source))


def _write_chart_data(
    release: Release, transactions: DataFrame
) -> dict[str, list[float] | None]:
    """Write chart data for the numeric columns to ``release`` and return their quartiles."""
    distribution = charts.numeric_distribution(transactions)

    def write_box_plots() -> charts.Quartiles:
        quartiles = distribution.quantiles(4)
        release.write("box_plots", charts.box_plots(distribution, quartiles))
        return quartiles

    column_quartiles, *_ = run_in_parallel(
        release.spark,
        write_box_plots,
        lambda: release.write("histograms", charts.histograms(distribution)),
        lambda: release.write("density_curves", charts.density_curves(distribution)),
    )
    return dict(zip(distribution.names, column_quartiles))


def _write_overview(release: Release, transactions: DataFrame) -> DataFrame:
    """Write preview, shape, null counts and correlations to ``release``; return the overview."""
    numeric_columns = profiling.numeric_columns(transactions)
    null_patterns = materialize(
        profiling.aggregate_by_null_pattern(transactions, numeric_columns)
    )
    overview = materialize(
        profiling.column_overview(transactions, numeric_columns, null_patterns)
    )
    correlations = profiling.pairwise_correlations(transactions, null_patterns)
    preview = create_single_partition_df(
        release.spark, transactions.take(PREVIEW_ROWS), transactions.schema
    )
    null_counts = profiling.missing_values(overview)
    release.write_all(
        {
            "preview": preview,
            "missing_values": null_counts,
            "correlations": correlations,
        }
    )

    shape = f"{overview.first().total_rows:,} rows, {len(transactions.columns)} columns"
    null_count_lines = [
        f"{row.column_name}: {row.null_count:,} missing ({row.null_percent:.2f}%)"
        for row in null_counts.orderBy("missing_rank").collect()
    ]
    report = "\n".join(
        [shape, *(null_count_lines or ["Every column is complete."]), ""]
    )
    files.create_text_atomically(release.spark, release.path("report.txt"), report)
    return overview
