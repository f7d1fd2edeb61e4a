"""Proxy labels for credit default: customers in the least engaged segment are labelled high risk.

``model`` is the path to the saved cluster centres and defaults to the input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import (
    aggregate,
    broadcast_if_small,
    materialize,
    create_single_partition_df,
    compute_num_partitions,
)
from riskweave.functions.numbers import sum_or_zero
from riskweave.operators import rfm
from riskweave.operators.categories import unpivot_categories
from riskweave.operators.kmeans import DEFAULT_NUM_SEGMENTS, fit_kmeans
from riskweave.operators.segments import (
    Centres,
    label_migration,
    refine_centres,
    segment_profile,
    with_label,
)
from riskweave.schemas import LABEL, SEED
from riskweave.sources.releases import Release, current_folder, publish
from riskweave.sources.tables import SAVED_CENTRES, read_transactions

SWEPT_COUNTS = range(2, 7)
TRANSACTIONS_PER_TASK = 250_000


def proxy_risk_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers into segments and flag the least engaged one as high risk.

    Publishes the fitted centres and ``cluster_profile``, with each segment's mean RFM measures.
    """
    customers = materialize(_read_customer_rfm(spark, source))
    with publish(spark, output) as release:
        labelled = label_by_new_segments(release, customers, segments, seed)
    return labelled.select("customer_id", *rfm.MEASURES, "cluster_no", LABEL)


def cluster_count_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Fit k-means for k from 2 to 6 to check whether three segments suit the data."""
    measures = materialize(_read_customer_rfm(spark, source).select(*rfm.MEASURES))
    feature_space, fits = fit_kmeans(measures, SWEPT_COUNTS)
    return create_single_partition_df(
        spark,
        (
            (
                k,
                index,
                fit.sizes[index],
                *feature_space.standardise(centre),
                fit.squared_distances[index],
            )
            for k, fit in zip(SWEPT_COUNTS, fits)
            for index, centre in enumerate(fit.centres.positions)
        ),
        "k int, cluster_no int, customers bigint, recency_z double, frequency_z double, "
        "monetary_z double, squared_distance double",
    )


def assign_saved_clusters(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Assign customers to the saved segments and flag the riskiest segment, without refitting."""
    labelled = label_by_saved_segments(
        _read_customer_rfm(spark, source), model or source
    )
    return labelled.select("customer_id", "cluster_id", "squared_distance", LABEL)


def cluster_risk_profile(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Report each saved segment's size, mean RFM and risk score to verify the high-risk label."""
    return segment_profile(
        load_centres(spark, model or source).assign(_read_customer_rfm(spark, source))
    )


def refine_saved_centres(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Warm-start k-means from the saved centres so that cluster IDs stay stable.

    Publishes the new centres; ``output`` can then be passed as ``model`` to this module's other jobs.
    """
    measures = materialize(_read_customer_rfm(spark, source).select(*rfm.MEASURES))
    fit = refine_centres(measures, load_centres(spark, model or source))
    with publish(spark, output) as release:
        release.write(SAVED_CENTRES.file_name, fit.moved.to_table(spark))
    return fit.to_table(spark)


def risk_label_migration(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Count customers who move into and out of high risk between consecutive monthly snapshots."""
    snapshots = rfm.monthly_snapshots(read_transactions(spark, source))
    return label_migration(load_centres(spark, model or source).assign(snapshots))


def risk_share_by_category(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute the share of high-risk customers by provider, product, channel and pricing strategy.

    Each task aggregates a bounded number of transactions by customer and category, so its memory
    use does not grow with the table. After that stage, IDs are only retained for customers salted
    across multiple buckets, to avoid double-counting them.
    """
    customers = label_by_saved_segments(
        _read_customer_rfm(spark, source), model or source
    )
    salted = _salt_by_customer(read_transactions(spark, source), customers)
    customer_keys = ("customer_id", "part", "parts", LABEL)
    category_keys = ("column_name", "category")
    customer_usage = aggregate(
        unpivot_categories(salted, *customer_keys, "txn_value", "fraud_result"),
        [*customer_keys, *category_keys],
        uses="count(*)",
        spent="sum(txn_value)",
        frauds="sum(fraud_result)",
        checked="count(fraud_result)",
    )
    partial_totals = aggregate(
        customer_usage.selectExpr(
            "*", "if(parts > 1, customer_id, NULL) AS divided_id"
        ),
        ["divided_id", LABEL, *category_keys],
        users="if(divided_id IS NULL, count(*), 1)",
        **{name: f"sum({name})" for name in ("uses", "spent", "frauds", "checked")},
    )
    return aggregate(
        partial_totals,
        category_keys,
        transactions="sum(uses)",
        customers="sum(users)",
        high_risk_customers=f"sum(users * {LABEL})",
        high_risk_share=f"sum(users * {LABEL}) / sum(users)",
        value_sum=sum_or_zero("spent"),
        fraud_rate="try_divide(sum(frauds), sum(checked))",
    )


def load_centres(spark: SparkSession, location: str) -> Centres:
    """Load cluster centres from a published release or a plain table at ``location``."""
    return Centres.from_table(
        SAVED_CENTRES.read(spark, current_folder(spark, location))
    )


def label_by_saved_segments(customers: DataFrame, location: str) -> DataFrame:
    """Assign each customer to the nearest centre saved at ``location`` and add its risk label."""
    assignments = materialize(
        load_centres(customers.sparkSession, location).assign(customers)
    )
    return with_label(assignments, segment_profile(assignments))


def label_by_new_segments(
    release: Release, customers: DataFrame, segments: int, seed: int
) -> DataFrame:
    """Fit segments on materialised ``customers``, write them to ``release`` and label each customer."""
    _, [fit] = fit_kmeans(
        materialize(customers.select(*rfm.MEASURES)), [segments], seed
    )
    profile = segment_profile(fit.to_table(release.spark), weight="customers")
    centres = fit.centres.to_table(release.spark)
    release.write_all({"cluster_profile": profile, SAVED_CENTRES.file_name: centres})
    labelled = with_label(fit.centres.assign(customers), profile)
    return labelled.withColumn("cluster_no", F.expr("int(cluster_id)"))


def _salt_by_customer(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join transactions to the labels of materialised ``customers``, salting the key to handle skew.

    Each customer's rows are split into enough salt buckets (``parts``) for each to fit in one task.
    The result is partitioned by customer ID and salt (``part``).
    """
    num_salts_expr = f"ceil(frequency / {TRANSACTIONS_PER_TASK}) AS parts"
    labels = customers.selectExpr("customer_id", LABEL, num_salts_expr)
    join_keys = ["customer_id", "part"]
    num_transactions, num_skewed_customers = customers.selectExpr(
        sum_or_zero("frequency"), f"count_if(frequency > {TRANSACTIONS_PER_TASK})"
    ).first()
    num_partitions = compute_num_partitions(
        customers.sparkSession, num_transactions, TRANSACTIONS_PER_TASK
    )

    skewed_customers = broadcast_if_small(
        labels.where("parts > 1").drop(LABEL), num_skewed_customers
    )
    salt = F.expr("pmod(xxhash64(transaction_id, start_time), coalesce(parts, 1))")
    salted = (
        transactions.join(skewed_customers, "customer_id", "left")
        .withColumn("part", salt)
        .drop("parts")
    )
    replicated_labels = labels.selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    )
    replicated_labels = replicated_labels.repartition(num_partitions, *join_keys).hint(
        "shuffle_hash"
    )
    return salted.repartition(num_partitions, *join_keys).join(
        replicated_labels, join_keys
    )


def _read_customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    return rfm.customers_with_recency(read_transactions(spark, source))
