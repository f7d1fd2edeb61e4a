"""Compute customer recency, frequency and monetary value (RFM), current and at past month ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, collect_bounded, create_single_partition_df
from riskweave.functions.numbers import sum_or_zero
from riskweave.functions.times import recency_days, start_of_month

MEASURES = ("recency", "frequency", "monetary")
# Latest start time, row count and total value. All support partial aggregation before the shuffle.
ACTIVITY_AGGREGATES = {
    "last_start": "max(start_time)",
    "frequency": "count(*)",
    "monetary": sum_or_zero("txn_value"),
}
_RECENCY_EXPR = f"{recency_days('last_start', 'latest')} AS recency"
_MONTHS_IN_CALENDAR = 12 * 9999


def with_recency(activity_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
    """Add recency as of one day after the latest of ``timestamps_df``; drop null customer IDs."""
    max_timestamp = timestamps_df.toDF("time").selectExpr("max(time)").scalar()
    customers_df = activity_df.where("customer_id IS NOT NULL").withColumn(
        "latest", max_timestamp
    )
    return customers_df.selectExpr("* EXCEPT (latest)", _RECENCY_EXPR)


def customer_rfm(transactions_df: DataFrame) -> DataFrame:
    """Compute RFM per customer. Rows with no customer ID still count towards the reference time."""
    return _rfm_from_activity(
        aggregate(transactions_df, ["customer_id"], **ACTIVITY_AGGREGATES),
        transactions_df,
    )


def customers_with_recency(transactions_df: DataFrame) -> DataFrame:
    """Return the rows of ``customer_rfm`` that have a non-null recency, and so can be clustered."""
    activity_df = aggregate(transactions_df, ["customer_id"], **ACTIVITY_AGGREGATES)
    return _rfm_from_activity(
        activity_df.where("last_start IS NOT NULL"), transactions_df
    )


def monthly_snapshots(transactions_df: DataFrame) -> DataFrame:
    """Compute each customer's RFM at every month end since their first, indexed by ``snapshot``.

    Transactions are aggregated once per customer and month. The running totals are then
    forward-filled over inactive months, so transactions are not duplicated per snapshot.
    """
    dated_df = transactions_df.where("start_time IS NOT NULL")
    dated_df = dated_df.selectExpr(
        "*", f"{start_of_month('start_time')} AS snapshot_month"
    )
    month_ends = aggregate(dated_df, ["snapshot_month"], latest="max(start_time)")
    month_ends = sorted(collect_bounded(month_ends, _MONTHS_IN_CALENDAR, "months"))
    months_df = create_single_partition_df(
        transactions_df.sparkSession,
        ((snapshot, *month_end) for snapshot, month_end in enumerate(month_ends)),
        "snapshot int, snapshot_month date, latest timestamp_ntz",
    )

    # Each window partition has one row per active month, regardless of transaction volume.
    window = "OVER (PARTITION BY customer_id ORDER BY snapshot)"
    intervals_df = (
        aggregate(dated_df, ["customer_id", "snapshot_month"], **ACTIVITY_AGGREGATES)
        .where("customer_id IS NOT NULL")
        .join(F.broadcast(months_df), "snapshot_month")
        .selectExpr(
            "customer_id",
            "last_start",
            f"sum(frequency) {window} AS frequency",
            f"sum(monetary) {window} AS monetary",
            "snapshot AS active",
            f"lead(snapshot, 1, {len(month_ends)}) {window} AS next_active",
        )
    )
    return (
        intervals_df.selectExpr(
            "*", "explode(sequence(active, next_active - 1)) AS snapshot"
        )
        .join(F.broadcast(months_df), "snapshot")
        .selectExpr(
            "snapshot",
            "snapshot_month",
            "customer_id",
            _RECENCY_EXPR,
            "frequency",
            "monetary",
        )
    )


def _rfm_from_activity(activity_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    customers_df = with_recency(activity_df, transactions_df.select("start_time"))
    return customers_df.select("customer_id", *MEASURES)
