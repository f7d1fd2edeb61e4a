"""Ingestion jobs: parse the CSV export, merge daily deliveries and refresh customer statistics."""

import hashlib
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import (
    collect_bounded,
    materialize,
    resolve_output_path,
    create_single_partition_df,
)
from riskweave.operators import export_records, versions
from riskweave.operators.customer_totals import (
    merge_totals,
    statistics,
    aggregate_totals,
)
from riskweave.operators.prefilter import FILTER_CAPACITY, bloom_semi_join
from riskweave.schemas import EXPORT_RECORD
from riskweave.sources import files
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.releases import Release, publish
from riskweave.sources.tables import TRANSACTIONS, read_export_lines

_DAYS_IN_CALENDAR = date.max.toordinal()
_KEYS = {
    "transactions": "transaction_id",
    "applied_files": "version",
    "monthly_totals": "month",
    "customer_totals": "customer_id",
}


def ingest_transaction_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV export into typed records and quarantine invalid lines.

    Publishes ``lines``, with typed transactions in the ``outcome=accepted`` partition and invalid
    lines in ``outcome=quarantined``. Returns each line's status and typed fields.
    """
    with publish(spark, output) as release:
        lines = write_validated_export(release, source)
    return lines.where("outcome != 'skipped'").select(
        "line_id", "status", *EXPORT_RECORD.names
    )


def merge_transaction_deliveries(
    spark: SparkSession, source: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert daily deliveries into a table holding the latest version of each transaction.

    Only new or modified files are read. Deliveries are committed in ``runs`` groups, so a failure
    loses at most one group's work. The merge is idempotent, and gives the same result if deliveries
    arrive in parts or out of order.
    """
    tables = KeyedTables(spark, resolve_output_path(spark, output), _KEYS)
    with_totals = tables.has("customer_totals")
    _merge_new_files(spark, source, tables, runs, with_totals)
    return tables.read("transactions").select(*versions.COLUMNS)


def incremental_customer_aggregates(
    spark: SparkSession, source: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally refresh customer statistics from unprocessed deliveries, in ``runs`` groups.

    Totals are stored per customer and load month, and new transactions are added to them. Min and
    max are not invertible, so corrections are handled by recomputing only the affected months.
    Transactions, totals and the log of applied files are committed atomically.
    """
    tables = KeyedTables(spark, resolve_output_path(spark, output), _KEYS)
    _merge_new_files(spark, source, tables, runs, with_totals=True)
    return statistics(tables.read("customer_totals"))


def write_validated_export(release: Release, source: str) -> DataFrame:
    """Validate the export lines at ``source`` and write them to ``release``, partitioned by outcome."""
    validated_lines = export_records.validate_lines(
        read_export_lines(release.spark, source)
    )
    return release.write("lines", validated_lines, partition_by=["outcome"])


def _merge_new_files(
    spark: SparkSession, source: str, tables: KeyedTables, runs: int, with_totals: bool
) -> None:
    """Merge files not yet in ``applied_files`` and optionally refresh the customer totals.

    The final commit records the files in ``applied_files``. Earlier commits checkpoint the
    completed load dates; the checkpoint is only valid while the set of pending files is unchanged.
    """
    pending_files = files.list_data_files(spark, TRANSACTIONS.path(source))
    if tables.has("applied_files"):
        pending_files = pending_files.join(
            tables.read("applied_files"), "version", "anti"
        )
    pending_files = sorted(pending_files.select("path", "version").collect())
    if not pending_files and tables.has(
        "customer_totals" if with_totals else "transactions"
    ):
        return
    paths = (files.escape_glob(file.path) for file in pending_files)
    reader = spark.read.schema(TRANSACTIONS.schema)
    if any("/load_date=" in file.path for file in pending_files):
        reader = reader.option("basePath", TRANSACTIONS.path(source))
    transactions = reader.parquet(*paths)

    batch_id = hashlib.sha256(repr(pending_files).encode()).hexdigest()
    completed_days = (
        tables.progress["days"] if tables.progress.get("batch") == batch_id else []
    )
    row_counts = transactions.groupBy("load_date").count()
    row_counts = dict(collect_bounded(row_counts, _DAYS_IN_CALENDAR, "deliveries"))
    pending_days = sorted(day for day in row_counts if str(day) not in completed_days)
    days_per_run = max(math.ceil(len(pending_days) / runs), 1)
    day_groups = [
        pending_days[start : start + days_per_run]
        for start in range(0, len(pending_days) or 1, days_per_run)
    ]
    for days in day_groups:
        completed_days = [*completed_days, *map(str, days)]
        incoming = transactions.where(F.col("load_date").isin(days))
        existing = tables.read("transactions") if tables.has("transactions") else None
        if (
            existing is not None
            and sum(row_counts[day] for day in days) <= FILTER_CAPACITY
        ):
            existing = bloom_semi_join(existing, incoming, "transaction_id")
        changes = versions.compute_upserts(
            incoming, existing, earliest=min(days, default=date.max)
        )
        with tables.commit({"batch": batch_id, "days": completed_days}):
            # Sort by load date so date filters can skip data using Parquet statistics.
            changes = tables.upsert(
                "transactions", changes.sortWithinPartitions("load_date")
            )
            if with_totals:
                _refresh_totals(tables, changes)
            if days is day_groups[-1]:
                applied_files = create_single_partition_df(
                    spark, pending_files, "path string, version string"
                )
                tables.upsert(
                    "applied_files", applied_files.withColumn("action", F.lit("insert"))
                )


def _refresh_totals(tables: KeyedTables, changes: DataFrame) -> None:
    """Update the monthly and customer totals to reflect newly upserted transactions."""
    action = F.expr("if(row_count IS NULL, 'delete', 'update')")
    if tables.has("monthly_totals"):
        monthly_updates = _changed_monthly_totals(tables, changes)
    else:
        monthly_updates = aggregate_totals(
            _with_month_key(tables.read("transactions")), ["month"]
        )
    monthly_updates = tables.upsert(
        "monthly_totals", monthly_updates.withColumn("action", action)
    )

    affected_customers = monthly_updates.select("month.customer_id").distinct()
    monthly_totals = tables.read("monthly_totals").select("month.customer_id", "*")
    merged_totals = merge_totals(
        bloom_semi_join(monthly_totals, affected_customers, "customer_id"),
        "customer_id",
    )
    customer_updates = affected_customers.join(merged_totals, "customer_id", "left")
    tables.upsert("customer_totals", customer_updates.withColumn("action", action))


def _changed_monthly_totals(tables: KeyedTables, changes: DataFrame) -> DataFrame:
    """Return updated totals for each affected customer-month, with null totals if no rows remain."""
    updates = changes.where("action = 'update'")
    previous_keys = updates.select("previous_customer_id", "previous_load_date")
    affected_keys = updates.select("customer_id", "load_date").union(previous_keys)
    stale_months = materialize(
        _with_month_key(affected_keys).select("month").distinct()
    )

    month_starts = collect_bounded(
        stale_months.select("month.first_day").distinct(), _DAYS_IN_CALENDAR, "months"
    )
    date_predicates = (
        f"load_date BETWEEN DATE '{day}' AND last_day(DATE '{day}')"
        for [day] in month_starts
    )
    transactions = _with_month_key(
        tables.read("transactions").where(" OR ".join(date_predicates) or "false")
    )
    recomputed_totals = stale_months.join(
        aggregate_totals(
            bloom_semi_join(transactions, stale_months, "month"), ["month"]
        ),
        "month",
        "left",
    )

    deltas = materialize(
        aggregate_totals(_with_month_key(changes), ["month"]).join(
            stale_months, "month", "anti"
        )
    )
    existing_totals = bloom_semi_join(tables.read("monthly_totals"), deltas, "month")
    merged_totals = merge_totals(
        deltas.unionByName(existing_totals.join(deltas, "month", "semi")), "month"
    )
    return recomputed_totals.unionByName(merged_totals)


def _with_month_key(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null customer ID and add ``month``, a key of customer ID and load month."""
    month_key_expr = (
        "struct(customer_id, trunc(load_date, 'month') AS first_day) AS month"
    )
    return transactions.where("customer_id IS NOT NULL").selectExpr("*", month_key_expr)
