"""Streaming jobs for incoming export lines and transactions."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import aggregate, resolve_output_path
from riskweave.functions.numbers import spread, sum_or_zero
from riskweave.functions.records import records
from riskweave.models import store
from riskweave.models.scorers import validate_model_inputs
from riskweave.operators import export_records, rfm
from riskweave.operators.customer_features import build_customer_features
from riskweave.operators.customer_totals import STATISTICS
from riskweave.operators.profiling import numeric_columns
from riskweave.plans.scoring import score_customers
from riskweave.schemas import REQUEST_FEATURES, built_name
from riskweave.sources import files
from riskweave.sources.tables import EXPORT_LINES, TRANSACTIONS
from riskweave.streaming.sinks import upsert_stream, run_stream


def stream_export_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest export lines exactly once and return a summary by file and status.

    Appends to ``<output>/lines``, where partition ``outcome=accepted`` holds the typed transactions
    and ``outcome=quarantined`` the rejected lines. One sink writes both, so they stay consistent.
    """
    output = resolve_output_path(spark, output)
    validated_df = export_records.validate_lines(EXPORT_LINES.stream(spark, source))
    writer = validated_df.writeStream.format("parquet").partitionBy("outcome")
    run_stream(spark, writer.option("path", f"{output}/lines"), output, every)
    return aggregate(
        spark.read.schema(validated_df.schema).parquet(f"{output}/lines"),
        ["file_name", "status"],
        line_count="count(*)",
        value_sum=f"if(status = 'ok', {sum_or_zero('txn_value')}, NULL)",
        latest_start="max(start_time)",
    )


def stream_customer_rfm(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value.

    Recency changes daily for every customer, so it is computed at read time. The ``activity`` table
    has an extra row for transactions with a null customer ID, as they also advance the reference date.
    """
    activity_df = aggregate(
        TRANSACTIONS.stream(spark, source), ["customer_id"], **rfm.ACTIVITY_AGGREGATES
    )
    keyed_df = activity_df.withColumn("key", F.struct("customer_id"))
    stored_df = upsert_stream(keyed_df, "activity", "key", output, every)
    customers_df = rfm.with_recency(stored_df, stored_df.select("last_start"))
    return customers_df.select("customer_id", "last_start", *rfm.MEASURES)


def stream_customer_rescoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rescore customers as their transactions arrive and upsert the results into ``scores``.

    The state tracks counts for the categories used by the initial model and the request schema.
    A restart may use a different model, but fails if that model needs other categories, since
    their historical counts are unavailable.
    """
    output = resolve_output_path(spark, output)
    scorer = store.try_load_model(spark, model or source)
    feature_names = _features_in_state(spark, output, scorer.features if scorer else ())
    if scorer:
        validate_model_inputs(scorer, feature_names)
    features = build_customer_features(
        TRANSACTIONS.stream(spark, source), feature_names
    )
    return upsert_stream(
        features.rows,
        "scores",
        "customer_id",
        output,
        every,
        changes=lambda batch_df, _: score_customers(
            scorer, features.with_rows(batch_df)
        ),
    )


def stream_daily_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily row counts, null counts and summary statistics for numeric columns."""
    transaction_stream = TRANSACTIONS.stream(spark, source)
    profiles_expr = records(
        {
            "column_name": f"'{column}'",
            "total_rows": "count(*)",
            "null_count": f"count(*) - count({column})",
            **spread(column),
        }
        for column in numeric_columns(transaction_stream)
    )
    daily_df = aggregate(
        transaction_stream,
        [F.expr("date(start_time) AS txn_date")],
        profiles=profiles_expr,
    )
    keyed_df = daily_df.selectExpr("txn_date", "inline(profiles)").withColumn(
        "key", F.struct("txn_date", "column_name")
    )
    return upsert_stream(keyed_df, "daily_profile", "key", output, every).drop("key")


def _features_in_state(
    spark: SparkSession, output: str, wanted: Sequence[str]
) -> list[str]:
    """Return the features tracked by the stream at ``output``; the list is fixed on the first run."""
    path = f"{output}/features.json"
    if not files.exists(spark, path):
        feature_names = dict.fromkeys(
            map(built_name, (*STATISTICS, *REQUEST_FEATURES, *wanted))
        )
        files.create_text_atomically(spark, path, json.dumps(list(feature_names)))
    return json.loads(files.read_text(spark, path))
