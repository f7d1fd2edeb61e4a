"""Streaming jobs for incoming scoring requests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import aggregate
from riskweave.functions.times import start_of_hour
from riskweave.models import store
from riskweave.models.scorers import Scorer, score_requests
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.requests import to_feature_set, deduplicate_requests
from riskweave.schemas import LABEL, REQUEST_FEATURES
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.tables import REQUESTS
from riskweave.streaming.sinks import upsert_stream

_HOURLY_SUMS = {
    "requests": "count(*)",
    "failed": "count(error)",
    "high_risk": f"count_if({LABEL} = 1)",
    "probability_sum": "sum(if(error IS NULL, risk_probability, 0))",
}


def score_request_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming requests and append each to ``replies`` exactly once, even across restarts."""
    scorer = store.try_load_model(spark, model or source, REQUEST_FEATURES)
    return upsert_stream(
        parse_new_requests(REQUESTS.stream(spark, source)),
        "replies",
        "request_id",
        output,
        every,
        changes=lambda batch_df, _: score_request_batch(scorer, batch_df),
        action="insert",
    )


def stream_request_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track hourly scoring metrics: request volume, failures and predicted risk."""
    scorer = store.try_load_model(spark, model or source, REQUEST_FEATURES)

    def merge_hourly_totals(batch_df: DataFrame, tables: KeyedTables) -> DataFrame:
        hour_start = F.expr(f"{start_of_hour('received_at')} AS hour_start")
        hourly_df = aggregate(
            score_request_batch(scorer, batch_df), [hour_start], **_HOURLY_SUMS
        )
        if not tables.has("hours"):
            return hourly_df
        joined_df = hourly_df.alias("new").join(
            tables.read("hours").alias("old"), "hour_start", "left"
        )
        sum_exprs = (
            f"new.{name} + coalesce(old.{name}, 0) AS {name}" for name in _HOURLY_SUMS
        )
        return joined_df.selectExpr("hour_start", *sum_exprs)

    request_stream = parse_new_requests(REQUESTS.stream(spark, source))
    return upsert_stream(
        request_stream, "hours", "hour_start", output, every, merge_hourly_totals
    ).selectExpr(
        "* EXCEPT (probability_sum)",
        "try_divide(probability_sum, requests - failed) AS mean_probability",
    )


def parse_new_requests(stream: DataFrame) -> DataFrame:
    """Parse requests and deduplicate them by ID. Parsing first avoids shuffling the raw bodies."""
    return deduplicate_by_request_id(to_feature_set(stream).rows)


def deduplicate_by_request_id(stream: DataFrame) -> DataFrame:
    """Drop rows of ``stream`` whose ``request_id`` has already been seen."""
    return deduplicate_requests(
        stream.mapInArrow(_drop_local_duplicates, stream.schema)
    )


def score_request_batch(model: Scorer | None, parsed_df: DataFrame) -> DataFrame:
    """Score a micro-batch of requests from ``parse_new_requests``."""
    replies_df = score_requests(model, FeatureSet(parsed_df, REQUEST_FEATURES))
    return replies_df.select(
        "request_id", "received_at", LABEL, "risk_probability", "error"
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch to limit skew from retry storms.

    Streaming ``dropDuplicates`` shuffles all copies of a request to a single task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
