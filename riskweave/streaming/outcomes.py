"""Evaluate the served model against outcomes reported weeks after its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import (
    aggregate,
    materialize,
    resolve_output_path,
    create_single_partition_df,
)
from riskweave.models import store
from riskweave.operators import metrics
from riskweave.operators.prefilter import bloom_semi_join
from riskweave.schemas import LABEL, REQUEST_FEATURES
from riskweave.sources.keyed import KeyedTables
from riskweave.sources.tables import REQUEST_OUTCOMES, REQUESTS
from riskweave.streaming.requests import (
    deduplicate_by_request_id,
    parse_new_requests,
    score_request_batch,
)
from riskweave.streaming.sinks import commit_batches

_KEYS = {
    "waiting": "request_id",
    "score_counts": "request_date",
    "days": "request_date",
}
_KNOWN = ("request_date", "prediction", "probability", "is_reported", "outcome")
_IS_JUDGED = "prediction >= 0 AND is_reported"
_COUNTS = {
    "requests": "count_if(is_new_request)",
    "failed": "count_if(is_new_request AND prediction < 0)",
    "positives": f"count_if({_IS_JUDGED} AND outcome = 1)",
    "negatives": f"count_if({_IS_JUDGED} AND outcome = 0)",
    "tp": "count_if(prediction = 1 AND outcome = 1)",
    "fp": "count_if(prediction = 1 AND outcome = 0)",
}


def stream_reply_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join replies to outcomes regardless of arrival order and update metrics per request date.

    ``waiting`` buffers unmatched replies and outcomes. Matched pairs are aggregated into
    ``score_counts`` by date and probability, and only the affected rows of ``days`` are recomputed.
    """
    scorer = store.try_load_model(spark, model or source, REQUEST_FEATURES)
    tables = KeyedTables(spark, resolve_output_path(spark, output), _KEYS)
    outcome_stream = REQUEST_OUTCOMES.stream(spark, source).select(
        "request_id", "outcome"
    )
    outcome_stream = deduplicate_by_request_id(outcome_stream).withColumn(
        "is_reported", F.lit(True)
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        replies_df = score_request_batch(
            scorer, batch_df.where("is_reported IS NULL")
        ).selectExpr(
            "request_id",
            "date(received_at) AS request_date",
            f"{LABEL} AS prediction",
            "round(risk_probability, 9) AS probability",
            "true AS is_new_request",
        )
        outcomes_df = batch_df.where("is_reported").select(outcome_stream.columns)
        merged_df = _match_replies_with_outcomes(
            tables,
            materialize(replies_df.unionByName(outcomes_df, allowMissingColumns=True)),
        )
        group_keys = ["request_date", F.expr("probability AS threshold")]
        counts_df = aggregate(
            merged_df.where("request_date IS NOT NULL"), group_keys, **_COUNTS
        )
        counts_df = tables.upsert(
            "score_counts", counts_df.withColumn("action", F.lit("insert"))
        )
        affected_df = tables.read("score_counts").join(
            counts_df, "request_date", "semi"
        )
        tables.upsert(
            "days", _daily_metrics(affected_df).withColumn("action", F.lit("update"))
        )

    request_stream = parse_new_requests(REQUESTS.stream(spark, source))
    commit_batches(
        request_stream.unionByName(outcome_stream, allowMissingColumns=True),
        tables,
        process_batch,
        every,
    )
    if not tables.has("days"):
        schema = ", ".join(
            ["request_date date, threshold double", *map("{} long".format, _COUNTS)]
        )
        return _daily_metrics(create_single_partition_df(spark, [], schema))
    return tables.read("days")


def _match_replies_with_outcomes(
    tables: KeyedTables, incoming_df: DataFrame
) -> DataFrame:
    """Merge new and buffered events into one row per incoming request, and update ``waiting``."""
    events_df = incoming_df.withColumn("is_stored", F.lit(False))
    if tables.has("waiting"):
        buffered_df = bloom_semi_join(tables.read("waiting"), incoming_df, "request_id")
        events_df = events_df.unionByName(
            buffered_df.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
    merge_exprs = {
        name: f"max({name})" for name in (*_KNOWN, "is_new_request", "is_stored")
    }
    merged_df = aggregate(
        events_df,
        ["request_id"],
        **merge_exprs,
        has_news="NOT min(is_stored)",
        halves="count(*)",
    )
    merged_df = materialize(merged_df.where("has_news"))
    changes_df = merged_df.where("is_stored OR halves = 1").selectExpr(
        "request_id", *_KNOWN, "if(is_stored, 'delete', 'insert') AS action"
    )
    tables.upsert("waiting", changes_df)
    return merged_df


def _daily_metrics(counts_df: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in _COUNTS}
    score_counts_df = aggregate(counts_df, ["request_date", "threshold"], **sum_exprs)
    total_exprs = {name: name for name in ("requests", "failed", "tp", "fp")}
    daily_df = metrics.roc_auc_from_counts(
        score_counts_df,
        ["request_date"],
        **total_exprs,
        tn="negatives - fp",
        fn="positives - tp",
    )
    return daily_df.selectExpr(
        *("request_date", "requests", "failed"),
        "requests - failed - positives - negatives AS unjudged",
        *("tp", "fp", "tn", "fn", *metrics.RATE_METRIC_EXPRS, "roc_auc"),
    )
