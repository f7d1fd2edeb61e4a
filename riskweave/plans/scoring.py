"""Validate and score requests, or score customers directly from transactions.

In these jobs, ``model`` is the path of the saved model and defaults to ``source``.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.errors import ModelUnavailableError
from riskweave.execution import (
    aggregate,
    resolve_output_path,
    create_single_partition_df,
)
from riskweave.models import store
from riskweave.models.scorers import POINTS_AT_EVEN_ODDS, Scorer, score_requests, points
from riskweave.operators import requests
from riskweave.operators.customer_features import (
    build_customer_features,
    round_features,
)
from riskweave.operators.feature_set import FeatureSet
from riskweave.plans import training
from riskweave.schemas import LABEL, REQUEST_FEATURES
from riskweave.sources.releases import publish
from riskweave.sources.tables import (
    REQUESTS,
    read_labelled,
    read_requests,
    read_transactions,
)

log = logging.getLogger(__name__)

_REPLY = ("request_id", LABEL, "risk_probability", "error")


def score_request_batch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return one response per request, with a risk label and probability or an error.

    Publishes ``replies``. Invalid requests and missing or corrupt models do not fail the job.
    Storage errors and models that need non-request features do, leaving earlier output intact.
    """
    scorer = store.try_load_model(spark, model or source, REQUEST_FEATURES)
    return _score_and_publish_requests(spark, source, output, scorer)


def explain_forest_replies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Decompose each valid request's risk into the forest's baseline and feature contributions.

    The change in risk at each split is attributed to the split feature. Publishes ``explanations``,
    which is empty if no model is available.
    """
    valid_requests = requests.valid_requests(read_requests(spark, source))
    try:
        explanations = store.load_forest(spark, model or source).explain(valid_requests)
    except ModelUnavailableError as error:
        log.error("%s", error)
        schema = (
            "request_id long, feature string, feature_value double, contribution double"
        )
        explanations = create_single_partition_df(spark, [], schema)
    with publish(spark, output) as release:
        return release.write("explanations", explanations)


def validate_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON requests into a typed table and quarantine the invalid ones.

    Publishes ``requests``, with valid requests in the ``outcome=accepted`` partition and invalid
    ones, including their body and error, in ``outcome=quarantined``.
    """
    parsed = requests.typed_requests(read_requests(spark, source))
    outcome = F.expr("if(error IS NULL, 'accepted', 'quarantined')")
    with publish(spark, output) as release:
        published = release.write(
            "requests", parsed.withColumn("outcome", outcome), ["outcome"]
        )
    return published.selectExpr(
        "request_id", "error IS NULL AS is_valid", "error", *REQUEST_FEATURES
    )


def request_error_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count validation errors by field and error type, so that callers can fix their requests."""
    return aggregate(
        requests.explode_field_errors(read_requests(spark, source)),
        ["field", "problem"],
        requests="count(*)",
        first_seen="min(received_at)",
        last_seen="max(received_at)",
    )


def scorecard_credit_scores(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Score requests with the saved scorecard, returning a probability, label and credit score.

    The score is 600 points at even odds and rises by 20 each time the odds of high risk halve.
    """
    scorecard = store.load_scorecard(spark, model or source)
    responses = score_requests(
        scorecard, requests.to_feature_set(read_requests(spark, source))
    )
    credit_score = (
        f"if(error IS NULL, {POINTS_AT_EVEN_ODDS} + {points('log_odds')}, NULL)"
    )
    return requests.deduplicate_requests(responses).selectExpr(
        "request_id",
        LABEL,
        "risk_probability",
        f"{credit_score} AS credit_score",
        "error",
    )


def scorecard_risk_factors(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return the top three risk-increasing features for each scorecard decision."""
    scorecard = store.load_scorecard(spark, model or source)
    return scorecard.risk_factors(requests.valid_requests(read_requests(spark, source)))


def scorecard_points_table(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return the saved scorecard's points and labelled customer count per bin, for auditing.

    A credit score is the sum of the points for a customer's bins and the ``intercept`` row. The
    outer edges are null because those bins are unbounded.
    """
    return store.load_scorecard(spark, model or source).points_table(
        read_labelled(spark, source)
    )


def score_customers_from_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score all customers directly from their transactions and publish ``scores``.

    Computes only the features that the model was trained on.
    """
    scorer = store.try_load_model(spark, model or source)
    feature_names = scorer.features if scorer else ()
    scores = score_customers(
        scorer, build_customer_features(read_transactions(spark, source), feature_names)
    )
    with publish(spark, output) as release:
        return release.write("scores", scores.drop("last_start"))


def retrain_and_score_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refit the scorecard on the request features, then reload it and score the requests.

    Publishes the scorecard under ``<output>/model`` and the responses under ``<output>/replies``.
    """
    output = resolve_output_path(spark, output)
    with publish(spark, f"{output}/model") as release:
        training.train_and_save_scorecard(
            release, read_labelled(spark, source, REQUEST_FEATURES)
        )
    return _score_and_publish_requests(
        spark, source, f"{output}/replies", store.load_model(spark, release.location)
    )


def serve_newly_trained_forest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune a random forest on the request features, then reload it and score the requests.

    Publishes the forest and its feature encoding under ``<output>/model``, and the responses under
    ``<output>/replies``.
    """
    output = resolve_output_path(spark, output)
    table = training.encode_with_folds(read_labelled(spark, source, REQUEST_FEATURES))
    with publish(spark, f"{output}/model") as release:
        training.tune_and_save_forest(release, table)
    return _score_and_publish_requests(
        spark, source, f"{output}/replies", store.load_model(spark, release.location)
    )


def score_request_bodies(
    spark: SparkSession, model: Scorer | None, bodies: Iterable[str]
) -> DataFrame:
    """Score a small in-memory batch of JSON requests without writing output. IDs start at 0."""
    raw_requests = create_single_partition_df(
        spark, ((i, None, body) for i, body in enumerate(bodies)), REQUESTS.schema
    )
    return score_requests(model, requests.to_feature_set(raw_requests)).select(*_REPLY)


def score_customers(model: Scorer | None, customers: FeatureSet) -> DataFrame:
    """Score the output of ``build_customer_features``. Scores are -1 if ``model`` is None."""
    return score_requests(model, round_features(customers)).selectExpr(
        "customer_id",
        "frequency AS transaction_count",
        "last_start",
        "risk_probability",
        LABEL,
    )


def _score_and_publish_requests(
    spark: SparkSession, source: str, output: str | None, model: Scorer | None
) -> DataFrame:
    responses = score_requests(
        model, requests.to_feature_set(read_requests(spark, source))
    )
    with publish(spark, output) as release:
        published = release.write(
            "replies", requests.deduplicate_requests(responses.select(*_REPLY))
        )
    [(total, failed)] = published.selectExpr("count(*)", "count(error)").collect()
    log.info(
        "Answered %d requests: %d succeeded, %d failed", total, total - failed, failed
    )
    return published
