"""Tests for scoring with missing, corrupt and newly trained models."""

import logging
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException

from riskweave.errors import ModelUnavailableError, TooLargeError
from riskweave.models import store
from riskweave.plans import evaluation, evaluation_sql, scoring, scoring_sql
from riskweave.schemas import LABEL, LOGISTIC_REGRESSION
from riskweave.sources import tables
from riskweave.sources.releases import get_current_release
from riskweave.streaming import requests as request_streams
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    read_table,
    run_sql,
    write_table,
)


@pytest.fixture(scope="module")
def rootless_tables(odd_tables, tmp_path_factory):
    directory = tmp_path_factory.mktemp("rootless")
    for path in Path(odd_tables).iterdir():
        if path.name != tables.SAVED_FOREST.file_name:
            (directory / path.name).symlink_to(path)
    nodes = [node for node in awkward_tables.forest_nodes() if node["node_path"] != "T"]
    return write_table(directory, tables.SAVED_FOREST, nodes)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (scoring.score_request_batch, scoring_sql),
        (scoring.score_customers_from_transactions, scoring_sql),
        (scoring.explain_forest_replies, scoring_sql),
        (evaluation.backtest_saved_models, evaluation_sql),
    ],
)
def test_forest_without_root_nodes_is_treated_as_not_loaded(
    spark, rootless_tables, job, sql
):
    expected = run_sql(getattr(sql, job.__name__.upper()), rootless_tables)
    assert_same_rows(job(spark, rootless_tables), expected)


def test_in_memory_request_scoring_matches_batch_scoring(spark, odd_tables):
    bodies = [awkward_tables.request_body(seed) for seed in range(3)]
    responses = scoring.score_request_bodies(
        spark, store.load_model(spark, odd_tables), bodies
    )
    expected = run_sql(
        f"{scoring_sql.SCORE_REQUEST_BATCH} WHERE request_id < 3", odd_tables
    )
    assert_same_rows(responses, expected)


def test_missing_model_is_logged_and_returns_error_responses(
    spark, odd_tables, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "riskweave"):
        responses = scoring.score_request_batch(
            spark, odd_tables, model=str(tmp_path)
        ).collect()
    assert {response[1:3] for response in responses} == {(-1, -1.0)}
    assert {"Model not loaded", "malformed"} < {
        response.error for response in responses
    }
    assert "No usable random_forest" in caplog.text
    assert f"0 succeeded, {len(responses)} failed" in caplog.text


@pytest.mark.parametrize(
    ("faults", "error"),
    [
        (
            {
                "models.forest.MAX_BROADCAST_NODES": 0,
                "models.forest.MAX_CROWN_NODES": 1,
            },
            TooLargeError,
        ),
        ({"models.store.Forest": Mock(side_effect=OSError("unreachable"))}, OSError),
        (
            {
                "models.store.Forest": Mock(
                    side_effect=PySparkException("executor lost")
                )
            },
            PySparkException,
        ),
    ],
)
def test_size_and_storage_errors_fail_the_job_before_writing_responses(
    spark, odd_tables, tmp_path, monkeypatch, faults, error
):
    batch_output = str(tmp_path / "batch")
    stream_output = str(tmp_path / "stream")
    responses_df = scoring.score_request_batch(spark, odd_tables, batch_output)
    with monkeypatch.context() as patch:
        for name, value in faults.items():
            patch.setattr(f"riskweave.{name}", value)
        with pytest.raises(error):
            scoring.score_request_batch(spark, odd_tables, batch_output)
        with pytest.raises(error):
            request_streams.score_request_stream(spark, odd_tables, stream_output)
        with pytest.raises(error):
            evaluation.backtest_saved_models(spark, odd_tables)
    assert get_current_release(spark, batch_output).number == 1
    restarted_df = request_streams.score_request_stream(
        spark, odd_tables, stream_output
    )
    assert_same_rows(restarted_df.drop("received_at"), responses_df)


def test_credit_scores_can_be_recomputed_from_the_points_table(spark, tiny_tables):
    points_table = scoring.scorecard_points_table(spark, tiny_tables).toPandas()
    points_table = points_table.fillna({"lower_edge": -np.inf, "upper_edge": np.inf})
    valid_requests = (
        scoring.validate_requests(spark, tiny_tables).where("is_valid").toPandas()
    )
    scores = scoring.scorecard_credit_scores(spark, tiny_tables).toPandas()
    scored = valid_requests.merge(scores, on="request_id").assign(intercept=0)
    recomputed_scores = sum(
        row.points
        * scored[row.feature].between(row.lower_edge, row.upper_edge, "right")
        for row in points_table.itertuples()
    )
    assert recomputed_scores.to_numpy() == pytest.approx(scored.credit_score.to_numpy())


def test_contributions_sum_to_the_risk_probability(spark, tiny_tables):
    contributions = (
        scoring.explain_forest_replies(spark, tiny_tables)
        .toPandas()
        .groupby("request_id")
    )
    responses_df = scoring.score_request_batch(spark, tiny_tables).where(
        "error IS NULL"
    )
    expected = dict(responses_df.select("request_id", "risk_probability").collect())
    assert set(contributions.size()) == {36}
    assert contributions.contribution.sum().to_dict() == pytest.approx(
        expected, abs=1e-10
    )


def test_retrained_scorecard_predictions_match_its_saved_tables(
    spark, tiny_tables, tmp_path
):
    responses_df = scoring.retrain_and_score_requests(spark, tiny_tables, str(tmp_path))
    requests = run_sql(scoring_sql.VALIDATE_REQUESTS, tiny_tables)
    validation_columns = ["request_id", "error"]
    assert_same_rows(
        responses_df.select(validation_columns), requests.select(validation_columns)
    )

    model_path = get_current_release(spark, str(tmp_path / "model")).path(
        LOGISTIC_REGRESSION
    )
    weights = (
        read_table(model_path, tables.SAVED_WEIGHTS)
        .to_pandas()
        .set_index("feature")
        .weight
    )
    bins = (
        read_table(model_path, tables.SAVED_BINS).to_pandas().sort_values("upper_edge")
    )
    scored = (
        requests.to_pandas()
        .query("is_valid")
        .merge(responses_df.toPandas(), on="request_id")
    )
    log_odds = weights["intercept"] + sum(
        weights[feature]
        * feature_bins.woe.to_numpy()[
            np.searchsorted(feature_bins.upper_edge[:-1], scored[feature])
        ]
        for feature, feature_bins in bins.groupby("feature")
    )
    assert scored.risk_probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    assert (scored[LABEL] == (log_odds > 0)).all()

    # Deliberately corrupt the saved weights.
    next(Path(model_path).glob("saved_weights.parquet/*.parquet")).write_bytes(
        b"not parquet"
    )
    with pytest.raises(ModelUnavailableError):
        store.load_model(spark, str(tmp_path / "model"))


def test_newly_tuned_forest_ranks_requests_consistently_with_saved_forest(
    spark, sample_tables
):
    new_scores = (
        scoring.serve_newly_trained_forest(spark, sample_tables)
        .sort("request_id")
        .toPandas()
    )
    baseline = (
        run_sql(scoring_sql.SCORE_REQUEST_BATCH, sample_tables)
        .sort_by("request_id")
        .to_pandas()
    )
    assert new_scores[["request_id", "error"]].equals(baseline[["request_id", "error"]])
    is_valid = new_scores.error.isna()
    assert (new_scores.risk_probability[~is_valid] == -1).all()
    assert (
        pairwise_auc(baseline[LABEL][is_valid], new_scores.risk_probability[is_valid])
        > 0.9
    )
