"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from riskweave.models import store
from riskweave.models.scorers import score_requests
from riskweave.operators import requests
from riskweave.operators.customer_features import build_customer_features
from riskweave.plans import evaluation, features, training
from riskweave.schemas import REQUEST_FEATURES
from riskweave.sources.tables import REQUESTS, TRANSACTIONS


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def _count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}\b", plan, re.MULTILINE))


def test_rfm_prunes_unused_columns(spark, tiny_tables, plan_of):
    plan = plan_of(features.customer_rfm(spark, tiny_tables))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "customer_id:string,start_time:timestamp_ntz,txn_value:double",
        "start_time:timestamp_ntz",
    }
    assert _count_operators(plan, "Join") == 0


def test_model_features_use_one_shuffle_with_partial_aggregation(
    spark, tiny_tables, plan_of
):
    plan = plan_of(
        build_customer_features(
            TRANSACTIONS.read(spark, tiny_tables), REQUEST_FEATURES
        ).rows
    )
    assert (
        _count_operators(plan, "Exchange"),
        _count_operators(plan, "HashAggregate"),
    ) == (1, 2)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_folds_are_assigned_without_a_shuffle(spark, tiny_tables, plan_of):
    assert (
        _count_operators(
            plan_of(training.stratified_folds(spark, tiny_tables)), "Exchange"
        )
        == 0
    )


def test_requests_are_parsed_once_per_tier_and_scored_without_a_shuffle(
    spark, tiny_tables, plan_of
):
    parsed = requests.to_feature_set(REQUESTS.read(spark, tiny_tables))
    plan = plan_of(score_requests(store.load_model(spark, tiny_tables), parsed))
    assert (
        _count_operators(plan, "Exchange"),
        _count_operators(plan, "EvalPython"),
    ) == (0, 1)
    assert plan.count("from_json(") == 2


@pytest.mark.usefixtures("many_partitions")
def test_roc_curve_windows_are_partitioned_by_slice(spark, tiny_tables, plan_of):
    plan = plan_of(evaluation.roc_curve_points(spark, tiny_tables))
    windows = re.findall(r"windowspecdefinition\(([^(]*threshold[^(]*)", plan)
    assert windows
    assert all("_slice" in window for window in windows)
