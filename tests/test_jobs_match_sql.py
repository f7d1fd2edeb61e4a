"""Tests that every job with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from riskweave.cli import discover_jobs
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()


def statement_of(name: str) -> str | None:
    sql_module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", list(filter(statement_of, JOBS)))
def test_job_matches_reference_sql(spark, request, name, tables):
    source = request.getfixturevalue(tables)
    assert_same_rows(JOBS[name](spark, source), run_sql(statement_of(name), source))


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize(
    "name",
    [
        "incremental_customer_aggregates",
        "transaction_one_hot",
        "customer_feature_table",
        "numeric_summary_by_category",
        "feature_correlations",
        "processed_dataset_saved_clusters",
        "woe_table",
        "stratified_folds",
        "roc_auc_model_choice",
        "roc_curve_points",
        "score_request_batch",
        "explain_forest_replies",
    ],
)
def test_large_table_code_paths_match_reference_sql(spark, odd_tables, name):
    assert_same_rows(
        JOBS[name](spark, odd_tables), run_sql(statement_of(name), odd_tables)
    )
