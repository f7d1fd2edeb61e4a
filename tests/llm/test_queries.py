"""Test queries against their reference SQL, and run every query on an empty corpus."""

import inspect

import pytest

from riskweave.llm import queries, queries_sql
from riskweave.llm.corpus import DOCUMENTS
from tests.support import assert_same_rows, run_sql, write_table

QUERIES = [
    name
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries_sql, name.upper())]
)
def test_query_matches_reference_sql(spark, corpus, name):
    expected = run_sql(getattr(queries_sql, name.upper()), corpus)
    assert_same_rows(getattr(queries, name)(spark, corpus), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_corpus(spark, tmp_path, name):
    assert (
        getattr(queries, name)(spark, write_table(tmp_path, DOCUMENTS, [])).collect()
        == []
    )
