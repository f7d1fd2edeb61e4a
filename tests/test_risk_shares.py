"""Tests for risk shares by category when transactions span many partitions."""

import pytest

from riskweave.plans import labels, labels_sql
from tests.support import assert_same_rows, run_sql


def test_customer_split_across_partitions_is_counted_once(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(labels, "TRANSACTIONS_PER_TASK", 2)
    monkeypatch.setattr("riskweave.execution.MAX_TASKS", 5)
    expected = run_sql(labels_sql.RISK_SHARE_BY_CATEGORY, odd_tables)
    assert_same_rows(labels.risk_share_by_category(spark, odd_tables), expected)


@pytest.mark.usefixtures("many_partitions")
def test_per_customer_aggregation_reuses_explicit_partitioning(
    spark, odd_tables, capsys
):
    labels.risk_share_by_category(spark, odd_tables).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    customer_shuffles = [line for line in shuffles if "customer_id" in line]
    assert customer_shuffles
    assert all("REPARTITION_BY_NUM" in line for line in customer_shuffles)
