"""Tests that customer features shuffle few rows and are correct for any vocabulary size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.operators import sparse_features
from riskweave.operators.sparse_features import SparseFeatures
from riskweave.plans import evidence, features
from riskweave.schemas import CATEGORY_COLUMNS
from riskweave.sources.releases import Release, get_current_release
from riskweave.sources.tables import TRANSACTIONS
from tests.support import count_shuffled_rows, make_transaction, write_table

NUM_CUSTOMERS = 1_000


def make_purchases() -> list[dict]:
    """Build six transactions per customer, with 19 distinct category values overall."""
    return [
        make_transaction(
            n,
            f"C{n // 6}",
            provider_id=f"V{n % 3}",
            product_id=f"P{n % 7}",
            product_category=f"K{n % 5}",
            channel_id=f"H{n % 2}",
            pricing_strategy=n % 2,
        )
        for n in range(6 * NUM_CUSTOMERS)
    ]


def make_edge_case_purchases() -> list[dict]:
    """Build rows with null and empty IDs, near-identical values, duplicates and a customer without categories."""
    texts = ["a", "A", "a ", "", "é", "é", 'it\'s "${x}"\\\n\0', "\U0001f600", None]
    rows = [
        make_transaction(
            n, customer_id, product_id=text, channel_id=text, pricing_strategy=n % 3 - 1
        )
        for offset, customer_id in enumerate(["A", "a", "", None])
        for n, text in enumerate(texts[offset:])
    ]
    return [
        *rows,
        *rows[::2],
        make_transaction(0, "bare"),
        make_transaction(0, None, provider_id="unowned"),
    ]


def test_frequent_categories_add_no_shuffle_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sparse_features, "materialize", lambda df: df)
    transactions_df = TRANSACTIONS.read(
        spark, write_table(tmp_path, TRANSACTIONS, make_purchases())
    )
    assert count_shuffled_rows(SparseFeatures.of(transactions_df).rows) == NUM_CUSTOMERS


def test_only_rare_categories_are_shuffled_separately(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sparse_features, "materialize", lambda df: df)
    rare_rows = [
        make_transaction(n, f"C{n}", product_id=f"Once{n}") for n in range(100)
    ]
    source = write_table(tmp_path, TRANSACTIONS, make_purchases() + rare_rows)
    shuffled_count = count_shuffled_rows(
        SparseFeatures.of(TRANSACTIONS.read(spark, source)).rows
    )
    assert NUM_CUSTOMERS < shuffled_count < NUM_CUSTOMERS + 2 * len(rare_rows)


@pytest.mark.parametrize("counters", [0, 3, 19, 20, 64])
def test_edge_case_counts_are_exact_for_any_counter_limit(
    spark, tmp_path, monkeypatch, counters
):
    monkeypatch.setattr(sparse_features, "MAX_COUNTERS", counters)
    rows = make_edge_case_purchases()
    expected = {row["customer_id"]: Counter() for row in rows}
    for row in rows:
        feature_names = (
            f"{name}_{row[name]}"
            for name in CATEGORY_COLUMNS
            if row.get(name) is not None
        )
        expected[row["customer_id"]].update(feature_names)
    actual = SparseFeatures.of(
        TRANSACTIONS.read(spark, write_table(tmp_path, TRANSACTIONS, rows))
    )
    assert actual.rows.count() == len(expected)
    assert dict(actual.rows.select("customer_id", "counts").collect()) == expected


def test_invalid_utf8_categories_are_counted_separately(spark, tmp_path):
    # The invalid UTF-8 bytes are synthetic test data.
    rows = [
        make_transaction(n, "A", product_id=code)
        for n, code in enumerate(["FF", "FF", "FE", "41"])
    ]
    transactions_df = TRANSACTIONS.read(
        spark, write_table(tmp_path, TRANSACTIONS, rows)
    )
    invalid_utf8_df = transactions_df.withColumn(
        "product_id", F.expr("string(unhex(product_id))")
    )
    counts_df = SparseFeatures.of(invalid_utf8_df).rows.selectExpr("explode(counts)")
    by_last_byte_df = counts_df.selectExpr("right(hex(key), 2)", "value")
    assert dict(by_last_byte_df.collect()) == {"FF": 2, "FE": 1, "41": 1}


def test_empty_input_produces_no_features(spark, empty_tables):
    assert (
        SparseFeatures.of(TRANSACTIONS.read(spark, empty_tables)).values().count() == 0
    )


def test_scaled_rows_are_written_without_reshuffling_customers(
    spark, tmp_path, monkeypatch
):
    written_dfs, original_write = {}, Release.write

    def spy_write(release, name, df):
        written_dfs[name] = df
        return original_write(release, name, df)

    monkeypatch.setattr(Release, "write", spy_write)
    features.customer_features_scaled(
        spark, write_table(tmp_path, TRANSACTIONS, make_purchases())
    )
    assert written_dfs["scaled_features"].count() == NUM_CUSTOMERS
    # Allow one shuffled row for the scaler.
    assert count_shuffled_rows(written_dfs["scaled_features"]) <= 1


@pytest.mark.parametrize("is_scaler_large", [False, True])
def test_scaled_customer_row_contains_all_z_scores(
    spark, tmp_path, request, is_scaler_large
):
    if is_scaler_large:
        request.getfixturevalue("tiny_limits")
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "out")
    fit_rows = [*make_edge_case_purchases(), make_transaction(1, "A", amount=3.0)]
    transform_rows = [
        *make_edge_case_purchases(),
        make_transaction(
            1, "new", amount=float("nan"), txn_value=5.0, product_id="never seen"
        ),
        make_transaction(2, "rich", amount=float("inf"), provider_id="unowned"),
    ]
    source = write_table(tmp_path / "fitted", TRANSACTIONS, fit_rows)
    num_features = features.feature_scaler_stats(spark, source, model_path).count()
    source = write_table(tmp_path / "later", TRANSACTIONS, transform_rows)
    long_rows = features.customer_features_scaled(
        spark, source, output, model_path
    ).collect()
    stored_rows = get_current_release(spark, output).read("scaled_features").collect()
    assert [len(row.z) for row in stored_rows] == [num_features] * 6
    assert {
        (row.customer_id, *entry) for row in stored_rows for entry in row.z.items()
    } == set(long_rows)


def test_empty_scaler_produces_no_scaled_rows(
    spark, empty_tables, odd_tables, tmp_path
):
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "out")
    features.feature_scaler_stats(spark, empty_tables, model_path)
    assert (
        features.customer_features_scaled(spark, odd_tables, output, model_path).count()
        == 0
    )
    assert get_current_release(spark, output).read("scaled_features").count() == 0


def test_processed_table_shuffles_one_row_per_customer(spark, tiny_tables, monkeypatch):
    shuffled_counts = []
    original_materialize = sparse_features.materialize

    def spy_materialize(df):
        shuffled_counts.append(count_shuffled_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(sparse_features, "materialize", spy_materialize)
    evidence.processed_dataset_saved_clusters(spark, tiny_tables)
    assert shuffled_counts == [
        TRANSACTIONS.read(spark, tiny_tables).select("customer_id").distinct().count()
    ]
