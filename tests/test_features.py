"""Tests for feature and profile job outputs, and for reusing fitted artifacts on new data."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import numpy as np
import pytest

from riskweave.operators.customer_features import round_features
from riskweave.plans import evidence, features, profiles, profiles_sql
from riskweave.sources.releases import get_current_release
from riskweave.sources.tables import EXPORT_LINES, TRANSACTIONS
from tests.awkward_tables import export_record
from tests.support import (
    assert_same_rows,
    make_feature_set,
    read_table,
    run_sql,
    make_transaction,
    write_table,
)


def test_recency_counts_elapsed_days_and_weeks_start_on_monday(spark, tmp_path):
    sunday_night = datetime(2024, 3, 10, 23)
    tuesday = datetime(2024, 3, 12, 1)
    rows = [
        make_transaction(1, "A", start_time=sunday_night),
        make_transaction(2, None, start_time=tuesday),
    ]
    source = write_table(tmp_path, TRANSACTIONS, rows)
    assert features.customer_rfm(spark, source).collect() == [("A", 2, 1, 0.0)]
    time_features = (
        features.transaction_time_features(spark, source).sort("start_time").collect()
    )
    assert [row[3:] for row in time_features] == [(23, 10, 3, 6, 70), (1, 12, 3, 1, 72)]


def test_round_features_rounds_half_away_from_zero(spark):
    rng = np.random.default_rng(0)
    midpoints = [
        float(f"{n}.{n % 999_983:06d}5") for n in rng.integers(-(10**7), 10**7, 300)
    ]
    values = [
        *midpoints,
        *rng.normal(0, 10.0 ** rng.integers(-7, 13, 300)).tolist(),
        0.1 + 0.2,
    ]
    actual = (
        round_features(make_feature_set(spark, {"amount_sum": values}))
        .wide()
        .toPandas()
        .amount_sum
    )
    expected = [
        float(Decimal(repr(x)).quantize(Decimal("1e-6"), ROUND_HALF_UP)) for x in values
    ]
    assert actual.tolist() == expected


def test_wide_table_distinguishes_similarly_named_features(spark, odd_tables, tmp_path):
    long_rows = features.customer_feature_table(
        spark, odd_tables, str(tmp_path)
    ).collect()
    release = get_current_release(spark, str(tmp_path))
    stored = {
        r.customer_id: r.asDict() | r.category_counts
        for r in release.read("features").collect()
    }
    assert all(
        stored[r.customer_id].get(r.feature, 0) == r.feature_value for r in long_rows
    )
    assert dict(release.read("feature_names").collect()) == {
        r.feature: r.feature_no for r in long_rows
    }


def test_high_cardinality_categories_are_counted_scaled_and_screened(spark, tmp_path):
    num_products, start = 60_000, datetime(2024, 3, 1)
    rows = [
        make_transaction(n, f"C{n % 8}", product_id=f"P{n}", start_time=start)
        for n in range(num_products)
    ]
    rows += [
        make_transaction(0, f"C{n % 4}", product_id="P0", txn_value=9.0)
        for n in range(7)
    ]
    source = write_table(tmp_path, TRANSACTIONS, rows)

    features_df = features.customer_feature_table(spark, source).where(
        "feature LIKE 'product%'"
    )
    totals = features_df.selectExpr(
        "count(*)", "sum(feature_value)", "max(feature_no)"
    ).first()
    assert totals == (8 * num_products, len(rows), 22 + num_products)
    screen_df = evidence.constant_feature_screen(spark, source).where(
        "feature LIKE 'product%'"
    )
    assert dict(screen_df.groupBy("is_constant").count().collect()) == {
        False: 1,
        True: num_products - 1,
    }

    processed_df = evidence.build_processed_dataset(
        spark, source, str(tmp_path / "out")
    )
    assert "product_id_P0" in {row.feature for row in processed_df.collect()}
    scaler_df = get_current_release(spark, str(tmp_path / "out")).read("scaler")
    rare_product = scaler_df.where("feature = 'product_id_P59999'").first()
    assert scaler_df.count() == 23 + num_products
    assert (rare_product.mean, rare_product.std) == pytest.approx(
        (1 / 8, np.std([1] + [0] * 7))
    )


def test_new_data_is_encoded_with_the_stored_vocabulary(spark, odd_tables, tmp_path):
    model_path = str(tmp_path / "vocabulary")
    vocabulary_df = features.category_vocabulary(spark, odd_tables, model_path)
    slots = {row.feature: row.slot for row in vocabulary_df.collect()}
    new_rows = [
        make_transaction(1, "A", product_category="Airtime", channel_id="never seen")
    ]
    source = write_table(tmp_path, TRANSACTIONS, new_rows)
    [row] = features.transaction_one_hot(spark, source, model_path).collect()
    assert row[1:] == (
        None,
        None,
        slots["product_category_Airtime"],
        None,
        None,
        len(slots),
    )


def test_new_data_is_scaled_with_the_stored_scaler(spark, odd_tables, tmp_path):
    model_path = str(tmp_path / "scaler")
    stats = (
        features.feature_scaler_stats(spark, odd_tables, model_path)
        .toPandas()
        .set_index("feature")
    )
    new_rows = [make_transaction(1, "A", amount=7.0, channel_id="never seen")]
    source = write_table(tmp_path, TRANSACTIONS, new_rows)
    scaled = features.customer_features_scaled(
        spark, source, model=model_path
    ).toPandas()
    unscaled = scaled.set_index("feature").z * stats["std"] + stats["mean"]
    assert sorted(scaled.feature) == sorted(stats.index)
    assert unscaled[["amount_sum", "channel_id_ChannelId_2"]].tolist() == pytest.approx(
        [7, 0]
    )


def test_feature_with_zero_variance_at_fit_time_uses_unit_scale(spark, tmp_path):
    train_rows = [
        make_transaction(1, "A", amount=2.0, txn_value=5.0),
        make_transaction(2, "B", amount=6.0, txn_value=5.0),
    ]
    model_path = str(tmp_path / "model")
    features.feature_scaler_stats(
        spark, write_table(tmp_path / "fit", TRANSACTIONS, train_rows), model_path
    )
    line = {"line_id": 1, "line_text": export_record(Amount="10", Value="8")}
    scaled_df = features.scale_later_transactions(
        spark, write_table(tmp_path, EXPORT_LINES, [line]), model=model_path
    )
    z = dict(scaled_df.select("feature", "z").collect())
    assert (len(z), z["amount_sum"], z["value_sum"], z["transaction_count"]) == (
        23,
        3,
        3,
        0,
    )


def test_sums_that_differ_only_by_floating_point_error_scale_to_zero(spark, tmp_path):
    amounts = {"A": [0.1, 0.2, 0.3], "B": [0.3, 0.2, 0.1]}
    rows = [
        make_transaction(0, customer, amount=x)
        for customer in amounts
        for x in amounts[customer]
    ]
    scaled_df = features.customer_features_scaled(
        spark, write_table(tmp_path, TRANSACTIONS, rows)
    )
    assert {row.z for row in scaled_df.collect()} == {0}


def test_profile_publishes_data_for_every_chart(spark, odd_tables, tmp_path):
    profiles.profile_transactions(spark, odd_tables, str(tmp_path))
    release = get_current_release(spark, str(tmp_path))
    queries = {
        "histograms": profiles_sql.NUMERIC_HISTOGRAMS,
        "density_curves": profiles_sql.NUMERIC_DENSITY_CURVES,
        "box_plots": profiles_sql.BOXPLOT_STATS,
        "correlations": profiles_sql.NUMERIC_CORRELATIONS,
        "missing_values": profiles_sql.MISSING_VALUE_REPORT,
    }
    for table, query in queries.items():
        assert_same_rows(release.read(table), run_sql(query, odd_tables))
    rows = read_table(odd_tables, TRANSACTIONS).to_pylist()
    assert [row in rows for row in release.read("preview").toArrow().to_pylist()] == [
        True
    ] * 5
    shape_line, most_missing_line, *_ = (
        Path(release.path("report.txt")).read_text().splitlines()
    )
    assert shape_line == f"{len(rows)} rows, 14 columns"
    assert most_missing_line.startswith(
        release.read("missing_values").sort("missing_rank").first().column_name
    )


def test_profile_reports_no_missing_values(spark, odd_tables, tmp_path):
    complete_rows = read_table(odd_tables, TRANSACTIONS).drop_null().to_pylist()
    output = str(tmp_path / "out")
    profiles.profile_transactions(
        spark, write_table(tmp_path, TRANSACTIONS, complete_rows), output
    )
    report = Path(get_current_release(spark, output).path("report.txt")).read_text()
    assert "Every column is complete." in report
