"""Test quantiles, binning and weight of evidence against NumPy, pandas and hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest

from riskweave.operators import binning, woe
from riskweave.operators.binning import Distribution
from riskweave.operators.woe import FeatureCode, WoeCoding
from tests.support import assert_same_rows, make_feature_set


def _edge_case_columns(n_rows: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(n_rows)
    return {
        "skewed": rng.lognormal(8, 3, n_rows) * rng.choice([-1, 1, 1], n_rows),
        "crowded": 1e12 + rng.integers(0, 5000, n_rows) / 4,
        "tiny": 10.0 ** -rng.integers(3, 30, n_rows),
        "tied": rng.choice([0.0, -0.0, 0.0, 1.0, 7.0], n_rows),
        "hot": np.where(rng.random(n_rows) < 0.34, 500.0, rng.normal(500, 1, n_rows)),
        "constant": np.full(n_rows, 0.1),
    }


@pytest.mark.parametrize("rows", [1, 2, 7, 2003])
def test_quantiles_match_numpy(spark, monkeypatch, rows):
    monkeypatch.setattr("riskweave.operators.quantiles.MAX_ROWS_BY_VALUE", 16)
    columns = _edge_case_columns(rows)
    actual = Distribution.of(make_feature_set(spark, columns)).quantiles(5)
    for quantiles, values in zip(actual, columns.values(), strict=True):
        assert quantiles == pytest.approx(
            np.quantile(values, np.arange(6) / 5), rel=1e-12, abs=0
        )


def test_quantile_bin_counts_match_pandas_qcut(spark):
    columns = {
        name: v for name, v in _edge_case_columns(998).items() if name != "constant"
    }
    labels = np.arange(998) % 3 == 0
    distribution = Distribution.of(make_feature_set(spark, columns, labels.astype(int)))
    actual = binning.quantile_bins(distribution).toPandas().sort_values("bin_no")
    for name, values in columns.items():
        expected_bins = pd.qcut(values, 5, labels=False, duplicates="drop")
        feature_bins = actual[actual.feature == name]
        assert feature_bins.weight.tolist() == np.bincount(expected_bins).tolist()
        assert feature_bins.bad.tolist() == np.bincount(expected_bins, labels).tolist()


def test_null_and_infinite_values_are_treated_as_missing(spark):
    with_nulls = Distribution.of(
        make_feature_set(spark, {"some": [1, None, 3], "none": [None] * 3})
    )
    assert with_nulls.quantiles(2) == [[1, 2, 3], None]
    features = make_feature_set(spark, {"x": [1, 3, math.inf, -math.inf]})
    assert Distribution.of(features).quantiles(2) == [[1, 2, 3]]
    encoded = (
        WoeCoding({"x": FeatureCode([2, 3], [0.5, 1.5])}).transform(features).wide()
    )
    assert encoded.toPandas().x.tolist() == [0.5, 1.5, 0, 0]


def test_equal_width_bin_edges_use_decimal_comparison(spark):
    distribution = Distribution.of(
        make_feature_set(spark, {"x": [0, 1, 2, 3.6, 3.6, 5, 6]})
    )
    weights = {
        row.bin_no: row.weight
        for row in binning.equal_width_bins(distribution).collect()
    }
    assert weights == {1: 2, 2: 1, 3: 2, 4: 0, 5: 2}
    weights = {
        row.bin_no: row.weight
        for row in binning.histogram_bins(distribution, 5).collect()
    }
    assert weights == {1: 2, 2: 1, 3: 0, 4: 2, 5: 2}


def test_woe_handles_single_class_bins_and_drops_single_bin_features(spark):
    columns = {"x": range(10), "sparse": [0] * 9 + [4], "constant": [2] * 10}
    labelled = make_feature_set(spark, columns, [0, 0, 1, 1, 0, 1, 0, 0, 0, 0])
    woe_rows = woe.woe_table(labelled).orderBy("bin_no").collect()
    assert {row.feature for row in woe_rows} == {"x"}
    assert [row.woe for row in woe_rows] == pytest.approx(
        [0, math.log(1e-10), math.log(3 / 7), 0, 0]
    )


def test_woe_is_invariant_to_standardisation(spark):
    rng = np.random.default_rng(0)
    values = rng.poisson(4, 300)
    labels = rng.integers(0, 2, 300)
    unscaled, scaled = (
        woe.woe_table(make_feature_set(spark, {"x": x}, labels)).drop(
            "lower_edge", "upper_edge"
        )
        for x in (values, (values - values.mean()) / values.std())
    )
    assert_same_rows(unscaled, scaled)


@pytest.mark.parametrize("bins", [3, 100])
def test_unseen_values_are_encoded_with_fitted_bin_edges(spark, bins):
    encoder = WoeCoding(
        {"x": FeatureCode([*range(bins)], [0.5 + bin_no for bin_no in range(bins)])}
    )
    features = make_feature_set(
        spark, {"x": [-9, 0, 0.01, 1, 1e9, None], "unbinned": [1] * 6}
    )
    encoded = [
        row.features
        for row in encoder.transform(features).rows.sort("customer_id").collect()
    ]
    assert encoded == [[0.5, 0], [0.5, 0], [1.5, 0], [1.5, 0], [bins - 0.5, 0], [0, 0]]
    long_df = encoder.with_woe(features.by_slot(), features.names).sort(
        "customer_id", "slot"
    )
    assert [row.woe for row in long_df.collect()] == np.ravel(encoded).tolist()
