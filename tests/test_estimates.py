"""Tests that sketch-based jobs stay within their documented error bounds."""

import math

import numpy as np
import pytest

from riskweave.operators import sketches
from riskweave.plans import evaluation, evidence, profiles
from riskweave.schemas import LABEL
from riskweave.sources.tables import HOLDOUT_SCORES, LABELLED_CUSTOMERS, TRANSACTIONS
from tests.support import read_table, write_table


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(
    autouse=True, params=[sketches.TASKS_PER_RUN, 1], ids=["one shard", "many shards"]
)
def shards(request, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_RUN", request.param)


def _quantile_bounds(values: np.ndarray, quantile: float) -> tuple[float, float]:
    """Return the lower and upper bounds of a quantile, allowing a rank error of n / 1000 + 1."""
    sorted_values, n = np.sort(values), len(values)
    min_rank = math.floor(n * quantile - n / 1000 - 1)
    max_rank = math.ceil(n * quantile + n / 1000 + 1)
    return sorted_values[max(min_rank, 1) - 1], sorted_values[min(max_rank, n) - 1]


def test_quantile_estimates_are_within_the_rank_error(spark, tables):
    transactions = read_table(tables, TRANSACTIONS)
    estimates = profiles.approx_numeric_quantiles(spark, tables).collect()
    assert len(estimates) == 5 * len(profiles.ESTIMATED_PERCENTS)
    for row in estimates:
        values = transactions[row.column_name].drop_null().to_numpy()
        low, high = _quantile_bounds(values, row.pct / 100)
        assert row.value_count == len(values)
        assert low <= row.estimate <= high


def test_estimates_are_accurate_with_skewed_shards(spark):
    ids_df = spark.range(0, 300_000, numPartitions=6).union(
        spark.range(300_000, 300_010)
    )
    values_df = ids_df.selectExpr("0 AS slot", "pow(id, 3) AS value")
    quantiles = np.arange(1, 100) / 100
    [quantile_row] = sketches.sketched_quantiles(
        values_df, "slot", quantiles.tolist()
    ).collect()
    assert quantile_row.size == 300_010
    assert np.cbrt(quantile_row.estimates) / quantile_row.size == pytest.approx(
        quantiles, abs=0.0005
    )
    _, distinct_row = sketches.sketched_distinct_counts(values_df).collect()
    assert distinct_row.distinct_estimate == pytest.approx(300_010, rel=0.02)


def test_distinct_estimates_are_within_five_percent(spark, tables):
    transactions = read_table(tables, TRANSACTIONS)
    estimates = profiles.approx_distinct_counts(spark, tables).collect()
    assert [row.column_name for row in estimates] == transactions.column_names
    for row in estimates:
        values = transactions[row.column_name].drop_null()
        distinct_count = len(set(values.to_pylist()))
        assert abs(row.distinct_estimate - distinct_count) <= math.ceil(
            distinct_count / 20
        )
        assert (row.value_count, row.is_constant) == (len(values), distinct_count <= 1)


def test_all_null_column_is_constant(spark):
    nulls_df = spark.range(3).selectExpr("int(NULL) AS x")
    assert sketches.sketched_distinct_counts(nulls_df).collect() == [("x", 0, 0, True)]


def test_approx_woe_bins_have_edges_within_rank_error_and_exact_counts(spark, tables):
    customers = read_table(tables, LABELLED_CUSTOMERS).to_pandas()
    woe_table = (
        evidence.approx_woe_table(spark, tables).toPandas().sort_values("bin_no")
    )
    assert woe_table.feature.nunique() >= 30
    for feature, bins in woe_table.groupby("feature"):
        values, edges = customers[feature], [bins.lower_edge.iloc[0], *bins.upper_edge]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        for low, high in (
            _quantile_bounds(values, quantile) for quantile in (0.2, 0.4, 0.6, 0.8)
        ):
            assert any(low <= edge <= high for edge in edges)
        bin_indices = np.searchsorted(edges[1:-1], values)
        assert bins.customers.tolist() == np.bincount(bin_indices).tolist()
        assert bins.bad.tolist() == np.bincount(bin_indices, customers[LABEL]).tolist()


def test_approx_auc_handles_narrow_score_range_ties_and_class_imbalance(
    spark, odd_tables, tmp_path
):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 30_000)
    imbalanced_labels = (rng.random(30_000) < 0.0003).astype(int)
    scores = (labels + rng.normal(0, 1, 30_000)).clip(-4, 4) / 8 + 0.5
    models = {
        "crowded": (labels, 0.5 + scores * 1e-9),
        "tied": (labels, scores.round(1)),
    }
    rows = [
        {"model_name": name, LABEL: int(label), "probability": probability}
        for name, columns in {**models, "rare": (imbalanced_labels, scores)}.items()
        for label, probability in zip(*columns)
    ]
    rows += read_table(odd_tables, HOLDOUT_SCORES).to_pylist()
    rows.sort(key=lambda row: row["probability"])
    for batch in (rows[:5_000], rows[5_000:45_000], rows[45_000:]):
        source = write_table(tmp_path, HOLDOUT_SCORES, batch)
    exact = evaluation.roc_auc_model_choice(spark, source).sort("model_name").collect()
    estimates = evaluation.approx_roc_auc(spark, source).sort("model_name").collect()
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.auc_estimate == pytest.approx(expected.roc_auc, abs=0.001)
