"""Test statistics and reports against pandas, NumPy and hand-computed values rather than SQL."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskweave.operators.woe import FeatureCode, WoeCoding, population_drift
from riskweave.plans import evaluation, evidence, features, labels, profiles
from riskweave.schemas import LABEL, LABELLED_FEATURES
from riskweave.sources.releases import get_current_release
from riskweave.sources.tables import HOLDOUT_SCORES, LABELLED_CUSTOMERS, TRANSACTIONS
from tests.support import make_feature_set, pairwise_auc, read_table, write_table


@pytest.fixture(scope="module")
def transactions(tiny_tables) -> pd.DataFrame:
    return read_table(tiny_tables, TRANSACTIONS).to_pandas()


@pytest.fixture(scope="module")
def customers(tiny_tables) -> pd.DataFrame:
    return (
        read_table(tiny_tables, LABELLED_CUSTOMERS).to_pandas().set_index("customer_id")
    )


def _write_holdout_scores(
    data_dir: Path, **models: list[tuple[int | None, float]]
) -> str:
    rows = (
        {
            "customer_id": f"H{n}",
            "model_name": name,
            LABEL: y,
            "prediction": int(p > 0.5),
            "probability": p,
        }
        for name, labelled_scores in models.items()
        for n, (y, p) in enumerate(labelled_scores)
    )
    return write_table(data_dir, HOLDOUT_SCORES, rows)


def test_customer_statistics(spark, tiny_tables, transactions):
    start_dt = transactions.start_time.dt
    date_parts = {
        name: getattr(start_dt, name)
        for name in ("hour", "day", "month", "weekday", "dayofyear")
    }
    pdf = transactions.assign(
        value=transactions.txn_value,
        fraudresult=transactions.fraud_result,
        transaction=1,
        **date_parts,
    )
    actual = (
        features.customer_aggregates(spark, tiny_tables)
        .toPandas()
        .set_index("customer_id")
    )
    expected = pdf.groupby("customer_id").agg(
        **{name: tuple(name.split("_")) for name in actual}
    )
    assert actual.sort_index().to_numpy() == pytest.approx(
        expected.fillna(0).to_numpy(), abs=1e-6
    )


def test_correlations(spark, tiny_tables, transactions, customers):
    expected = transactions.corr(numeric_only=True)
    actual = profiles.numeric_correlations(spark, tiny_tables).toPandas()
    matrix = actual.pivot(index="column_a", columns="column_b", values="correlation")
    assert matrix.reindex_like(expected).to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )

    expected = customers.corr()
    actual = profiles.feature_correlations(spark, tiny_tables).toPandas()
    expected_values = [
        expected.at[pair] for pair in zip(actual.column_a, actual.column_b)
    ]
    assert actual.correlation.tolist() == pytest.approx(expected_values, nan_ok=True)


def test_density_curve_and_histogram(spark, tiny_tables, transactions):
    values = transactions.amount.dropna().to_numpy()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = (
        np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    )
    curve = profiles.numeric_density_curves(spark, tiny_tables).where(
        "column_name = 'amount'"
    )
    assert curve.sort("point_no").toPandas().density.to_numpy() == pytest.approx(
        expected, rel=1e-6, abs=1e-15
    )
    bins = profiles.numeric_histograms(spark, tiny_tables).where(
        "column_name = 'amount'"
    )
    counts, _ = np.histogram(values, 30)
    assert bins.sort("bin_no").toPandas().transactions.tolist() == counts.tolist()


def test_box_plot(spark, tiny_tables, transactions):
    values = transactions.amount.dropna()
    q25, median, q75 = values.quantile([0.25, 0.5, 0.75])
    is_low = values < q25 - 1.5 * (q75 - q25)
    is_high = values > q75 + 1.5 * (q75 - q25)
    inliers = values[~is_low & ~is_high]
    stats = (
        profiles.boxplot_stats(spark, tiny_tables)
        .where("column_name = 'amount'")
        .first()
    )
    assert stats[1:] == pytest.approx(
        (q25, median, q75, inliers.min(), inliers.max(), is_low.sum(), is_high.sum())
    )
    outliers = profiles.boxplot_outlier_rows(spark, tiny_tables).where(
        "column_name = 'amount'"
    )
    assert sorted(outliers.toPandas().outlier_value) == sorted(values[is_low | is_high])


def test_out_of_fold_woe(spark, tiny_tables, customers):
    actual = evidence.woe_out_of_fold(spark, tiny_tables).where(
        "feature = 'dayofyear_mean'"
    )
    pdf = actual.toPandas().join(customers, on="customer_id")
    for fold, holdout in pdf.groupby("fold"):
        train = pdf[pdf.fold != fold]
        bins, edges = pd.qcut(train.dayofyear_mean, 5, labels=False, retbins=True)
        good, bad = pd.crosstab(bins, train[LABEL], normalize="columns").to_numpy().T
        woes = np.array(
            [math.log(g / b + 1e-10) if b else 0 for g, b in zip(good, bad)]
        )
        assert holdout.woe.to_numpy() == pytest.approx(
            woes[np.searchsorted(edges[1:-1], holdout.dayofyear_mean)]
        )


def test_population_drift(spark):
    encoder = WoeCoding({"x": FeatureCode([1, 2, 3], [0, 0, 0])})
    baseline, current = (
        make_feature_set(spark, {"x": x}) for x in ([1, 1, 2, 3], [0, 2, 2, 2])
    )
    [drift] = population_drift(encoder, baseline, current).collect()
    expected_psi = -0.25 * math.log(0.25 / 0.5) + 0.5 * math.log(0.75 / 0.25)
    assert (drift.bins, drift.max_share_gap) == (3, 0.5)
    assert drift.stability_index == pytest.approx(expected_psi)


def test_label_migration(spark, tiny_tables, transactions):
    centroids = pd.read_parquet(f"{tiny_tables}/saved_centres.parquet").sort_values(
        "cluster_id"
    )
    rfm_columns = ["recency", "frequency", "monetary"]
    expected = {}
    previous_states = {}
    months = transactions.start_time.dt.to_period("M")
    for month in sorted(months.dropna().unique()):
        history = transactions[months <= month]
        by_customer = history.groupby("customer_id")
        recency = (history.start_time.max() - by_customer.start_time.max()).dt.days + 1
        rfm = pd.concat(
            [recency, by_customer.size(), by_customer.txn_value.sum()], axis=1
        )
        diffs = rfm.to_numpy()[:, None] - centroids[rfm_columns].to_numpy()
        scales = centroids[[f"{column}_scale" for column in rfm_columns]].to_numpy()
        cluster_ids = ((diffs / scales) ** 2).sum(axis=2).argmin(axis=1)
        high_risk_id = (rfm.groupby(cluster_ids).mean() @ [1, -1, -1]).idxmax()
        states = dict(
            zip(rfm.index, np.where(cluster_ids == high_risk_id, "high", "other"))
        )
        for customer, state in states.items():
            transition = (
                month.start_time.date(),
                previous_states.get(customer, "new"),
                state,
            )
            expected[transition] = expected.get(transition, 0) + 1
        previous_states = states
    assert {
        row[:3]: row.customers
        for row in labels.risk_label_migration(spark, tiny_tables).collect()
    } == expected


def test_single_feature_auc(spark, tiny_tables, customers):
    actual = evaluation.single_feature_auc(spark, tiny_tables).select(
        "feature", "roc_auc"
    )
    expected = {
        name: pairwise_auc(customers[LABEL], customers[name])
        for name in LABELLED_FEATURES
    }
    assert dict(actual.collect()) == pytest.approx(expected)


def test_lending_cutoffs_require_both_classes_and_correct_ranking(spark, tmp_path):
    source = _write_holdout_scores(
        tmp_path,
        useful=[(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.3), (0, 0.2), (0, 0.1)],
        inverted=[(0, 0.9), (1, 0.1)],
        only_bad=[(1, 0.9), (1, 0.1), (None, 0.5)],
    )
    cutoffs = {
        row.model_name: row
        for row in evaluation.lending_cutoffs(spark, source).collect()
    }
    assert cutoffs["useful"][1:5] == (0.75, 0.7, 2, 1)
    assert (cutoffs["inverted"].ks_statistic, cutoffs["only_bad"].ks_statistic) == (
        0,
        None,
    )


def test_swap_sets(spark, tmp_path):
    source = _write_holdout_scores(
        tmp_path,
        logistic_regression=[(1, 0.9), (0, 0.9), (None, 0.9), (0, 0.1), (1, 0.1)],
        random_forest=[(1, 0.1), (0, 0.1), (None, 0.1), (0, 0.1)],
    )
    assert sorted(evaluation.model_swap_sets(spark, source).collect()) == [
        (0, 0, 1, 1, 0, 0),
        (1, 0, 3, 2, 1, 0.5),
    ]


def test_csv_profiling_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\nid,size,,id\n1,2.5,x,7\nid,size,,id\n2,1e1\n3,4,5,6,7\n4,"\n'
    )
    (tmp_path / "b.csv").write_text('"size",id,unused\r\nten,3,\r\n-0.5,4,""\r\n')
    actual = profiles.profile_csv_columns(
        spark, str(tmp_path / "*.csv"), str(tmp_path / "out")
    )
    columns = {row.column_name: row for row in actual.collect()}
    assert {name: row[1:5] for name, row in columns.items()} == {
        "id": ("bigint", 4, 0, 4),
        "size": ("string", 4, 0, 3),
        "_3": ("string", 4, 3, 0),
        "id_4": ("double", 4, 3, 1),
        "unused": ("double", 4, 4, 0),
    }
    assert columns["size"][4:] == pytest.approx(
        tuple(pd.Series([2.5, 10, -0.5]).describe())
    )
    assert columns["id_4"][5:] == (7, None, 7, 7, 7, 7, 7)
    assert columns["unused"][5:] == (None,) * 7
    report = Path(
        get_current_release(spark, str(tmp_path / "out")).path("report.txt")
    ).read_text()
    assert report == "4 records and 5 columns under 2 headers; 4 lines skipped\n"
