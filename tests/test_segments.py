"""Tests for clustering and the proxy label against NumPy reference implementations."""

from datetime import datetime

import numpy as np
import pytest

from riskweave.operators.rfm import MEASURES
from riskweave.plans import features_sql, labels
from riskweave.schemas import LABEL
from riskweave.sources.releases import get_current_release
from riskweave.sources.tables import SAVED_CENTRES, TRANSACTIONS
from tests.support import (
    assert_same_rows,
    read_table,
    run_sql,
    make_transaction,
    write_table,
)

_MEASURES = list(MEASURES)
_SCALED_COLUMNS = [f"{measure}_z" for measure in MEASURES]


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def _squared_distances(points, centres, scales=1.0) -> np.ndarray:
    return (((np.asarray(points)[:, None] - np.asarray(centres)) / scales) ** 2).sum(
        axis=2
    )


def test_label_marks_least_engaged_of_three_converged_clusters(spark, tables, tmp_path):
    labelled_df = labels.proxy_risk_labels(spark, tables, str(tmp_path))
    expected = run_sql(f"{features_sql.CUSTOMER_RFM} WHERE recency IS NOT NULL", tables)
    assert_same_rows(labelled_df.select("customer_id", *MEASURES), expected)

    customers = labelled_df.toPandas()
    measures = customers[_MEASURES]
    means = measures.groupby(customers.cluster_no).mean()
    assert means.index.tolist() == [0, 1, 2]
    nearest = _squared_distances(
        measures, means, measures.std(ddof=0).to_numpy()
    ).argmin(axis=1)
    assert (nearest == customers.cluster_no).mean() >= 0.99
    high_risk_cluster = (means.to_numpy() @ [1, -1, -1]).argmax()
    assert (customers[LABEL] == (customers.cluster_no == high_risk_cluster)).all()

    profile = (
        get_current_release(spark, str(tmp_path))
        .read("cluster_profile")
        .sort("cluster_id")
        .toPandas()
    )
    assert profile[[f"mean_{m}" for m in MEASURES]].to_numpy() == pytest.approx(
        means.to_numpy()
    )
    reassigned_df = labels.assign_saved_clusters(spark, tables, model=str(tmp_path))
    assert_same_rows(
        *(df.select("customer_id", LABEL) for df in (reassigned_df, labelled_df))
    )


def test_labels_are_independent_of_row_order_and_partitioning(
    spark, tiny_tables, tmp_path, request
):
    expected = labels.proxy_risk_labels(spark, tiny_tables).toArrow()
    rows = read_table(tiny_tables, TRANSACTIONS).to_pylist()[::-1]
    for part in range(5):
        write_table(tmp_path, TRANSACTIONS, rows[part::5])
    request.getfixturevalue("many_partitions")
    assert_same_rows(labels.proxy_risk_labels(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("values", "clusters"), [([], 0), ([5, 5, 5], 1), ([1, 1, 1.01, 1e9], 3)]
)
def test_uses_all_clusters_unless_too_few_distinct_points(
    spark, tmp_path, values, clusters
):
    rows = (
        make_transaction(i, f"C{i}", txn_value=value, start_time=datetime(2024, 1, 1))
        for i, value in enumerate(values)
    )
    customers = labels.proxy_risk_labels(
        spark, write_table(tmp_path, TRANSACTIONS, rows)
    ).collect()
    assert {row.cluster_no for row in customers} == set(range(clusters))
    assert all(row[LABEL] == (row.monetary == min(values)) for row in customers)


def test_cluster_count_sweep_converges_for_every_k(spark, tables, monkeypatch):
    monkeypatch.setattr("riskweave.operators.kmeans.MAX_GRID_CELLS", 100)
    points = run_sql(features_sql.CUSTOMER_RFM_SCALED, tables).to_pandas()[
        _SCALED_COLUMNS
    ]
    sweep = labels.cluster_count_sweep(spark, tables).sort("k", "cluster_no").toPandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    for _, solution in sweep.groupby("k"):
        distances = _squared_distances(points, solution[_SCALED_COLUMNS])
        nearest = distances.argmin(axis=1)
        assert solution.customers.tolist() == np.bincount(nearest).tolist()
        cluster_inertia = np.bincount(nearest, distances.min(axis=1))
        assert solution.squared_distance.to_numpy() == pytest.approx(
            cluster_inertia, abs=1e-9
        )
        shifts = (
            points.groupby(nearest).mean().to_numpy()
            - solution[_SCALED_COLUMNS].to_numpy()
        )
        assert np.linalg.norm(shifts, axis=1).max() <= 0.02


def test_refined_centres_match_lloyds_algorithm(spark, tables, tmp_path):
    points = (
        run_sql(features_sql.CUSTOMER_RFM, tables)
        .to_pandas()
        .dropna()[_MEASURES]
        .to_numpy()
    )
    saved = read_table(tables, SAVED_CENTRES).sort_by("cluster_id").to_pandas()
    centres = saved[_MEASURES].to_numpy()
    scales = saved.filter(like="_scale").to_numpy()
    for _ in range(300):
        assignments = _squared_distances(points, centres, scales).argmin(axis=1)
        for cluster in np.unique(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)

    refined = labels.refine_saved_centres(spark, tables, str(tmp_path))
    refined = refined.sort("cluster_id").toPandas()
    assert (
        refined.customers.tolist()
        == np.bincount(assignments, minlength=len(saved)).tolist()
    )
    assert refined[_MEASURES].to_numpy() == pytest.approx(centres)
    published = read_table(
        get_current_release(spark, str(tmp_path)).folder, SAVED_CENTRES
    ).to_pandas()
    saved[_MEASURES] = centres
    assert published.columns.tolist() == saved.columns.tolist()
    assert published.to_numpy() == pytest.approx(saved.to_numpy())
