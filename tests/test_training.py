"""Tests for splits, fitting, grid search and saved models, using NumPy references and holdout metrics."""

import json

import numpy as np
import pandas as pd
import pytest

from riskweave.errors import ModelMismatchError
from riskweave.models import store
from riskweave.models.logistic import LogisticSettings, fit_logistic
from riskweave.models.scorers import score
from riskweave.models.tuning import FOREST_GRID, LOGISTIC_GRID
from riskweave.plans import evidence_sql, scoring, training, training_sql
from riskweave.schemas import (
    LABEL,
    LABELLED_FEATURES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from riskweave.sources.releases import get_current_release
from riskweave.sources.tables import LABELLED_CUSTOMERS, read_labelled
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    best_single_feature_auc,
    make_feature_set,
    pairwise_auc,
    read_table,
    run_sql,
    write_table,
)


@pytest.fixture(scope="module")
def customers(sample_tables) -> pd.DataFrame:
    folds = run_sql(training_sql.STRATIFIED_FOLDS, sample_tables).to_pandas()
    table = read_table(sample_tables, LABELLED_CUSTOMERS).to_pandas().merge(folds)
    return table.set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def auc_to_beat(customers) -> float:
    return (
        best_single_feature_auc(customers[LABEL], customers[list(LABELLED_FEATURES)])
        - 0.05
    )


def _build_design_matrix(folder: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the WoE-encoded features with an intercept column, and the labels, sorted by customer ID."""
    encoded = run_sql(evidence_sql.WOE_ENCODE_SELECTED, folder).to_pandas()
    wide = encoded.pivot(index=["customer_id", LABEL], columns="feature", values="woe")
    return wide.assign(intercept=1.0), wide.index.get_level_values(LABEL).to_numpy()


def _fit_reference_coefficients(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Fit L2-regularised logistic regression using damped Newton steps on the full matrix."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [0])
    for _ in range(120):
        probabilities = (1 + np.tanh(x @ weights / 2)) / 2
        hessian = x.T * (probabilities * (1 - probabilities)) @ x + penalty
        weights -= 0.3 * np.linalg.solve(
            hessian, x.T @ (probabilities - y) + penalty @ weights
        )
    return weights


def test_split_is_exact_unbiased_and_independent_of_partitioning(
    spark, sample_tables, customers, tmp_path, request
):
    split_df = training.stratified_split(spark, sample_tables, str(tmp_path / "out"))
    is_test = (
        split_df.toPandas().set_index("customer_id").split.reindex(customers.index)
        == "test"
    )
    for _, stratum in customers.groupby(LABEL):
        assert is_test[stratum.index].sum() == round(len(stratum) / 5)
        for sorted_ids in (stratum.index, stratum.sort_values("value_sum").index):
            assert 0.15 < is_test[sorted_ids[: len(sorted_ids) // 2]].mean() < 0.25
    test_path = get_current_release(spark, str(tmp_path / "out")).path(
        "customers/split=test"
    )
    assert spark.read.parquet(test_path).columns == LABELLED_CUSTOMERS.schema.names

    rows = read_table(sample_tables, LABELLED_CUSTOMERS).to_pylist()[::-1]
    for part in range(3):
        write_table(tmp_path, LABELLED_CUSTOMERS, rows[part::3])
    request.getfixturevalue("many_partitions")
    assert_same_rows(training.stratified_split(spark, str(tmp_path)), split_df)


def test_small_class_holdout_size_rounds_to_nearest_integer(spark, tmp_path):
    rows = ({"customer_id": f"C{n}", LABEL: int(n < 2)} for n in range(5))
    split_df = training.stratified_split(
        spark, write_table(tmp_path, LABELLED_CUSTOMERS, rows)
    )
    assert [row[LABEL] for row in split_df.where("split = 'test'").collect()] == [0]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_scorecard_converges_to_optimum_and_is_saved(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    design, labels = _build_design_matrix(folder)
    ref_weights = _fit_reference_coefficients(design.to_numpy(), labels, c=1)
    log_odds = design.to_numpy() @ ref_weights
    fitted = training.logistic_scorecard_fit(spark, folder, str(tmp_path)).toPandas()
    weights = dict(zip(fitted.feature, fitted.weight))
    assert weights == pytest.approx(dict(zip(design, ref_weights)), abs=1e-4)
    objective = (
        np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        + ref_weights[:-1] @ ref_weights[:-1] / 2
    )
    assert fitted.objective.to_numpy() == pytest.approx(objective, rel=1e-9)

    scores_df = score(
        store.load_model(spark, str(tmp_path)), read_labelled(spark, folder)
    )
    reloaded_scores = scores_df.sort("customer_id").toPandas()
    assert reloaded_scores.log_odds.to_numpy() == pytest.approx(log_odds, abs=1e-3)


def test_logistic_fit_stops_at_max_iter(spark):
    separable = make_feature_set(
        spark, {"x": [-20, -1, 1, 30], "twin": [-20, -1, 1, 30]}, [0, 0, 1, 1]
    )
    fit_specs = [(LogisticSettings(C=100, max_iter=limit), None) for limit in (2, 100)]
    unconverged, converged = fit_logistic(separable, fit_specs)
    assert converged.objective < unconverged.objective < 4 * np.log(2)


def test_logistic_search_matches_separate_fits(
    spark, sample_tables, customers, tmp_path
):
    design, labels = _build_design_matrix(sample_tables)
    x = design.to_numpy()
    folds = customers.fold.to_numpy()
    cv_results = training.logistic_grid_search(
        spark, sample_tables, str(tmp_path)
    ).collect()
    assert [row[:2] for row in cv_results] == list(LOGISTIC_GRID)
    for row in cv_results:
        aucs = [
            pairwise_auc(
                labels[is_val],
                x[is_val]
                @ _fit_reference_coefficients(x[~is_val], labels[~is_val], row.c),
            )
            for is_val in (folds == fold for fold in range(1, 6))
        ]
        assert row.mean_auc == pytest.approx(np.mean(aucs), abs=1e-4)
    [best] = [row for row in cv_results if row.is_best]
    assert best == max(cv_results, key=lambda row: row.mean_auc)
    refitted = store.load_scorecard(spark, str(tmp_path))
    assert refitted.intercept == pytest.approx(
        _fit_reference_coefficients(x, labels, best.c)[-1], abs=1e-5
    )


@pytest.mark.parametrize(
    ("job", "bad"),
    [(training.logistic_scorecard_fit, 0), (training.logistic_grid_search, 4)],
)
def test_too_few_class_samples_raises_descriptive_error(spark, tmp_path, job, bad):
    sample_rows = awkward_tables.labelled_customers(30)
    rows = [{**row, LABEL: int(i < bad)} for i, row in enumerate(sample_rows)]
    with pytest.raises(ValueError, match=f"{bad} bad"):
        job(spark, write_table(tmp_path, LABELLED_CUSTOMERS, rows))


def test_default_forest_generalises_to_holdout(
    spark, sample_tables, customers, auc_to_beat, tmp_path, trained_on
):
    predictions_df = training.random_forest_holdout(spark, sample_tables, str(tmp_path))
    scores = predictions_df.toPandas()
    assert sorted(scores.customer_id) == customers.index[customers.fold == 1].tolist()
    assert trained_on == [set(customers.index[customers.fold != 1])]
    assert pairwise_auc(scores[LABEL], scores.probability) >= auc_to_beat
    assert (scores.prediction == (scores.probability > 0.5)).all()

    saved_model = store.load_forest(spark, str(tmp_path))
    assert saved_model.forest.tree_count == 100
    assert (
        saved_model.forest.nodes.selectExpr("max(length(node_path))").first()[0] <= 21
    )
    rescored_df = score(saved_model, read_labelled(spark, sample_tables))
    assert_same_rows(
        rescored_df.join(predictions_df, "customer_id", "semi"),
        predictions_df.drop("prediction"),
    )


def test_boosted_trees_generalise_to_holdout(
    spark, sample_tables, customers, auc_to_beat, trained_on
):
    scores = training.gradient_boosting_challenger(spark, sample_tables).toPandas()
    assert sorted(scores.customer_id) == customers.index[customers.fold == 1].tolist()
    assert trained_on == [set(customers.index[customers.fold != 1])]
    assert pairwise_auc(scores[LABEL], scores.probability) >= auc_to_beat
    assert scores.probability.mean() == pytest.approx(scores[LABEL].mean(), abs=0.06)


def test_forest_search_reports_every_fold_and_refits_best_candidate(
    spark, sample_tables, customers, auc_to_beat, tmp_path
):
    cv_results = training.random_forest_grid_search(
        spark, sample_tables, str(tmp_path)
    ).toPandas()
    candidates = cv_results.groupby(["max_depth", "min_samples_split", "n_estimators"])
    assert candidates.size().to_dict() == dict.fromkeys(FOREST_GRID, 5)
    assert (
        cv_results.test_rows == cv_results.fold.map(customers.fold.value_counts())
    ).all()
    assert cv_results.mean_auc.to_numpy() == pytest.approx(
        candidates.fold_auc.transform("mean")
    )
    assert cv_results.mean_auc.min() >= auc_to_beat
    best_params = candidates.mean_auc.first().idxmax()
    assert (
        cv_results.index[cv_results.is_best].tolist()
        == candidates.groups[best_params].tolist()
    )
    assert store.load_forest(spark, str(tmp_path)).forest.tree_count == best_params[2]


def test_training_report_matches_saved_model_metrics(
    spark, sample_tables, customers, auc_to_beat, tmp_path, trained_on
):
    report = training.train_and_select_model(
        spark, sample_tables, str(tmp_path)
    ).collect()
    report = {row.model_name: row for row in report}
    labelled = read_labelled(spark, sample_tables)
    test_df = training.stratified_split(spark, sample_tables).where("split = 'test'")
    assert (
        trained_on
        == [set(customers.index) - {row.customer_id for row in test_df.collect()}] * 2
    )
    for load, grid in (
        (store.load_scorecard, LOGISTIC_GRID),
        (store.load_forest, FOREST_GRID),
    ):
        model = load(spark, str(tmp_path))
        scores = score(model, labelled).join(test_df, "customer_id", "semi").toPandas()
        row, confusion_indices = report[model.name], 2 * scores[LABEL] + (
            scores.probability > 0.5
        )
        assert json.loads(row.best_params) in [
            candidate._asdict() for candidate in grid
        ]
        assert [row.tn, row.fp, row.fn, row.tp] == np.bincount(
            confusion_indices
        ).tolist()
        assert row.test_rows == len(scores)
        assert row.roc_auc == pytest.approx(
            pairwise_auc(scores[LABEL], scores.probability)
        )
        assert row.roc_auc >= auc_to_beat

    is_scorecard_best = (
        report[LOGISTIC_REGRESSION].roc_auc > report[RANDOM_FOREST].roc_auc
    )
    best_model_name = LOGISTIC_REGRESSION if is_scorecard_best else RANDOM_FOREST
    assert [name for name, row in report.items() if row.is_best] == [best_model_name]
    assert store.load_model(spark, str(tmp_path)).name == best_model_name


def test_training_accepts_external_processed_table(spark, tiny_tables, tmp_path):
    design, _ = _build_design_matrix(tiny_tables)
    features = [name for name in LABELLED_FEATURES if name in design]
    table = design.reset_index().rename(columns={"customer_id": "CustomerId"})
    table[["CustomerId", *features, LABEL]].to_csv(
        tmp_path / "processed.csv", index=False
    )
    model_path = str(tmp_path / "model")
    external_report_df = training.train_and_select_model(
        spark, str(tmp_path / "processed.csv"), model_path
    )
    assert_same_rows(
        external_report_df, training.train_and_select_model(spark, tiny_tables)
    )
    for job in (scoring.score_request_batch, scoring.score_customers_from_transactions):
        with pytest.raises(ModelMismatchError, match="coded features only"):
            job(spark, tiny_tables, model=model_path)
