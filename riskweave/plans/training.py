"""Split labelled customers, and fit, tune, compare and save risk models."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import run_in_parallel, create_single_partition_df, union_all
from riskweave.functions.constants import constant
from riskweave.models import store
from riskweave.models.boosting import predict_boosted_probabilities, fit_boosted_trees
from riskweave.models.forest import Forest
from riskweave.models.forest_training import ForestTrainer
from riskweave.models.logistic import LogisticSettings, fit_logistic
from riskweave.models.scorers import ForestScorer, Scorecard
from riskweave.models.tuning import GridSearchResult, tune_forest, tune_logistic
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.metrics import compare_models, predicted_label
from riskweave.operators.splits import (
    stratified_fold_column,
    require_both_classes,
    stratified_split_column,
)
from riskweave.schemas import LABEL
from riskweave.sources.csv_files import is_csv
from riskweave.sources.processed import ProcessedTable
from riskweave.sources.releases import Release, find_current_release, publish
from riskweave.sources.tables import LABELLED_CUSTOMERS, read_labelled

log = logging.getLogger(__name__)

_HELD_OUT, _NOT_HELD_OUT = "fold = 1", "fold != 1"


def train_and_select_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune the scorecard and forest on 80% of the customers and compare them on the holdout set.

    ``source`` points to a published processed table, a processed table in CSV format, or labelled
    customers to preprocess first. Publishes both models and their ``comparison``; scoring
    jobs load the best model.
    """
    with publish(spark, output) as release:
        comparison = _tune_and_compare(release, _read_processed(release, source))
        comparison = release.write("comparison", comparison)
        for result in comparison.collect():
            log.info("Held-out result: %s", result.asDict())
            if result.is_best:
                store.set_preferred_model(release, result.model_name)
    return comparison


def stratified_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Randomly split the labelled customers 80/20, preserving exact class proportions.

    Publishes ``customers`` with all features, partitioned into ``split=train`` and ``split=test``.
    """
    customers = LABELLED_CUSTOMERS.read(spark, source)
    customers = customers.withColumn("split", stratified_split_column(customers))
    with publish(spark, output) as release:
        published = release.write("customers", customers, partition_by=["split"])
    return published.select("customer_id", LABEL, "split")


def stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign the labelled customers to five stratified cross-validation folds."""
    customers = LABELLED_CUSTOMERS.read(spark, source).select("customer_id", LABEL)
    return customers.withColumn("fold", stratified_fold_column(customers))


def logistic_scorecard_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and publish the logistic regression scorecard, and return its weights for auditing."""
    with publish(spark, output) as release:
        scorecard, objective = train_and_save_scorecard(
            release, read_labelled(spark, source)
        )
    return scorecard.weight_table(spark).withColumn("objective", F.lit(objective))


def logistic_grid_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune logistic regression by cross-validated ROC-AUC; refit and publish the best model."""
    with publish(spark, output) as release:
        search, _ = tune_and_save_scorecard(
            release, encode_with_folds(read_labelled(spark, source))
        )
    return create_single_partition_df(
        spark,
        (
            (*params, search.mean_auc(params), params == search.best)
            for params in search.fold_aucs
        ),
        "c double, max_iter int, mean_auc double, is_best boolean",
    )


def random_forest_holdout(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and publish a random forest with default settings, and score the holdout fold."""
    table = encode_with_folds(read_labelled(spark, source))
    nodes = ForestTrainer(table.coded.where(_NOT_HELD_OUT), table.coding).grow()
    with publish(spark, output) as release:
        store.save_forest(release, nodes, table.coded.names, table.coding)
    forest = store.load_forest(spark, release.location)
    return _select_predictions(forest.score_coded(table.coded.where(_HELD_OUT)))


def random_forest_grid_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune the random forest by cross-validated ROC-AUC; refit and publish the best model."""
    with publish(spark, output) as release:
        search, _ = tune_and_save_forest(
            release, encode_with_folds(read_labelled(spark, source))
        )
    return create_single_partition_df(
        spark,
        (
            (
                *params,
                fold,
                fold_size,
                auc,
                search.mean_auc(params),
                params == search.best,
            )
            for params, aucs in search.fold_aucs.items()
            for fold, (fold_size, auc) in enumerate(zip(search.fold_sizes, aucs), 1)
        ),
        "max_depth int, min_samples_split int, n_estimators int, fold int, test_rows bigint, "
        "fold_auc double, mean_auc double, is_best boolean",
    )


def gradient_boosting_challenger(spark: SparkSession, source: str) -> DataFrame:
    """Train gradient-boosted trees on the unencoded features, and score the holdout fold."""
    labelled = read_labelled(spark, source)
    with_folds = labelled.with_column("fold", stratified_fold_column(labelled.rows))
    model = fit_boosted_trees(with_folds.where(_NOT_HELD_OUT))
    return _select_predictions(
        predict_boosted_probabilities(model, with_folds.where(_HELD_OUT))
    )


def encode_with_folds(labelled: FeatureSet) -> ProcessedTable:
    """Encode the features of the ``labelled`` customers and add a stratified ``fold`` column."""
    table, fold_column = run_in_parallel(
        labelled.rows.sparkSession,
        lambda: ProcessedTable.fit(labelled),
        lambda: stratified_fold_column(labelled.rows),
    )
    return ProcessedTable(table.coded.with_column("fold", fold_column), table.coding)


def train_and_save_scorecard(
    release: Release, labelled: FeatureSet
) -> tuple[Scorecard, float]:
    """Fit a default scorecard and save it to ``release``; return it and its objective value."""
    table = ProcessedTable.fit(labelled)
    train = table.coded.keeping(LABEL).materialized()
    require_both_classes(train.rows)
    [fit] = fit_logistic(train, [(LogisticSettings(), None)])
    scorecard = Scorecard.from_fit(table.coding, train.names, fit)
    store.save_scorecard(release, scorecard)
    return scorecard, fit.objective


def tune_and_save_scorecard(
    release: Release, table: ProcessedTable
) -> tuple[GridSearchResult, Scorecard]:
    """Tune logistic regression on a table with folds, and save the best model to ``release``."""
    search, fit = tune_logistic(table.coded)
    log.info(
        "Best scorecard: %s, mean ROC-AUC %.4f",
        search.best,
        search.mean_auc(search.best),
    )
    scorecard = Scorecard.from_fit(table.coding, table.coded.names, fit)
    store.save_scorecard(release, scorecard)
    return search, scorecard


def tune_and_save_forest(
    release: Release, table: ProcessedTable
) -> tuple[GridSearchResult, DataFrame]:
    """Tune the forest on a table with folds, and save the best model's nodes to ``release``."""
    search, nodes = tune_forest(table.coded, table.coding)
    log.info(
        "Best forest: %s, mean ROC-AUC %.4f", search.best, search.mean_auc(search.best)
    )
    return search, store.save_forest(release, nodes, table.coded.names, table.coding)


def _read_processed(release: Release, source: str) -> ProcessedTable:
    if is_csv(source):
        return ProcessedTable.read_foreign(release.spark, source)
    if upstream_release := find_current_release(release.spark, source):
        return ProcessedTable.read(upstream_release)
    ProcessedTable.fit(read_labelled(release.spark, source)).write(release)
    return ProcessedTable.read(release)


def _tune_and_compare(release: Release, table: ProcessedTable) -> DataFrame:
    customers = table.coded.materialized()
    customers = customers.with_column("split", stratified_split_column(customers.rows))
    train = customers.where("split = 'train'")
    test = customers.where("split = 'test'")
    train_table = ProcessedTable(
        train.with_column("fold", stratified_fold_column(train.rows)), table.coding
    )

    (scorecard_search, scorecard), (forest_search, nodes) = run_in_parallel(
        release.spark,
        lambda: tune_and_save_scorecard(release, train_table),
        lambda: tune_and_save_forest(release, train_table),
    )
    forest = ForestScorer(Forest(nodes, train.names), table.coding)
    best_params = {
        scorecard.name: scorecard_search.best,
        forest.name: forest_search.best,
    }
    best_params_json = {
        name: json.dumps(params._asdict()) for name, params in best_params.items()
    }
    scores = union_all(
        model.score_coded(test).selectExpr(
            f"'{model.name}' AS model_name", LABEL, "probability"
        )
        for model in (scorecard, forest)
    )
    return compare_models(scores).selectExpr(
        "model_name",
        f"{constant(best_params_json, 'map<string, string>')}[model_name] AS best_params",
        "tp + fp + tn + fn AS test_rows",
        "* EXCEPT (model_name)",
    )


def _select_predictions(scores: DataFrame) -> DataFrame:
    prediction = f"{predicted_label('probability')} AS prediction"
    return scores.selectExpr("customer_id", LABEL, "probability", prediction)
