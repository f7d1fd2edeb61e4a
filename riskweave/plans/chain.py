"""End-to-end pipelines, from raw transactions to a saved random forest and its scores."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.execution import resolve_output_path
from riskweave.models import store
from riskweave.models.forest_training import ForestTrainer
from riskweave.models.scorers import ForestScorer, score_requests
from riskweave.operators import export_records
from riskweave.operators.feature_set import FeatureSet
from riskweave.operators.metrics import predicted_label, roc_auc
from riskweave.operators.requests import to_feature_set, deduplicate_requests
from riskweave.operators.splits import stratified_fold_column, stratified_split_column
from riskweave.operators.woe import WoeCoding
from riskweave.plans.evidence import write_processed_tables
from riskweave.plans.ingest import write_validated_export
from riskweave.plans.training import tune_and_save_forest
from riskweave.schemas import LABEL
from riskweave.sources.processed import ProcessedTable
from riskweave.sources.releases import Release, find_current_release, publish
from riskweave.sources.tables import (
    REQUEST_OUTCOMES,
    export_fingerprint,
    read_requests,
    read_transactions,
)

log = logging.getLogger(__name__)


def export_to_risk_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the export, label and encode its customers, train a forest on 80% and score them all.

    The stages publish to ``<output>/ingest``, ``features``, ``model`` and ``scores``, and each
    reads only the persisted output of upstream stages. A rerun resumes at the first stage that is
    incomplete or whose input has changed.
    """
    output = resolve_output_path(spark, output)

    def run_stage(
        name: str, input_version: str, build: Callable[[Release], object]
    ) -> Release:
        current = find_current_release(spark, f"{output}/{name}")
        if current and current.notes["built_from"] == input_version:
            log.info("Stage %s is up to date", name)
            return current
        with publish(spark, f"{output}/{name}") as release:
            build(release)
            release.notes["built_from"] = input_version
        return release

    ingest = run_stage(
        "ingest",
        export_fingerprint(spark, source),
        lambda r: write_validated_export(r, source),
    )
    accepted = export_records.select_accepted(ingest.read("lines"))
    features = run_stage(
        "features", ingest.folder, lambda r: _write_features(r, accepted)
    )
    model = run_stage(
        "model", features.folder, lambda r: _train_and_save_model(r, features)
    )
    scores = run_stage(
        "scores", model.folder, lambda r: _write_scores(r, features, model)
    )
    return scores.read("scores")


def score_with_built_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the request features, tune a forest on 80%, and score all customers and requests.

    The stages publish to ``<output>/features``, ``model`` and ``scores``. The last stage writes the
    ``scores`` and a ``report`` with the best hyperparameters and two ROC-AUCs: holdout customers
    against their proxy label, and scored requests against the reported outcomes.
    """
    output = resolve_output_path(spark, output)
    with publish(spark, f"{output}/features") as features:
        _write_features(features, read_transactions(spark, source), for_requests=True)
    with publish(spark, f"{output}/model") as model:
        train, encoder = _write_split(model, features)
        cv_table = ProcessedTable(
            train.with_column("fold", stratified_fold_column(train.rows)), encoder
        )
        search, _ = tune_and_save_forest(model, cv_table)

    forest = store.load_forest(spark, model.location)
    customers = _scored_customers(forest, features, model).selectExpr(
        "'customer' AS source",
        "customer_id AS subject_id",
        "cluster_no",
        f"{LABEL} AS proxy_label",
        "split",
        f"prediction AS {LABEL}",
        "risk_probability",
    )
    responses = deduplicate_requests(
        score_requests(forest, to_feature_set(read_requests(spark, source)))
    ).selectExpr(
        "'request' AS source",
        "string(request_id) AS subject_id",
        *(LABEL, "risk_probability", "error"),
    )
    with publish(spark, f"{output}/scores") as release:
        scores = release.write(
            "scores", customers.unionByName(responses, allowMissingColumns=True)
        )
        aucs = _judged(scores, REQUEST_OUTCOMES.read(spark, source))
        best_params = F.lit(json.dumps(search.best._asdict()))
        for result in release.write(
            "report", aucs.withColumn("best_params", best_params)
        ).collect():
            log.info("Result: %s", result.asDict())
    return scores


def _judged(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the ROC-AUC for each score ``source``."""
    labels = deduplicate_requests(outcomes).selectExpr(
        "string(request_id) AS subject_id", "outcome AS truth"
    )
    requests = scores.where("source = 'request'").join(labels, "subject_id")
    holdout = scores.where("split = 'test'").withColumn("truth", F.col("proxy_label"))
    labelled_scores = requests.unionByName(holdout).selectExpr(
        "source", f"truth AS {LABEL}", "risk_probability AS probability"
    )
    return roc_auc(labelled_scores, ["source"])


def _write_features(
    release: Release, transactions: DataFrame, for_requests: bool = False
) -> None:
    processed = write_processed_tables(release, transactions, for_requests=for_requests)
    release.write("segments", processed.coded.rows.select("customer_id", "cluster_no"))


def _write_split(release: Release, features: Release) -> tuple[FeatureSet, WoeCoding]:
    """Write the processed ``customers`` with their split; return the training set and encoder."""
    table = ProcessedTable.read(features)
    customers = table.coded.with_column(
        "split", stratified_split_column(table.coded.rows)
    )
    customers = customers.with_rows(release.write("customers", customers.rows))
    return customers.where("split = 'train'"), table.coding


def _train_and_save_model(release: Release, features: Release) -> None:
    train, encoder = _write_split(release, features)
    store.save_forest(
        release, ForestTrainer(train, encoder).grow(), train.names, encoder
    )


def _write_scores(release: Release, features: Release, model: Release) -> None:
    forest = store.load_forest(release.spark, model.location)
    release.write("scores", _scored_customers(forest, features, model))


def _scored_customers(
    forest: ForestScorer, features: Release, model: Release
) -> DataFrame:
    scores = forest.score_coded(FeatureSet(model.read("customers"), forest.features))
    return scores.join(features.read("segments"), "customer_id").selectExpr(
        *("customer_id", "cluster_no", LABEL, "split"),
        "probability AS risk_probability",
        f"{predicted_label('probability')} AS prediction",
    )
