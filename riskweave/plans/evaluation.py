"""Evaluate models from their logged predictions or by rescoring the labelled customers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.errors import ModelUnavailableError
from riskweave.execution import union_all
from riskweave.models import store
from riskweave.models.scorers import score
from riskweave.operators import metrics, screening
from riskweave.schemas import LABEL, LOGISTIC_REGRESSION, RANDOM_FOREST
from riskweave.sources.tables import HOLDOUT_SCORES, read_labelled

log = logging.getLogger(__name__)

_MODEL = ["model_name"]


def classification_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1 on its holdout predictions."""
    return metrics.confusion_metrics(HOLDOUT_SCORES.read(spark, source), _MODEL)


def roc_auc_model_choice(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact holdout ROC-AUC and flag the best model with a non-null AUC."""
    aucs = metrics.roc_auc(HOLDOUT_SCORES.read(spark, source), _MODEL)
    flagged = metrics.flag_best_model(aucs)
    return flagged.withColumn("is_best", F.col("is_best") & F.isnotnull("roc_auc"))


def approx_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's ROC-AUC in one pass, for frequent checks on very large logs."""
    return metrics.estimate_roc_auc(HOLDOUT_SCORES.read(spark, source), "model_name")


def roc_curve_points(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, for choosing a lending cut-off."""
    return metrics.roc_curve(HOLDOUT_SCORES.read(spark, source), _MODEL)


def lending_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Find each model's best threshold between good and bad customers, with its KS statistic."""
    return metrics.best_cutoffs(roc_curve_points(spark, source), _MODEL)


def model_swap_sets(spark: SparkSession, source: str) -> DataFrame:
    """Run a swap set analysis: customer counts and bad rates by scorecard and forest prediction."""
    return metrics.swap_sets(
        HOLDOUT_SCORES.read(spark, source), LOGISTIC_REGRESSION, RANDOM_FOREST
    )


def single_feature_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's univariate ROC-AUC, as a model baseline and a target leakage check."""
    return screening.univariate_auc(read_labelled(spark, source))


def score_calibration_bands(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each model's probabilities match the observed rate of high-risk customers."""
    return metrics.calibration_bands(HOLDOUT_SCORES.read(spark, source), _MODEL)


def backtest_saved_models(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Score all labelled customers with both saved models to check for performance degradation."""
    location = model or source
    scorers = [store.load_scorecard(spark, location)]
    try:
        scorers.append(store.load_forest(spark, location))
    except ModelUnavailableError as error:
        log.warning("Testing the scorecard alone: %s", error)
    labelled = read_labelled(spark, source)
    # Round so that floating-point summation error does not break ties.
    probability = "round(probability, 9) AS probability"
    scores = (
        score(scorer, labelled).selectExpr(
            f"'{scorer.name}' AS model_name", LABEL, probability
        )
        for scorer in scorers
    )
    return metrics.compare_models(union_all(scores))
