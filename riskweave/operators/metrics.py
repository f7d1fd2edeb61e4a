"""Evaluate predictions against labels, per model or any other group, for groups of any size.

Input rows contain the group keys, the ``is_high_risk`` label, and a ``prediction`` or a
``probability``. Rows with an unknown label or from a failed scoring call are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.execution import aggregate, materialize
from riskweave.functions.numbers import ratio
from riskweave.operators.running_totals import (
    SLICE_COLUMN,
    with_slice_id,
    with_running_totals,
)
from riskweave.operators.sketches import sketched_roc_auc
from riskweave.schemas import LABEL, RANDOM_FOREST

_VALID_SCORE_CONDITION = f"{LABEL} IN (0, 1) AND probability >= 0 AND probability <= 1"
_CLASSES = {"positives": 1, "negatives": 0}
_CLASS_SUMS = {name: f"sum({name})" for name in _CLASSES}
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
RATE_METRIC_EXPRS = (
    f"{ratio('tp + tn', 'tp + fp + tn + fn')} AS accuracy",
    f"{ratio('tp', 'tp + fp')} AS precision",
    f"{ratio('tp', 'tp + fn')} AS recall",
    f"{ratio('2 * tp', '2 * tp + fp + fn')} AS f1",
)
_NUM_CALIBRATION_BANDS = 10


def predicted_label(probability: str) -> str:
    """Build SQL that evaluates to 1 if ``probability`` exceeds 0.5, else 0."""
    return f"int({probability} > 0.5D)"


def confusion_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 (0 if undefined)."""
    count_exprs = {
        name: f"count(*) FILTER (WHERE {LABEL} = {label} AND prediction = {prediction})"
        for name, (label, prediction) in _CONFUSION_CELLS.items()
    }
    counts_df = aggregate(predictions, keys, **count_exprs, scored="count(*)")
    return counts_df.selectExpr(
        *keys,
        *count_exprs,
        "scored - (tp + fp + tn + fn) AS skipped",
        *RATE_METRIC_EXPRS,
    )


def roc_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ROC point per distinct probability, predicting positive at or above it."""
    counts_df = count_by_threshold(
        scores.where(_VALID_SCORE_CONDITION), keys, "probability"
    )
    tp, fp = "positives_running", "negatives_running"
    return with_running_totals(
        counts_df, keys, [F.desc("threshold")], list(_CLASSES)
    ).selectExpr(
        *keys,
        "threshold",
        f"{tp} AS tp",
        f"{fp} AS fp",
        f"{ratio(tp, 'positives_total')} AS recall",
        f"{ratio(fp, 'negatives_total')} AS false_positive_rate",
        f"{tp} / ({tp} + {fp}) AS precision",
    )


def best_cutoffs(roc_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``roc_curve`` point that maximises TPR - FPR, breaking ties by highest threshold.

    That maximum is the Kolmogorov-Smirnov statistic. It is one-sided, so a model with an inverted
    ranking gets 0. It is null if either class is absent.
    """
    ks_expr = "round(recall - false_positive_rate, 12) AS ks_statistic"
    point_expr = (
        f"struct({ks_expr}, threshold, tp, fp, recall, false_positive_rate, precision)"
    )
    best_df = aggregate(
        roc_df, keys, best=f"max({point_expr})", has_both="max(tp) > 0 AND max(fp) > 0"
    )
    ks_statistic = F.when(F.col("has_both"), F.col("best.ks_statistic"))
    best_point = F.col("best").withField("ks_statistic", ks_statistic)
    return best_df.withColumn("best", best_point).select(*keys, "best.*")


def roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC per group; null if either class is absent."""
    return roc_auc_from_counts(_count_by_probability(scores, keys), keys)


def count_by_threshold(
    df: DataFrame, keys: Sequence[str], score_expr: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score; null scores get zero counts."""
    count_exprs = {
        name: f"count(threshold) FILTER (WHERE {LABEL} = {label})"
        for name, label in _CLASSES.items()
    }
    return aggregate(
        df.withColumn("threshold", F.expr(score_expr)),
        [*keys, "threshold"],
        **count_exprs,
    )


def roc_auc_from_counts(
    counts_df: DataFrame, keys: Sequence[str], **extra_sums: str
) -> DataFrame:
    """Compute ``roc_auc`` from ``count_by_threshold`` output, and sum each of ``extra_sums``.

    Concordant pairs are counted without a cross join: first within each slice of the sorted
    thresholds, then across slices. Tied pairs count as half.
    """
    keys_sql = ", ".join(keys)
    running_positives = f"sum(positives) OVER (PARTITION BY {keys_sql}, {SLICE_COLUMN} ORDER BY threshold DESC)"
    slices_df = aggregate(
        with_slice_id(counts_df, keys, [F.desc("threshold")]).selectExpr(
            "*", f"{running_positives} AS through"
        ),
        [*keys, SLICE_COLUMN],
        **_CLASS_SUMS,
        **{name: f"sum({expr})" for name, expr in extra_sums.items()},
        wins="sum(negatives * (through - positives / 2))",
    )
    preceding_positives = f"sum(positives) OVER (PARTITION BY {keys_sql} ORDER BY {SLICE_COLUMN}) - positives"
    num_pairs = "double(sum(positives)) * sum(negatives)"
    return aggregate(
        slices_df.selectExpr("*", f"double({preceding_positives}) AS earlier"),
        keys,
        **_CLASS_SUMS,
        **{name: f"sum({name})" for name in extra_sums},
        roc_auc=f"try_divide(sum(wins + negatives * earlier), {num_pairs})",
    )


def estimate_roc_auc(scores: DataFrame, key: str) -> DataFrame:
    """Estimate ROC-AUC to within 0.001 in one pass, shuffling only sketches."""
    value_expr = f"if({_VALID_SCORE_CONDITION}, probability, NULL) AS value"
    return sketched_roc_auc(
        scores.selectExpr(key, f"{LABEL} <=> 1 AS is_positive", value_expr), key
    )


def calibration_bands(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare mean predicted probability with the observed bad rate, in bands of width 0.1."""
    return aggregate(
        scores.where(_VALID_SCORE_CONDITION),
        [
            *keys,
            F.expr(
                f"int(least(floor(probability * {_NUM_CALIBRATION_BANDS}), {_NUM_CALIBRATION_BANDS - 1})) AS band"
            ),
        ],
        scored="count(*)",
        bad=f"sum({LABEL})",
        mean_probability="avg(probability)",
        observed_rate=f"avg({LABEL})",
    )


def swap_sets(predictions: DataFrame, first_model: str, second_model: str) -> DataFrame:
    """Cross-tabulate customers scored by both models, and their outcomes, by the two predictions.

    If a model scored a customer more than once, its highest-risk prediction is used.
    """
    prediction_exprs = {
        f"{model}_prediction": f"max(prediction) FILTER (WHERE model_name = '{model}')"
        for model in (first_model, second_model)
    }
    valid_df = predictions.where("prediction IN (0, 1)")
    outcome_expr = f"max({LABEL}) FILTER (WHERE {LABEL} IN (0, 1))"
    customers_df = aggregate(
        valid_df, ["customer_id"], **prediction_exprs, outcome=outcome_expr
    )
    return aggregate(
        customers_df.dropna(subset=list(prediction_exprs)),
        list(prediction_exprs),
        customers="count(*)",
        known_outcomes="count(outcome)",
        bad="count_if(outcome = 1)",
        bad_rate="avg(outcome)",
    )


def flag_best_model(metrics_df: DataFrame) -> DataFrame:
    """Flag the model with the highest ``roc_auc``. Ties go to the random forest, then by name."""
    metrics_df = materialize(metrics_df)
    sort_order = [F.desc("roc_auc"), F.col("model_name") != RANDOM_FOREST, "model_name"]
    best_model = (
        metrics_df.orderBy(*sort_order)
        .limit(1)
        .selectExpr("model_name AS best")
        .scalar()
    )
    return metrics_df.withColumn("is_best", F.col("model_name") == best_model)


def compare_models(scores: DataFrame) -> DataFrame:
    """Compute all metrics per ``model_name`` and flag the best, in one pass over the scores."""
    keys = ["model_name"]
    prediction_expr = predicted_label("threshold")
    metrics_df = roc_auc_from_counts(
        _count_by_probability(scores, keys),
        keys,
        tp=f"positives * {prediction_expr}",
        fp=f"negatives * {prediction_expr}",
        tn=f"negatives * (1 - {prediction_expr})",
        fn=f"positives * (1 - {prediction_expr})",
    )
    return flag_best_model(
        metrics_df.selectExpr(*keys, *_CONFUSION_CELLS, *RATE_METRIC_EXPRS, "roc_auc")
    )


def _count_by_probability(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return count_by_threshold(
        scores, keys, f"if({_VALID_SCORE_CONDITION}, probability, NULL)"
    )
