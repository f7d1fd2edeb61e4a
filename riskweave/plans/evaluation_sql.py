"""DuckDB reference queries that the tests use to verify the evaluation jobs."""

from riskweave.plans.scoring_sql import forest_probabilities, scorecard_probabilities
from riskweave.plans.training_sql import LABELLED_VALUES
from riskweave.schemas import REQUEST_FEATURES

_USABLE = "is_high_risk IN (0, 1) AND probability BETWEEN 0 AND 1"

CLASSIFICATION_METRICS = """
SELECT model_name,
    count(*) FILTER (is_high_risk = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_high_risk = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_high_risk = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_high_risk = 1 AND prediction = 0) AS fn,
    count(*) - (tp + fp + tn + fn) AS skipped,
    (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM holdout_scores GROUP BY model_name
"""

ROC_AUC_MODEL_CHOICE = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM holdout_scores WHERE {_USABLE}
), models AS (
    SELECT model_name,
        count(*) FILTER (is_high_risk = 1) AS positives,
        count(*) FILTER (is_high_risk = 0) AS negatives,
        (sum(mid_rank * is_high_risk) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT DISTINCT model_name FROM holdout_scores) LEFT JOIN ranked USING (model_name)
    GROUP BY model_name
)
SELECT *, roc_auc IS NOT NULL AND 1 = row_number() OVER (
    ORDER BY roc_auc DESC, model_name != 'random_forest', model_name
) AS is_best
FROM models
"""

ROC_CURVE_POINTS = f"""
SELECT model_name, threshold, tp, fp,
    tp / greatest(max(tp) OVER (PARTITION BY model_name), 1) AS recall,
    fp / greatest(max(fp) OVER (PARTITION BY model_name), 1) AS false_positive_rate,
    tp / (tp + fp) AS precision
FROM (
    SELECT DISTINCT model_name, probability AS threshold,
        (sum(is_high_risk) OVER flagged)::BIGINT AS tp,
        (sum(1 - is_high_risk) OVER flagged)::BIGINT AS fp
    FROM holdout_scores WHERE {_USABLE}
    WINDOW flagged AS (PARTITION BY model_name ORDER BY probability DESC)
)
"""

LENDING_CUTOFFS = f"""
SELECT model_name,
    if(roc_auc IS NULL, NULL, round(recall - false_positive_rate, 12)) AS ks_statistic,
    curve.* EXCLUDE (model_name)
FROM ({ROC_CURVE_POINTS}) curve JOIN ({ROC_AUC_MODEL_CHOICE}) USING (model_name)
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_name ORDER BY round(recall - false_positive_rate, 12) DESC, threshold DESC
)
"""

MODEL_SWAP_SETS = """
WITH verdicts AS (
    SELECT customer_id, model_name, max(prediction) AS prediction,
        max(max(is_high_risk) FILTER (is_high_risk IN (0, 1))) OVER (PARTITION BY customer_id)
            AS outcome
    FROM holdout_scores WHERE prediction IN (0, 1) GROUP BY customer_id, model_name
)
SELECT a.prediction AS logistic_regression_prediction, b.prediction AS random_forest_prediction,
    count(*) AS customers, count(a.outcome) AS known_outcomes,
    count(*) FILTER (a.outcome = 1) AS bad, avg(a.outcome) AS bad_rate
FROM verdicts a JOIN verdicts b USING (customer_id)
WHERE a.model_name = 'logistic_regression' AND b.model_name = 'random_forest' GROUP BY ALL
"""

SINGLE_FEATURE_AUC = f"""
SELECT feature, (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
    AS roc_auc, abs(2 * roc_auc - 1) AS gini
FROM (
    SELECT feature, sum(mid_rank * is_high_risk) AS rank_sum,
        sum(is_high_risk) AS positives, sum(1 - is_high_risk) AS negatives
    FROM (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
        FROM ({LABELLED_VALUES})
    ) GROUP BY feature
)
"""

SCORE_CALIBRATION_BANDS = f"""
SELECT model_name, least(floor(probability * 10), 9)::INT AS band, count(*) AS scored,
    sum(is_high_risk)::BIGINT AS bad, avg(probability) AS mean_probability,
    avg(is_high_risk) AS observed_rate
FROM holdout_scores WHERE {_USABLE} GROUP BY ALL
"""

_LABELLED_REQUEST_VALUES = f"""
SELECT customer_id AS id, feature, value AS feature_value
FROM ({LABELLED_VALUES}) WHERE feature IN {REQUEST_FEATURES}
"""

BACKTEST_SAVED_MODELS = f"""
WITH holdout_scores AS MATERIALIZED (
    SELECT model_name, is_high_risk, round(scored.probability, 9) AS probability,
        (round(scored.probability, 9) > 0.5)::INT AS prediction
    FROM labelled_customers JOIN (
        SELECT 'random_forest' AS model_name, id, probability
        FROM ({forest_probabilities(_LABELLED_REQUEST_VALUES)})
        UNION ALL
        SELECT 'logistic_regression', id, probability
        FROM ({scorecard_probabilities(_LABELLED_REQUEST_VALUES)})
    ) scored ON id = customer_id
)
SELECT counts.* EXCLUDE (skipped), roc_auc,
    1 = row_number() OVER (ORDER BY roc_auc DESC, model_name DESC) AS is_best
FROM ({CLASSIFICATION_METRICS}) counts JOIN ({ROC_AUC_MODEL_CHOICE}) USING (model_name)
"""
