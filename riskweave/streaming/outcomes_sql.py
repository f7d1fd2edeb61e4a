"""DuckDB reference query used by the tests to verify the outcome stream's final output."""

from riskweave.plans.scoring_sql import FOREST_REPLIES

STREAM_REPLY_OUTCOMES = f"""
WITH matched AS (
    SELECT received_at::DATE AS request_date, error, is_high_risk,
        round(risk_probability, 9) AS probability,
        if(error IS NULL AND reports.outcome IN (0, 1), reports.outcome, NULL) AS outcome
    FROM ({FOREST_REPLIES})
    LEFT JOIN (SELECT DISTINCT request_id, outcome FROM request_outcomes) reports USING (request_id)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY request_date, outcome IS NULL ORDER BY probability)
        + (count(*) OVER (PARTITION BY request_date, outcome IS NULL, probability) - 1) / 2
        AS mid_rank
    FROM matched
)
SELECT request_date, count(*) AS requests, count(error) AS failed,
    requests - failed - count(outcome) AS unjudged,
    count(*) FILTER (outcome = 1 AND is_high_risk = 1) AS tp,
    count(*) FILTER (outcome = 0 AND is_high_risk = 1) AS fp,
    count(*) FILTER (outcome = 0 AND is_high_risk = 0) AS tn,
    count(*) FILTER (outcome = 1 AND is_high_risk = 0) AS fn,
    (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (sum(mid_rank * outcome) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS roc_auc
FROM ranked GROUP BY request_date
"""
