"""DuckDB reference queries used by the tests to verify the request streams' final output."""

from riskweave.plans.scoring_sql import FOREST_REPLIES

SCORE_REQUEST_STREAM = FOREST_REPLIES

STREAM_REQUEST_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(error) AS failed,
    count(*) FILTER (is_high_risk = 1) AS high_risk,
    avg(risk_probability) FILTER (error IS NULL) AS mean_probability
FROM ({FOREST_REPLIES}) GROUP BY hour_start
"""
