"""DuckDB reference queries used by the tests to verify the transaction streams' final output."""

from riskweave.plans.features_sql import CUSTOMER_ACTIVITY
from riskweave.plans.ingest_sql import VALIDATED_LINES_SQL
from riskweave.plans.profiles_sql import NUMERIC_CELLS
from riskweave.plans.scoring_sql import SCORE_CUSTOMERS_FROM_TRANSACTIONS

STREAM_EXPORT_INGEST = f"""
SELECT file_name, status, count(*) AS line_count,
    if(status = 'ok', coalesce(sum(txn_value), 0), NULL) AS value_sum,
    max(start_time) AS latest_start
FROM ({VALIDATED_LINES_SQL}) GROUP BY file_name, status
"""

STREAM_CUSTOMER_RFM = CUSTOMER_ACTIVITY

STREAM_CUSTOMER_RESCORING = f"""
SELECT customer_id, transaction_count, last_start, risk_probability, is_high_risk
FROM ({SCORE_CUSTOMERS_FROM_TRANSACTIONS}) JOIN ({CUSTOMER_ACTIVITY}) USING (customer_id)
"""

STREAM_DAILY_PROFILE = f"""
SELECT start_time::DATE AS txn_date, column_name, count(*) AS total_rows,
    count(*) - count(value) AS null_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value
FROM ({NUMERIC_CELLS}) GROUP BY ALL
"""
