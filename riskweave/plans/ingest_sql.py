"""DuckDB reference queries that the tests use to verify the ingestion jobs."""

from riskweave.operators.export_records_sql import VALIDATED_LINES_SQL
from riskweave.plans.features_sql import STATISTIC_COLUMNS

INGEST_TRANSACTION_EXPORT = f"""
SELECT * EXCLUDE (file_name) FROM ({VALIDATED_LINES_SQL}) WHERE status != 'skipped'
"""

MERGE_TRANSACTION_DELIVERIES = """
SELECT *, min(load_date) OVER (PARTITION BY transaction_id) AS first_load_date
FROM raw_transactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_date DESC, fraud_result DESC, txn_value DESC, customer_id DESC, start_time DESC,
        amount DESC, provider_id DESC, product_id DESC, product_category DESC, channel_id DESC,
        pricing_strategy DESC, country_code DESC, currency_code DESC
)
"""

INCREMENTAL_CUSTOMER_AGGREGATES = f"""
SELECT customer_id, {STATISTIC_COLUMNS}
FROM ({MERGE_TRANSACTION_DELIVERIES}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
