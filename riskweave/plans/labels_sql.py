"""DuckDB reference queries that the tests use to verify the labelling jobs."""

from riskweave.plans.features_sql import (
    CATEGORY_VALUES,
    CUSTOMER_RFM,
    RFM_MONTHLY_SNAPSHOTS,
)


def _labelled_customers_sql(snapshots_sql: str) -> str:
    """Build SQL assigning customers their nearest saved centroid and label per snapshot month."""
    return f"""
    WITH members AS (
        SELECT customer.*, (
            SELECT min({{
                squared_distance: ((customer.recency - recency) / recency_scale) ^ 2
                    + ((customer.frequency - frequency) / frequency_scale) ^ 2
                    + ((customer.monetary - monetary) / monetary_scale) ^ 2,
                cluster_id: cluster_id
            }}) FROM saved_centres
        ) AS nearest
        FROM ({snapshots_sql}) customer WHERE recency IS NOT NULL
    ), segments AS (
        SELECT snapshot_month, nearest.cluster_id,
            avg(recency) - avg(frequency) - avg(monetary) AS risk_score
        FROM members GROUP BY ALL
    )
    SELECT * EXCLUDE (nearest) FROM (SELECT *, nearest.* FROM members) JOIN (
        SELECT *, (1 = row_number() OVER (
            PARTITION BY snapshot_month ORDER BY risk_score DESC, cluster_id
        ))::INT AS is_high_risk FROM segments
    ) USING (snapshot_month, cluster_id)
    """


_CURRENT_LABELS = _labelled_customers_sql(
    f"SELECT 0 AS snapshot_month, * FROM ({CUSTOMER_RFM})"
)

ASSIGN_SAVED_CLUSTERS = f"""
SELECT customer_id, cluster_id, squared_distance, is_high_risk FROM ({_CURRENT_LABELS})
"""

CLUSTER_RISK_PROFILE = f"""
SELECT cluster_id, count(*) AS customers, avg(recency) AS mean_recency,
    avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary, risk_score, is_high_risk
FROM ({_CURRENT_LABELS}) GROUP BY ALL
"""

RISK_LABEL_MIGRATION = f"""
SELECT snapshot_month, from_state, to_state, count(*) AS customers
FROM (
    SELECT snapshot_month, if(is_high_risk = 1, 'high', 'other') AS to_state,
        lag(to_state, 1, 'new') OVER (PARTITION BY customer_id ORDER BY snapshot_month)
            AS from_state
    FROM ({_labelled_customers_sql(RFM_MONTHLY_SNAPSHOTS)})
) GROUP BY ALL
"""

RISK_SHARE_BY_CATEGORY = f"""
SELECT column_name, category, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (is_high_risk = 1) AS high_risk_customers,
    high_risk_customers / customers AS high_risk_share,
    coalesce(sum(txn_value), 0) AS value_sum,
    avg(fraud_result) AS fraud_rate
FROM ({CATEGORY_VALUES}) JOIN ({ASSIGN_SAVED_CLUSTERS}) USING (customer_id)
GROUP BY column_name, category
"""
