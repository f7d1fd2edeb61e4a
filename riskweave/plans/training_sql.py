"""DuckDB reference queries that the tests use to verify the fold assignment job."""

LABELLED_VALUES = """
UNPIVOT (
    SELECT customer_id, is_high_risk, COLUMNS(* EXCLUDE (customer_id, is_high_risk))::DOUBLE
    FROM labelled_customers
) ON COLUMNS(* EXCLUDE (customer_id, is_high_risk)) INTO NAME feature VALUE value
"""

STRATIFIED_FOLDS = """
SELECT customer_id, is_high_risk,
    ntile(5) OVER (PARTITION BY is_high_risk ORDER BY customer_id)::INT AS fold
FROM labelled_customers
"""
