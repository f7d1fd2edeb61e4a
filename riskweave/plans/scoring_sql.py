"""DuckDB reference queries that the tests use to verify the scoring jobs."""

from riskweave.plans.features_sql import CUSTOMER_REQUEST_FIELDS
from riskweave.plans.training_sql import LABELLED_VALUES
from riskweave.schemas import REQUEST_COUNTS, REQUEST_FEATURES, REQUEST_FIELDS


def _tree_traversal_cte(values: str) -> str:
    """Build the ``inputs`` CTE and the recursive ``walks`` CTE of nodes visited per ``id``."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({values}),
    walks AS (
        SELECT id, unnest((SELECT list(root) FROM saved_forest root WHERE node_path = 'T')) AS node
        FROM (SELECT DISTINCT id FROM inputs)
        UNION ALL
        SELECT walks.id, child FROM walks
        JOIN inputs ON inputs.id = walks.id AND inputs.feature = node.feature
        JOIN saved_forest child ON child.tree_id = node.tree_id
            AND child.node_path = node.node_path || if(feature_value <= node.threshold, 'L', 'R')
        WHERE node.threshold IS NOT NULL
    )
    """


def forest_probabilities(values: str) -> str:
    """Build SQL for saved forest probabilities per ``id`` from ``id, feature, feature_value``."""
    return f"""
    {_tree_traversal_cte(values)}
    SELECT id, avg(risk_share) AS probability FROM (
        SELECT id, arg_max(node.risk_share, length(node.node_path)) AS risk_share
        FROM walks GROUP BY id, node.tree_id
    ) GROUP BY id
    """


def scorecard_terms(values: str) -> str:
    """Build SQL adding the saved ``woe`` and ``contribution`` to ``id, feature, feature_value``."""
    return f"""
    SELECT *, woe * coalesce(weight, 0) AS contribution FROM (
        SELECT id, feature, feature_value, coalesce(
            arg_min(woe, upper_edge) FILTER (upper_edge >= feature_value),
            arg_max(woe, upper_edge),
            0
        ) AS woe
        FROM ({values}) LEFT JOIN saved_woe_bins USING (feature) GROUP BY ALL
    ) LEFT JOIN saved_weights USING (feature)
    """


def scorecard_probabilities(values: str) -> str:
    """Build SQL for the saved scorecard's ``log_odds`` and ``probability`` per ``id``."""
    return f"""
    SELECT *, 1 / (1 + exp(-log_odds)) AS probability FROM (
        SELECT id, sum(contribution)
            + coalesce((SELECT weight FROM saved_weights WHERE feature = 'intercept'), 0)
            AS log_odds
        FROM ({scorecard_terms(values)}) GROUP BY id
    )
    """


_REQUESTS = """
SELECT DISTINCT request_id, received_at,
    if(try(json_type(body)) = 'OBJECT', body, NULL) AS object
FROM score_requests
"""

_FIELDS = rf"""
WITH requests AS MATERIALIZED (SELECT * FROM ({_REQUESTS}) WHERE object IS NOT NULL),
written AS (
    SELECT request_id, entry.key AS field, arg_max(entry.type, entry.id) AS json_type,
        arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM requests, json_each(object) entry GROUP BY ALL
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *')
        THEN try_cast(text AS DOUBLE) END AS number
    FROM (
        SELECT request_id, received_at, unnest({list(REQUEST_FIELDS)}) AS field,
            unnest(range({len(REQUEST_FIELDS)})) AS field_no
        FROM requests
    ) LEFT JOIN written USING (request_id, field)
)
SELECT *, lower(field) AS feature, CASE
    WHEN json_type IS NULL THEN 'missing'
    WHEN json_type = 'NULL' THEN 'null'
    WHEN number IS NULL OR isinf(number) THEN 'not_a_number'
    WHEN field IN {REQUEST_COUNTS} AND (number != floor(number) OR try_cast(text AS BIGINT) IS NULL)
        THEN 'not_whole'
    END AS problem
FROM numbers
"""

_VERDICTS = f"""
SELECT request_id, received_at, if(object IS NULL, 'malformed', failing) AS error
FROM ({_REQUESTS}) LEFT JOIN (
    SELECT request_id, string_agg(field, ',' ORDER BY field_no) AS failing
    FROM ({_FIELDS}) WHERE problem IS NOT NULL GROUP BY request_id
) USING (request_id)
"""

_TYPED_COLUMNS = ",\n".join(
    f"(any_value(text) FILTER (field = '{field}' AND problem IS NULL))"
    f"::{'BIGINT' if field in REQUEST_COUNTS else 'DOUBLE'} AS {field.lower()}"
    for field in REQUEST_FIELDS
)

VALID_REQUEST_VALUES = f"""
SELECT request_id AS id, feature, number AS feature_value FROM ({_FIELDS})
QUALIFY count(problem) OVER (PARTITION BY request_id) = 0
"""

VALIDATE_REQUESTS = f"""
SELECT request_id, error IS NULL AS is_valid, error, {_TYPED_COLUMNS}
FROM ({_VERDICTS}) LEFT JOIN ({_FIELDS}) USING (request_id) GROUP BY request_id, error
"""

REQUEST_ERROR_SUMMARY = f"""
SELECT field, problem, count(*) AS requests,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT field, problem, received_at FROM ({_FIELDS}) WHERE problem IS NOT NULL
    UNION ALL
    SELECT 'body', 'malformed', received_at FROM ({_REQUESTS}) WHERE object IS NULL
) GROUP BY ALL
"""

FOREST_REPLIES = f"""
SELECT request_id, received_at,
    coalesce((probability > 0.5)::INT, -1) AS is_high_risk,
    coalesce(probability, -1) AS risk_probability,
    coalesce(error, if(probability IS NULL, 'Model not loaded', NULL)) AS error
FROM ({_VERDICTS}) LEFT JOIN ({forest_probabilities(VALID_REQUEST_VALUES)}) ON id = request_id
"""

SCORE_REQUEST_BATCH = f"SELECT * EXCLUDE (received_at) FROM ({FOREST_REPLIES})"

EXPLAIN_FOREST_REPLIES = f"""
{_tree_traversal_cte(VALID_REQUEST_VALUES)}, roots AS (
    SELECT count(*) AS trees, avg(risk_share) AS baseline FROM saved_forest WHERE node_path = 'T'
), credits AS (
    SELECT id, parent.feature, sum(node.risk_share - parent.risk_share) AS credit
    FROM walks JOIN saved_forest parent
        ON parent.tree_id = node.tree_id AND parent.node_path = node.node_path[:-2]
    GROUP BY ALL
)
SELECT id AS request_id, feature, feature_value, coalesce(credit, 0) / trees AS contribution
FROM inputs LEFT JOIN credits USING (id, feature) JOIN roots ON trees > 0
UNION ALL
SELECT DISTINCT id, 'baseline', NULL, baseline FROM inputs JOIN roots ON trees > 0
"""

SCORECARD_CREDIT_SCORES = f"""
SELECT request_id,
    coalesce((probability > 0.5)::INT, -1) AS is_high_risk,
    coalesce(probability, -1) AS risk_probability,
    600 - 20 * log_odds / ln(2) AS credit_score,
    error
FROM ({_VERDICTS}) LEFT JOIN ({scorecard_probabilities(VALID_REQUEST_VALUES)}) ON id = request_id
"""

SCORECARD_RISK_FACTORS = f"""
SELECT id AS request_id,
    row_number() OVER (PARTITION BY id ORDER BY contribution DESC, feature)::INT AS factor_rank,
    feature, feature_value, contribution
FROM ({scorecard_terms(VALID_REQUEST_VALUES)}) WHERE contribution > 0 QUALIFY factor_rank <= 3
"""

SCORECARD_POINTS_TABLE = f"""
WITH bins AS (
    SELECT feature, (row_number() OVER in_feature)::INT AS bin_no,
        lag(saved.upper_edge) OVER in_feature AS lower_edge,
        if(lead(woe) OVER in_feature IS NULL, NULL, saved.upper_edge) AS upper_edge,
        -20 * woe * coalesce(weight, 0) / ln(2) AS points
    FROM saved_woe_bins saved LEFT JOIN saved_weights USING (feature)
    WHERE feature IN {REQUEST_FEATURES}
    WINDOW in_feature AS (PARTITION BY feature ORDER BY saved.upper_edge)
)
SELECT bins.*, count(value) AS customers, avg(is_high_risk) AS bad_rate
FROM bins LEFT JOIN ({LABELLED_VALUES}) cells ON cells.feature = bins.feature
    AND value > coalesce(lower_edge, '-inf') AND value <= coalesce(upper_edge, 'inf')
GROUP BY ALL
UNION ALL
SELECT 'intercept', 1, NULL, NULL,
    600 - 20 * coalesce((SELECT weight FROM saved_weights WHERE feature = 'intercept'), 0) / ln(2),
    count(*), avg(is_high_risk)
FROM labelled_customers
"""

_CUSTOMER_VALUES = f"""
UNPIVOT (
    SELECT customer_id AS id, round(COLUMNS(* EXCLUDE (customer_id))::DOUBLE, 6)
    FROM ({CUSTOMER_REQUEST_FIELDS})
) ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE feature_value
"""

SCORE_CUSTOMERS_FROM_TRANSACTIONS = f"""
SELECT customer_id, transaction_count,
    coalesce(probability, -1) AS risk_probability,
    coalesce((probability > 0.5)::INT, -1) AS is_high_risk
FROM ({CUSTOMER_REQUEST_FIELDS})
LEFT JOIN ({forest_probabilities(_CUSTOMER_VALUES)}) ON id = customer_id
"""
