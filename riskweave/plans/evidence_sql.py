"""DuckDB reference queries that the tests use to verify the weight of evidence (WoE) jobs."""

from riskweave.plans.features_sql import CUSTOMER_FEATURE_TABLE
from riskweave.plans.labels_sql import ASSIGN_SAVED_CLUSTERS
from riskweave.plans.profiles_sql import quantile_bins
from riskweave.plans.scoring_sql import VALID_REQUEST_VALUES, scorecard_terms
from riskweave.plans.training_sql import LABELLED_VALUES, STRATIFIED_FOLDS
from riskweave.schemas import REQUEST_FEATURES

_CUSTOMER_VALUES = f"""
SELECT customer_id, feature, round(feature_value, 6) AS value FROM ({CUSTOMER_FEATURE_TABLE})
"""

_BIN_JOIN_CONDITION = (
    "cells.feature = bins.feature AND value > above AND value <= upper_edge"
)

# Bins with their WoE values. Expects a ``cells`` table with ``feature, value, is_high_risk``.
_WOE_BINS = f"""
SELECT *, if(bad = 0, 0, ln(dist_good / dist_bad + 1e-10)) AS woe,
    (dist_good - dist_bad) * woe AS iv_term
FROM (
    SELECT *, good / (sum(good) OVER in_feature + 1e-10) AS dist_good,
        bad / (sum(bad) OVER in_feature + 1e-10) AS dist_bad
    FROM (
        SELECT bins.*, count(value) AS customers,
            count(*) FILTER (is_high_risk = 0) AS good, count(*) FILTER (is_high_risk = 1) AS bad
        FROM ({quantile_bins("FROM cells")}) bins LEFT JOIN cells ON {_BIN_JOIN_CONDITION} GROUP BY ALL
    )
    WINDOW in_feature AS (PARTITION BY feature)
    QUALIFY count_if(customers > 0) OVER in_feature > 1
)
"""

_SELECTED_WOE_VALUES = f"""
SELECT customer_id, cells.feature, woe, is_high_risk FROM cells JOIN (
    SELECT * FROM ({_WOE_BINS}) QUALIFY sum(iv_term) OVER (PARTITION BY feature) > 0.02
) bins ON {_BIN_JOIN_CONDITION}
"""

WOE_TABLE = (
    f"WITH cells AS ({LABELLED_VALUES}) SELECT * EXCLUDE (above) FROM ({_WOE_BINS})"
)

INFORMATION_VALUE_RANKING = f"""
SELECT feature, coalesce(sum(iv_term), 0) AS information_value, count(iv_term) = 0 AS is_constant,
    information_value > 0.02 AS selected,
    row_number() OVER (ORDER BY round(information_value, 9) DESC, feature)::INT AS iv_rank
FROM (
    SELECT column_name AS feature FROM (DESCRIBE labelled_customers)
    WHERE feature NOT IN ('customer_id', 'is_high_risk')
) LEFT JOIN ({WOE_TABLE}) USING (feature) GROUP BY feature
"""

WOE_ENCODE_SELECTED = f"WITH cells AS ({LABELLED_VALUES}) {_SELECTED_WOE_VALUES}"

PROCESSED_DATASET_SAVED_CLUSTERS = f"""
WITH cells AS (FROM ({_CUSTOMER_VALUES}) JOIN ({ASSIGN_SAVED_CLUSTERS}) USING (customer_id))
{_SELECTED_WOE_VALUES}
"""

WOE_OUT_OF_FOLD = f"""
WITH folded AS (
    FROM ({LABELLED_VALUES}) JOIN ({STRATIFIED_FOLDS}) USING (customer_id, is_high_risk)
), cells AS (
    SELECT left_out || feature AS feature, value, is_high_risk
    FROM (SELECT *, unnest(range(1, 6)) AS left_out FROM folded) WHERE left_out != fold
), bins AS (
    SELECT *, bin_no = max(bin_no) OVER (PARTITION BY feature) AS is_last FROM ({_WOE_BINS})
)
SELECT customer_id, folded.feature, fold, coalesce(woe, 0) AS woe
FROM folded LEFT JOIN bins ON bins.feature = fold || folded.feature
    AND value > above AND value <= if(is_last, 'inf'::DOUBLE, upper_edge)
"""

FEATURE_EQUAL_WIDTH_BINS = f"""
WITH cells AS (
    SELECT feature, value::VARCHAR::DECIMAL(30, 10) AS value, is_high_risk FROM ({LABELLED_VALUES})
), ranges AS (
    SELECT feature, min(value) AS low, max(value) - low AS span,
        least(count(DISTINCT value), 5) AS k
    FROM cells GROUP BY feature HAVING k > 1
), placed AS (
    SELECT *, (value - low) * k <= span * bin_no
        AND (bin_no = 1 OR (value - low) * k > span * (bin_no - 1)) AS is_inside
    FROM (SELECT *, unnest(range(1, k + 1))::INT AS bin_no FROM ranges) JOIN cells USING (feature)
)
SELECT feature, bin_no,
    low + if(bin_no = 1, -span / 1000, span * (bin_no - 1) / k) AS lower_edge,
    low + span * bin_no / k AS upper_edge,
    count(*) FILTER (is_inside AND is_high_risk = 0) AS good,
    count(*) FILTER (is_inside AND is_high_risk = 1) AS bad
FROM placed GROUP BY ALL
"""

CONSTANT_FEATURE_SCREEN = f"""
WITH cells AS ({_CUSTOMER_VALUES})
SELECT cells.feature, count(DISTINCT value) AS distinct_values, avg((value = 0)::INT) AS zero_share,
    count(DISTINCT bin_no)::INT AS populated_bins, populated_bins = 1 AS is_constant
FROM cells JOIN ({quantile_bins("FROM cells")}) bins ON {_BIN_JOIN_CONDITION} GROUP BY cells.feature
"""

WOE_APPLY_SAVED_BINS = f"""
SELECT id AS request_id, feature, feature_value, woe FROM ({scorecard_terms(VALID_REQUEST_VALUES)})
"""

REQUEST_POPULATION_DRIFT = f"""
WITH cells AS (
    SELECT customer_id AS id, feature, value, false AS is_request FROM ({LABELLED_VALUES})
    UNION ALL
    SELECT id::VARCHAR, feature, feature_value, true FROM ({VALID_REQUEST_VALUES})
), binned AS (
    SELECT id, feature, is_request,
        coalesce(min(upper_edge) FILTER (upper_edge >= value), max(upper_edge)) AS upper_edge
    FROM cells JOIN saved_woe_bins USING (feature) GROUP BY id, feature, is_request
), counts AS (
    SELECT feature, count(*) FILTER (NOT is_request) AS customers,
        count(*) FILTER (is_request) AS requests
    FROM saved_woe_bins LEFT JOIN binned USING (feature, upper_edge)
    WHERE feature IN {REQUEST_FEATURES} GROUP BY feature, upper_edge
), shares AS (
    SELECT feature, customers / nullif(sum(customers) OVER (PARTITION BY feature), 0) AS p,
        requests / nullif(sum(requests) OVER (PARTITION BY feature), 0) AS r
    FROM counts
)
SELECT feature, count(*)::INT AS bins,
    sum(if(p > 0 AND r > 0, (r - p) * ln(r / p), 0 * r)) AS stability_index,
    max(abs(r - coalesce(p, 0))) AS max_share_gap
FROM shares GROUP BY feature
"""
