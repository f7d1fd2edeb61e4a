"""DuckDB reference queries that the tests use to verify the profiling jobs."""


def quantile_bins(values_sql: str) -> str:
    """Build SQL for quantile bins per ``feature``; each bin covers ``(above, upper_edge]``."""
    return f"""
    WITH sorted AS (
        SELECT feature, list(value ORDER BY value) AS v FROM ({values_sql}) GROUP BY feature
    ), quantiles AS (
        SELECT feature, list_sort(list_distinct([
            v[p // 5 + 1] + (v[(p + 4) // 5 + 1] - v[p // 5 + 1]) * (p % 5 / 5)
            FOR p IN [(len(v) - 1) * step FOR step IN range(6)]
        ])) AS edges
        FROM sorted
    )
    SELECT feature, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge,
        coalesce(edges[bin_no + 1], edges[1]) AS upper_edge,
        if(bin_no = 1, '-inf'::DOUBLE, lower_edge) AS above
    FROM (SELECT *, unnest(range(1, greatest(len(edges), 2))) AS bin_no FROM quantiles)
    """


_NUMERIC_COLUMN_NAMES = (
    "['amount', 'txn_value', 'pricing_strategy', 'fraud_result', 'country_code']"
)
_NUMERIC_COLUMN_VALUES = (
    "[amount, txn_value, pricing_strategy, fraud_result, country_code]"
)

NUMERIC_CELLS = f"""
SELECT *, unnest({_NUMERIC_COLUMN_NAMES}) AS column_name, unnest({_NUMERIC_COLUMN_VALUES}) AS value FROM raw_transactions
"""

_NON_NULL_VALUES = f"SELECT * FROM ({NUMERIC_CELLS}) WHERE value IS NOT NULL"

_SUMMARY_AGGREGATES = """
avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75,
max(value) AS max_value
"""

_COLUMN_SUMMARIES = f"SELECT column_name, count(*) AS n, {_SUMMARY_AGGREGATES} FROM ({_NON_NULL_VALUES}) GROUP BY column_name"

_NULL_COUNTS = """
SELECT *, coalesce(100 * null_count / nullif(total_rows, 0), 0) AS null_percent FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM raw_transactions)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_count
)
"""

_VALUES_WITH_IQR_FENCES = f"""
SELECT *, q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence
FROM ({_NON_NULL_VALUES}) JOIN ({_COLUMN_SUMMARIES}) USING (column_name)
"""

PROFILE_TRANSACTIONS = f"""
SELECT * EXCLUDE (n) FROM (VALUES
    ('transaction_id', 1, 'string'), ('customer_id', 2, 'string'),
    ('start_time', 3, 'timestamp_ntz'), ('amount', 4, 'double'), ('txn_value', 5, 'double'),
    ('provider_id', 6, 'string'), ('product_id', 7, 'string'), ('product_category', 8, 'string'),
    ('channel_id', 9, 'string'), ('pricing_strategy', 10, 'int'), ('fraud_result', 11, 'int'),
    ('country_code', 12, 'int'), ('currency_code', 13, 'string'), ('load_date', 14, 'date')
) declared(column_name, column_no, data_type)
JOIN ({_NULL_COUNTS}) USING (column_name) LEFT JOIN ({_COLUMN_SUMMARIES}) USING (column_name)
"""

MISSING_VALUE_REPORT = f"""
SELECT column_name, null_count, null_percent,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS missing_rank
FROM ({_NULL_COUNTS}) WHERE null_count > 0
"""

NUMERIC_SUMMARY_BY_CATEGORY = f"""
SELECT product_category, column_name, count(value) AS value_count, {_SUMMARY_AGGREGATES}
FROM ({NUMERIC_CELLS}) WHERE column_name IN ('amount', 'txn_value') GROUP BY ALL
"""

TRANSACTION_QUANTILE_BINS = f"""
SELECT feature AS column_name, bin_no, lower_edge, upper_edge, count(value) AS transactions
FROM ({quantile_bins(f"SELECT column_name AS feature, value FROM ({_NON_NULL_VALUES})")})
LEFT JOIN ({_NON_NULL_VALUES}) ON column_name = feature AND value > above AND value <= upper_edge
GROUP BY ALL
"""

NUMERIC_HISTOGRAMS = f"""
WITH bins AS (
    SELECT column_name, unnest(range(30))::INT AS bin_no,
        (min(value) - if(min(value) = max(value), 0.5, 0))::VARCHAR::DECIMAL(30, 10) AS low,
        (max(value) + if(min(value) = max(value), 0.5, 0))::VARCHAR::DECIMAL(30, 10) AS high
    FROM ({_NON_NULL_VALUES}) GROUP BY column_name
), numbers AS (
    SELECT column_name, value::VARCHAR::DECIMAL(30, 10) AS value FROM ({_NON_NULL_VALUES})
)
SELECT column_name, bin_no,
    low + (high - low) * bin_no / 30 AS lower_edge,
    low + (high - low) * (bin_no + 1) / 30 AS upper_edge,
    count(*) FILTER ((value - low) * 30 >= (high - low) * bin_no
        AND (bin_no = 29 OR (value - low) * 30 < (high - low) * (bin_no + 1))) AS transactions
FROM bins JOIN numbers USING (column_name) GROUP BY column_name, bin_no, low, high
"""

NUMERIC_DENSITY_CURVES = f"""
WITH points AS (
    SELECT *, min_value + (max_value - min_value) * point_no / 199 AS x, std * n ^ -0.2 AS h
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM ({_COLUMN_SUMMARIES}))
    WHERE min_value < max_value
), curves AS (
    SELECT column_name, point_no, x,
        avg(exp(-(((x - value) / h) ^ 2) / 2) / (h * sqrt(2 * pi()))) AS height,
        height * any_value(n * (max_value - min_value)) / 30 AS scaled
    FROM points JOIN ({_NON_NULL_VALUES}) USING (column_name) GROUP BY column_name, point_no, x
)
SELECT column_name, point_no, x,
    if(scaled < 1e-9, 0, height) AS density, if(scaled < 1e-9, 0, scaled) AS expected_count
FROM curves
"""

BOXPLOT_STATS = f"""
SELECT column_name, q25, median, q75,
    least(min(value) FILTER (value >= low_fence), q25) AS low_whisker,
    greatest(max(value) FILTER (value <= high_fence), q75) AS high_whisker,
    count(*) FILTER (value < low_fence) AS low_outliers,
    count(*) FILTER (value > high_fence) AS high_outliers
FROM ({_VALUES_WITH_IQR_FENCES}) GROUP BY column_name, q25, median, q75
"""

BOXPLOT_OUTLIER_ROWS = f"""
SELECT transaction_id, customer_id, column_name, value AS outlier_value,
    if(value < low_fence, 'low', 'high') AS side
FROM ({_VALUES_WITH_IQR_FENCES}) WHERE value NOT BETWEEN low_fence AND high_fence
"""

NUMERIC_CORRELATIONS = f"""
WITH pairs AS (
    SELECT column_name AS column_a, value AS a, unnest({_NUMERIC_COLUMN_NAMES}) AS column_b, unnest({_NUMERIC_COLUMN_VALUES}) AS b
    FROM ({_NON_NULL_VALUES})
)
SELECT column_a, column_b, count(b) AS pair_rows, nullif(corr(a, b), 'nan') AS correlation
FROM (SELECT *, unnest({_NUMERIC_COLUMN_NAMES}) AS column_b FROM (SELECT unnest({_NUMERIC_COLUMN_NAMES}) AS column_a))
LEFT JOIN pairs USING (column_a, column_b) GROUP BY ALL
"""

FEATURE_CORRELATIONS = """
WITH cells AS (
    UNPIVOT (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM labelled_customers)
    ON COLUMNS(* EXCLUDE (customer_id))
), padded AS (
    FROM cells UNION ALL
    SELECT NULL, column_name, NULL FROM (DESCRIBE labelled_customers) WHERE column_type != 'VARCHAR'
)
SELECT a.name AS column_a, b.name AS column_b, nullif(corr(a.value, b.value), 'nan') AS correlation
FROM padded a JOIN padded b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.name < b.name
GROUP BY ALL
"""
