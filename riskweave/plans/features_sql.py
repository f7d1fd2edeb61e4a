"""DuckDB reference queries that the tests use to verify the feature jobs."""

from riskweave.operators.export_records_sql import VALIDATED_LINES_SQL

CATEGORY_VALUES = """
SELECT * FROM (
    SELECT *,
        unnest(['provider_id', 'product_id', 'product_category', 'channel_id', 'pricing_strategy'])
            AS column_name,
        unnest([provider_id, product_id, product_category, channel_id, pricing_strategy::VARCHAR])
            AS category,
        unnest([1, 2, 3, 4, 5]) AS column_no
    FROM raw_transactions
) WHERE category IS NOT NULL
"""

_REQUEST_MEASURES = ",\n".join(
    [
        f"coalesce({function}({column}), 0)::DOUBLE AS {prefix}_{suffix}"
        for prefix, column in (("amount", "amount"), ("value", "txn_value"))
        for suffix, function in (
            ("sum", "sum"),
            ("mean", "avg"),
            ("std", "stddev_samp"),
            ("min", "min"),
            ("max", "max"),
        )
    ]
    + [
        f"coalesce({function}({field}), 0)::DOUBLE AS {prefix}_{suffix}"
        for prefix, field in (
            ("hour", "hour(start_time)"),
            ("day", "day(start_time)"),
            ("month", "month(start_time)"),
            ("weekday", "isodow(start_time) - 1"),
            ("dayofyear", "dayofyear(start_time)"),
        )
        for suffix, function in (("mean", "avg"), ("std", "stddev_samp"))
    ]
)

STATISTIC_COLUMNS = f"""
{_REQUEST_MEASURES},
coalesce(sum(fraud_result), 0)::DOUBLE AS fraudresult_sum,
coalesce(avg(fraud_result), 0)::DOUBLE AS fraudresult_mean,
count(*)::DOUBLE AS transaction_count
"""

TRANSACTION_TIME_FEATURES = """
SELECT transaction_id, customer_id, start_time,
    hour(start_time)::INT AS hour_of_day,
    day(start_time)::INT AS day_of_month,
    month(start_time)::INT AS month_of_year,
    (isodow(start_time) - 1)::INT AS day_of_week,
    dayofyear(start_time)::INT AS day_of_year
FROM raw_transactions
"""

CUSTOMER_ACTIVITY = """
SELECT customer_id,
    max(start_time) AS last_start,
    date_sub('day', max(start_time),
        (SELECT max(start_time) + INTERVAL 1 DAY FROM raw_transactions))::INT AS recency,
    count(*) AS frequency,
    coalesce(sum(txn_value), 0) AS monetary
FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_RFM = f"SELECT * EXCLUDE (last_start) FROM ({CUSTOMER_ACTIVITY})"

CUSTOMER_RFM_SCALED = f"""
SELECT customer_id,
    coalesce((recency - avg(recency) OVER ()) / nullif(stddev_pop(recency) OVER (), 0), 0)
        AS recency_z,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0), 0)
        AS frequency_z,
    coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0), 0)
        AS monetary_z
FROM ({CUSTOMER_RFM}) WHERE recency IS NOT NULL
"""

RFM_MONTHLY_SNAPSHOTS = """
WITH months AS (
    SELECT date_trunc('month', start_time)::DATE AS snapshot_month, max(start_time) AS latest
    FROM raw_transactions WHERE start_time IS NOT NULL GROUP BY ALL
)
SELECT snapshot_month, customer_id,
    date_sub('day', max(start_time), latest + INTERVAL 1 DAY)::INT AS recency,
    count(*) AS frequency,
    coalesce(sum(txn_value), 0) AS monetary
FROM months JOIN raw_transactions ON start_time <= latest
WHERE customer_id IS NOT NULL GROUP BY snapshot_month, latest, customer_id
"""

CATEGORY_VOCABULARY = f"""
SELECT column_name, category, column_name || '_' || category AS feature,
    (row_number() OVER (
        ORDER BY column_no, if(column_no = 5, try_cast(category AS INT), 0), category
    ) - 1)::INT AS slot,
    count(*) AS transactions
FROM ({CATEGORY_VALUES}) GROUP BY column_no, column_name, category
"""

TRANSACTION_ONE_HOT = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT transaction_id,
    (SELECT slot FROM vocabulary WHERE feature = 'provider_id_' || provider_id) AS provider_slot,
    (SELECT slot FROM vocabulary WHERE feature = 'product_id_' || product_id) AS product_slot,
    (SELECT slot FROM vocabulary WHERE feature = 'product_category_' || product_category)
        AS category_slot,
    (SELECT slot FROM vocabulary WHERE feature = 'channel_id_' || channel_id) AS channel_slot,
    (SELECT slot FROM vocabulary WHERE feature = 'pricing_strategy_' || pricing_strategy)
        AS pricing_slot,
    (SELECT count(*)::INT FROM vocabulary) AS width
FROM raw_transactions
"""

CUSTOMER_CATEGORY_COUNTS = f"""
SELECT customer_id, column_name, category, count(*) AS transactions
FROM ({CATEGORY_VALUES}) WHERE customer_id IS NOT NULL GROUP BY ALL
"""

CUSTOMER_AGGREGATES = f"""
SELECT customer_id, {STATISTIC_COLUMNS}
FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_FEATURE_TABLE = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY}),
aggregates AS ({CUSTOMER_AGGREGATES}),
statistics AS (
    UNPIVOT aggregates ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE feature_value
)
SELECT customer_id, feature,
    coalesce(list_position([
        'amount_sum', 'amount_mean', 'amount_std', 'amount_min', 'amount_max',
        'value_sum', 'value_mean', 'value_std', 'value_min', 'value_max',
        'hour_mean', 'hour_std', 'day_mean', 'day_std', 'month_mean', 'month_std',
        'weekday_mean', 'weekday_std', 'dayofyear_mean', 'dayofyear_std',
        'fraudresult_sum', 'fraudresult_mean'
    ], feature), (SELECT count(*) + 23 FROM vocabulary))::INT AS feature_no,
    feature_value
FROM statistics
UNION ALL
SELECT customer_id, feature, slot + 23, coalesce(used.transactions, 0)
FROM (
    SELECT customer_id, unnest((SELECT list(vocabulary) FROM vocabulary), recursive := true)
    FROM aggregates
) LEFT JOIN ({CUSTOMER_CATEGORY_COUNTS}) used USING (customer_id, column_name, category)
"""

FEATURE_SCALER_STATS = f"""
SELECT feature, count(*) AS customers, avg(feature_value) AS mean, stddev_pop(feature_value) AS std
FROM ({CUSTOMER_FEATURE_TABLE}) GROUP BY feature
"""

CUSTOMER_FEATURES_SCALED = f"""
SELECT customer_id, feature,
    coalesce((feature_value - avg(feature_value) OVER in_feature)
        / nullif(stddev_pop(feature_value) OVER in_feature, 0), 0) AS z
FROM ({CUSTOMER_FEATURE_TABLE}) WINDOW in_feature AS (PARTITION BY feature)
"""

SCALE_LATER_TRANSACTIONS = f"""
WITH scaler AS MATERIALIZED ({FEATURE_SCALER_STATS}),
later AS MATERIALIZED (
    WITH raw_transactions AS MATERIALIZED (FROM ({VALIDATED_LINES_SQL}) WHERE status = 'ok')
    FROM ({CUSTOMER_FEATURE_TABLE})
)
SELECT customer_id, feature, coalesce(later.feature_value, 0) AS feature_value,
    (coalesce(later.feature_value, 0) - mean) / if(std > 0, std, 1) AS z
FROM (
    SELECT customer_id, unnest((SELECT list(scaler) FROM scaler), recursive := true)
    FROM (SELECT DISTINCT customer_id FROM later)
) LEFT JOIN later USING (customer_id, feature)
"""

CUSTOMER_REQUEST_FIELDS = f"""
SELECT customer_id, {_REQUEST_MEASURES},
    count(*) FILTER (provider_id = 'ProviderId_1') AS providerid_providerid_1,
    count(*) FILTER (provider_id = 'ProviderId_4') AS providerid_providerid_4,
    count(*) FILTER (provider_id = 'ProviderId_5') AS providerid_providerid_5,
    count(*) FILTER (provider_id = 'ProviderId_6') AS providerid_providerid_6,
    count(*) FILTER (product_id = 'ProductId_10') AS productid_productid_10,
    count(*) FILTER (product_id = 'ProductId_15') AS productid_productid_15,
    count(*) FILTER (product_id = 'ProductId_3') AS productid_productid_3,
    count(*) FILTER (product_id = 'ProductId_6') AS productid_productid_6,
    count(*) FILTER (product_category = 'airtime') AS productcategory_airtime,
    count(*) FILTER (product_category = 'financial_services') AS productcategory_financial_services,
    count(*) FILTER (channel_id = 'ChannelId_2') AS channelid_channelid_2,
    count(*) FILTER (channel_id = 'ChannelId_3') AS channelid_channelid_3,
    count(*) FILTER (pricing_strategy = 2) AS pricingstrategy_2,
    count(*) FILTER (pricing_strategy = 4) AS pricingstrategy_4,
    count(*) AS transaction_count
FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
