"""DuckDB SQL version of the line validation rules, for the jobs that read the export."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(Z|[+-]{_HOUR_MINUTE})?"
)

VALIDATED_LINES_SQL = rf"""
WITH records AS (
    SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS record FROM export_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(record, '({_FIELD_PATTERN},){{13}}') THEN list_transform(
        regexp_extract_all(record, '{_FIELD_PATTERN},', 1),
        lambda text: nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
    ) END AS f
    FROM records
), judged AS (
    SELECT line_id, file_name, CASE
        WHEN regexp_matches(line_text, '^TransactionId,|^[ \t\r]*$') THEN 'skipped'
        WHEN f IS NULL THEN 'bad_shape'
        WHEN f[1] IS NULL THEN 'no_id'
        WHEN NOT regexp_full_match(f[3], '{_TIMESTAMP_PATTERN}') OR f[3] LIKE '0000%'
            OR (f[3] IS NOT NULL AND try_cast(f[3][1:10] AS DATE) IS NULL) THEN 'bad_time'
        WHEN list_bool_or([NOT regexp_full_match(text, '-?\d+([.]\d+)?') FOR text IN f[4:5]])
            OR list_bool_or([
                NOT regexp_full_match(text, '-?\d+') OR try_cast(text AS INT) IS NULL
                FOR text IN f[10:12] IF text IS NOT NULL
            ]) THEN 'bad_number'
        ELSE 'ok' END AS status,
        if(status = 'ok', f, NULL) AS fields
    FROM split
)
SELECT line_id, file_name, status,
    fields[1] AS transaction_id,
    fields[2] AS customer_id,
    fields[3][1:19]::TIMESTAMP - to_minutes(if(length(fields[3]) < 25, 0,
        if(fields[3][20] = '-', -1, 1) * (fields[3][21:22]::INT * 60 + fields[3][24:25]::INT)
    )) AS start_time,
    fields[4]::DOUBLE AS amount,
    fields[5]::DOUBLE AS txn_value,
    fields[6] AS provider_id,
    fields[7] AS product_id,
    fields[8] AS product_category,
    fields[9] AS channel_id,
    fields[10]::INT AS pricing_strategy,
    fields[11]::INT AS fraud_result,
    fields[12]::INT AS country_code,
    fields[13] AS currency_code
FROM judged
"""
