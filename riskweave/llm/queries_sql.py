"""DuckDB reference queries for exact document and line deduplication, used as test oracles."""

EXACT_DUPLICATES = r"""
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY n_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), judged AS (
    SELECT *,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key,
        length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS stays
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
