"""DuckDB queries for the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_LINES = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS number FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
