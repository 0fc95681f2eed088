"""DuckDB SQL equivalent of the `lexical_search` query."""

TOP_DOCUMENTS_PER_ITEM = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (
    SELECT doc_id, count(*) OVER () AS documents, sum(tf) AS n, sum(sum(tf)) OVER () AS all_terms
    FROM counts GROUP BY doc_id
),
holders AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
scores AS (
    SELECT id AS item_id, doc_id, sum(
               floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // all_terms)))
           )::BIGINT AS score
    FROM terms JOIN counts USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""
