"""DuckDB reference query for `examples`."""

from loadbay.plans.text.vocabulary_sql import DOCUMENT_TOKENS, WORD_VOCABULARY

NEXT_WORD_EXAMPLES = f"""
    WITH ids AS MATERIALIZED (SELECT doc_id, pos, word_id FROM ({DOCUMENT_TOKENS})
        JOIN ({WORD_VOCABULARY}) USING (word)),
    layout AS (SELECT least(max(pos), 16) AS width, max(word_id) + 1 AS label_size FROM ids)
    SELECT doc_id, pos,
           [{", ".join(f"lag(word_id, {offset}, 0) OVER in_text" for offset in range(16, 0, -1))}][-width:] AS predictors,
           word_id AS label, label_size
    FROM ids, layout WINDOW in_text AS (PARTITION BY doc_id ORDER BY pos) QUALIFY pos > 0
"""
