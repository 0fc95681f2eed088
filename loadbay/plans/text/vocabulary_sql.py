"""DuckDB reference queries for `vocabulary`."""

WORDS = r"""list_filter(
    regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n!-&(-/:-@\[-`{-~]'), lambda piece: piece <> ''
)"""

DOCUMENT_TOKENS = f"""
    SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT doc_id, {WORDS} AS words FROM documents)
"""

WORD_VOCABULARY = f"""
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, min([doc_id, pos])))::INT AS word_id,
           count(*) AS occurrences, count(DISTINCT doc_id) AS document_count
    FROM ({DOCUMENT_TOKENS}) GROUP BY word
"""

ENCODE_AND_DECODE_TEXTS = f"""
    WITH turns AS MATERIALIZED (SELECT row_number() OVER () AS row_id, conv_id, turn, {WORDS} AS words
        FROM conversations),
    known AS (
        SELECT row_id, list(word_id ORDER BY pos) AS ids, string_agg(word, ' ' ORDER BY pos) AS decoded
        FROM (SELECT row_id, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM turns)
        JOIN ({WORD_VOCABULARY}) USING (word) GROUP BY row_id
    )
    SELECT conv_id, turn, coalesce(ids, []) AS word_ids, len(words)::INT AS word_count,
           (len(words) - len(word_ids))::INT AS unknown_count, coalesce(decoded, '') AS decoded
    FROM turns LEFT JOIN known USING (row_id)
"""
