"""DuckDB reference query for the bigram probabilities of `word_pairs`."""

from loadbay.plans.text.vocabulary_sql import DOCUMENT_TOKENS

NEXT_WORD_PROBABILITIES = f"""
    WITH pairs AS (
        SELECT context_word, word AS next_word, count(*) AS pair_count
        FROM (SELECT word, lag(word) OVER (PARTITION BY doc_id ORDER BY pos) AS context_word FROM ({DOCUMENT_TOKENS}))
        WHERE context_word IS NOT NULL GROUP BY ALL
    )
    SELECT *, probability ** 2 / sum(probability ** 2) OVER (PARTITION BY context_word) AS tempered
    FROM (SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY context_word) AS probability FROM pairs)
"""
