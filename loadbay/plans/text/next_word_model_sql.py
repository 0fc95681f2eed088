"""DuckDB reference query for the held-out perplexities of `next_word_model`."""

from loadbay.plans.text.vocabulary_sql import DOCUMENT_TOKENS


def _smoothed_probability_sql(ngram_table: str, lower_order_prob: str) -> str:
    discounted_count = f"greatest(coalesce({ngram_table}.c, 0) - 0.75, 0)"
    return f"coalesce(({discounted_count} + 0.75 * {ngram_table}_totals.n * {lower_order_prob}) / {ngram_table}_totals.t, {lower_order_prob})"


NEXT_WORD_MODEL_EVALUATION = f"""
    WITH tokens AS ({DOCUMENT_TOKENS}),
    vocabulary AS (SELECT DISTINCT word FROM tokens WHERE doc_id % 10 <> 0),
    followers AS (
        SELECT doc_id, lag(word, 2, '') OVER text AS u, lag(word) OVER text AS v, word AS w
        FROM tokens SEMI JOIN vocabulary USING (word)
        WINDOW text AS (PARTITION BY doc_id ORDER BY pos)
        QUALIFY v IS NOT NULL
    ),
    triples AS (SELECT u, v, w, count(*) AS c FROM followers WHERE doc_id % 10 <> 0 GROUP BY ALL),
    pairs AS (SELECT v, w, count(*) AS c FROM triples GROUP BY ALL),
    singles AS (SELECT w, count(*) AS c FROM pairs GROUP BY ALL),
    scored AS (
        SELECT doc_id,
               {_smoothed_probability_sql("singles", "uniform")} AS alone,
               {_smoothed_probability_sql("pairs", "alone")} AS after_one,
               {_smoothed_probability_sql("triples", "after_one")} AS after_two
        FROM followers
        LEFT JOIN triples USING (u, v, w)
        LEFT JOIN pairs USING (v, w)
        LEFT JOIN singles USING (w)
        LEFT JOIN (SELECT u, v, sum(c) AS t, count(*) AS n FROM triples GROUP BY ALL) triples_totals USING (u, v)
        LEFT JOIN (SELECT v, sum(c) AS t, count(*) AS n FROM pairs GROUP BY ALL) pairs_totals USING (v),
        (SELECT sum(c) AS t, count(*) AS n FROM singles) singles_totals,
        (SELECT 1 / count(*) AS uniform FROM vocabulary)
        WHERE doc_id % 10 = 0
    ),
    scores AS (
        SELECT doc_id, count(*) AS scored_words,
               exp(-avg(ln(after_two))) AS perplexity, exp(-avg(ln(after_one))) AS short_perplexity
        FROM scored GROUP BY doc_id
    ),
    unknown AS (SELECT doc_id, count(*) AS unknown_words FROM tokens ANTI JOIN vocabulary USING (word) GROUP BY doc_id)
    SELECT doc_id, coalesce(unknown_words, 0) AS unknown_words, coalesce(scored_words, 0) AS scored_words,
           perplexity, short_perplexity
    FROM documents LEFT JOIN unknown USING (doc_id) LEFT JOIN scores USING (doc_id)
    WHERE doc_id % 10 = 0
"""
