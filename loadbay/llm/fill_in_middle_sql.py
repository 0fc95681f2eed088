"""DuckDB SQL equivalent of the `fill_in_middle` query."""

FIM_TRANSFORMED_TEXTS = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, sha256(concat('1:', doc_id)) AS digest FROM documents),
drawn AS (
    SELECT doc_id, text, length(text) AS n,
           [('0x' || substr(digest, start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS h
    FROM texts
),
cut AS (
    SELECT doc_id, text, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut,
           '<P>' || substr(text, 1, first_cut) AS prefix,
           '<M>' || substr(text, first_cut + 1, second_cut - first_cut) AS middle,
           '<S>' || substr(text, second_cut + 1) AS suffix,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN first_cut END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN second_cut - first_cut END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cut
"""
