"""DuckDB SQL equivalent of the plan in `ratings`."""

AVERAGE_RATINGS_LOAD = """
    SELECT part.*, avg_rating
    FROM part JOIN (SELECT l_partkey, avg(l_quantity) AS avg_rating FROM lineitem GROUP BY ALL) ON l_partkey = p_partkey
"""
