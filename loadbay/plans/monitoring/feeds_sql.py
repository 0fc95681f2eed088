"""DuckDB SQL equivalents of `feeds`."""

from loadbay.plans.fragments_sql import with_valid_updated_at, instant, percentile, utc
from loadbay.plans.monitoring.feeds import (
    INCREMENTAL_FEEDS,
    FOREIGN_KEYS,
    TICKET_TEXT_COLUMNS,
)

LOAD_WATERMARKS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, count(*) AS row_count, count(*) - count(changed_at) AS unreadable_rows,
           max(changed_at) AS max_updated_at, epoch(max(changed_at))::BIGINT AS start_time,
           count(DISTINCT export_id) FILTER (changed_at = newest) AS boundary_rows,
           {utc("max(synced_at)")} AS max_synced_at,
           (epoch_us(max(synced_at))::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6) AS sync_epoch
    FROM (SELECT *, {instant("updated_at")} AS changed_at, max(changed_at) OVER () AS newest FROM {feed})
    """ for feed in INCREMENTAL_FEEDS)

LATE_VERSIONS_MISSED = f"""
    WITH feed AS {with_valid_updated_at("ticket_export")}, marks AS (
        SELECT synced_at::DATE AS day,
               max(max(updated_at)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS load_mark
        FROM feed GROUP BY day
    )
    SELECT id, updated_at, first_synced_at, load_mark, date_diff('second', updated_at, load_mark) AS lookback_seconds
    FROM (SELECT id, updated_at, min(synced_at) AS first_synced_at FROM feed GROUP BY ALL)
    JOIN marks ON day = first_synced_at::DATE WHERE updated_at < load_mark
"""

FEED_ARRIVAL_LAG = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, date_trunc('month', updated_at)::DATE AS change_month, count(*) AS version_count,
           {percentile("lag", 50)} AS median_seconds, {percentile("lag", 99)} AS p99_seconds, max(lag) AS max_seconds
    FROM (SELECT id, updated_at, date_diff('second', updated_at, min(synced_at)) AS lag FROM {with_valid_updated_at(feed)} GROUP BY 1,
        2)
    GROUP BY change_month
    """ for feed in INCREMENTAL_FEEDS)

TICKET_TEXT_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = '') AS empty_count, count(*) FILTER ({name} = 'X') AS placeholder_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_chars,
           max(strlen({name}))::INT AS max_bytes
    FROM ticket_export
    """ for name in TICKET_TEXT_COLUMNS)

REFERENCE_INTEGRITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS relation, count(*) AS row_count, count(*) - count(pointer) AS null_rows,
           count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys, min(orphan) AS lowest_orphan
    FROM (
        SELECT pointer, CASE WHEN pointer NOT IN (SELECT {key} FROM {target}) THEN pointer END AS orphan
        FROM (SELECT {column} AS pointer FROM {table})
    )
    """ for name, (table, column, target, key) in FOREIGN_KEYS.items())
