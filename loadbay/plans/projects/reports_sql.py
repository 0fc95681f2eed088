"""DuckDB SQL equivalents of the plans in `reports`."""

from loadbay.plans.fragments_sql import CURRENT_PROJECTS, total


def _distinct_count(list_expr: str) -> str:
    return f"coalesce(len(list_distinct({list_expr})), 0)::INT"


PROJECT_FANOUT_FORECAST = f"""
    SELECT *, wide_rows / sum(wide_rows) OVER () AS share FROM (
        SELECT id, {_distinct_count("[bridge.service FOR bridge IN bridges IF bridge.type IS NOT NULL]")}
               AS service_count,
               {_distinct_count("tags")} AS tag_count, {_distinct_count("territories")} AS territory_count,
               {_distinct_count("stage_history")} AS change_count, {_distinct_count("result_reasons")} AS reason_count,
               greatest(service_count, 1)::BIGINT * greatest(tag_count, 1) * greatest(territory_count, 1)
                   * greatest(change_count, 1) * greatest(reason_count, 1) AS wide_rows
        FROM {CURRENT_PROJECTS}
    )
"""

PROJECT_STAGE_FUNNEL = f"""
    SELECT *, move_count / sum(move_count) OVER (PARTITION BY stage_from_id) AS share FROM (
        SELECT move.stage_from_id AS stage_from_id, move.stage_to_id AS stage_to_id, count(*) AS move_count,
               count(DISTINCT id) AS project_count, avg(move.days) AS mean_days, max(move.days) AS max_days
        FROM (SELECT DISTINCT id, unnest(stage_history) AS move FROM {CURRENT_PROJECTS}) WHERE move IS NOT NULL
        GROUP BY ALL
    )
"""

TERRITORY_WIN_RATES = f"""
    WITH decided AS (
        SELECT result.status = 'won' AS is_won, deal_amount,
               list_distinct([reason.title FOR reason IN result_reasons]) AS reasons,
               list_distinct([territory.id FOR territory IN territories]) AS ids
        FROM {CURRENT_PROJECTS} WHERE result.status IN ('won', 'lost')
    ), placed AS (SELECT *, unnest(CASE WHEN len(ids) > 0 THEN ids ELSE [NULL] END) AS territory_id FROM decided),
    top_reasons AS (
        SELECT territory_id AS lost_in, reason
        FROM (SELECT territory_id, unnest(reasons) AS reason FROM placed WHERE NOT is_won)
        GROUP BY territory_id, reason
        QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY count(*) DESC, reason) = 1
    )
    SELECT territory_id, count(*) FILTER (is_won) AS won, count(*) FILTER (NOT is_won) AS lost,
           avg(is_won::INT) AS win_rate,
           {total("deal_amount", "is_won")} AS won_amount, min(reason) AS top_loss_reason
    FROM placed LEFT JOIN top_reasons ON lost_in IS NOT DISTINCT FROM territory_id GROUP BY territory_id
"""

PROJECT_BRIDGE_CLUSTERS = f"""
    WITH RECURSIVE projects AS MATERIALIZED {CURRENT_PROJECTS}, ties AS (
        SELECT id, min(id) OVER (PARTITION BY bridge.service, bridge.resource_id) AS other
        FROM (SELECT id, unnest(bridges) AS bridge FROM projects)
        WHERE bridge.service IS NOT NULL AND bridge.resource_id IS NOT NULL
    ), links AS (FROM ties UNION SELECT other, id FROM ties), reached AS (
        SELECT id, id AS origin FROM projects WHERE id NOT IN (SELECT id FROM links WHERE other < id)
        UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
    )
    SELECT id, cluster_id, count(*) OVER cluster AS cluster_size,
           coalesce(sum(deal_amount) OVER cluster, 0)::DECIMAL(38, 2) AS cluster_amount
    FROM projects JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
    WINDOW cluster AS (PARTITION BY cluster_id)
"""
