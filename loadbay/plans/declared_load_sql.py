"""DuckDB reference query for `declared_load`."""

from loadbay.plans.fragments_sql import parse_response_json, utc

_COUNTS = ["id", "ticket_id", "replies", "reopens"]
_DURATION_FIELDS = ["reply_minutes", "resolution_minutes", "wait_minutes"]
_CLOCKS = ["calendar", "business"]
_MINUTES = [f"{name}.{clock}" for name in _DURATION_FIELDS for clock in _CLOCKS]


def _undeclared_paths(int_fields: list[str]) -> str:
    nested_paths = [
        f"['{name}.' || key FOR key IN json_keys(record, '$.{name}') IF key NOT IN {_CLOCKS}]"
        for name in _DURATION_FIELDS
    ]
    return f"list_concat([key FOR key IN json_keys(record) IF key NOT IN {int_fields + _DURATION_FIELDS}], {', '.join(nested_paths)})"


def _mistyped_paths(int_fields: list[str]) -> str:
    type_checks = {
        name: f"json_type(record, '$.{name}') = 'OBJECT'" for name in _DURATION_FIELDS
    } | {
        path: f"json_type(record, '$.{path}') IN ('BIGINT', 'UBIGINT') AND {_number(path)} IS NOT NULL"
        for path in int_fields + _MINUTES
    }
    paths = [
        f"CASE WHEN json_type(record, '$.{path}') != 'NULL' AND NOT ({predicate}) THEN '{path}' END"
        for path, predicate in type_checks.items()
    ]
    return f"[path FOR path IN [{', '.join(paths)}] IF path IS NOT NULL]"


def _number(path: str) -> str:
    return f"TRY_CAST(record ->> '$.{path}' AS BIGINT)"


def _outcomes(load_run: int, source_table: str, int_fields: list[str]) -> str:
    return f"""(
        SELECT {load_run} AS load_run, response_id, month, record, list_sort(undeclared || mistyped) AS faults,
               CASE WHEN bool_or(len(undeclared) > 0) OVER (PARTITION BY month) THEN 'refused'
                    WHEN len(mistyped) > 0 THEN 'quarantined' ELSE 'loaded' END AS outcome
        FROM (SELECT *, {_undeclared_paths(int_fields)} AS undeclared, {_mistyped_paths(int_fields)} AS mistyped FROM {source_table})
    )"""


_VALUES = ", ".join(
    f"CASE WHEN outcome = 'loaded' THEN {_number(path)} END AS {path.replace('.', '_')}"
    for path in ["id", "replies", "reopens", *_MINUTES, "handoffs"]
)

DECLARED_LAYOUT_LOAD = f"""
    WITH answers AS MATERIALIZED (
        SELECT response_id, date_trunc('month', {utc("fetched_at")}) AS month,
               ({parse_response_json()}) -> '$.ticket_metric' AS record
        FROM ticket_responses WHERE endpoint = 'metrics'
    ), records AS (FROM answers WHERE json_type(record) = 'OBJECT'),
    first_run AS {_outcomes(1, "records", _COUNTS)},
    refused AS (SELECT response_id, month, record FROM first_run WHERE outcome = 'refused')
    SELECT load_run, response_id, outcome,
           CASE WHEN len(faults) > 0 THEN array_to_string(faults, ',') END AS problem_keys, {_VALUES}
    FROM (FROM first_run UNION ALL FROM {_outcomes(2, "refused", [*_COUNTS, "handoffs"])})
"""
