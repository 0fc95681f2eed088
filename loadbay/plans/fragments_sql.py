"""DuckDB SQL fragments shared by the `_sql` modules. Timestamps are returned as timezone-naive UTC."""

FIRST_LOAD_AT = "TIMESTAMP '2024-04-01'"
REPORT_TIME = "TIMESTAMP '2024-07-01'"
UNSOLVED = "('new', 'open', 'pending', 'hold')"
CURRENT_PROJECTS = "(FROM project_export QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC) = 1)"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def instant(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc(f'TRY_CAST({text} AS TIMESTAMPTZ)')} END"


def with_valid_updated_at(feed: str) -> str:
    """Return a subquery selecting the feed's rows with a parseable `updated_at`."""
    timestamp_columns = (
        f"{instant('updated_at')} AS updated_at, {utc('synced_at')} AS synced_at"
    )
    return f"(FROM (SELECT * REPLACE ({timestamp_columns}) FROM {feed}) WHERE updated_at IS NOT NULL)"


def current(feed: str) -> str:
    """Return a subquery selecting the latest row for each `id`."""
    window_spec = "PARTITION BY id ORDER BY updated_at DESC, export_id DESC"
    return f"(FROM {with_valid_updated_at(feed)} QUALIFY row_number() OVER ({window_spec}) = 1)"


def latest_deliveries(relation: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY export_id DESC) = 1)"


def versions(feed: str) -> str:
    """Return a subquery that deduplicates the feed by `id` and `updated_at`, keeping the latest export."""
    return latest_deliveries(with_valid_updated_at(feed))


def two_run_versions(feed: str) -> str:
    """Return a subquery selecting the versions stored by an initial and an incremental load, with their `load_run`."""
    initial_rows = (
        f"(FROM {with_valid_updated_at(feed)} WHERE synced_at < {FIRST_LOAD_AT})"
    )
    incremental_rows = f"(FROM {with_valid_updated_at(feed)} WHERE coalesce(updated_at >= (SELECT max(updated_at) FROM first_run), true))"
    return f"""(
        WITH first_run AS {latest_deliveries(initial_rows)}
        SELECT *, 1 AS load_run FROM first_run
        UNION ALL
        SELECT *, 2 FROM {latest_deliveries(incremental_rows)} later ANTI JOIN first_run USING (id, updated_at)
    )"""


def parse_response_json(status: str = "status", body: str = "body") -> str:
    return f"CASE WHEN {status} = 200 AND json_valid({body}) THEN {body}::JSON END"


def latest_responses(endpoint: str) -> str:
    """Return a subquery selecting each ticket's latest response from an endpoint.

    `answer` is the parsed body if the status is 200 and the body is valid JSON, and null otherwise.
    """
    return f"""(
        SELECT ticket_id, status AS answer_status, {utc("fetched_at")} AS fetched_at, {parse_response_json()} AS answer
        FROM ticket_responses WHERE endpoint = '{endpoint}'
        QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY response_id DESC) = 1
    )"""


def drop_null_items(items: str) -> str:
    return f"list_filter({items}, lambda item: item IS NOT NULL)"


def list_to_string(items: str, quote: bool = False) -> str:
    element = "'''' || item || ''''" if quote else "item::VARCHAR"
    joined = f"array_to_string(list_transform({drop_null_items(items)}, lambda item: {element}), ', ')"
    return f"CASE WHEN {items} IS NOT NULL THEN coalesce({joined}, '') END"


def filled(text: str) -> str:
    """Return an expression that converts the helpdesk's missing-value sentinels ('' and 'X') to null."""
    return f"nullif(nullif({text}, ''), 'X')"


def field_value(fields: str, field_id: str) -> str:
    return filled(
        f"list_filter({fields}, lambda field: field.id = {field_id})[-1].value"
    )


def encode_email(address: str) -> str:
    return f"to_base64(encode(coalesce({address}, 'no_email')))"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(38, 2)"


def percentile(value: str, percent: int) -> str:
    return f"list_sort(list({value}) FILTER ({value} IS NOT NULL))[(count({value}) * {percent} + 99) // 100]"
