"""Generate a deliberately corrupted copy of the raw tables for tests.

The copy has nulls at every nesting level, duplicate rows, malformed JSON, and hot keys covering a third of a table.
"""

from __future__ import annotations

import json
import random
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq


class CorruptionSpec(NamedTuple):
    """Columns exempt from null injection, columns to skew (one value in a third of rows), and whether to duplicate rows."""

    filled: tuple[str, ...]
    hot: tuple[str, ...] = ()
    repeats: bool = False


_REQUIRED_FEED_COLUMNS = ("export_id", "id", "synced_at")

CORRUPTION_SPECS = {
    "ticket_export": CorruptionSpec(
        _REQUIRED_FEED_COLUMNS, ("id", "organization_id", "requester_id"), repeats=True
    ),
    "user_export": CorruptionSpec(
        _REQUIRED_FEED_COLUMNS, ("id", "organization_id", "email"), repeats=True
    ),
    "organization_export": CorruptionSpec(
        _REQUIRED_FEED_COLUMNS, ("id", "account_id"), repeats=True
    ),
    "project_export": CorruptionSpec(
        ("export_id", "id"), ("bridges", "customer_id"), repeats=True
    ),
    "ticket_fields": CorruptionSpec(("id", "title")),
    "ticket_responses": CorruptionSpec(
        ("response_id", "ticket_id", "endpoint", "fetched_at"), ("ticket_id",)
    ),
    "api_pages": CorruptionSpec(("page_id", "entity", "listing_id", "fetched_at")),
    "planned_revenue": CorruptionSpec(
        ("id", "revenueplan"), ("account_id", "postingperiod")
    ),
    "accounting_periods": CorruptionSpec(("id", "periodname")),
    "accounts": CorruptionSpec(("account_id",)),
    "adjustment_lines": CorruptionSpec(
        ("line_id", "file_name", "dropped_at", "line_no", "line_text")
    ),
    "job_steps": CorruptionSpec(
        ("job_execution_id", "job_name", "step_name", "exec_timestamp", "status"),
        ("job_name",),
        repeats=True,
    ),
    "documents": CorruptionSpec(("doc_id",), ("text",)),
    "conversations": CorruptionSpec(("conv_id",), ("conv_id",), repeats=True),
    "part": CorruptionSpec(("p_partkey",)),
    "lineitem": CorruptionSpec(("l_orderkey",), ("l_partkey",), repeats=True),
}


def _inject_nulls(value: object, rng: random.Random, null_rate: float) -> object:
    if rng.random() < null_rate:
        return None
    if isinstance(value, dict):
        return {
            key: _inject_nulls(member, rng, null_rate) for key, member in value.items()
        }
    return (
        [_inject_nulls(element, rng, null_rate) for element in value]
        if isinstance(value, list)
        else value
    )


def _corrupt_body(body: str | None, rng: random.Random) -> str | None:
    try:
        text = json.dumps(
            _inject_nulls(json.loads(body), rng, 0.02),
            separators=(",", ":"),
            ensure_ascii=False,
        )
    except (TypeError, ValueError):
        return body
    return rng.choice([text[:-1], text + "}", *[text] * 48])


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    for name, spec in CORRUPTION_SPECS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records, dirty_rows = table.to_pylist(), []
        for record in records:
            # Seed from the record so that duplicate rows are corrupted identically and remain duplicates.
            rng = random.Random(repr(record))
            row = {
                key: value if key in spec.filled else _inject_nulls(value, rng, 0.04)
                for key, value in record.items()
            }
            row |= {key: records[0][key] for key in spec.hot if rng.random() < 1 / 3}
            if "body" in row:
                row["body"] = _corrupt_body(row["body"], rng)
            dirty_rows += [row] * (2 if spec.repeats and rng.random() < 0.1 else 1)
        random.Random(0).shuffle(dirty_rows)
        pq.write_table(
            pa.Table.from_pylist(dirty_rows, table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
