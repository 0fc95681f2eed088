"""Tests for loads with schema inference, using synthetic API responses, some deliberately malformed."""

import json
from collections import defaultdict
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from loadbay.functions.times import utc
from loadbay.plans.inferred_load import RECORD_PATHS, InferredLoad, inferred_layout_load
from loadbay.plans.replay import FULL_LOAD_RUN, INCREMENTAL_RUNS
from loadbay.sinks.run_log import RunLog
from loadbay.sinks.tables import SchemaMismatchError
from tests.support import assert_rows, data_folder, rows, stopping_before

RESPONSE_SCHEMA = "page_id bigint, fetched_at timestamp, status int, body string"
WINTER = utc(2024, 3, 31, 23)
SPRING = utc(2024, 4, 1)
SUMMER = utc(2024, 7, 1)
SCHEMA_DRIFT_RESPONSES = [
    (
        1,
        WINTER,
        200,
        '{"m": [{"n": 9007199254740993, "later": null, "s": "2"}, null, 7, {}]}',
    ),
    (2, SPRING, 200, '{"m": {"n": 1.5, "N": true, "pos": 1}}'),
    (3, SUMMER, 200, '{"m": [{"n": "x\\"y", "s": 2, "later": 1}]}'),
    (4, SUMMER, 200, '{"m": [{"lost": 1}]'),
    (5, SUMMER, 500, '{"m": [{"lost": 1}]}'),
    (6, SUMMER, 200, '{"other": [{"lost": 1}]}'),
]


def reference_cells(responses, key):
    """Yield the expected (response ID, position, path, column type, value) for each non-null cell."""

    def flatten(record, prefix=""):
        for name, value in record.items():
            if isinstance(value, dict):
                yield from flatten(value, f"{prefix}{name}.")
            elif value is not None:
                yield prefix + name, value

    def infer_type(value):
        fits_bigint = type(value) is int and -(2**63) <= value < 2**63
        return (
            "bigint"
            if fits_bigint
            else {bool: "boolean", str: "string", list: "json"}.get(
                type(value), "double"
            )
        )

    cells, types_by_path = [], defaultdict(set)
    for response_id, _, status, body in responses:
        payload = None
        with suppress(ValueError, TypeError, AttributeError):
            payload = json.loads(body).get(key) if status == 200 else None
        for pos, record in enumerate(
            payload if isinstance(payload, list) else [payload]
        ):
            cells += (
                [(response_id, pos, *leaf) for leaf in flatten(record)]
                if isinstance(record, dict)
                else []
            )
    for *_, path, value in cells:
        types_by_path[path].add(infer_type(value))
    for *record_key, path, value in cells:
        widened_type = (
            "double" if types_by_path[path] == {"bigint", "double"} else "json"
        )
        column_type = (
            min(types_by_path[path]) if len(types_by_path[path]) == 1 else widened_type
        )
        yield *record_key, path, column_type, (
            float(value) if column_type == "double" else value
        )


def assert_cells(actual_df, expected):
    actual = {}
    for *cell_key, column_type, boolean, string, bigint, double, json_text in rows(
        actual_df
    ):
        (value,) = [
            value
            for value in (boolean, string, bigint, double, json_text)
            if value is not None
        ]
        assert tuple(cell_key) not in actual
        actual[*cell_key] = column_type, (
            json.loads(json_text) if column_type == "json" else value
        )
    assert actual == {
        tuple(cell_key): (column_type, value)
        for *cell_key, column_type, value in expected
    }


def test_schema_evolution_adds_and_widens_columns_without_data_loss_or_rewrites(
    warehouse, frame
):
    load = InferredLoad(warehouse, "things", "m", "page_id")
    load.run(frame(SCHEMA_DRIFT_RESPONSES[:2], RESPONSE_SCHEMA), INCREMENTAL_RUNS[0])
    columns = [
        ("later", "string"),
        ("n", "double"),
        ("s", "string"),
        ("N_", "boolean"),
        ("pos_", "bigint"),
    ]
    assert warehouse.read("things").dtypes[3:] == columns
    initial_files = set(warehouse.read("things").inputFiles())

    load.run(frame(SCHEMA_DRIFT_RESPONSES, RESPONSE_SCHEMA), INCREMENTAL_RUNS[1])
    assert_cells(load.cells(), reference_cells(SCHEMA_DRIFT_RESPONSES, "m"))
    expected = [
        (1, 0, "9007199254740993", '"2"'),
        (1, 3, None, None),
        (2, 0, "1.5", None),
        (3, 0, '"x\\"y"', "2"),
    ]
    assert_rows(warehouse.read("things").select("answer_id", "pos", "n", "s"), expected)
    assert initial_files < set(warehouse.read("things").inputFiles())
    widened = (
        load.log("column_changes")
        .read()
        .filter("change = 'widened'")
        .drop("load_run", "change")
    )
    q3_changes = [
        ("n", "double", "json"),
        ("s", "string", "json"),
        ("later", None, "bigint"),
    ]
    assert_rows(
        widened,
        [
            ("2024-04-01", "n", "bigint", "double"),
            *[("2024-07-01", *change) for change in q3_changes],
        ],
    )
    assert rows(load.log("unreadable_answers").read()) == [(2, 4, "2024-07-01")]
    assert_rows(
        RunLog(warehouse).runs().select("status", "number_of_records"),
        [("Success", 3), ("Success", 1)],
    )


def test_handles_duplicate_keys_deep_nesting_large_numbers_and_special_characters(
    warehouse, frame
):
    records = [
        '{"a": 1, "a": {"b": "x", "b": [1, {"c": null}]}, "wide": 123456789012345678901, "f": 2.0}',
        '{"deep": '
        + '{"d": ' * 9
        + '"end"'
        + "}" * 9
        + ', "wide": "text", "f": 1e2, "${env:PATH}": 1}',
        '{"": 1, "it\'s `a`, \\"b\\"": "\\u00e9\\n", "é": false, "empty": {}, "list": [], "huge": 9223372036854775808}',
    ]
    responses = [
        (page_id, None, 200, f'{{"m": [{record}]}}')
        for page_id, record in enumerate(records)
    ]
    load = InferredLoad(warehouse, "odd", "m", "page_id")
    load.run(frame(responses, RESPONSE_SCHEMA), FULL_LOAD_RUN)
    assert_cells(load.cells(), reference_cells(responses, "m"))
    with pytest.raises(SchemaMismatchError, match="more than 3 columns"):
        InferredLoad(warehouse, "narrow", "m", "page_id", most_columns=3).run(
            frame(responses, RESPONSE_SCHEMA), FULL_LOAD_RUN
        )


def test_rerun_after_failure_does_not_lose_or_duplicate_rows(warehouse, frame):
    load = InferredLoad(warehouse, "things", "m", "page_id")
    responses = frame(SCHEMA_DRIFT_RESPONSES, RESPONSE_SCHEMA)
    for table in ("things_column_changes", "things_values"):
        with stopping_before(table):
            load.run(responses, FULL_LOAD_RUN)
    load.run(responses, FULL_LOAD_RUN)
    assert_cells(load.cells(), reference_cells(SCHEMA_DRIFT_RESPONSES, "m"))
    assert [
        load.log(name).read().count()
        for name in ("values", "column_changes", "unreadable_answers")
    ] == [4, 9, 1]


def test_recorded_responses_match_reference_flattening(spark):
    folder = data_folder("sf0.001")
    responses_by_source = defaultdict(list)
    for table, keys in {
        "api_pages": ["entity", "page_id"],
        "ticket_responses": ["endpoint", "response_id"],
    }.items():
        recorded = pq.read_table(
            f"{folder}/{table}.parquet", columns=[*keys, "fetched_at", "status", "body"]
        )
        for source, *response in rows(recorded):
            responses_by_source[source].append(response)
    expected = [
        (source, *cell)
        for source, responses in responses_by_source.items()
        for cell in reference_cells(responses, RECORD_PATHS.get(source, source))
    ]
    assert_cells(inferred_layout_load(spark, folder), expected)
