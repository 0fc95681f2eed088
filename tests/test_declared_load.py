"""Tests for loads validated against a declared schema. Responses are synthetic, and some are deliberately malformed."""

import pytest

from loadbay.functions.times import utc
from loadbay.plans.declared_load import RejectedBatchesError, DeclaredLoad
from loadbay.plans.replay import FULL_LOAD_RUN, INCREMENTAL_RUNS
from loadbay.sinks.run_log import RunLog
from loadbay.sources.layouts import RecordSchema
from tests.support import assert_rows, get_physical_plan, rows, stopping_before

RESPONSE_SCHEMA = "page_id bigint, fetched_at timestamp, status int, body string"
FIELDS = "id bigint, wait struct<total bigint>"
MAY, JUNE = utc(2024, 5, 31, 23), utc(2024, 6, 1)


def test_reports_outermost_schema_violations_per_record(frame):
    cases = {
        '{"id": 1, "wait": {"total": -2}}': ((), (), (1, (-2,))),
        '{"id": null, "wait": null}': ((), (), (None, None)),
        '{"ID": 1, "wait": {"x": null}, "b": {"c": 1}}': (
            ("ID", "b", "wait.x"),
            (),
            None,
        ),
        '{"id": "2", "wait": {"total": 1.5}}': ((), ("id", "wait.total"), None),
        '{"id": {"x": 1}, "wait": "{}"}': ((), ("id", "wait"), None),
        '{"id": 9223372036854775808, "new": 1}': (("new",), ("id",), None),
        '{"id": true, "wait": []}': ((), ("id", "wait"), None),
        '{"id": 1, "id": 2}': ((), ("$",), None),
        '{"id": 1, "id": 1, "extra": 2, "wait": {"x": 1}}': (
            ("extra", "wait.x"),
            ("$",),
            None,
        ),
    }
    responses_df = frame(
        [(text, f'{{"a": {{"m": {text}}}}}') for text in cases],
        "case string, body string",
    )
    validated_df = RecordSchema("a.m", FIELDS).judge(responses_df)
    quarantined = {
        text: text.replace(" ", "")
        for text, (_, type_mismatches, _) in cases.items()
        if type_mismatches
    }
    assert_rows(
        validated_df,
        [
            (text, 0, *expected, quarantined.get(text))
            for text, expected in cases.items()
        ],
    )
    assert "Exchange" not in get_physical_plan(
        validated_df
    ) and "Python" not in get_physical_plan(validated_df)


def test_malformed_body_or_missing_object_yields_no_record(frame):
    bodies = [
        None,
        "",
        "{}",
        "[]",
        '{"m": null}',
        '{"m": "{}"}',
        '{"m": [{}]}',
        '{"M": {}}',
        '{"m": {}',
        '{"m": {}}}',
    ]
    validated_df = RecordSchema("m", FIELDS).judge(
        frame([(body,) for body in bodies], "body string")
    )
    assert rows(validated_df.select("record_pos")) == [(None,)] * len(bodies)


def test_type_mismatch_does_not_affect_other_records_on_page(frame):
    page = '{"users": [{"tags": ["a", null]}, null, 7, {"tags": ["a", 1, 2]}, {"tags": []}]}'
    validated_df = RecordSchema("users[]", "tags array<string>").judge(
        frame([(page,)], "body string")
    )
    expected = [
        (0, (), (("a", None),)),
        (2, ("$",), None),
        (3, ("tags",), None),
        (4, (), ((),)),
    ]
    assert_rows(validated_df.select("record_pos", "mistyped", "record"), expected)


def test_duplicate_json_key_does_not_affect_other_records_on_page(frame):
    page = '{"m": [{"id": 1, "id": 2}, null, {"id": 3}, {"id": "4"}]}'
    validated_df = RecordSchema("m[]", "id bigint").judge(
        frame([(page,)], "body string")
    )
    expected = [(0, ("$",), None), (2, (), 3), (3, ("id",), None)]
    assert_rows(validated_df.select("record_pos", "mistyped", "record.id"), expected)


def test_rejected_month_loads_after_schema_is_extended(warehouse, frame, any_size):
    pages = [
        (1, MAY, 200, '{"m": [{"id": 1}, {"id": "x"}]}'),
        (2, JUNE, 200, '{"m": [{"id": 2}]}'),
        (3, JUNE, 200, '{"m": [{"id": 3, "hops": 4}]}'),
        (4, JUNE, 200, '{"m": ['),
        (5, MAY, 500, '{"m": [{"error": 1}]}'),
    ]
    initial_load, extended_load = (
        DeclaredLoad(warehouse, "waits", RecordSchema("m[]", fields), "page_id")
        for fields in (FIELDS, f"{FIELDS}, hops int")
    )
    with pytest.raises(RejectedBatchesError, match="2024-06 refused.*'hops'"):
        initial_load.run(frame(pages, RESPONSE_SCHEMA), INCREMENTAL_RUNS[0])
    assert rows(initial_load.log().read().select("id")) == [(1,)]

    extended_load.run(frame(pages, RESPONSE_SCHEMA), INCREMENTAL_RUNS[1])
    assert_rows(
        extended_load.log().read().select("load_run", "id", "hops"),
        [(1, 1, None), (2, 2, None), (2, 3, 4)],
    )
    assert rows(extended_load.log("quarantine").read()) == [
        (1, "2024-05", 1, 1, ("id",), '{"id":"x"}')
    ]
    assert rows(extended_load.log("empty_answers").read()) == [(1, "2024-06", 4)]
    assert_rows(
        RunLog(warehouse).runs().select("status", "number_of_records"),
        [("Failed", 1), ("Success", 2)],
    )


@pytest.mark.parametrize("table", ["waits", "waits_quarantine"])
def test_rerun_after_crash_does_not_lose_or_duplicate_records(warehouse, frame, table):
    responses_df = frame(
        [(1, None, 200, '{"m": [{"id": 1}, {"id": 1}, {"id": "x"}]}')], RESPONSE_SCHEMA
    )
    load = DeclaredLoad(warehouse, "waits", RecordSchema("m[]", FIELDS), "page_id")
    with stopping_before(table):
        load.run(responses_df, FULL_LOAD_RUN)
    load.run(responses_df, FULL_LOAD_RUN)
    assert [log.read().count() for log in (load.log(), load.log("quarantine"))] == [
        2,
        1,
    ]
