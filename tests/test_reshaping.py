"""Tests for row-level operators: JSON parsing, nested data, cleaning and custom fields."""

import pytest
from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.operators import cleaning, nested
from tests.support import assert_rows, rows

FIELDS_SCHEMA = "fields array<struct<id bigint, value string>>"


def test_with_parsed_json_returns_null_for_malformed_json(frame):
    # The malformed bodies are synthetic test data.
    malformed_bodies = [
        '{"a":[1],"b":',
        '{"a":[1]',
        '{"a":[1]} x',
        '{"a":[1]}}',
        "{'a':[1]}",
        '{"a":[1],"b":NaN}',
        '{"a":[1]},"x":1',
        '{"a":[1]},"text":{}',
        '{"a":[1]},"0":null}}',
        "[]",
        "",
        None,
    ]
    bodies_df = frame(
        [
            (body,)
            for body in [' {"other":{"x":1},"a":[1,null]} ', "{}", *malformed_bodies]
        ],
        "body string",
    )
    parsed_df = nested.with_parsed_json(
        bodies_df, "page", F.col("body"), "a array<int>"
    ).select("page")
    assert rows(parsed_df) == [
        (((1, None),),),
        ((None,),),
        *[(None,)] * len(malformed_bodies),
    ]


def test_json_records_skips_null_records_and_preserves_nested_json(frame):
    pages_df = frame(
        [(7, '{"data":[{"id":1,"more":[{"k":null}]},null,{}]}')],
        "page int, body string",
    )
    records_df = nested.json_records(
        pages_df, "data", "id int, more string", keep=["page"]
    )
    assert rows(records_df) == [(7, 1, '[{"k":null}]'), (7, None, None)]


def test_type_mismatch_fails_job_or_rejects_only_invalid_record(frame):
    bodies = [
        '{"data":[{"id":1},{"id":2,"on":"yes"},null,{"id":3,"on":true}]}',
        '{"data":[{"id":4},null]}',
    ]
    pages_df = frame([(body,) for body in bodies], "body string")
    schema = "id int, on boolean"
    with pytest.raises(Exception, match="does not fit"):
        rows(nested.json_records(pages_df, "data", schema))
    assert_rows(
        nested.parse_records_with_rejects(pages_df, "data", schema),
        [
            ((1, None), None),
            (None, '{"id":2,"on":"yes"}'),
            ((3, True), None),
            ((4, None), None),
        ],
    )


def test_undeclared_keys_are_found_at_any_depth(frame):
    body = '{"data":[{"id":1,"x":{"y":1},"via":{"to":[{"n":1,"z":2},null,{"z":3}]}},null,{"x":null,"via":null}]}'
    pages_df = frame([(body,)], "body string")
    schema = "id int, via struct<to array<struct<n int>>>"
    assert_rows(
        nested.undeclared_keys(pages_df, "data", schema), [("x", 2), ("via.to.z", 1)]
    )


def test_flattens_nested_structs_and_serializes_arrays_to_json(frame):
    records_df = frame(
        [({"b": 1, "c.x": {"d": 2}}, [1, None]), (None, None)],
        "a struct<b int, `c.x` struct<d int>>, e array<int>",
    )
    flattened_df = nested.stringify_nested(
        nested.flatten_structs(records_df, sep="_", prefix="p")
    )
    assert flattened_df.columns == ["p_a_b", "p_a_c.x_d", "p_e"]
    assert rows(flattened_df) == [(1, 2, "[1,null]"), (None, None, None)]


def test_exploded_children_are_keyed_by_parent_id_or_link_field(frame):
    tags = [None, {"label": "x", "link": {"source": "other"}}]
    projects_df = frame(
        [("own", tags), ("empty", []), ("none", None)],
        "id string, tags array<struct<label string, link struct<source string>>>",
    )
    exploded_df = nested.explode_with_parent(projects_df, ["id"], "tags", "tag")
    assert rows(
        nested.expand_struct(exploded_df, "tag", "tag_", keep=["id", "pos"])
    ) == [("own", 1, "x", ("other",))]
    linked_df = nested.explode_children(projects_df, "tags", "link.source", "id")
    assert rows(linked_df.select("id", "label")) == [("other", "x")]


def test_unpivot_metrics_returns_one_row_per_present_map_key(frame):
    metrics_df = frame(
        [
            (7, {"calendar": 30, "business": 10}, None),
            (8, {}, {"calendar": None, "other": 1}),
            (9, None, None),
        ],
        "id int, reply map<string, int>, wait map<string, int>",
    )
    expected = [
        (7, 30, None, "calendar"),
        (7, 10, None, "business"),
        (8, None, None, "calendar"),
    ]
    assert_rows(nested.unpivot_metrics(metrics_df, ["calendar", "business"]), expected)


def test_pivot_concatenates_values_in_array_order(frame):
    bridges = [
        ("crm", "linked", "b"),
        ("crm", "parent", "c"),
        ("crm", "linked", "a"),
        (None, "linked", "x"),
        None,
    ]
    projects_df = frame(
        [(1, [*bridges, ("wiki", "linked", None)]), (2, None)],
        "id int, b array<struct<s string, t string, r string>>",
    )
    pivoted_df = nested.pivot_concat(
        projects_df, "id", "b", "s", "t", "r", ["linked", "parent"]
    )
    assert_rows(pivoted_df, [(1, "crm", "b a", "c"), (1, "wiki", None, None)])


def test_nullify_sentinels_requires_exact_match(frame):
    df = frame([(text, 0) for text in ("", "X", "XX", "x", " ")], "`a.b` string, n int")
    assert [text for text, _ in rows(cleaning.nullify_sentinels(df, ["", "X"]))] == [
        None,
        None,
        "XX",
        "x",
        " ",
    ]


def test_exclude_value_keeps_nulls(frame):
    tickets_df = frame([("open",), ("deleted",), (None,)], "status string")
    assert rows(cleaning.exclude_value(tickets_df, "status", "deleted")) == [
        ("open",),
        (None,),
    ]


def test_redact_prefix_and_add_load_metadata(frame):
    redacted_df = cleaning.redact_columns(
        frame([(1, "private", 2)], "id int, note string, spare int"), ["note"]
    )
    result_df = cleaning.add_load_metadata(
        cleaning.prefix_columns(redacted_df, "tag_", ["id"], ["spare"]),
        utc(2024, 1, 1),
        run=3,
    )
    assert result_df.dtypes == [
        ("tag_id", "int"),
        ("note", "string"),
        ("run", "int"),
        ("date_inserted", "timestamp"),
    ]
    assert rows(result_df) == [(1, None, 3, utc(2024, 1, 1))]
