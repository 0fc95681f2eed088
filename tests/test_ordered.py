"""Tests for skew-aware window functions and the aggregates built on them, against pure Python references."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loadbay.operators import aggregates, ordered
from loadbay.operators.versions import collapse_unchanged_versions
from tests.support import assert_rows, get_physical_plan, rows, settings

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def records():
    """Return skewed records: a hot key, a hot null key and many rare keys, with runs of equal and null values."""
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None] * 2 + ["warm"]
    return [
        (
            rng.choice([*keys, f"cold {position % 40}"]),
            position,
            (
                None
                if position // 50 % 3 == 1
                else rng.choice([None, -3, 1, 1, 1, position])
            ),
        )
        for position in rng.sample(range(600), 600)
    ]


def by_key(records):
    sorted_records = sorted(records, key=lambda record: (str(record[0]), record[1]))
    return [
        list(group)
        for _, group in groupby(sorted_records, key=lambda record: record[0])
    ]


def non_null_values(group):
    return [value for _, _, value in group if value is not None]


def test_window_functions_match_reference(frame, records, any_size):
    value = F.col("value")
    result = ordered.with_window_columns(
        frame(records, SCHEMA),
        ["key"],
        ["place"],
        number=ordered.row_number(),
        total=ordered.running_sum(value),
        before=ordered.previous(value),
        after=ordered.next_value(value),
        last=ordered.previous_non_null(value),
        most=ordered.preceding_max(value),
    )
    expected = [
        (
            *record,
            index + 1,
            (
                sum(non_null_values(group[: index + 1]))
                if non_null_values(group[: index + 1])
                else None
            ),
            group[index - 1][2] if index else None,
            group[index + 1][2] if index + 1 < len(group) else None,
            (
                non_null_values(group[:index])[-1]
                if non_null_values(group[:index])
                else None
            ),
            max(non_null_values(group[:index]), default=None),
        )
        for group in by_key(records)
        for index, record in enumerate(group)
    ]
    assert_rows(result, expected)


def test_hot_key_is_split_into_balanced_slices(spark, as_if_large):
    skewed = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    sliced, was_split = ordered.split_hot_keys(skewed, ["key"], ["id"])
    assert was_split
    assert (
        sliced.groupBy("key", ordered.SLICE).count().agg(F.max("count")).first()[0]
        < 60_000 / 16
    )


def test_plan_size_stays_bounded_with_thousands_of_split_points(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": 1000}):
        numbered = ordered.with_global_row_number(spark.range(40_000), ["id"], "number")
        assert len(get_physical_plan(numbered)) < 1_000_000
        assert numbered.filter("number = id").count() == 40_000


def test_rows_are_numbered_without_gaps(frame, records, any_size):
    numbered = ordered.with_global_row_number(
        frame(records, SCHEMA), ["place"], "number"
    )
    assert_rows(
        numbered.select("place", "number"),
        [(position, position) for position in range(600)],
    )


def test_global_row_number_preserves_columns_on_empty_input(frame):
    numbered = ordered.with_global_row_number(frame([], SCHEMA), ["place"])
    assert numbered.columns == ["key", "place", "value", "type"] and not rows(numbered)


def test_recent_values_span_block_boundaries(frame, records, any_size):
    result = ordered.with_recent_values(
        frame(records, SCHEMA), ["key"], ["place"], "value", 4, "recent"
    )
    expected = [
        (
            *record,
            non_null_values(group[max(index - 4, 0) : index]),
        )
        for group in by_key(records)
        for index, record in enumerate(group)
    ]
    assert_rows(result, expected)


def test_group_concat_is_complete_and_ordered(frame, records, any_size):
    result = aggregates.group_concat(
        frame(records, SCHEMA),
        ["key"],
        ["place"],
        {"all": F.col("value")},
        size=F.lit(1),
    )
    assert_rows(
        result,
        [
            (
                group[0][0],
                ",".join(map(str, non_null_values(group))) or None,
                len(group),
            )
            for group in by_key(records)
        ],
    )


def test_percentiles_are_exact(frame, records, any_size):
    def compute_expected_stats(group):
        values = sorted(non_null_values(group))
        if not values:
            return group[0][0], 0, len(group), None, None, None, None
        ranks = [math.ceil(len(values) * percent / 100) for percent in (50, 90)]
        return (
            group[0][0],
            len(values),
            len(group),
            sum(values) / len(values),
            values[-1],
            *[values[rank - 1] for rank in ranks],
        )

    result = aggregates.distribution(
        frame(records, SCHEMA), ["key"], "value", {"median": 0.5, "tail": 0.9}
    )
    assert_rows(result, map(compute_expected_stats, by_key(records)))


def test_consecutive_equal_values_collapse_into_intervals(frame, records, any_size):
    expected = []
    for group in by_key(records):
        runs = [list(run) for _, run in groupby(group, key=lambda record: record[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0][:2], end, run[0][2], len(run)) for run, end in zip(runs, ends)
        ]
    assert_rows(
        collapse_unchanged_versions(
            frame(records, SCHEMA), ["value"], key="key", time="place"
        ),
        expected,
    )


def test_having_all_counts_duplicate_items_once(frame):
    tagged = frame(
        [(1, ["a", None]), (1, ["b"]), (2, ["a", "a", "B"]), (3, None)],
        "key int, tags array<string>",
    )
    assert rows(
        aggregates.having_all(tagged, "key", "tags", ["a", "b"], size=F.count("*"))
    ) == [(1, 2)]


def test_top_values_are_distinct_and_not_null(frame):
    assert rows(
        aggregates.top_k_distinct(
            frame([(3,), (None,), (3,), (1,), (2,)], "id int"), "id"
        )
    ) == [(3,), (2,)]
