import random
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.operators import joins
from loadbay.operators.bloom import BloomFilter
from loadbay.session import BROADCAST_BYTES
from tests.support import assert_rows, measured_work, get_physical_plan, rows, settings


def test_lookup_join_matches_plain_join(frame, any_size):
    facts = frame(
        [(i, [7, 7, None, i % 40][i % 4]) for i in range(400)], "id int, key int"
    )
    dimension = frame(
        [(key, f"name {key}") for key in [*range(30), 7]], "key bigint, name string"
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_rows(
            joins.lookup_join(facts, dimension, ["key"], how),
            rows(facts.join(dimension, "key", how)),
        )


def test_bloom_filter_respects_broadcast_limit_with_no_false_negatives_and_few_false_positives(
    spark,
):
    keys = spark.range(0, 60_000, 3)
    key_hash = F.xxhash64("id")
    with settings(spark, {BROADCAST_BYTES.setting: 48_000}):
        bloom = BloomFilter.of(keys, key_hash, 20_000)
        assert BloomFilter.of(keys, key_hash, 200_000) is None
    hits = dict(
        rows(
            bloom.marked(spark.range(60_000), "may")
            .filter("may")
            .groupBy(F.col("id") % 3 == 0)
            .count()
        )
    )
    assert bloom.blocks.count() <= 500 and hits[True] == 20_000 and hits[False] < 400


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_shuffles_only_candidate_matches(spark, how):
    facts = spark.range(50_000).selectExpr(
        "id AS `a.b`", "int(nullif(id, 7)) AS key", "string(id % 2) AS side"
    )
    dimension = spark.range(0, 50_000, 50).selectExpr(
        "id AS key", "'0' AS side", "explode(array(1, 2)) AS value"
    )
    with settings(
        spark,
        {BROADCAST_BYTES.setting: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        with measured_work(spark) as metrics:
            joined = joins.lookup_join(facts, dimension, ["key", "side"], how).toArrow()
    expected_df = facts.join(dimension, ["key", "side"], how)
    assert (
        joined.column_names == expected_df.columns and 0 < metrics.rows_shuffled < 4_000
    )
    assert_rows(joined, rows(expected_df))


def test_lookup_join_does_not_broadcast_large_dimension_and_distributes_hot_key(
    spark, as_if_large
):
    facts = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = joins.lookup_join(
            facts, spark.range(30_000).toDF("key"), ["key"], "inner"
        )
        assert "Broadcast" not in get_physical_plan(joined)
        assert (
            max(
                size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
            )
            < 30_000 / 5
        )


def test_lookup_join_distributes_hot_key_with_identical_rows(spark, as_if_large):
    facts = spark.range(30_000, numPartitions=24).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = joins.lookup_join(
            facts.toDF("key"), spark.range(30_000).toDF("key"), ["key"], "inner"
        )
        partition_sizes = [
            size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_salted_join_preserves_columns_of_any_name_and_type(spark, as_if_large):
    extra_columns = [
        "map('a', id) AS _lane",
        "array(map(id, 1)) AS maps",
        "parse_json('[1]') AS anything",
    ]
    facts = spark.range(200).selectExpr("id % 2 AS key", *extra_columns)
    joined = joins.salted_join(facts, spark.range(2).toDF("key"), ["key"], "inner")
    assert joined.dtypes == facts.dtypes
    assert_rows(joined.selectExpr("_lane['a']"), [(i,) for i in range(200)])


def test_non_nullable_hot_struct_key_joins_to_materialized_totals(spark, as_if_large):
    facts = spark.range(200).withColumn("key", F.col("id") < 150)
    with settings(spark, {BROADCAST_BYTES.setting: 0}):
        totals = joins.with_group_totals(facts, ["key"], total=F.count("*"))
    assert_rows(totals, [(i, i < 150, 150 if i < 150 else 50) for i in range(200)])


def test_group_totals_treat_null_as_a_key(frame, any_size):
    df = frame([(None, 1), (None, 2), ("a", 4)], "key string, value int")
    totals = joins.with_group_totals(df, ["key"], total=F.sum("value"))
    assert_rows(totals, [(None, 1, 3), (None, 2, 3), ("a", 4, 4)])


def test_as_of_join_finds_latest_state_at_or_before_event_time(frame, any_size):
    rng = random.Random(2)
    states = [
        (key, time, f"{key} at {time}")
        for key in (1, 2, None)
        for time in [None, *rng.sample(range(10, 99), 20)]
    ]
    events = [
        (i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(99)]))
        for i in range(300)
    ]

    def get_state_as_of(key, time):
        candidates = [
            state[1:]
            for state in states
            if None not in (key, time, state[1])
            and state[0] == key
            and state[1] <= time
        ]
        return max(candidates, default=(None, None))

    left = frame(events, "id int, key int, at int")
    right = frame(states, "key int, since int, state string")
    assert_rows(
        joins.as_of_join(left, right, ["key"], "at", "since", "id"),
        [(*row, *get_state_as_of(*row[1:])) for row in events],
    )


def test_interval_join_bounds_are_inclusive(frame):
    start = utc(2024, 1, 1, 10, 40)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    arrivals = [
        (1, start - microsecond),
        (1, start),
        (1, start + hour),
        (1, start + hour + microsecond),
        (2, start),
    ]
    left = frame([(1, start)], "key int, began timestamp")
    right = frame(arrivals, "key int, came timestamp")
    assert_rows(
        joins.interval_join(left, right, ["key"], "began", "came", hour).select("came"),
        [(start,), (start + hour,)],
    )


def test_grid_join_matches_plain_join_with_skew_on_either_side(frame, any_size):
    left_counts = {1: 90, 2: 2, 3: 60, 4: 1, None: 50}
    right_counts = {1: 2, 2: 90, 3: 60, 5: 1, None: 50}
    left, right = (
        frame(
            [(key, i // 2) for key, count in key_counts.items() for i in range(count)],
            schema,
        )
        for key_counts, schema in (
            (left_counts, "key int, a int"),
            (right_counts, "key bigint, b int"),
        )
    )
    assert_rows(joins.grid_join(left, right, ["key"]), rows(left.join(right, "key")))
    assert not rows(joins.grid_join(left, right.limit(0), ["key"]))


@pytest.mark.parametrize(("starts", "arrivals"), [(1, 6000), (6000, 1), (400, 400)])
def test_interval_join_distributes_single_key_burst_across_partitions(
    spark, as_if_large, starts, arrivals
):
    left = spark.range(starts).selectExpr("1 AS key", "timestamp_millis(id) AS began")
    right = spark.range(arrivals).selectExpr(
        "1L AS key", "timestamp_millis(10000 + id) AS came"
    )
    joined = joins.interval_join(
        left, right, ["key"], "began", "came", timedelta(hours=1)
    )
    partition_sizes = [
        size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == starts * arrivals
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_outer_join_all_matches_chained_full_joins(frame, any_size):
    key_counts_per_df = [
        {1: 5, 2: 1, 3: 9, None: 2},
        {1: 7, 2: 2, 4: 1},
        {1: 4, 3: 3, None: 1},
    ]
    dfs = [
        frame(
            [(key, i // 2) for key, count in key_counts.items() for i in range(count)],
            f"key int, value_{df_index} int",
        )
        for df_index, key_counts in enumerate(key_counts_per_df)
    ]
    assert_rows(
        joins.outer_join_all(dfs, "key"),
        rows(reduce(lambda left, right: left.join(right, "key", "full"), dfs)),
    )


def test_semi_join_or_all_keeps_all_rows_when_key_list_is_empty(frame):
    df = frame([(1,), (2,), (None,)], "key int")
    assert rows(joins.semi_join_or_all(df, "key", [2])) == [(2,)]
    assert rows(joins.semi_join_or_all(df, "key", [])) == [(1,), (2,), (None,)]


def test_union_aligns_by_name(frame):
    unioned = joins.union_by_name(
        [frame([(1, "a")], "id int, x string"), frame([("b", 2)], "y string, id int")]
    )
    assert_rows(unioned, [(1, "a", None), (2, None, "b")])
