"""Tests for keyed tables, log statistics and delete markers, covering merge cost and crash recovery."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.operators.skipping import KeySet
from loadbay.sinks.keyed import BUCKET_ROWS
from loadbay.sinks.tables import BATCH, SchemaMismatchError
from tests.support import (
    crash_at_each_catalog_change,
    assert_rows,
    measured_work,
    get_physical_plan,
    rows,
    settings,
    stopping_before,
)


def add_up(stored, arrived):
    return stored.unionByName(arrived).groupBy("id").agg(F.sum("total").alias("total"))


def with_unit_total(df):
    return df.withColumn("total", F.lit(1).cast("bigint"))


def test_merge_is_atomic_and_writes_only_affected_keys(spark, warehouse):
    table = warehouse.keyed("current", ["id"])
    updates = with_unit_total(spark.range(0, 100_000, 1000))
    table.upsert(with_unit_total(spark.range(100_000)), 0)
    with stopping_before("current_changes"):
        table.merge(updates, 1, add_up)
    assert rows(table.read().groupBy("total").count()) == [(1, 100_000)]

    assert [table.merge(updates, batch_id, add_up) for batch_id in (1, 1, 10, 1)] == [
        100,
        0,
        100,
        0,
    ]
    assert table.changes.read().count() == 100_200
    assert_rows(table.read().groupBy("total").count(), [(1, 99_900), (3, 100)])
    with pytest.raises(ValueError, match="too late"):
        table.merge(updates, 5, add_up)


def test_small_merge_scans_fraction_of_large_table_and_base_is_never_shuffled(
    spark, warehouse
):
    table = warehouse.keyed("current", ["id"])
    table.upsert(with_unit_total(spark.range(1_000_000)), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with measured_work(spark) as merge_metrics:
            assert (
                table.merge(
                    with_unit_total(spark.range(5, 1_000_000, 10_000)),
                    1,
                    add_up,
                    stored=True,
                )
                == 100
            )
        with measured_work(spark) as read_metrics:
            assert rows(table.read().agg(F.count("*"), F.sum("total"))) == [
                (1_000_000, 1_000_100)
            ]
        assert "Bucketed: true" in get_physical_plan(table.read())
    assert (
        merge_metrics.rows_read < 60_000
        and merge_metrics.rows_shuffled < 1000
        and read_metrics.rows_shuffled < 1000
    )
    assert re.search(
        r"SelectedBucketsCount: 1 out of 2",
        get_physical_plan(table.lookup(KeySet.of(spark.range(1)))),
    )


def test_reading_single_batch_or_base_only_avoids_shuffle(spark, warehouse):
    table = warehouse.keyed("current", ["id"])
    with settings(spark, {BUCKET_ROWS.setting: 5000}), measured_work(spark) as metrics:
        table.upsert(with_unit_total(spark.range(10_000)), 0)
        assert len(rows(table.written_after(-1))) == 10_000
        table.upsert(with_unit_total(spark.range(9000, 11_000)), 1)
        assert len(rows(table.written_after(0))) == 2000
    assert metrics.rows_shuffled == table.base.read().count() == 10_000
    assert table.written_after(-1).count() == table.read_now().count() == 11_000


def test_batch_compaction_keeps_merge_cost_bounded(spark, warehouse, frame):
    table, rng, totals, costs = (
        warehouse.keyed("current", ["id"]),
        Random(0),
        dict.fromkeys(range(50_000), 1),
        [],
    )
    table.upsert(with_unit_total(spark.range(50_000)), 0)
    for batch_id in range(1, 21):
        keys = {7, *rng.sample(range(50_000), 9)}
        totals |= {key: totals[key] + 1 for key in keys}
        with measured_work(spark) as metrics:
            table.merge(
                with_unit_total(frame([(key,) for key in keys], "id bigint")).coalesce(
                    1
                ),
                batch_id,
                add_up,
                stored=True,
            )
        costs.append(metrics.rows_read + metrics.rows_written)
    assert max(costs) < 2 * costs[0] < 10_000 and len(table.changes.batches()) <= 9
    assert_rows(table.read(), totals.items())


def test_compaction_preserves_rows_deletes_and_merged_batch_ids(
    spark, warehouse, frame
):
    table = warehouse.keyed("current", ["id"], shown="state IS NOT NULL")
    schema = "id int, state string"
    batches = {
        0: [(1, "a"), (2, "a"), (None, "a")],
        1: [(1, "b"), (1, "c")],
        3: [(2, None)],
    }
    for batch_id, records in batches.items():
        table.upsert(frame(records, schema), batch_id)
    with settings(spark, {BUCKET_ROWS.setting: 2}):
        for _ in crash_at_each_catalog_change(lambda: warehouse.compact("current")):
            assert_rows(table.read(), [(1, "b"), (1, "c"), (None, "a")])
    assert table.base.read().count() == 3 and table.changes.batches() == {"3"}
    assert not set(table.retired_folders()) & {
        file.rpartition("/")[0] for file in table.read().inputFiles()
    }
    assert not table.upsert(frame(batches[0], schema), 0)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(frame(batches[0], schema), 2)
    table.upsert(frame([(None, "d", 7)], f"{schema}, added int"), 4)
    assert_rows(table.read(), [(1, "b", None), (1, "c", None), (None, "d", 7)])
    assert rows(
        table.lookup(KeySet.of(frame([(None,), (2,)], "id int")), version=3)
    ) == [(None, "a", None)]


def test_upsert_raises_on_externally_written_batches_instead_of_dropping_them(
    spark, warehouse
):
    warehouse.log("current_changes").append(with_unit_total(spark.range(3)), 0)
    with pytest.raises(SchemaMismatchError, match="no merge has left a record"):
        warehouse.keyed("current", ["id"]).upsert(with_unit_total(spark.range(1)), 1)


@pytest.mark.parametrize("step", [5000, 40, 3])
@pytest.mark.parametrize(
    "key",
    [
        ["nullif(id, 0) - 99 AS a"],
        ["nullif(id, 0) AS a", "nullif(id % 2, 0) AS b"],
        ["hex(id) AS a"],
    ],
)
def test_key_set_filter_matches_null_safe_semi_join_for_few_or_many_keys(
    spark, key, step
):
    df = spark.range(6000).selectExpr(*key)
    keys_df = spark.range(0, 5900, step).selectExpr(*key)
    assert_rows(KeySet.of(keys_df).pick(df, df.columns), rows(keys_df))


def test_high_watermark_is_consistent_with_committed_rows_and_requires_no_scan(
    spark, warehouse, frame
):
    log = warehouse.log("log").tracking("at", "token")

    def make_batch(*days):
        return frame(
            [(utc(2024, 1, day), day) for day in days], "at timestamp, token int"
        )

    assert log.statistics().high_watermark("at") is None
    log.append(make_batch(3, 5), "first")
    for _ in crash_at_each_catalog_change(
        lambda: log.append(make_batch(9), "second", cursor="next")
    ):
        assert (
            log.statistics().greatest("token"),
            log.statistics().note,
            log.read().count(),
        ) == (5, {}, 2)
    for batch_id in range(7):
        warehouse.log("log").append(make_batch(1 + batch_id), batch_id)
    with measured_work(spark) as metrics:
        stats = log.statistics()
        assert rows(log.read_since("at", utc(2024, 1, 8)).select("token")) == [(9,)]
    assert (stats.high_watermark("at"), stats.note, metrics.rows_read) == (
        utc(2024, 1, 9),
        {"cursor": "next"},
        1,
    )
    assert (stats.batches_after("5"), stats.batches_after("first")) == (["6"], None)
    assert log.read_since("at", utc(2024, 1, 5)).count() == 5

    log.drop_partitions([{BATCH: "second"}])
    assert log.statistics().greatest("token") == 7


def test_delete_marker_commits_atomically_with_batch_and_purge_preserves_results(
    spark, warehouse
):
    log = warehouse.correctable("log", ["id"])
    is_even = F.col("id") % 2 == 0
    log.create(with_unit_total(spark.range(0)).schema)
    log.append(with_unit_total(spark.range(1000)), 0, is_even)

    def apply_correction(batch_id):
        old = log.read_removable().filter("id = 4")
        assert (
            log.append(
                old.drop(BATCH).withColumn("total", F.col("total") + 1),
                batch_id,
                is_even,
                removed=old,
            )
            == 1
        )

    def read_totals():
        return rows(log.read().agg(F.count("*"), F.sum("total")))

    for _ in crash_at_each_catalog_change(lambda: apply_correction(1)):
        assert read_totals() == [(1000, 1000)]
    with measured_work(spark) as metrics:
        apply_correction(2)
    assert metrics.rows_written == 2
    for _ in crash_at_each_catalog_change(log.purge):
        assert read_totals() == [(1000, 1002)]
    assert read_totals() == [(1000, 1002)] and log.entries.read().count() == 1000
