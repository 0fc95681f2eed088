"""Tests for warehouse table writes, including atomicity on failure and idempotency on retry."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from loadbay.plans.finance.closed_periods import replace_posting_periods
from loadbay.plans.replay import FULL_LOAD_RUN, INCREMENTAL_RUNS
from loadbay.session import run_concurrently
from loadbay.sinks.publishing import refresh_materialized, staged_publish
from loadbay.sinks.run_log import RunLog
from loadbay.sinks.tables import LogTable, SchemaMismatchError, get_backing_table
from loadbay.sinks.warehouse import Warehouse
from loadbay.staging import get_shared_folder, stage, staging_scope
from tests.support import (
    crash_at_each_catalog_change,
    assert_rows,
    rows,
    stopping_before,
)


@pytest.fixture
def failing_midway(spark):
    """Return a DataFrame whose last task fails after the first task has written its rows."""
    return spark.range(0, 100, numPartitions=4).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("midway"))
        .alias("id")
    )


def test_reload_preserves_schema_and_replace_overwrites_it(warehouse, frame):
    table = warehouse.snapshot("things")
    table.create("id bigint, name string")
    assert table.reload(frame([(1,)], "id int")) == 1
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    table.reload(table.read().withColumn("id", F.col("id") + 1))
    assert rows(table.read()) == [(2, None)]
    with pytest.raises(SchemaMismatchError, match="'colour'"):
        table.reload(frame([("red",)], "colour string"))
    table.replace(frame([("red",)], "colour string"))
    assert rows(table.read()) == [("red",)]


def test_partial_write_failure_leaves_table_unchanged(warehouse, frame, failing_midway):
    snapshot = warehouse.snapshot("snapshot")
    log = warehouse.log("log")
    snapshot.reload(frame([(-1,)], "id bigint"))
    log.append(frame([(-1,)], "id bigint"), 1)
    for write in (snapshot.reload, lambda df: log.append(df, 2)):
        with pytest.raises(Exception, match="midway"):
            write(failing_midway)
    assert rows(snapshot.read()) == rows(log.read()) == [(-1,)]


def test_only_replaced_and_unpublished_folders_are_retired(spark, warehouse, frame):
    snapshot = warehouse.snapshot("snapshot")
    log = warehouse.log("log")
    for batch_id, batch_rows in enumerate([[(1,)], [], [(3,)]]):
        snapshot.reload(frame(batch_rows, "id int"))
        log.append(frame(batch_rows, "id int"), batch_id)
    log.write(frame([(4,)], "id int"), "never published")
    assert len(snapshot.retired_folders()) == 2 and rows(
        spark.read.parquet(*snapshot.retired_folders())
    ) == [(1,)]
    assert len(log.retired_folders()) == 1 and rows(
        spark.read.parquet(*log.retired_folders())
    ) == [(4,)]


def test_replace_rejects_schema_change_on_managed_table(warehouse, frame):
    frame([(1,)], "id int").write.saveAsTable(warehouse.qualified("managed"))
    with pytest.raises(SchemaMismatchError, match="not an external table"):
        warehouse.snapshot("managed").replace(frame([("a",)], "name string"))
    assert rows(warehouse.read("managed")) == [(1,)]


def test_append_is_idempotent_matches_columns_by_name_and_rejects_unknown_columns(
    warehouse, frame
):
    log = warehouse.log("users")
    assert log.append(frame([(1, "a")], "id int, name string"), "it's/1") == 1
    assert log.append(frame([(9, "z")], "id int, name string"), "it's/1") == 0
    log.append(frame([("b", 2)], "name string, id int"), 2)
    log.append(frame([(3,)], "id int"), 3)
    with pytest.raises(SchemaMismatchError, match="'email'"):
        log.append(frame([(4, "x")], "id int, email string"), 4)
    assert_rows(log.read(), [(1, "a"), (2, "b"), (3, None)])
    assert log.batches() == {"it's/1", "2", "3"}


def test_replace_periods_leaves_other_partitions_unchanged(warehouse, frame):
    history = warehouse.by_period("history", "period")
    schema = "line string, period bigint"
    history.replace_periods(
        frame([("old", period) for period in (1, 2, 3, None)], schema)
    )
    untouched_files = {
        file
        for file in history.read().inputFiles()
        if "period=1" not in file and "period=2" not in file
    }
    extract_df = frame([("new", period) for period in (1, 3, 4)], schema)
    with stopping_before("history"):
        replace_posting_periods(history, extract_df, [1, 2, 4])
    for _ in range(2):
        replace_posting_periods(history, extract_df, [1, 2, 4])
        assert_rows(history.read(), [("new", 1), ("old", 3), ("new", 4), ("old", None)])
    assert untouched_files < set(history.read().inputFiles())


def test_replace_is_atomic_on_crash_at_any_catalog_change(spark, warehouse, frame):
    table = warehouse.snapshot("things")
    observed_states = []

    def replace_with_each_schema():
        table.replace(frame([(1,)], "id int"))
        table.replace(frame([("a", "b")], "name string, `a.b` string"))

    table.create("id int")
    for _ in crash_at_each_catalog_change(replace_with_each_schema):
        observed_states.append(rows(table.read()))
    assert {tuple(state) for state in observed_states} == {(), ((1,),), (("a", "b"),)}
    assert len(spark.catalog.listTables(warehouse.database, "things*")) == 2


def test_external_table_reloads_in_place_and_becomes_versioned_on_schema_change(
    warehouse, frame
):
    table = warehouse.snapshot("plain")
    frame([(1,)], "id int").write.saveAsTable(
        table.name, path=warehouse.folder("elsewhere")
    )
    table.reload(frame([(2,)], "id int"))
    assert (
        rows(table.read()) == [(2,)]
        and get_backing_table(table.spark, table.name) == table.name
    )
    table.replace(frame([("a",)], "name string"))
    assert (
        rows(table.read()) == [("a",)]
        and get_backing_table(table.spark, table.name) != table.name
    )
    assert rows(table.spark.read.parquet(warehouse.folder("elsewhere"))) == [(1,)]


def test_append_queries_catalog_for_current_batch_only(warehouse, frame, monkeypatch):
    log = warehouse.log("log")
    listed_partitions = []
    original_method = LogTable.partitions
    monkeypatch.setattr(
        LogTable,
        "partitions",
        lambda *args, **kwargs: listed_partitions.extend(
            original_method(*args, **kwargs)
        ),
    )
    for batch_id in range(3):
        log.append(frame([(batch_id,)], "id int"), batch_id)
    assert not listed_partitions


def test_staged_publish_writes_once_ignores_extra_columns_and_rejects_missing_columns(
    warehouse, frame
):
    target = warehouse.snapshot("target")
    staged_publish(frame([(1, 2)], "`a.b` int, extra int"), target, ["a.b"])
    with pytest.raises(SchemaMismatchError, match="'a.b'"):
        staged_publish(frame([(3,)], "extra int"), target, ["a.b"])
    assert rows(target.read()) == [(1,)]
    assert len(list(Path(urlparse(warehouse.location).path).rglob("*.parquet"))) == 1


def test_creating_warehouse_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Warehouse.scratch(session, "plain")
    assert session.conf.getAll == conf_before


def test_failed_refresh_preserves_table_skips_remaining_tables_and_is_logged(
    warehouse, failing_midway
):
    run_log = RunLog(warehouse)
    first_table = warehouse.qualified("first")
    with run_log.job("refresh", INCREMENTAL_RUNS[0]) as job:
        refresh_materialized(
            warehouse,
            [(name, "SELECT 1L AS id") for name in ("first", "second", "third")],
            job,
        )
    definitions = [
        ("first", f"SELECT id + 1 AS id FROM {first_table}"),
        ("second", lambda: failing_midway),
        ("third", f"TABLE {first_table}"),
    ]
    with pytest.raises(Exception, match="midway"), run_log.job(
        "refresh", INCREMENTAL_RUNS[1]
    ) as job:
        refresh_materialized(warehouse, definitions, job)

    assert [rows(warehouse.read(name)) for name, _ in definitions] == [
        [(2,)],
        [(1,)],
        [(1,)],
    ]
    assert_rows(
        run_log.runs().select("job_execution_id", "status"),
        [(1, "Success"), (2, "Failed")],
    )
    steps_df = (
        run_log.steps()
        .filter("job_execution_id = 2")
        .orderBy("exec_timestamp")
        .select("step_name", "status", "number_of_records")
    )
    assert rows(steps_df) == [
        ("connect", "Success", None),
        ("refresh first", "Success", 1),
        ("refresh second", "Failed", None),
    ]


def test_run_log_shows_in_progress_status_and_redacts_email_in_error(warehouse):
    run_log = RunLog(warehouse)
    with pytest.raises(ValueError), run_log.job("load", FULL_LOAD_RUN) as job, job.step(
        "clean"
    ):
        assert rows(run_log.runs().select("status", "end_time")) == [
            ("In Progress", None)
        ]
        # The email address is synthetic test data.
        raise ValueError("cannot cast someone@mail.example")
    assert rows(run_log.runs().select("message")) == [
        ("ValueError: cannot cast <address>",)
    ]


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: stage(outer_df)])
        staged_files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in staged_files)
    assert not any(file.exists() for file in staged_files)
    assert outer_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
