"""Tests that a load interrupted before any one of its writes matches an uninterrupted load after a rerun."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.plans.helpdesk import ticket_lookups as lookups
from loadbay.plans.helpdesk.ticket_load import load_tickets
from loadbay.plans.helpdesk.ticket_upkeep import (
    compact_ticket_log,
    live_tickets,
    merge_ticket_batch,
)
from loadbay.plans.helpdesk.version_loads import VersionLoad, flat_users
from loadbay.plans.monitoring.runs import run_summary
from loadbay.plans.replay import REPORT_TIME, INCREMENTAL_RUNS, filter_before_run
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.tables import BATCH, SchemaMismatchError
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table, read_tables
from loadbay.sources.lookups import RecordedService
from tests.support import (
    crash_at_each_catalog_change,
    assert_rows,
    data_folder,
    rows,
    side_by_side,
    stopping_before,
    write_tables,
)

FIRST, SECOND = INCREMENTAL_RUNS
RERUN = Run(3, REPORT_TIME)
METRICS_BODY = '{"ticket_metric":{"replies":1,"reply_minutes":{"calendar":5}}}'


def version(export_id, ticket, month, status="open", parent=None, **extra_fields):
    """Build a ticket version updated and synced on the first day of the given month in 2024."""
    timestamps = {
        "updated_at": f"2024-{month:02}-01T00:00:00Z",
        "synced_at": utc(2024, month, 1),
    }
    via = {"source": {"from_": {"ticket_id": parent}}}
    return {
        "export_id": export_id,
        "id": ticket,
        "status": status,
        "via": via,
        **timestamps,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Build synthetic inputs where ticket 1 closes before the first run and gets two follow-ups before the second."""
    sensitive_fields = {
        "description": "private",
        "fields": [
            {"id": 1, "value": "private"},
            {"id": 2, "value": "Gold"},
            {"id": 9},
        ],
    }
    tickets = [
        version(1, 1, 1),
        version(2, 1, 2, "closed", **sensitive_fields),
        version(3, 2, 2, "closed", followup_ids=[8]),
    ]
    tickets += [
        version(4, 3, 3, "closed"),
        version(5, 12, 5, parent=1, **sensitive_fields),
        version(6, 11, 5, "deleted", parent=1),
    ]
    tickets += [version(7, 13, 6, parent=2), version(8, 12, 6, parent=1)]
    response_bodies = {
        "metrics": METRICS_BODY,
        "side_conversations": '{"side_conversations":[{"id":"c"}]}',
    }
    responses = [
        {
            "response_id": response_id,
            "ticket_id": ticket_id,
            "endpoint": endpoint,
            "fetched_at": utc(2024, 6, 1),
            "status": 200,
            "body": response_bodies[endpoint],
        }
        for response_id, (ticket_id, endpoint) in enumerate(
            (ticket_id, endpoint)
            for ticket_id in (1, 11, 12)
            for endpoint in response_bodies
        )
    ]
    fields = [{"id": 1, "title": "Current Summary"}, {"id": 2, "title": "Tier"}]
    data_dir = write_tables(
        tmp_path_factory.mktemp("tickets"),
        ticket_export=tickets,
        ticket_fields=fields,
        ticket_responses=responses,
    )
    feed_df, fields_df, responses_df = read_tables(
        spark, data_dir, "ticket_export", "ticket_fields", "ticket_responses"
    )
    return feed_df, fields_df, RecordedService(responses_df)


def read_without_audit_columns(warehouse, table_name):
    """Read a table without the audit columns that identify which run wrote each row."""
    return warehouse.read(table_name).drop(BATCH, "load_run", "run_id")


TICKET_TABLES = [
    "tickets",
    "loaded_ticket_metrics",
    "loaded_side_conversations",
    "failed_lookups",
    "ticket_current",
    "ticket_history",
]


@pytest.fixture(scope="module")
def undisturbed(spark, inputs):
    feed_df, *other_inputs = inputs
    warehouse = Warehouse.scratch(spark, "undisturbed")
    load_tickets(warehouse, filter_before_run(feed_df, FIRST), *other_inputs, FIRST)
    load_tickets(warehouse, feed_df, *other_inputs, SECOND)
    return warehouse


def test_ticket_load_backfills_followups_and_populates_related_tables(undisturbed):
    followups_df = (
        undisturbed.read("tickets")
        .filter("followup_ids IS NOT NULL")
        .select("export_id", "load_run", "followup_ids")
    )
    assert_rows(followups_df, [(2, 1, "11,12"), (3, 1, "8")])
    assert (
        undisturbed.read("tickets").count()
        == undisturbed.read("ticket_history").count()
        == 8
    )
    current_df = undisturbed.read("ticket_current").select("export_id", "followup_ids")
    assert_rows(
        current_df, [(2, "11,12"), (3, "8"), (4, None), (6, None), (7, None), (8, None)]
    )
    assert_rows(
        undisturbed.read("loaded_ticket_metrics").select("ticket_id"),
        [(1,), (11,), (12,)],
    )
    assert_rows(
        undisturbed.read("loaded_side_conversations").select("ticket_id"), [(1,), (12,)]
    )
    assert_rows(
        undisturbed.read("failed_lookups").select("ticket_id", "run_id"),
        [(2, 1), (3, 1), (13, 2)] * 2,
    )
    assert "private" not in repr(
        [rows(undisturbed.read(name)) for name in TICKET_TABLES]
    )


def test_batch_writes_only_changed_tickets_and_empty_run_writes_none(
    undisturbed, inputs
):
    assert_rows(
        undisturbed.log("ticket_history_changes").read_batch(1).select("id"),
        [(11,), (12,), (12,), (13,)],
    )
    assert_rows(
        undisturbed.log("ticket_current_changes").read_batch(1).select("id"),
        [(1,), (11,), (12,), (13,)],
    )
    files_before = [set(undisturbed.read(name).inputFiles()) for name in TICKET_TABLES]
    load_tickets(undisturbed, *inputs, RERUN)
    assert (
        all(files_before)
        and [set(undisturbed.read(name).inputFiles()) for name in TICKET_TABLES]
        == files_before
    )


@pytest.fixture(scope="module")
def stopped_ticket_loads(request, spark, inputs, undisturbed):
    feed_df, *other_inputs = inputs
    expected = {
        name: rows(read_without_audit_columns(undisturbed, name))
        for name in TICKET_TABLES
    }

    def crash_and_rerun(stopped_table):
        warehouse = Warehouse.scratch(spark, "stopped")
        load_tickets(warehouse, filter_before_run(feed_df, FIRST), *other_inputs, FIRST)
        with stopping_before(stopped_table):
            load_tickets(warehouse, feed_df, *other_inputs, SECOND)
        load_tickets(warehouse, feed_df, *other_inputs, RERUN)
        for name in TICKET_TABLES:
            assert_rows(read_without_audit_columns(warehouse, name), expected[name])

    with side_by_side(request, crash_and_rerun) as futures:
        yield futures


@pytest.mark.parametrize(
    "stopped_table",
    [
        "tickets_entries",
        *TICKET_TABLES[1:4],
        "ticket_current_changes",
        "ticket_history_changes",
        "loaded_ticket_metrics_answers",
        "completed_ticket_batches",
    ],
)
def test_ticket_load_recovers_from_crash(request, stopped_ticket_loads, stopped_table):
    stopped_ticket_loads[request.node.name].result()


def test_ticket_load_falls_back_to_stored_field_titles_when_reload_fails(
    warehouse, inputs, undisturbed
):
    feed_df, fields_df, service = inputs
    failing_fields_df = fields_df.withColumn(
        "title", F.raise_error("no titles").cast("string")
    )
    with pytest.raises(Exception, match="no titles"):
        load_tickets(warehouse, feed_df, failing_fields_df, service, RERUN)
    load_tickets(
        warehouse, filter_before_run(feed_df, FIRST), fields_df, service, FIRST
    )
    load_tickets(warehouse, feed_df, failing_fields_df, service, SECOND)
    assert_rows(
        read_without_audit_columns(warehouse, "tickets"),
        rows(read_without_audit_columns(undisturbed, "tickets")),
    )
    summary_df = run_summary(RunLog(warehouse).steps()).select(
        "job_execution_id", "status", "first_failed_step"
    )
    assert_rows(
        summary_df,
        [(3, "Failed", "fields"), (1, "Success", None), (2, "Success", "fields")],
    )


@pytest.mark.parametrize(
    "stopped_table", ["ticket_metrics_answers", "failed_lookups", "ticket_metrics"]
)
def test_metrics_load_recovers_from_crash_and_skips_fetch_on_equal_watermarks(
    warehouse, inputs, stopped_table
):
    feed_df, _, service = inputs
    load = lookups.LookupLoad(warehouse, lookups.METRICS, service)
    lookups.load_changed_tickets(load, filter_before_run(feed_df, FIRST), FIRST)
    with stopping_before(stopped_table):
        lookups.load_changed_tickets(load, feed_df, SECOND)
    for run in (SECOND, RERUN):
        lookups.load_changed_tickets(load, feed_df, run)
    expected = [(1, utc(2024, 3, 1)), (11, utc(2024, 6, 1)), (12, utc(2024, 6, 1))]
    assert_rows(load.read().select("ticket_id", "max_ticket_sync"), expected)
    assert_rows(load.rejects.read().select("ticket_id"), [(2,), (3,), (13,)])
    assert_rows(load.landing.read().select("ticket_id"), [(1,), (11,), (12,)])


def test_side_conversations_are_not_appended_twice(warehouse, inputs):
    feed_df, _, service = inputs
    with stopping_before("side_conversations"):
        lookups.load_side_conversations(warehouse, feed_df, service, FIRST)
    for run in (FIRST, SECOND):
        assert_rows(
            lookups.load_side_conversations(warehouse, feed_df, service, run).select(
                "ticket_id"
            ),
            [(1,), (12,)],
        )


def test_response_backlog_recovers_from_crashes_and_later_loads_skip_batch_listing(
    warehouse, inputs, frame, monkeypatch
):
    load = lookups.LookupLoad(warehouse, lookups.SIDE_CONVERSATIONS, inputs[2])
    with_response_df, without_response_df = (
        frame([(ticket_id,)], "ticket_id bigint") for ticket_id in (1, -1)
    )
    for run_id, tickets_df in {
        9: with_response_df,
        10: with_response_df.union(without_response_df),
        11: without_response_df,
    }.items():
        load.fetch(tickets_df, Run(run_id, FIRST.now))
    for _ in crash_at_each_catalog_change(load.append_landed):
        assert load.target.batches() in (set(), {"9"}, {"9", "10"})

    monkeypatch.delattr(type(load.target), "batches")
    assert [
        load.load(with_response_df, Run(run_id, FIRST.now)) for run_id in (12, 12, 5)
    ] == [1, 0, 1]
    assert_rows(load.read().select("load_run"), [(9,), (10,), (12,), (5,)])
    assert_rows(load.rejects.read().select("run_id"), [(10,), (11,)])


def test_lookup_without_valid_responses_returns_empty_table(warehouse, inputs):
    feed_df, _, service = inputs
    load = lookups.LookupLoad(warehouse, lookups.SLAS, service)
    lookups.load_changed_tickets(load, feed_df, FIRST)
    assert not rows(
        load.read().select("type", "slas_policy_metrics_metric", "max_ticket_sync")
    )
    assert load.rejects.read().count() == 6


def test_user_load_recovers_from_crash_stores_no_emails_and_rejects_new_column(
    spark, warehouse
):
    feed_df = read_table(spark, data_folder("sf0.001"), "user_export")
    run_log = RunLog(warehouse)
    target = warehouse.log("users")
    load = VersionLoad("load_users", feed_df, target, flat_users)
    with stopping_before("users"):
        load.run(run_log, FIRST)
    for run in (SECOND, RERUN):
        load.run(run_log, run)
    assert (
        target.read().count()
        == target.read().select("id", "updated_at").distinct().count()
        > 0
    )
    assert "@" not in repr(
        [rows(df) for df in (target.read(), run_log.steps(), run_log.runs())]
    )
    with pytest.raises(SchemaMismatchError, match="'phone'"):
        VersionLoad(
            "load_users", feed_df.withColumn("phone", F.lit("")), target, flat_users
        ).run(run_log, Run(4, REPORT_TIME))


def test_same_day_merges_are_applied_and_logged_ignoring_late_rows_and_replays(
    spark, warehouse, tmp_path
):
    batches = [
        [version(1, 1, 1), version(2, 2, 1)],
        [version(3, 1, 4, "deleted"), version(4, 2, 2)],
        [version(5, 1, 3), version(6, 2, 1)],
        [version(7, 1, 5)],
    ]

    def merge_batch(batch_id):
        batch_df = read_table(
            spark,
            write_tables(tmp_path, ticket_export=batches[batch_id]),
            "ticket_export",
        )
        merge_ticket_batch(warehouse, batch_df, batch_id, date(2024, 1, 1))
        return live_tickets(warehouse).select("id", "export_id", "times_applied")

    merge_batch(0)
    with stopping_before("merged_tickets_changes"):
        merge_batch(1)
    assert live_tickets(warehouse).count() == 2
    for batch_id in (1, 1, 0, 2):
        assert_rows(merge_batch(batch_id), [(2, 4, 2)])
    assert_rows(merge_batch(3), [(1, 7, 3), (2, 4, 2)])
    assert rows(warehouse.read("ticket_merges").orderBy(BATCH).drop(BATCH)) == [
        (2, 0, 0),
        (0, 1, 1),
        (0, 0, 0),
        (1, 0, 0),
    ]


def test_compaction_is_atomic_and_idempotent(warehouse):
    table = warehouse.snapshot("log")
    table.adopt(f"{data_folder('sf0.001')}/ticket_export.parquet")
    count_before = table.read().count()
    dtypes_before = table.read().dtypes
    with stopping_before("log"):
        compact_ticket_log(warehouse, "log", FIRST)
    assert table.read().count() == count_before
    for run in (SECOND, RERUN):
        compact_ticket_log(warehouse, "log", run)
    removed_counts_df = (
        RunLog(warehouse)
        .steps()
        .filter("step_name = 'remove copies'")
        .select("job_execution_id", "number_of_records")
    )
    assert table.read().dtypes == dtypes_before and table.read().count() < count_before
    assert_rows(
        removed_counts_df, [(1, None), (2, count_before - table.read().count()), (3, 0)]
    )
