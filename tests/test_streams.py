"""Tests that streams match the single-pass result despite out-of-order micro-batches and a mid-stream crash."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.streaming import helpdesk, helpdesk_sql, monitoring, monitoring_sql
from loadbay.streaming.runner import read_feed_stream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    measured_work,
    rows,
    side_by_side,
    stopping_before,
)

PARTS = 3


def tickets(warehouse, data_dir, feed_in_parts):
    fields_df = read_table(warehouse.spark, data_dir, "ticket_fields")
    feed_in_parts(
        partial(helpdesk.stream_tickets, read_fields=lambda: fields_df), "ticket_export"
    )
    assert_matches_sql(
        helpdesk.streamed_tickets(warehouse, fields_df),
        helpdesk_sql.TICKET_STREAM_LOAD,
        data_dir,
    )
    stored_df = warehouse.read("streamed_tickets").select("export_id")
    quarantined_df = warehouse.read("quarantined_tickets").select("export_id")
    source_df = read_table(warehouse.spark, data_dir, "ticket_export").select(
        "export_id"
    )
    assert_rows(stored_df.union(quarantined_df), set(rows(source_df)))


def users(warehouse, data_dir, feed_in_parts):
    assert_matches_sql(
        feed_in_parts(helpdesk.stream_users, "user_export"),
        helpdesk_sql.USER_STREAM_UPSERT,
        data_dir,
    )


def closing_metrics(warehouse, data_dir, feed_in_parts):
    result_df = feed_in_parts(
        helpdesk.stream_closing_metrics, "ticket_export", "ticket_responses"
    )
    assert result_df.filter("response_id IS NOT NULL").count() > 0
    assert_matches_sql(result_df, helpdesk_sql.CLOSED_TICKET_METRICS_STREAM, data_dir)


def job_alerts(warehouse, data_dir, feed_in_parts):
    alerts_df = feed_in_parts(monitoring.stream_job_alerts, "job_steps")
    assert_matches_sql(alerts_df, monitoring_sql.JOB_ALERT_STREAM, data_dir)


def failure_windows(warehouse, data_dir, feed_in_parts):
    windows_df = feed_in_parts(monitoring.stream_failure_windows, "ticket_responses")
    assert_matches_sql(
        windows_df, monitoring_sql.LOOKUP_FAILURE_WINDOWS_STREAM, data_dir
    )


@pytest.fixture(scope="module")
def stopped_streams(request, spark, rough_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("arrivals")

    def run_case(check, stopped_table):
        warehouse = Warehouse.scratch(spark, "stream")
        source_dir = landing_dir / stopped_table

        def feed_in_parts(run_stream, *feed_names):
            """Write the feeds in three parts, calling `run_stream` after each and crashing the second call."""
            for part in range(PARTS):
                for name in feed_names:
                    table = pq.read_table(f"{rough_dir}/{name}.parquet")
                    feed_dir = source_dir / f"{name}.parquet"
                    feed_dir.mkdir(parents=True, exist_ok=True)
                    pq.write_table(
                        table.take(list(range(part, len(table), PARTS))),
                        feed_dir / f"part-{part}.parquet",
                    )
                streams = [
                    read_feed_stream(spark, str(source_dir), name)
                    for name in feed_names
                ]
                if part == 1:
                    with stopping_before(stopped_table):
                        run_stream(warehouse, *streams)
                else:
                    result = run_stream(warehouse, *streams)
            return result

        check(warehouse, rough_dir, feed_in_parts)

    with side_by_side(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize(
    ("check", "stopped_table"),
    [
        (tickets, "streamed_tickets"),
        (tickets, "quarantined_tickets"),
        (users, "current_users_changes"),
        (closing_metrics, "metrics_fetches"),
        (closing_metrics, "closing_metrics_changes"),
        (job_alerts, "watched_runs_changes"),
        (job_alerts, "run_deadlines_changes"),
        (job_alerts, "job_alerts_changes"),
        (failure_windows, "request_windows_changes"),
    ],
)
def test_stream_recovers_from_crash(request, stopped_streams, check, stopped_table):
    stopped_streams[request.node.name].result()


def test_new_field_title_between_batches_adds_column(
    spark, warehouse, rough_dir, tmp_path
):
    read_table(spark, rough_dir, "ticket_export").repartition(2).write.parquet(
        str(tmp_path / "ticket_export.parquet")
    )
    fields_df = read_table(spark, rough_dir, "ticket_fields")
    fields_per_batch = iter([fields_df.filter("title = 'Tier'"), fields_df])
    helpdesk.stream_tickets(
        warehouse,
        read_feed_stream(spark, str(tmp_path), "ticket_export", 1),
        lambda: next(fields_per_batch),
    )
    populated_df = (
        warehouse.read("streamed_tickets")
        .groupBy("load_batch")
        .agg(F.count("`fields.Product Area`") > 0)
    )
    assert_rows(populated_df, [("0", False), ("1", True)])


def test_alert_tracker_reads_only_batch_runs_and_newly_overdue_runs(spark, warehouse):
    def make_steps(run_id_range, step_name, minute):
        exprs = [f"'{step_name}' AS step_name", "'Success' AS status"]
        exprs += [f"timestamp_seconds({minute} * 60) AS exec_timestamp"]
        return spark.range(*run_id_range, numPartitions=1).selectExpr(
            "'job' AS job_name", "id AS job_execution_id", *exprs
        )

    tracker = monitoring.AlertTracker(warehouse)
    tracker.update(
        make_steps((3, 100_000), "finish", 0).union(
            make_steps((0, 3), "connect", "(10 * id)")
        ),
        0,
    )
    batches = [
        ((-1, 0), "finish", 70),
        ((2, 3), "load", 75),
        ((0, 1), "finish", 5),
        ((-2, -1), "finish", 135),
    ]
    for batch_id, (batch, stalled_run_ids) in enumerate(
        zip(batches, [[0], [0, 1], [1], [1]]), 1
    ):
        with measured_work(spark) as metrics:
            tracker.update(make_steps(*batch), batch_id)
        assert_rows(
            tracker.alerts.read().select("job_execution_id", "alert"),
            [(run_id, "stalled") for run_id in stalled_run_ids],
        )
        assert metrics.rows_read < 2000
    assert rows(tracker.deadlines.read().select("job_execution_id")) == [(2,)]
