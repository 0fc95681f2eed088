"""Tests for the combined helpdesk warehouse load, using synthetic records."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.plans.helpdesk.ticket_views import customer_view
from loadbay.plans.helpdesk.warehouse_load import HelpdeskFeeds, load_helpdesk
from loadbay.session import run_concurrently
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables
from tests.support import (
    assert_rows,
    measured_work,
    rows,
    stopping_before,
    write_tables,
)

TABLES = [
    *HelpdeskFeeds._fields,
    "ticket_current",
    "ticket_history",
    "customer_tickets",
]


def version(export_id, record_id, day, **values):
    return {
        "export_id": export_id,
        "id": record_id,
        "updated_at": f"2024-01-0{day}T00:00:00Z",
        **values,
    }


def test_user_rename_propagates_to_unchanged_ticket_after_failed_refresh(
    spark, warehouse, tmp_path
):
    tables = {
        "ticket_export": [
            version(1, 1, 1, requester_id=7, organization_id=9, description="private")
        ],
        "user_export": [version(1, 7, 1, name="Old"), version(2, 7, 2, name="New")],
        "organization_export": [version(1, 9, 1, name="")],
        "ticket_fields": [],
    }
    tickets, users, organizations, fields = read_tables(
        spark, write_tables(tmp_path, **tables), *tables
    )

    def run_load(run_id, user_feed=users):
        feeds = HelpdeskFeeds(tickets, user_feed, organizations)
        load_helpdesk(warehouse, feeds, fields, Run(run_id, utc(2024, 2, 1)))

    def read_view():
        return rows(
            warehouse.read("customer_tickets").select(
                "id", "requester_name", "organization_name"
            )
        )

    def list_data_files():
        return {name: sorted(warehouse.read(name).inputFiles()) for name in TABLES}

    run_load(1, users.filter("export_id = 1"))
    with stopping_before("customer_tickets_changes"):
        run_load(2)
    assert read_view() == [(1, "Old", None)] and warehouse.read("users").count() == 2

    run_load(3)
    assert read_view() == [(1, "New", None)]

    files_before = list_data_files()
    run_load(4)
    assert list_data_files() == files_before
    outcomes = (
        RunLog(warehouse)
        .runs()
        .select("job_execution_id", "status", "number_of_records")
    )
    assert_rows(
        outcomes,
        [(1, "Success", 3), (2, "Failed", 1), (3, "Success", 0), (4, "Success", 0)],
    )


def test_small_batch_cost_is_independent_of_log_size_and_noop_run_reads_no_log_files(
    spark, tmp_path
):
    follow_up = version(3, -1, 2, via={"source": {"from_": {"ticket_id": 1500}}})
    tables = {
        "ticket_export": [
            version(1, 0, 1, status="closed"),
            version(2, 700, 2, status="deleted"),
            follow_up,
        ],
        "user_export": [version(1, 0, 1, name="Old"), version(2, 900, 2, name="New")],
        "organization_export": [
            version(1, 0, 1, name="Old"),
            version(2, 1200, 2, name="New"),
        ],
        "ticket_fields": [],
    }
    *feeds, fields = read_tables(spark, write_tables(tmp_path, **tables), *tables)
    batch = HelpdeskFeeds(*[feed.filter("export_id > 1") for feed in feeds])

    def measure_batch_cost(size):
        warehouse = Warehouse.scratch(spark, "sized")
        generated_id = F.expr(f"explode(sequence(1L, {size}))")
        updated_at = F.expr(
            "concat(replace(string(timestamp_seconds(id)), ' ', 'T'), 'Z')"
        )
        scaled_feeds = [
            feed.filter("export_id = 1").withColumn("id", generated_id)
            for feed in feeds
        ]
        tickets, *dimensions = (
            feed.withColumn("updated_at", updated_at) for feed in scaled_feeds
        )
        tickets = tickets.withColumns(
            {"requester_id": F.col("id"), "organization_id": F.col("id")}
        )
        load_helpdesk(
            warehouse,
            HelpdeskFeeds(tickets, *dimensions),
            fields,
            Run(1, utc(2024, 2, 1)),
        )
        with measured_work(spark) as metrics:
            load_helpdesk(warehouse, batch, fields, Run(2, utc(2024, 2, 2)))

        inputs = map(
            warehouse.read,
            ["ticket_history", "ticket_current", "users", "organizations"],
        )
        assert_rows(warehouse.read("customer_tickets"), rows(customer_view(*inputs)))
        changes = (
            warehouse.read("customer_tickets_log")
            .filter("load_run = 2")
            .select("change", "id")
        )
        assert_rows(
            changes,
            [("insert", -1), ("delete", 700), ("update", 900), ("update", 1200)],
        )
        assert rows(
            warehouse.read("tickets").filter("id = 1500").select("followup_ids")
        ) == [("-1",)]

        # Deliberately corrupt the logs' data files so that reading any of them would fail the run.
        for file in {
            file
            for name in HelpdeskFeeds._fields
            for file in warehouse.read(name).inputFiles()
        }:
            Path(urlparse(file).path).write_bytes(b"not parquet")
        load_helpdesk(warehouse, batch, fields, Run(3, utc(2024, 2, 3)))
        return metrics

    small, large = run_concurrently(
        spark, [partial(measure_batch_cost, size) for size in (20_000, 200_000)]
    )
    assert (
        large.rows_read < 1.5 * small.rows_read
        and large.rows_written == small.rows_written < 100
    )
