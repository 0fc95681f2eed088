"""Load helpdesk tickets, users and organizations, then refresh their downstream tables, in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.plans.helpdesk.ticket_load import append_tickets, refresh_ticket_tables
from loadbay.plans.helpdesk.ticket_views import CUSTOMER_VIEWS
from loadbay.plans.helpdesk.version_loads import (
    VersionLoad,
    flat_organizations,
    flat_users,
)
from loadbay.plans.replay import INCREMENTAL_RUNS, filter_before_run
from loadbay.session import compilable_code, run_concurrently
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.views import View
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table, read_tables
from loadbay.sources.lookups import TicketService

_VIEW_BY_RUN_SCHEMA = """
    load_run int, id bigint, updated_at timestamp, status string, priority string,
    version_count bigint, first_updated_at timestamp,
    organization_id bigint, organization_name string, account_id bigint, plan string,
    requester_id bigint, requester_name string, requester_role string
"""


class HelpdeskFeeds(NamedTuple):
    """The three incremental feeds, each named after its target log table."""

    tickets: DataFrame
    users: DataFrame
    organizations: DataFrame


def load_helpdesk(
    warehouse: Warehouse,
    feeds: HelpdeskFeeds,
    ticket_fields: DataFrame,
    run: Run,
    service: TicketService | None = None,
    views: Sequence[View] = CUSTOMER_VIEWS,
) -> None:
    """Append to the three logs concurrently, then refresh `ticket_current`, `ticket_history` and `views`.

    The refresh reads only stored tables, so user and organization updates also propagate to unchanged tickets.
    A run with no new data leaves these tables untouched. If the refresh fails, the loaded rows and the previous view
    are retained, and the next run completes the refresh.
    """
    directory_loads = [
        VersionLoad("users", feeds.users, warehouse.log("users"), flat_users),
        VersionLoad(
            "organizations",
            feeds.organizations,
            warehouse.log("organizations"),
            flat_organizations,
        ),
    ]
    with compilable_code(warehouse.spark), RunLog(warehouse).job(
        "load_helpdesk", run
    ) as job:
        ticket_task = partial(
            append_tickets,
            warehouse,
            feeds.tickets,
            ticket_fields,
            service,
            job.part("tickets"),
            run,
        )
        directory_tasks = [
            partial(load.append, job.part(load.name), run) for load in directory_loads
        ]
        job.rows = sum(
            run_concurrently(warehouse.spark, [ticket_task, *directory_tasks])
        )
        refresh_ticket_tables(warehouse, service, job, run, views)


def helpdesk_warehouse_load(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay the helpdesk load and return a snapshot of the customer ticket view after each `load_run`."""
    feeds = read_tables(
        spark, data_dir, "ticket_export", "user_export", "organization_export"
    )
    ticket_fields = read_table(spark, data_dir, "ticket_fields")
    warehouse = Warehouse.scratch(spark, "helpdesk")
    view_snapshots = warehouse.log("customer_tickets_by_run")
    view_snapshots.create(_VIEW_BY_RUN_SCHEMA)
    for run in runs:
        feed_snapshots = (
            feeds
            if run == runs[-1]
            else [filter_before_run(feed, run) for feed in feeds]
        )
        load_helpdesk(warehouse, HelpdeskFeeds(*feed_snapshots), ticket_fields, run)
        if warehouse.has("customer_tickets"):
            view_snapshots.append(
                warehouse.read("customer_tickets").withColumn(
                    "load_run", F.lit(run.id)
                ),
                run.id,
            )
    return view_snapshots.read()
