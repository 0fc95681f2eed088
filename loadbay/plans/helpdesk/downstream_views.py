"""Incrementally maintained views for downstream systems, built from the raw feeds including late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.operators.joins import union_by_name
from loadbay.operators.versions import VERSION_RANK, current_version, latest
from loadbay.plans.helpdesk.ticket_views import NOT_DELETED, TRACKED_COLUMNS
from loadbay.plans.replay import FIRST_LOAD_AT, REPORT_TIME, filter_before_run
from loadbay.sinks.keyed import KeyedTable
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.views import Lookup, View, get_change_log, refresh_views
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables
from loadbay.staging import stage_with_metrics

# Columns stored in `synced_<feed>` in addition to the id and update time. Free text and addresses are excluded.
SYNCED_COLUMNS = {
    "tickets": TRACKED_COLUMNS,
    "users": ("name", "role", "active", "organization_id"),
    "organizations": ("name", "account_id"),
}

_ORGANIZATION_NAME = Lookup(
    "synced_organizations", "organization_id", {"organization_name": "name"}
)

DOWNSTREAM_VIEWS = (
    View(
        "customer",
        "synced_tickets",
        ["status", "organization_name", "user_name"],
        NOT_DELETED,
        [
            _ORGANIZATION_NAME,
            Lookup("synced_users", "requester_id", {"user_name": "name"}),
        ],
    ),
    View(
        "support",
        "synced_tickets",
        ["status", "user_name"],
        NOT_DELETED,
        [Lookup("synced_users", "assignee_id", {"user_name": "name"})],
    ),
    View(
        "organization",
        "synced_tickets",
        ["organization_name", "ticket_count", "last_updated_at"],
        NOT_DELETED,
        [_ORGANIZATION_NAME],
        group_by="organization_id",
        totals={
            "ticket_count": ("count", "1"),
            "last_updated_at": ("max", "updated_at"),
        },
    ),
)

THREE_RUNS = (Run(1, FIRST_LOAD_AT), Run(2, utc(2024, 6, 24)), Run(3, REPORT_TIME))


def maintain_views(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    run: Run,
    views: Sequence[View] = DOWNSTREAM_VIEWS,
) -> None:
    """Merge new rows from each of the three feeds into `synced_<feed>`, then refresh the views in order.

    A failed refresh does not roll back the merges; the next run applies those rows to the views that missed them.
    """
    merge_steps = {
        f"merge {name}": partial(
            merge_landed,
            warehouse.keyed(f"synced_{name}", ["id"]),
            feeds[name],
            columns,
        )
        for name, columns in SYNCED_COLUMNS.items()
    }
    with RunLog(warehouse).job("maintain_views", run) as job:
        job.steps_at_once(merge_steps)
        job.rows = refresh_views(warehouse, views, job, run)


def merge_landed(table: KeyedTable, feed: DataFrame, columns: Sequence[str]) -> int:
    """Upsert versions ingested since the last merge that are newer than the stored row; return the upsert count."""
    state = table.state()
    watermark = state.progress.get("landed_until")
    incremental_df = (
        feed
        if watermark is None
        else feed.filter(F.col("synced_at") >= F.timestamp_micros(F.lit(watermark)))
    )
    latest_df, metrics = stage_with_metrics(
        current_version(incremental_df, "synced_at", *columns),
        until=F.max(F.unix_micros("synced_at")),
    )
    return table.merge(
        latest_df,
        state.version + 1,
        _filter_newer_rows,
        stored=True,
        landed_until=metrics["until"] or watermark,
    )


def _filter_newer_rows(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("is_stored", F.lit(True)).unionByName(
        arrived.withColumn("is_stored", F.lit(False))
    )
    return (
        latest(combined_df, ["id"], [*VERSION_RANK, "is_stored"])
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def downstream_views_maintenance(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = THREE_RUNS
) -> DataFrame:
    """Replay the feeds and return the change log (inserts, updates and deletes) of the three views for each run."""
    feeds = dict(
        zip(
            SYNCED_COLUMNS,
            read_tables(
                spark, data_dir, "ticket_export", "user_export", "organization_export"
            ),
        )
    )
    warehouse = Warehouse.scratch(spark, "downstream")
    for run in runs:
        run_feeds = (
            feeds
            if run == runs[-1]
            else {name: filter_before_run(feed, run) for name, feed in feeds.items()}
        )
        maintain_views(warehouse, run_feeds, run)
    change_logs = [
        get_change_log(warehouse, view).read().withColumn("view_name", F.lit(view.name))
        for view in DOWNSTREAM_VIEWS
    ]
    return union_by_name(change_logs).select(
        F.col("load_run").cast("int"),
        "view_name",
        F.coalesce("id", "organization_id").alias("id"),
        "change",
        "status",
        "organization_name",
        "user_name",
        "ticket_count",
        "last_updated_at",
    )
