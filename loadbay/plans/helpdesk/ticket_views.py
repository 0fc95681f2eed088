"""Build the customer-facing ticket table from `ticket_current` and `ticket_history`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.cleaning import exclude_value
from loadbay.operators.joins import lookup_join
from loadbay.operators.versions import (
    current_version,
    distinct_versions,
    version_history,
)
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.publishing import refresh_materialized
from loadbay.sinks.run_log import LoggedJob, Run, RunLog
from loadbay.sinks.views import Lookup, View
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables

# Columns copied into the history tables. Join to the version log for any other column.
TRACKED_COLUMNS = (
    "status",
    "priority",
    "organization_id",
    "requester_id",
    "assignee_id",
    "group_id",
)

# Maps the default user and organization version logs to their current-version tables.
DIRECTORY_TABLES = {"users": "user_current", "organizations": "organization_current"}

NOT_DELETED = "status IS DISTINCT FROM 'deleted'"

_AGE_AGGREGATES = {
    "version_count": ("count", "1"),
    "first_updated_at": ("min", "valid_from"),
}
_ORGANIZATION_COLUMNS = {
    "organization_name": "name",
    "account_id": "account_id",
    "plan": "plan",
}
_REQUESTER_COLUMNS = {"requester_name": "name", "requester_role": "role"}

# View definitions that the ticket load uses to keep the `customer_view` result up to date.
CUSTOMER_VIEWS = (
    View(
        "ticket_ages",
        "ticket_history",
        list(_AGE_AGGREGATES),
        group_by="id",
        totals=_AGE_AGGREGATES,
    ),
    View(
        "customer_tickets",
        "ticket_current",
        [
            "updated_at",
            "status",
            "priority",
            *_AGE_AGGREGATES,
            "organization_id",
            *_ORGANIZATION_COLUMNS,
            "requester_id",
            *_REQUESTER_COLUMNS,
        ],
        NOT_DELETED,
        [
            Lookup("ticket_ages", "id", {name: name for name in _AGE_AGGREGATES}),
            Lookup("organization_current", "organization_id", _ORGANIZATION_COLUMNS),
            Lookup("user_current", "requester_id", _REQUESTER_COLUMNS),
        ],
    ),
)


def customer_view(
    history_df: DataFrame,
    current_df: DataFrame,
    users: DataFrame,
    organizations: DataFrame,
) -> DataFrame:
    """Return non-deleted tickets enriched with their version count, organization and requester.

    Free text and email addresses are excluded. `users` and `organizations` are version logs, either raw or loaded.
    """
    plan_column = (
        "plan" if "plan" in organizations.columns else "organization_fields.plan"
    )
    version_stats = history_df.groupBy("id").agg(
        F.count("*").alias("version_count"),
        F.min("valid_from").alias("first_updated_at"),
    )
    organization_lookup = current_version(
        organizations, "name", "account_id", plan_column
    ).select(
        F.col("id").alias("organization_id"),
        F.col("name").alias("organization_name"),
        "account_id",
        "plan",
    )
    requester_lookup = current_version(users, "name", "role").select(
        F.col("id").alias("requester_id"),
        F.col("name").alias("requester_name"),
        F.col("role").alias("requester_role"),
    )
    tickets = lookup_join(
        exclude_value(current_df, "status", "deleted"),
        organization_lookup,
        ["organization_id"],
    )
    return (
        lookup_join(tickets, requester_lookup, ["requester_id"])
        .join(version_stats, "id")
        .select(
            "id",
            "updated_at",
            "status",
            "priority",
            *version_stats.columns[1:],
            *organization_lookup.columns,
            *requester_lookup.columns,
        )
    )


def refresh_customer_view(
    warehouse: Warehouse, users: DataFrame, organizations: DataFrame, job: LoggedJob
) -> int:
    """Rebuild `customer_tickets` as a step of `job` and return its row count."""

    def build_view() -> DataFrame:
        return customer_view(
            warehouse.read("ticket_history"),
            warehouse.read("ticket_current"),
            users,
            organizations,
        )

    return refresh_materialized(warehouse, [("customer_tickets", build_view)], job)


def refresh_ticket_views(
    warehouse: Warehouse,
    users: DataFrame,
    organizations: DataFrame,
    run: Run,
    feed: DataFrame | None = None,
) -> None:
    """Rebuild `customer_tickets`. If no ticket load has run, pass `feed` to build its two upstream tables first."""
    upstream_tables = [
        (
            "ticket_history",
            lambda: version_history(distinct_versions(feed, *TRACKED_COLUMNS)),
        ),
        (
            "ticket_current",
            lambda: warehouse.read("ticket_history").filter("is_current"),
        ),
    ]
    with RunLog(warehouse).job("refresh_ticket_views", run) as job:
        if feed is not None:
            refresh_materialized(warehouse, upstream_tables, job)
        job.rows = refresh_customer_view(warehouse, users, organizations, job)


def ticket_views_refresh(
    spark: SparkSession, data_dir: str, run: Run = FULL_LOAD_RUN
) -> DataFrame:
    """Refresh the history and current ticket tables and return the customer-facing view built on them."""
    feed, users, organizations = read_tables(
        spark, data_dir, "ticket_export", "user_export", "organization_export"
    )
    warehouse = Warehouse.scratch(spark, "ticket_views")
    refresh_ticket_views(warehouse, users, organizations, run, feed)
    return warehouse.read("customer_tickets")
