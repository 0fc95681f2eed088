"""Ticket history and point-in-time reports built from the ticket feed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.times import iso_instant, to_epoch, utc_date
from loadbay.operators.joins import as_of_join
from loadbay.operators.ordered import with_window_columns, next_value, previous
from loadbay.operators.versions import (
    VERSION_RANK,
    current_version,
    filter_by_updated_at,
    distinct_versions,
    latest,
    version_history,
)
from loadbay.plans.helpdesk.ticket_rows import UNSOLVED
from loadbay.plans.replay import REPORT_TIME
from loadbay.sources.folders import read_table, read_tables


def ticket_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each ticket by update time, even if it arrived late."""
    feed = read_table(spark, data_dir, "ticket_export")
    return current_version(
        feed,
        "status",
        "priority",
        "organization_id",
        "assignee_id",
        "group_id",
        "subject",
    )


def ticket_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket version with its version number and validity interval (SCD Type 2)."""
    tracked_columns = ["status", "priority", "assignee_id"]
    history = version_history(
        distinct_versions(
            read_table(spark, data_dir, "ticket_export"), *tracked_columns
        )
    )
    return history.select(
        "id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "export_id",
        *tracked_columns,
    )


def ticket_status_durations(
    spark: SparkSession, data_dir: str, until: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the total seconds, entry count and first entry time per ticket and status, up to `until`."""
    changed_at = F.col("updated_at")
    status = F.struct("status")
    versions = distinct_versions(
        read_table(spark, data_dir, "ticket_export"), "status"
    ).filter(changed_at < F.lit(until))
    return (
        with_window_columns(
            versions,
            ["id"],
            ["updated_at"],
            left_at=next_value(changed_at),
            status_before=previous(status),
        )
        .groupBy("id", "status")
        .agg(
            F.sum(
                to_epoch(F.coalesce("left_at", F.lit(until))) - to_epoch(changed_at)
            ).alias("total_seconds"),
            F.count_if(~status.eqNullSafe(F.col("status_before"))).alias("entries"),
            F.min(changed_at).alias("first_entered_at"),
        )
    )


def ticket_daily_backlog(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2024, 6, 30),
) -> DataFrame:
    """Count unsolved tickets at the end of each day, per priority.

    To avoid exploding tickets into one row per day, each state emits +1 on its start date and -1 on its end date,
    and the backlog is the running sum of these deltas. Both windows have at most one row per day in each partition.
    """
    day = F.col("day")
    exclusive_end = F.date_add(F.lit(end_date), 1)
    states = filter_by_updated_at(read_table(spark, data_dir, "ticket_export")).select(
        "id",
        F.greatest(utc_date(F.col("updated_at")), F.lit(start_date)).alias("day"),
        *VERSION_RANK,
        "priority",
        F.col("status").isin(*UNSOLVED).alias("unsolved"),
        F.col("assignee_id").isNull().cast("int").alias("unassigned"),
    )
    end_of_day_states = latest(
        states.filter(day < exclusive_end), ["id", "day"], VERSION_RANK
    )
    valid_to = F.coalesce(
        F.lead(day).over(Window.partitionBy("id").orderBy(day)), exclusive_end
    )
    deltas = (
        end_of_day_states.withColumn("ends", valid_to)
        .filter("unsolved")
        .select(
            "priority",
            "unassigned",
            F.stack(F.lit(2), day, F.lit(1), "ends", F.lit(-1)).alias("day", "change"),
        )
        .groupBy("priority", "day")
        .agg(
            F.sum("change").alias("tickets"),
            F.sum(F.col("change") * F.col("unassigned")).alias("unassigned"),
        )
    )
    priority_window = Window.partitionBy("priority").orderBy(day)
    running_totals = deltas.select(
        "priority",
        day,
        F.lead(day).over(priority_window).alias("next_change"),
        F.sum("tickets").over(priority_window).alias("ticket_count"),
        F.sum("unassigned").over(priority_window).alias("unassigned_count"),
    )
    backlog_date = F.explode(F.sequence(day, F.date_sub("next_change", 1))).alias(
        "backlog_date"
    )
    return running_totals.filter(F.col("ticket_count") > 0).select(
        backlog_date, "priority", "ticket_count", "unassigned_count"
    )


def ticket_organization_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its organization's name and plan as of the ticket's creation time."""
    feed, organizations = read_tables(
        spark, data_dir, "ticket_export", "organization_export"
    )
    tickets = current_version(feed, "created_at", "organization_id").select(
        "id", iso_instant(F.col("created_at")).alias("created_at"), "organization_id"
    )
    organization_versions = distinct_versions(
        organizations, "name", "organization_fields.plan"
    ).select(
        F.col("id").alias("organization_id"),
        F.col("updated_at").alias("organization_updated_at"),
        F.col("name").alias("organization_name"),
        "plan",
    )
    return as_of_join(
        tickets,
        organization_versions,
        ["organization_id"],
        "created_at",
        "organization_updated_at",
        "id",
    )
