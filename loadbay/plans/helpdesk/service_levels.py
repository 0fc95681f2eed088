"""Service-level reports built from current tickets and their API responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import iso_instant
from loadbay.operators.aggregates import distribution
from loadbay.operators.cleaning import exclude_value
from loadbay.operators.nested import explode_with_parent, flatten_structs
from loadbay.operators.versions import current_version
from loadbay.plans.helpdesk.ticket_lookups import METRICS, SLAS
from loadbay.plans.replay import REPORT_TIME
from loadbay.sources.folders import read_table, read_tables
from loadbay.sources.lookups import get_latest_responses


def extract_calendar_minutes(duration_field: str) -> Column:
    """Extract the calendar minutes of `duration_field` from a parsed metrics response."""
    return F.try_element_at(
        F.col("answer")[duration_field], F.lit("calendar")
    ).try_cast("int")


def calendar_minutes(responses: DataFrame, duration_field: str) -> DataFrame:
    """Return the fetch time and calendar `minutes` of `duration_field` from each ticket's latest metrics response."""
    ticket_metrics = METRICS.parsed(get_latest_responses(responses, METRICS.endpoint))
    return ticket_metrics.select(
        "ticket_id",
        "fetched_at",
        extract_calendar_minutes(duration_field).alias("minutes"),
    )


def _undeleted_tickets(feed: DataFrame, *columns: str) -> DataFrame:
    tickets = exclude_value(
        current_version(feed, "status", *columns), "status", "deleted"
    )
    return tickets.select(F.col("id").alias("ticket_id"), *columns)


def group_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of first-reply time per agent group and priority."""
    feed, responses = read_tables(spark, data_dir, "ticket_export", "ticket_responses")
    group_keys = ["group_id", "priority"]
    percentiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    reply_times = _undeleted_tickets(feed, *group_keys).join(
        calendar_minutes(responses, "reply_minutes"), "ticket_id", "left"
    )
    return distribution(reply_times, group_keys, "minutes", percentiles).select(
        *group_keys,
        F.col("row_count").alias("ticket_count"),
        F.col("value_count").alias("measured_count"),
        F.col("mean").alias("mean_minutes"),
        *percentiles,
    )


def sla_status_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count achieved, paused, active and breached SLA targets per organization and metric."""
    feed, responses = read_tables(spark, data_dir, "ticket_export", "ticket_responses")
    sla_metrics = SLAS.parsed(get_latest_responses(responses, SLAS.endpoint)).select(
        "ticket_id", "answer.slas.policy_metrics"
    )
    tickets = _undeleted_tickets(feed, "organization_id").join(sla_metrics, "ticket_id")
    stage = F.col("entry.stage")
    due_at = iso_instant(F.col("entry.breach_at"))
    breached_at = F.when((stage == "active") & (due_at < F.lit(now)), due_at)
    return (
        explode_with_parent(tickets, ["organization_id"], "policy_metrics", "entry")
        .groupBy("organization_id", "entry.metric")
        .agg(
            F.count("*").alias("entry_count"),
            *[
                F.count_if(stage == name).alias(name)
                for name in ("achieved", "paused", "active")
            ],
            F.count(breached_at).alias("breached"),
            F.min(breached_at).alias("oldest_breach_at"),
        )
    )


def ticket_sla_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the SLA targets embedded in each current ticket into rows; no extra API request is needed."""
    tickets = current_version(
        read_table(spark, data_dir, "ticket_export"), "slas.policy_metrics"
    )
    return flatten_structs(
        explode_with_parent(tickets, ["id"], "policy_metrics", "sla"), sep="_"
    )


def stale_ticket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets due for a metrics fetch: those with no valid metrics response, or synced after their last one."""
    feed, responses = read_tables(spark, data_dir, "ticket_export", "ticket_responses")
    valid_responses = METRICS.parsed(
        responses.filter(F.col("endpoint") == METRICS.endpoint)
    ).filter(F.col("answer").isNotNull())
    return (
        feed.groupBy(F.col("id").alias("ticket_id"))
        .agg(F.max("synced_at").alias("last_synced_at"))
        .join(
            valid_responses.groupBy("ticket_id").agg(
                F.max("fetched_at").alias("last_fetched_at")
            ),
            "ticket_id",
            "left",
        )
        .filter(
            F.col("last_fetched_at").isNull()
            | (F.col("last_fetched_at") < F.col("last_synced_at"))
        )
    )
