"""Streaming ingestion of the ticket and user feeds."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.functions.strings import encode_pii
from loadbay.functions.times import iso_instant
from loadbay.operators.cleaning import redact_columns
from loadbay.operators.custom_fields import field_titles
from loadbay.operators.incremental import get_new_rows
from loadbay.operators.joins import interval_join, union_by_name
from loadbay.operators.versions import (
    VERSION_RANK,
    current_version,
    filter_by_updated_at,
    latest,
)
from loadbay.plans.helpdesk.service_levels import extract_calendar_minutes
from loadbay.plans.helpdesk.ticket_lookups import METRICS
from loadbay.plans.helpdesk.ticket_rows import (
    PARENT,
    PRIVATE_COLUMN,
    evolve_schema,
    flat_tickets,
    redacted,
    titled_column,
)
from loadbay.sinks.tables import BATCH
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.staging import stage, stage_with_metrics
from loadbay.streaming.runner import process_available_batches, read_feed_stream


def stream_tickets(
    warehouse: Warehouse, feed: DataFrame, read_fields: Callable[[], DataFrame]
) -> None:
    """Clean and deduplicate records into `streamed_tickets`, or `quarantined_tickets` if `updated_at` is invalid.

    The field table is reloaded for every batch, so a new custom field title gets a column without a restart.
    """
    tickets = warehouse.log("streamed_tickets")
    quarantine = warehouse.log("quarantined_tickets")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        titles = field_titles(read_fields())
        columns = evolve_schema(tickets, titles)
        incoming_df = stage(
            redacted(batch_df, titles, columns).dropDuplicates(["export_id"])
        )
        valid_df = filter_by_updated_at(
            get_new_rows(incoming_df, tickets.read() if batch_id else None, "export_id")
        )
        invalid_df = incoming_df.filter(iso_instant(F.col("updated_at")).isNull())
        tickets.append(flat_tickets(valid_df, columns), batch_id)
        quarantine.append(
            get_new_rows(invalid_df, quarantine.read_if_exists(), "export_id"), batch_id
        )

    tickets.create(flat_tickets(filter_by_updated_at(feed), {}).schema)
    process_available_batches(
        redact_columns(feed, [PRIVATE_COLUMN]),
        write_batch,
        warehouse,
        "streamed_tickets",
    )


def streamed_tickets(warehouse: Warehouse, field_table: DataFrame) -> DataFrame:
    """Return the main columns of the streamed tickets, plus the custom fields `tier` and `product_area`."""
    tickets = warehouse.log("streamed_tickets").read()
    titles = field_titles(field_table)
    return tickets.select(
        "export_id",
        "id",
        "updated_at",
        "synced_at",
        "status",
        "subject",
        "description",
        titled_column(tickets, titles, "Tier").alias("tier"),
        titled_column(tickets, titles, "Product Area").alias("product_area"),
        "tags",
        column(PARENT).alias("parent_id"),
    )


def ticket_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available ticket records into a ticket table and return it."""
    warehouse = Warehouse.scratch(spark, "ticket_stream")
    read_fields = partial(read_table, spark, data_dir, "ticket_fields")
    stream_tickets(
        warehouse, read_feed_stream(spark, data_dir, "ticket_export"), read_fields
    )
    return streamed_tickets(warehouse, read_fields())


def stream_users(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each user's latest version into `current_users` and return the table. Emails are encoded on read."""
    users = warehouse.keyed("current_users", ["id"])
    encoded_df = feed.drop("tags", "photo").withColumn(
        "email", encode_pii(F.col("email"))
    )

    def get_latest_users(df: DataFrame) -> DataFrame:
        return current_version(df, "name", "email", "role", "active", "organization_id")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        users.merge(
            get_latest_users(batch_df),
            batch_id,
            lambda old, new: latest(old.unionByName(new), ["id"], VERSION_RANK),
        )

    users.create(get_latest_users(encoded_df).schema)
    process_available_batches(encoded_df, merge_batch, warehouse, "current_users")
    return users.read()


def user_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the available user records into a current-user table and return it."""
    return stream_users(
        Warehouse.scratch(spark, "user_stream"),
        read_feed_stream(spark, data_dir, "user_export"),
    )


def stream_closing_metrics(
    warehouse: Warehouse,
    feed: DataFrame,
    responses: DataFrame,
    within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Left join each ticket closure to the metrics fetched up to `within` after it; return `closing_metrics`.

    A closure has a row with a null response until a match arrives, however late. Both sides are persisted in tables,
    and each batch is joined only to the stored rows in its time range, extended by `within` at both ends.
    """
    closures = warehouse.log("ticket_closings")
    fetches = warehouse.log("metrics_fetches")
    target = warehouse.keyed(
        "closing_metrics", ["export_id", "response_id"], "synced_at IS NOT NULL"
    )
    closed_df = feed.filter(F.col("status") == "closed").select(
        "export_id", F.col("id").alias("ticket_id"), "synced_at"
    )
    successful_responses = responses.filter(
        (F.col("endpoint") == METRICS.endpoint) & (F.col("status") == 200)
    )
    metrics_df = METRICS.parsed(successful_responses).select(
        "response_id",
        "ticket_id",
        "fetched_at",
        extract_calendar_minutes("resolution_minutes").alias("resolution_minutes"),
    )
    columns = [
        "export_id",
        "response_id",
        "ticket_id",
        "synced_at",
        "fetched_at",
        "resolution_minutes",
    ]

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_us = F.unix_micros(F.coalesce("synced_at", "fetched_at"))
        window_us = within // timedelta(microseconds=1)
        incoming_df, bounds = stage_with_metrics(
            batch_df,
            earliest=F.min(event_us) - window_us,
            latest=F.max(event_us) + window_us,
        )
        new_closures = (
            incoming_df.dropna(subset="export_id").select(*closed_df.columns).distinct()
        )
        closures.append(
            get_new_rows(new_closures, closures.read_if_exists(), "export_id"), batch_id
        )
        fetches.append(
            incoming_df.dropna(subset="response_id").select(*metrics_df.columns),
            batch_id,
        )

        time_range = [
            F.timestamp_micros(F.lit(bounds[key]).cast("bigint"))
            for key in ("earliest", "latest")
        ]
        candidate_closures = closures.read_with_batch().filter(
            F.col("synced_at").between(*time_range)
        )
        candidate_fetches = fetches.read().filter(
            F.col("fetched_at").between(*time_range)
        )
        join_inputs = [
            (closures.read_batch(batch_id), candidate_fetches),
            (
                candidate_closures.filter(F.col(BATCH) != str(batch_id)),
                fetches.read_batch(batch_id),
            ),
        ]
        joined_dfs = [
            interval_join(*pair, ["ticket_id"], "synced_at", "fetched_at", within)
            for pair in join_inputs
        ]
        matched_df = stage(union_by_name(joined_dfs))
        # A row with only `export_id` set is a tombstone that deletes the closure's null-response row.
        matched_ids = matched_df.select("export_id").distinct()
        unmatched_df = closures.read_batch(batch_id).join(
            matched_ids, "export_id", "left_anti"
        )
        target.upsert(
            union_by_name([matched_df, unmatched_df, matched_ids]).select(*columns),
            batch_id,
        )

    combined_df = union_by_name([closed_df, metrics_df]).select(*columns)
    target.create(combined_df.schema)
    process_available_batches(combined_df, join_batch, warehouse, "closing_metrics")
    return target.read()


def closed_ticket_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the available tickets and responses; return each closure with the metrics fetched in the next hour."""
    feed, responses = (
        read_feed_stream(spark, data_dir, name)
        for name in ("ticket_export", "ticket_responses")
    )
    return stream_closing_metrics(
        Warehouse.scratch(spark, "closing_metrics"), feed, responses
    )
