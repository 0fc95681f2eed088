"""Ticket table maintenance: merging batches into the current table and compacting the log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import iso_instant, utc, utc_date
from loadbay.operators.cleaning import exclude_value
from loadbay.operators.versions import (
    VERSION_RANK,
    current_version,
    deduplicate_versions,
)
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table, table_path


def merge_ticket_batch(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, batch_date: date
) -> None:
    """Upsert a feed batch into `merged_tickets`, and log its insert, update and delete counts in `ticket_merges`.

    Deleted tickets are kept as tombstones so that a late-arriving older row cannot restore them.
    Batch ids are increasing, but several batches may share a date. Merging a batch is idempotent.
    """
    table = warehouse.keyed("merged_tickets", ["id"])
    changes_df = current_version(batch_df, "status", "assignee_id").withColumns(
        {
            "times_applied": F.lit(1),
            "last_batch": F.lit(batch_date),
            "last_change": F.lit("insert"),
        }
    )
    table.merge(changes_df, batch_id, _classify_newer_rows)
    counts = [
        F.count_if(F.col("last_change") == change_type).alias(f"{change_type}s")
        for change_type in ("insert", "update", "delete")
    ]
    warehouse.log("ticket_merges").append(
        table.changes.read_batch(batch_id).agg(*counts), batch_id
    )


def live_tickets(warehouse: Warehouse) -> DataFrame:
    """Return the merged tickets that are not deleted."""
    return exclude_value(warehouse.read("merged_tickets"), "status", "deleted").select(
        "id",
        "updated_at",
        "export_id",
        "status",
        "assignee_id",
        "times_applied",
        "last_batch",
    )


def _classify_newer_rows(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return incoming rows newer than their ticket's stored version, labeled as insert, update or delete."""
    old, new = F.col("old"), F.col("new")

    def build_sort_key(row: Column) -> Column:
        return F.struct(*[row[name].alias(name) for name in VERSION_RANK])

    was_live = old.isNotNull() & ~old["status"].eqNullSafe("deleted")
    change_type = (
        F.when(new["status"] == "deleted", "delete")
        .when(was_live, "update")
        .otherwise("insert")
    )
    merged_row = new.withField(
        "times_applied", F.zeroifnull(old["times_applied"]) + 1
    ).withField("last_change", change_type)
    return (
        arrived.select("id", F.struct(*arrived.columns).alias("new"))
        .join(
            stored.select("id", F.struct(*arrived.columns).alias("old")), "id", "left"
        )
        .filter(build_sort_key(new) > build_sort_key(old))
        .select(merged_row.alias("applied"))
        .select("applied.*")
    )


def ticket_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a current-ticket table, in one batch per calendar quarter of `synced_at`."""
    feed_df = read_table(spark, data_dir, "ticket_export")
    warehouse = Warehouse.scratch(spark, "ticket_upsert")
    quarters = (
        feed_df.select(F.trunc(utc_date(F.col("synced_at")), "quarter"))
        .distinct()
        .collect()
    )
    for batch_id, (first_day,) in enumerate(
        sorted(quarters) or [(FULL_LOAD_RUN.now.date(),)]
    ):
        year_offset, month_index = divmod(first_day.month + 2, 12)
        start = utc(first_day.year, first_day.month, 1)
        end = utc(first_day.year + year_offset, month_index + 1, 1)
        batch_df = feed_df.filter(
            (F.col("synced_at") >= F.lit(start)) & (F.col("synced_at") < F.lit(end))
        )
        merge_ticket_batch(warehouse, batch_df, batch_id, first_day)
    return live_tickets(warehouse)


def compact_versions(log_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per version, preferring rows with follow-ups and then the most recently synced.

    A row with no parseable `updated_at` is its own version. `removed` counts the duplicates dropped for each row.
    """
    updated_at = iso_instant(F.col("updated_at"))
    keyed_df = log_df.withColumns(
        {
            "_instant": updated_at,
            "_undated": F.when(updated_at.isNull(), F.col("export_id")),
        }
    )
    order_by = [F.array_max("followup_ids").isNotNull(), "synced_at", "export_id"]
    return deduplicate_versions(
        keyed_df, ["id", "_instant", "_undated"], order_by
    ).drop("_instant", "_undated")


def compact_ticket_log(warehouse: Warehouse, table_name: str, run: Run) -> DataFrame:
    """Overwrite a raw ticket log with its deduplicated rows, and log how many rows were removed.

    Returns the retained rows with `removed`, a column present in the data files but not in the table schema.
    """
    table = warehouse.snapshot(table_name)
    with RunLog(warehouse).job(f"compact_{table_name}", run) as job, job.step(
        "remove copies"
    ) as step:
        compacted_df = table.reload_with_extras(compact_versions(table.read()))
        job.rows, step.rows = compacted_df.agg(
            F.count("*"), F.zeroifnull(F.sum("removed"))
        ).first()
    return compacted_df


def ticket_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a log seeded with the full feed; return each retained row with its count of removed duplicates."""
    warehouse = Warehouse.scratch(spark, "ticket_compaction")
    warehouse.snapshot("ticket_log").adopt(table_path(data_dir, "ticket_export"))
    compacted_df = compact_ticket_log(warehouse, "ticket_log", FULL_LOAD_RUN)
    followup_count = F.zeroifnull(F.array_size(F.array_compact("followup_ids"))).alias(
        "followup_count"
    )
    return compacted_df.select(
        "export_id",
        "id",
        "updated_at",
        "synced_at",
        "status",
        followup_count,
        "removed",
    )
