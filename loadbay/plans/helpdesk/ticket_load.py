"""Incremental ticket load and the tables derived from its version log.

The cost of a run scales with its batch size: the watermark is read from the catalog, existing rows are looked up by key
in sorted files, and a version that gains follow-ups is soft-deleted with a tombstone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.names import column
from loadbay.operators.aggregates import group_concat
from loadbay.operators.cleaning import add_load_metadata
from loadbay.operators.custom_fields import field_titles, missing_field_columns
from loadbay.operators.incremental import frontier, get_new_versions
from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.operators.skipping import KeySet
from loadbay.operators.versions import (
    VERSION_KEY,
    VERSION_RANK,
    filter_by_updated_at,
    latest,
    version_history,
)
from loadbay.plans.helpdesk.ticket_lookups import (
    METRICS,
    SIDE_CONVERSATIONS,
    LookupLoad,
    select_tickets_to_fetch,
)
from loadbay.plans.helpdesk.ticket_rows import (
    ID_LISTS,
    PARENT,
    PRIVATE_FIELD,
    evolve_schema,
    flat_tickets,
    redacted,
    titled_column,
)
from loadbay.plans.helpdesk.ticket_views import (
    CUSTOMER_VIEWS,
    DIRECTORY_TABLES,
    TRACKED_COLUMNS,
)
from loadbay.plans.helpdesk.version_loads import follow_log
from loadbay.plans.replay import INCREMENTAL_RUNS, replay_feed
from loadbay.session import compilable_code
from loadbay.sinks.corrections import SoftDeleteLog
from loadbay.sinks.keyed import KeyedTable
from loadbay.sinks.run_log import LoggedJob, Run, RunLog
from loadbay.sinks.tables import BATCH, SnapshotTable
from loadbay.sinks.views import View, refresh_views
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import literal_rows, read_tables
from loadbay.sources.lookups import RecordedService, TicketService
from loadbay.staging import stage

# Use separate target tables: the metrics load driven by sync time maintains its own watermark.
_RELATED_LOOKUPS = (
    replace(METRICS, target="loaded_ticket_metrics"),
    replace(SIDE_CONVERSATIONS, target="loaded_side_conversations"),
)


def ticket_log(warehouse: Warehouse) -> SoftDeleteLog:
    return warehouse.correctable("tickets", VERSION_KEY, marks=VERSION_RANK)


def load_tickets(
    warehouse: Warehouse,
    feed: DataFrame,
    field_table: DataFrame,
    service: TicketService | None,
    run: Run,
    views: Sequence[View] = CUSTOMER_VIEWS,
) -> None:
    """Append the ticket versions changed since the log's watermark and refresh all downstream tables.

    The append is the run's only commit point. All later steps read from the stored batch, and each run first
    finishes any batch left incomplete by an interrupted run. If `service` is None, metrics and side conversations
    are not fetched.
    """
    with compilable_code(warehouse.spark), RunLog(warehouse).job(
        "load_tickets", run
    ) as job:
        job.rows = append_tickets(warehouse, feed, field_table, service, job, run)
        refresh_ticket_tables(warehouse, service, job, run, views)


def append_tickets(
    warehouse: Warehouse,
    feed: DataFrame,
    field_table: DataFrame,
    service: TicketService | None,
    job: LoggedJob,
    run: Run,
) -> int:
    """Append changed versions and copies of their parents with backfilled follow-ups; return the row count."""
    log = ticket_log(warehouse)
    titles = _reload_field_titles(
        warehouse.snapshot("loaded_ticket_fields"), field_table, job
    )
    with job.step("columns"):
        if not log.entries.exists:
            base_schema = _flatten_with_load_metadata(
                filter_by_updated_at(feed), {}, run
            ).schema
            log.create(
                StructType([*base_schema, *missing_field_columns(base_schema, titles)])
            )
        field_columns = evolve_schema(log.entries, titles)
        log.show_columns()
    _process_pending_batches(warehouse, service, run.now, job)

    with job.step("load") as step:
        stats, step.rows = log.entries.statistics(), 0
        watermark = stats.high_watermark("updated_at")
        changed_df, backfilled_df = (
            filter_by_updated_at(
                redacted(feed, titles, field_columns), since=watermark
            ),
            None,
        )
        if (new_frontier := frontier(changed_df)) != stats.note.get("frontier"):
            overlap_df = watermark and log.entries.read_since("updated_at", watermark)
            batch_df = _flatten_with_load_metadata(
                get_new_versions(changed_df, overlap_df, watermark), field_columns, run
            )
            if watermark is not None:
                batch_df = stage(batch_df)
                backfilled_df = backfill_followups(
                    batch_df, log.read_removable(), run.now
                )
                batch_df = batch_df.unionByName(backfilled_df.drop(BATCH))
            step.rows = log.append(
                batch_df,
                run.id,
                _awaits_followups(),
                removed=backfilled_df,
                frontier=new_frontier,
            )
    return step.rows


def refresh_ticket_tables(
    warehouse: Warehouse,
    service: TicketService | None,
    job: LoggedJob,
    run: Run,
    views: Sequence[View],
) -> None:
    """Apply new batches to `ticket_current` and `ticket_history`, then refresh `views` in order.

    The views require users and organizations to be loaded; their latest versions are maintained in `user_current`
    and `organization_current`. Nothing is written if none of the three logs has new data.
    """
    _process_pending_batches(warehouse, service, run.now, job)
    if not all(map(warehouse.has, ["ticket_current", *DIRECTORY_TABLES])):
        return
    job.steps_at_once(
        {
            f"refresh {table_name}": partial(
                follow_log, warehouse.keyed(table_name, ["id"]), warehouse.log(log_name)
            )
            for log_name, table_name in DIRECTORY_TABLES.items()
        }
    )
    refresh_views(warehouse, views, job, run)


def _reload_field_titles(
    snapshot: SnapshotTable, field_table: DataFrame, job: LoggedJob
) -> dict[int, str]:
    """Reload the field table and return its titles. On failure, log it and fall back to the last snapshot, if any."""
    try:
        with job.step("fields") as step:
            step.rows = snapshot.reload(field_table)
    except Exception:
        if not snapshot.exists:
            raise
    return field_titles(snapshot.read())


def backfill_followups(
    arrived: DataFrame, candidates_df: DataFrame, now: datetime
) -> DataFrame:
    """Return copies of the candidate versions that are parents of incoming tickets, with `followup_ids` populated."""
    children_df = (
        arrived.select(column(PARENT).alias("id"), F.col("id").alias("child_id"))
        .dropna()
        .distinct()
    )
    followups_df = stage(
        group_concat(
            children_df, ["id"], ["child_id"], {"followup_ids": F.col("child_id")}
        )
    )
    parents_df = KeySet.of(followups_df.select("id")).pick(candidates_df, ["id"])
    return add_load_metadata(
        lookup_join(
            parents_df.drop("followup_ids"), followups_df, ["id"], "inner", stored=True
        ),
        now,
    )


def _flatten_with_load_metadata(
    versions_df: DataFrame, field_columns: Mapping[int, str], run: Run
) -> DataFrame:
    constants = {
        "load_run": F.lit(run.id).cast("bigint"),
        "deleted_ticket_form_id": F.lit(None).cast("bigint"),
    }
    return add_load_metadata(
        flat_tickets(versions_df, field_columns), run.now, **constants
    )


def _awaits_followups() -> Column:
    """Match closed versions without follow-ups, the only stored rows that a later run can change."""
    return F.col("status").eqNullSafe("closed") & F.col("followup_ids").isNull()


def _process_pending_batches(
    warehouse: Warehouse, service: TicketService | None, now: datetime, job: LoggedJob
) -> None:
    """Apply every stored batch not yet marked complete to the downstream tables. Each step is idempotent."""
    log = ticket_log(warehouse)
    completion_log = warehouse.log("completed_ticket_batches")
    current = warehouse.keyed("ticket_current", ["id"])
    history = warehouse.keyed("ticket_history", VERSION_KEY)
    completion_stats = completion_log.statistics()
    pending = log.entries.statistics().batches_after(completion_stats.newest)
    if pending is None:
        pending = sorted(log.entries.batches() - completion_log.batches(), key=int)
    for batch_seq, run_id in enumerate(
        map(int, pending), start=completion_stats.note.get("turns", 0)
    ):
        batch_df, run = log.added_by(run_id), Run(run_id, now)
        incoming_df = batch_df.filter(F.col("load_run") == run_id)
        lookup_steps = {
            lookup.endpoint: partial(
                LookupLoad(warehouse, lookup, service).load,
                select_tickets_to_fetch(incoming_df, lookup),
                run,
            )
            for lookup in _RELATED_LOOKUPS
            if service is not None
        }
        refresh_steps = {
            "refresh ticket_current": partial(
                _merge_current, current, batch_df, batch_seq
            ),
            "refresh ticket_history": partial(
                _extend_history, history, incoming_df, batch_seq
            ),
        }
        job.steps_at_once(lookup_steps | refresh_steps)
        completion_log.append(
            literal_rows(warehouse.spark, [(now,)], "completed_at timestamp"),
            run_id,
            turns=batch_seq + 1,
        )


def _merge_current(current: KeyedTable, batch: DataFrame, turn: int) -> int:
    """Upsert the latest version of each ticket in the batch."""
    order_by = ["updated_at", F.col("followup_ids").isNotNull()]
    return current.merge(
        batch,
        turn,
        lambda old_df, new_df: latest(new_df.unionByName(old_df), ["id"], order_by),
        stored=True,
    )


def _extend_history(history: KeyedTable, arrived: DataFrame, turn: int) -> int:
    """Upsert new versions and close the previous one's validity range. Assumes none predates a stored version."""
    versions_df = arrived.select(*VERSION_KEY, "export_id", *TRACKED_COLUMNS)
    if not turn:
        return history.upsert(version_history(versions_df, stored=True), turn)
    current_df = history.lookup(KeySet.of(arrived.select("id"))).filter("is_current")
    combined_df = union_by_name(
        [current_df.select(*versions_df.columns, "version_no"), versions_df]
    )
    return history.upsert(version_history(combined_df), turn)


def ticket_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay the ticket load and return its version log, with short aliases for the most used custom fields."""
    feed, field_table, responses_df = read_tables(
        spark, data_dir, "ticket_export", "ticket_fields", "ticket_responses"
    )
    warehouse = Warehouse.scratch(spark, "tickets")
    for run, snapshot_df in replay_feed(feed, runs):
        load_tickets(
            warehouse, snapshot_df, field_table, RecordedService(responses_df), run
        )

    log_df = ticket_log(warehouse).read()
    titles = field_titles(field_table)
    return log_df.select(
        "id",
        "updated_at",
        "export_id",
        F.col("load_run").cast("int"),
        "status",
        "organization_id",
        "subject",
        "description",
        titled_column(log_df, titles, PRIVATE_FIELD).alias("current_summary"),
        titled_column(log_df, titles, "Tier").alias("tier"),
        titled_column(log_df, titles, "Renewal Risk").alias("renewal_risk"),
        "tags",
        *ID_LISTS,
        column(PARENT).alias("parent_id"),
    )
