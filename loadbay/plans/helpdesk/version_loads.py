"""Incremental loads from a feed into a version log, for users, organizations and tickets (with a lookback window)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.strings import encode_pii, list_to_text
from loadbay.functions.times import utc, utc_date
from loadbay.operators.cleaning import nullify_sentinels, add_load_metadata
from loadbay.operators.incremental import frontier, get_new_versions
from loadbay.operators.nested import flatten_structs, stringify_nested
from loadbay.operators.versions import (
    VERSION_KEY,
    VERSION_RANK,
    filter_by_updated_at,
    distinct_versions,
    latest,
)
from loadbay.plans.replay import INCREMENTAL_RUNS, filter_before_run, replay_feed
from loadbay.session import run_concurrently
from loadbay.sinks.keyed import KeyedTable
from loadbay.sinks.run_log import LoggedJob, Run, RunLog
from loadbay.sinks.tables import LogTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table

QUARTERLY_RUNS = tuple(
    Run(run_id, utc(2023 + run_id // 4, run_id % 4 * 3 + 1, 1))
    for run_id in range(1, 7)
)


def flat_users(users: DataFrame) -> DataFrame:
    """Flatten users, encoding the email and serializing tags and photos as strings. Empty strings are preserved."""
    formatted_df = users.withColumns(
        {
            "email": encode_pii(F.col("email")),
            "tags": list_to_text(F.col("tags"), quote=True),
        }
    )
    return stringify_nested(flatten_structs(formatted_df, sep="_"))


def flat_organizations(organizations: DataFrame) -> DataFrame:
    """Flatten organizations, promoting custom fields to top-level columns.

    The contact email is encoded, arrays are serialized as strings, and empty strings become null.
    """
    expanded_df = organizations.select("*", "organization_fields.*").drop(
        "organization_fields"
    )
    serialized_arrays = {
        name: list_to_text(F.col(name), quote=True) for name in ("domain_names", "tags")
    }
    formatted_df = expanded_df.withColumns(
        {**serialized_arrays, "contact_email": encode_pii(F.col("contact_email"))}
    )
    return nullify_sentinels(
        stringify_nested(flatten_structs(formatted_df, sep="_")), [""]
    )


def ticket_states(tickets: DataFrame) -> DataFrame:
    """Select the ticket state columns, excluding free text, arrays and custom fields."""
    return tickets.select(
        "export_id",
        "id",
        "updated_at",
        "status",
        "priority",
        "organization_id",
        "assignee_id",
    )


@dataclass(frozen=True)
class VersionLoad:
    """A named job that transforms a feed with `flatten` and appends the new versions to `target`.

    Each run reads the rows updated at or after the target's high watermark minus `lookback`. Without a
    lookback window, a row that arrives after a newer one has been loaded is never picked up.
    """

    name: str
    feed: DataFrame
    target: LogTable
    flatten: Callable[[DataFrame], DataFrame]
    lookback: timedelta = timedelta(0)

    def run(self, log: RunLog, run: Run) -> None:
        """Run the load as a standalone job."""
        with log.job(self.name, run) as job:
            job.rows = self.append(job, run)

    def append(self, job: LoggedJob, run: Run) -> int:
        """Fetch, clean and load as steps of `job`, and return the number of new versions.

        No batch is added if there are no new versions. The append is atomic and includes the watermark, so reruns
        are idempotent. The watermark comes from the catalog, and only the batches that overlap the load window are
        read; none are read if the feed has not advanced.
        """
        target = self.target.tracking(*VERSION_RANK)
        with job.step("fetch") as step:
            stats = target.statistics()
            watermark = stats.high_watermark("updated_at")
            since = watermark and watermark - self.lookback
            incoming_df = filter_by_updated_at(self.feed, since)
            step.rows, feed_frontier = run_concurrently(
                target.spark, [self.feed.count, partial(frontier, incoming_df)]
            )
        with job.step("clean") as step:
            is_unchanged = not self.lookback and feed_frontier == stats.note.get(
                "frontier"
            )
            existing_df = since and target.read_since("updated_at", since)
            # Flatten first so that plaintext email addresses are never written to shuffle files.
            new_versions = get_new_versions(
                self.flatten(incoming_df.limit(0) if is_unchanged else incoming_df),
                existing_df,
                since,
            )
            is_recovered = F.coalesce(
                F.col("updated_at") < F.lit(watermark), F.lit(False)
            )
            batch = target.write(
                add_load_metadata(new_versions, run.now, recovered=is_recovered), run.id
            )
            step.rows = batch.rows
        with job.step("load") as step:
            step.rows = target.publish(
                batch if batch.rows else batch._replace(folders=[]),
                frontier=feed_frontier,
            )
        return step.rows


def follow_log(current: KeyedTable, log: LogTable) -> int:
    """Upsert a version log's new batches into a table that holds the latest version of each record."""
    state = current.state()
    log_stats = log.statistics()
    new_batches = log_stats.batches_after(state.progress.get("log_batch"))
    if new_batches == []:
        return 0

    def get_latest_versions(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return latest(incoming_df.unionByName(existing_df), ["id"], VERSION_RANK)

    return current.merge(
        log.read_batches(new_batches),
        state.version + 1,
        get_latest_versions,
        stored=True,
        log_batch=log_stats.newest,
    )


def run_loads(
    warehouse: Warehouse,
    loads: Sequence[VersionLoad],
    run: Run,
    resumed_run_ids: Sequence[int] = (),
) -> None:
    """Run the loads in order and raise the first failure. Skip loads that succeeded in any of `resumed_run_ids`."""
    run_log = RunLog(warehouse)
    run_log.run_in_order(
        {load.name: partial(load.run, run_log, run) for load in loads}, resumed_run_ids
    )


def _replay_version_load(
    spark: SparkSession,
    data_dir: str,
    feed_name: str,
    flatten: Callable[[DataFrame], DataFrame],
    runs: Sequence[Run],
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, feed_name)
    run_log = RunLog(warehouse)
    target = warehouse.log("versions")
    for run, feed_snapshot in replay_feed(read_table(spark, data_dir, feed_name), runs):
        VersionLoad(f"load_{feed_name}", feed_snapshot, target, flatten).run(
            run_log, run
        )
    return target.read()


def user_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay the user load and return its version log."""
    return _replay_version_load(
        spark, data_dir, "user_export", flat_users, runs
    ).select(
        "id",
        "updated_at",
        "export_id",
        "name",
        "email",
        "role",
        "active",
        "organization_id",
        "tags",
        "photo_file_name",
        "photo_thumbnails",
        "date_inserted",
    )


def organization_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay the organization load and return its version log."""
    return _replay_version_load(
        spark, data_dir, "organization_export", flat_organizations, runs
    ).select(
        "id",
        "updated_at",
        "export_id",
        "name",
        "account_id",
        "domain_names",
        "tags",
        "contact_email",
        "plan",
        "region",
        "date_inserted",
    )


def ticket_lookback_append(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = QUARTERLY_RUNS,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Replay a ticket load with a lookback window. `recovered` flags the late-arriving versions it picked up."""
    feed = read_table(spark, data_dir, "ticket_export")
    warehouse = Warehouse.scratch(spark, "ticket_lookback")
    run_log = RunLog(warehouse)
    target = warehouse.log("ticket_states")
    for run in runs:
        VersionLoad(
            "load_ticket_states",
            filter_before_run(feed, run),
            target,
            ticket_states,
            lookback,
        ).run(run_log, run)
    run_date = utc_date(F.col("date_inserted")).alias("run_date")
    return target.read().select(
        "id", "updated_at", "export_id", "status", run_date, "recovered"
    )


def user_load_reconciliation(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Reconcile the user log with its feed, returning versions that were 'missed' or 'redelivered' after loading."""
    loaded_df = user_incremental_load(spark, data_dir, runs).select(
        *VERSION_KEY, "export_id"
    )
    return (
        distinct_versions(read_table(spark, data_dir, "user_export"))
        .join(
            loaded_df.withColumnRenamed("export_id", "stored_export_id"),
            list(VERSION_KEY),
            "left",
        )
        .filter(~F.col("export_id").eqNullSafe(F.col("stored_export_id")))
        .withColumn(
            "finding",
            F.when(F.col("stored_export_id").isNull(), "missed").otherwise(
                "redelivered"
            ),
        )
    )
