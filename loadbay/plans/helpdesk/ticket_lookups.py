"""Loads that make one helpdesk request per ticket: metrics, SLAs and side conversations.

A run writes its responses to a landing table in one step. The reject and target tables are then populated from the
landing table, so an interrupted run never repeats its requests, and the next run finishes any pending work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.cleaning import exclude_value, add_load_metadata
from loadbay.operators.incremental import get_changed_keys, high_watermark
from loadbay.operators.joins import union_by_name
from loadbay.operators.nested import (
    explode_with_parent,
    flatten_structs,
    unpivot_metrics,
    with_parsed_json,
)
from loadbay.operators.ordered import with_global_row_number
from loadbay.operators.versions import latest
from loadbay.plans.replay import (
    FULL_LOAD_RUN,
    INCREMENTAL_RUNS,
    filter_before_run,
    replay_feed,
)
from loadbay.session import run_concurrently
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.tables import BATCH, LogTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables
from loadbay.sources.lookups import RecordedService, TicketService
from loadbay.sources.schemas import (
    METRICS_RESPONSE_SCHEMA,
    SIDE_CONVERSATIONS_RESPONSE_SCHEMA,
    SLAS_RESPONSE_SCHEMA,
)

REJECTS = "failed_lookups"
_WATERMARK_COLUMN = "max_ticket_sync"
_REJECT_COLUMNS = """
    ticket_id bigint, endpoint string, run_id bigint, reason string, status int, failed_at timestamp,
    date_inserted timestamp
"""

# Ticket duration metrics; each is measured in both calendar and business time.
DURATIONS = ("reply_minutes", "resolution_minutes", "wait_minutes")
CLOCKS = ("calendar", "business")


@dataclass(frozen=True)
class Lookup:
    """An endpoint, its response `schema` and payload key (`member`), and the `rows` transform for its `target` table."""

    endpoint: str
    member: str
    schema: str
    target: str
    rows: Callable[[DataFrame], DataFrame]

    def parsed(self, answers: DataFrame) -> DataFrame:
        """Parse the payload into `answer`; null unless the status is 200 and the body is JSON matching the schema."""
        success_body = F.when(F.col("status") == 200, F.col("body"))
        return with_parsed_json(
            answers, "answer", success_body, self.schema
        ).withColumn("answer", F.col("answer")[self.member])


def _non_response_columns(answers: DataFrame) -> list[str]:
    return [name for name in answers.columns if name != "answer"]


def metric_rows(answers: DataFrame) -> DataFrame:
    """Unpivot metrics into a calendar row and a business row per ticket, repeating the counts on each."""
    metrics_df = answers.select(*_non_response_columns(answers), "answer.*")
    return unpivot_metrics(metrics_df, CLOCKS).withColumns(
        {name: F.col(name).try_cast("int") for name in DURATIONS}
    )


def side_conversation_rows(answers: DataFrame) -> DataFrame:
    """Explode responses into one row per conversation, with its participants as a JSON string."""
    parent_columns = _non_response_columns(answers)
    return (
        explode_with_parent(answers, parent_columns, "answer", "conversation")
        .select(*parent_columns, "pos", "conversation.*")
        .withColumnRenamed("id", "conversation_id")
        .withColumn("participant_count", F.json_array_length("participants"))
    )


def sla_rows(answers: DataFrame) -> DataFrame:
    """Return one flattened row per policy metric; `type` is the batch row number by ticket and array position."""
    metrics_df = explode_with_parent(
        answers,
        _non_response_columns(answers),
        "answer.slas.policy_metrics",
        "slas_policy_metrics",
    )
    numbered_df = with_global_row_number(
        flatten_structs(metrics_df, sep="_"), ["ticket_id", "pos"]
    )
    return numbered_df.drop("pos").withColumnRenamed("ticket_id", "id")


METRICS = Lookup(
    "metrics", "ticket_metric", METRICS_RESPONSE_SCHEMA, "ticket_metrics", metric_rows
)
SLAS = Lookup("slas", "ticket", SLAS_RESPONSE_SCHEMA, "ticket_slas", sla_rows)
SIDE_CONVERSATIONS = Lookup(
    "side_conversations",
    "side_conversations",
    SIDE_CONVERSATIONS_RESPONSE_SCHEMA,
    "side_conversations",
    side_conversation_rows,
)


@dataclass(frozen=True)
class LookupLoad:
    """Loader for the landing, reject and target tables of one lookup in a warehouse."""

    warehouse: Warehouse
    lookup: Lookup
    service: TicketService

    def __post_init__(self) -> None:
        self.rejects.create(_REJECT_COLUMNS)

    @property
    def landing(self) -> LogTable:
        return self.warehouse.log(f"{self.lookup.target}_answers", section="failed")

    @property
    def rejects(self) -> LogTable:
        return self.warehouse.log(REJECTS)

    @property
    def target(self) -> LogTable:
        return self.warehouse.log(self.lookup.target)

    def load(self, tickets: DataFrame, run: Run, **metadata: object) -> int:
        """Fetch responses and append them to the target; return the number of rows appended."""
        self.fetch(tickets, run, **metadata)
        return self.append_landed()

    def fetch(self, tickets: DataFrame, run: Run, **metadata: object) -> int:
        """Fetch one response per distinct `ticket_id` into the landing table, unless this run already did."""
        if self.rejects.has_batch(self._reject_batch(run.id)):
            return 0
        reason = (
            F.when(F.col("fetched_at").isNull(), "no_answer")
            .when(~F.col("status").eqNullSafe(200), "bad_status")
            .when(F.col("answer").isNull(), "bad_body")
        )
        responses_df = self.lookup.parsed(
            self.service.answers(tickets, self.lookup.endpoint)
        )
        flagged_df = responses_df.withColumns(
            {
                "reason": reason,
                "failed": reason.isNotNull().cast("int"),
                "load_run": F.lit(run.id).cast("bigint"),
            }
        )
        return self.landing.append(
            add_load_metadata(flagged_df.drop("answer"), run.now, **metadata),
            run.id,
            last_run=run.id,
        )

    def set_failures_aside(self) -> int:
        """Move failed requests from the landing table to the reject table so they can be retried."""
        moved_count = 0
        for partition in (
            self.landing.partitions(failed=1) if self.landing.exists else []
        ):
            failures_df = to_dead_letter_rows(
                self.landing.read_batch(partition[BATCH]).filter("failed = 1"),
                self.lookup.endpoint,
            )
            moved_count += self.rejects.append(
                failures_df, self._reject_batch(partition[BATCH])
            )
            self.landing.drop_partitions([partition])
        return moved_count

    def append_landed(self) -> int:
        """Append pending batches to the target and move failures to the reject table; return the appended row count."""
        append_task = partial(self._append_in_order, self._pending_batches())
        return run_concurrently(
            self.warehouse.spark, [append_task, self.set_failures_aside]
        )[0]

    def _pending_batches(self) -> list[str]:
        """Return batches with valid responses not yet in the target, with recent ones last and in landing order.

        The target checkpoints the last batch it loaded. A full listing is needed only if that batch is not recent.
        """
        if not self.landing.exists:
            return []
        landing_stats = self.landing.statistics()
        new_batches = landing_stats.batches_after(
            self.target.statistics().note.get("landed_batch")
        )
        if new_batches is not None:
            return [
                batch
                for batch in new_batches
                if self.landing.partitions(**{BATCH: batch, "failed": 0})
            ]
        batch_order = {
            batch.name: index for index, batch in enumerate(landing_stats.recent)
        }
        valid_batches = {
            partition[BATCH] for partition in self.landing.partitions(failed=0)
        }
        return sorted(
            valid_batches - self.target.batches(),
            key=lambda batch: (batch_order.get(batch, -1), batch),
        )

    def _append_in_order(self, batches: Sequence[str]) -> int:
        row_count = 0
        for batch in batches:
            responses_df = self.lookup.parsed(
                self.landing.read_batch(batch).filter("failed = 0")
            )
            rows_df = self.lookup.rows(
                responses_df.drop("status", "body", "fetched_at", "reason", "failed")
            )
            row_count += self.target.tracking(
                *{_WATERMARK_COLUMN} & set(rows_df.columns)
            ).append(rows_df, batch, landed_batch=batch)
        return row_count

    def open_failures(self) -> DataFrame:
        """Return the latest failure for each ticket that has had no valid response since."""
        failures_df = (
            self.rejects.read_with_batch()
            .filter(F.col(BATCH).startswith(self._reject_batch("")))
            .drop(BATCH)
        )
        successes_df = (
            self.landing.read()
            .filter("failed = 0")
            .select("ticket_id", "date_inserted")
        )
        latest_df = latest(
            union_by_name([failures_df, successes_df]),
            ["ticket_id"],
            ["date_inserted", F.col("reason").isNull()],
        )
        return latest_df.dropna(subset="reason")

    def read(self) -> DataFrame:
        """Read the target table, or return an empty DataFrame with its columns if there is no valid response yet."""
        if self.target.exists:
            return self.target.read()
        return self.lookup.rows(
            self.lookup.parsed(self.landing.read().filter(F.lit(False)))
        )

    def _reject_batch(self, run_id: object) -> str:
        return f"{self.lookup.target}-{run_id}"


def to_dead_letter_rows(failures_df: DataFrame, endpoint: str) -> DataFrame:
    """Map failed requests from the landing table to the reject table's schema."""
    return failures_df.select(
        "ticket_id",
        F.lit(endpoint).alias("endpoint"),
        F.col("load_run").alias("run_id"),
        "reason",
        "status",
        F.col("fetched_at").alias("failed_at"),
        "date_inserted",
    )


def select_tickets_to_fetch(tickets: DataFrame, lookup: Lookup) -> DataFrame:
    """Select each `ticket_id` to request. Side conversation lookups skip deleted tickets, which have none."""
    eligible_df = (
        exclude_value(tickets, "status", "deleted")
        if lookup.endpoint == SIDE_CONVERSATIONS.endpoint
        else tickets
    )
    return eligible_df.select(F.col("id").alias("ticket_id"))


def load_changed_tickets(loader: LookupLoad, feed_df: DataFrame, run: Run) -> None:
    """Look up tickets synced since the target's watermark, and record the feed's max sync time as the new watermark."""
    with RunLog(loader.warehouse).job(f"load_{loader.lookup.endpoint}", run) as job:
        with job.step("resume") as step:
            step.rows = loader.append_landed()
        with job.step("fetch") as step:
            watermark = (
                loader.target.tracking(_WATERMARK_COLUMN)
                .statistics()
                .high_watermark(_WATERMARK_COLUMN)
            )
            new_watermark = high_watermark(feed_df, "synced_at")
            changed_df = get_changed_keys(
                feed_df, "id", "synced_at", watermark, new_watermark
            ).toDF("ticket_id")
            step.rows = loader.fetch(
                changed_df, run, max_ticket_sync=F.lit(new_watermark).cast("timestamp")
            )
        with job.step("load") as step:
            job.rows = step.rows = loader.append_landed()


def retry_failed_lookups(loader: LookupLoad, run: Run) -> None:
    """Retry all unresolved failures and append the valid responses without advancing the target's watermark."""
    with RunLog(loader.warehouse).job(
        f"retry_{loader.lookup.endpoint}", run
    ) as job, job.step("load") as step:
        loader.set_failures_aside()
        job.rows = step.rows = loader.load(loader.open_failures(), run)


def load_side_conversations(
    warehouse: Warehouse, feed_df: DataFrame, service: TicketService, run: Run
) -> DataFrame:
    """Append side conversations for every non-deleted ticket with no valid response yet; return the target table."""
    loader = LookupLoad(warehouse, SIDE_CONVERSATIONS, service)
    with RunLog(warehouse).job("load_side_conversations", run) as job:
        with job.step("fetch") as step:
            tickets_df = select_tickets_to_fetch(feed_df, SIDE_CONVERSATIONS).distinct()
            if loader.landing.exists:
                tickets_df = tickets_df.join(
                    loader.landing.read().filter("failed = 0"), "ticket_id", "left_anti"
                )
            step.rows = loader.fetch(tickets_df, run)
        with job.step("load") as step:
            job.rows = step.rows = loader.append_landed()
    return loader.read()


def ticket_side_conversations_load(
    spark: SparkSession, data_dir: str, run: Run = FULL_LOAD_RUN
) -> DataFrame:
    """Load the side conversations of all non-deleted tickets from the recorded responses."""
    feed_df, responses_df = read_tables(
        spark, data_dir, "ticket_export", "ticket_responses"
    )
    conversations_df = load_side_conversations(
        Warehouse.scratch(spark, "side_conversations"),
        feed_df,
        RecordedService(responses_df),
        run,
    )
    return conversations_df.select(
        "ticket_id",
        "pos",
        "conversation_id",
        "subject",
        "state",
        "created_at",
        "participants",
        "participant_count",
        "date_inserted",
    )


def _replay_lookups(
    spark: SparkSession, data_dir: str, lookup: Lookup, runs: Sequence[Run]
) -> DataFrame:
    feed_df, responses_df = read_tables(
        spark, data_dir, "ticket_export", "ticket_responses"
    )
    loader = LookupLoad(
        Warehouse.scratch(spark, lookup.target), lookup, RecordedService(responses_df)
    )
    for run, snapshot_df in replay_feed(feed_df, runs):
        load_changed_tickets(loader, snapshot_df, run)
    return loader.read().withColumn("load_run", F.col("load_run").cast("int"))


def ticket_metrics_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay the metrics load, returning a calendar and a business row per ticket synced since the previous run."""
    return _replay_lookups(spark, data_dir, METRICS, runs).select(
        "load_run",
        "ticket_id",
        "type",
        "replies",
        "reopens",
        *DURATIONS,
        "max_ticket_sync",
    )


def ticket_sla_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Replay the SLA load, returning the numbered policy metrics of each ticket synced since the previous run."""
    slas_df = _replay_lookups(spark, data_dir, SLAS, runs)
    metric_columns = [
        name for name in slas_df.columns if name.startswith("slas_policy_metrics_")
    ]
    return slas_df.select("load_run", "type", "id", *metric_columns, "max_ticket_sync")


def failed_lookup_log(
    spark: SparkSession, data_dir: str, run: Run = FULL_LOAD_RUN
) -> DataFrame:
    """Call all three endpoints for every eligible ticket, land the valid responses, and return the reject table."""
    feed_df, responses_df = read_tables(
        spark, data_dir, "ticket_export", "ticket_responses"
    )
    warehouse = Warehouse.scratch(spark, "lookups")
    loaders = [
        LookupLoad(warehouse, lookup, RecordedService(responses_df))
        for lookup in (METRICS, SLAS, SIDE_CONVERSATIONS)
    ]

    def fetch_and_reject_failures(loader: LookupLoad) -> None:
        loader.fetch(select_tickets_to_fetch(feed_df, loader.lookup), run)
        loader.set_failures_aside()

    run_concurrently(
        spark, [partial(fetch_and_reject_failures, loader) for loader in loaders]
    )
    return warehouse.log(REJECTS).read().drop("date_inserted")


def failed_lookup_retry(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = INCREMENTAL_RUNS
) -> DataFrame:
    """Return the metrics requests that failed in the first load, and whether each succeeded on retry."""
    feed_df, responses_df = read_tables(
        spark, data_dir, "ticket_export", "ticket_responses"
    )
    warehouse, (first_run, retry_run) = Warehouse.scratch(spark, "lookup_retry"), runs
    first_run_service = RecordedService(
        filter_before_run(responses_df, first_run, "fetched_at")
    )
    load_changed_tickets(
        LookupLoad(warehouse, METRICS, first_run_service),
        filter_before_run(feed_df, first_run),
        first_run,
    )
    loader = LookupLoad(warehouse, METRICS, RecordedService(responses_df))
    retry_failed_lookups(loader, retry_run)
    return (
        loader.rejects.read()
        .filter(F.col("run_id") == first_run.id)
        .select("ticket_id", F.col("reason").alias("first_reason"))
        .join(
            loader.open_failures().select(
                "ticket_id", F.col("reason").alias("open_reason")
            ),
            "ticket_id",
            "left",
        )
        .withColumn("recovered", F.col("open_reason").isNull())
    )
