"""Streams that monitor the load jobs and their source API."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import union_by_name
from loadbay.operators.skipping import KeySet
from loadbay.plans.monitoring.runs import (
    RUN_KEY,
    first_failure,
    is_successful_final_step,
)
from loadbay.sinks.warehouse import Warehouse
from loadbay.staging import stage, stage_with_metrics
from loadbay.streaming.runner import process_available_batches, read_feed_stream

# Data skipping uses the first key column, so the execution ID comes first.
_RUN_KEY = ["job_execution_id", "job_name"]


def _stall_deadline(stalled_after: timedelta) -> Column:
    """Return the time (epoch microseconds) after which a run counts as stalled, or null if it finished or failed."""
    is_running = ~F.col("finished") & F.col("first_failure").isNull()
    return F.when(
        is_running,
        F.unix_micros("last_seen_at") + stalled_after // timedelta(microseconds=1),
    )


def detect_run_alerts(
    runs: DataFrame, stalled_after: timedelta, clock: int
) -> DataFrame:
    """Return runs that failed, finished despite a failed step, or are idle beyond `stalled_after` at `clock` (epoch micros)."""
    has_failure = F.col("first_failure").isNotNull()
    alert = (
        F.when(has_failure & F.col("finished"), "hidden_failure")
        .when(has_failure, "failed")
        .when(_stall_deadline(stalled_after) < clock, "stalled")
    )
    return runs.select(
        *RUN_KEY,
        alert.alias("alert"),
        "last_seen_at",
        F.col("first_failure.exec_timestamp").alias("first_failed_at"),
        F.col("first_failure.step_name").alias("failed_step"),
    ).dropna(subset="alert")


def _aggregate_by_run(steps: DataFrame) -> DataFrame:
    return steps.groupBy(*RUN_KEY).agg(
        F.bool_or(is_successful_final_step()).alias("finished"),
        F.max("exec_timestamp").alias("last_seen_at"),
        first_failure().alias("first_failure"),
    )


def _folded(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    agg_funcs = {"finished": F.bool_or, "last_seen_at": F.max, "first_failure": F.min}
    return (
        stored.unionByName(arrived)
        .groupBy(*RUN_KEY)
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
    )


class AlertTracker:
    """Maintains `job_alerts` incrementally, reading only the runs that are in a batch of steps or past their deadline.

    `watched_runs` stores only min and max aggregates per run, so out-of-order and duplicate steps are safe.
    `run_deadlines` holds the in-progress runs, sorted by stall deadline. The clock is the latest event time seen.
    """

    def __init__(
        self, warehouse: Warehouse, stalled_after: timedelta = timedelta(hours=1)
    ) -> None:
        self.stalled_after = stalled_after
        self.runs = warehouse.keyed("watched_runs", _RUN_KEY)
        self.deadlines = warehouse.keyed(
            "run_deadlines", ["due_at", *_RUN_KEY], "_is_pending"
        )
        self.alerts = warehouse.keyed("job_alerts", _RUN_KEY, "alert IS NOT NULL")

    def update(self, steps: DataFrame, batch_id: int) -> None:
        """Process a batch. Alerts are committed last, with the clock, so an interrupted batch is safe to replay."""
        state = self.alerts.state()
        max_event_time = F.greatest(
            F.max(F.unix_micros("last_seen_at")),
            F.lit(state.progress.get("clock", -(2**63))),
        )
        incoming_runs, metrics = stage_with_metrics(
            _aggregate_by_run(steps), clock=max_event_time
        )
        if state.has_merged(batch_id):
            return
        clock = metrics["clock"]
        self.runs.merge(incoming_runs, batch_id, _folded, stored=True)
        changed_runs = self.runs.changes.read_batch(batch_id)
        is_pending = F.col("due_at") >= clock
        deadlines = changed_runs.select(
            _stall_deadline(self.stalled_after).alias("due_at"), *_RUN_KEY
        ).filter(is_pending)
        if state.merged:
            deadlines = deadlines.unionByName(self.deadlines.read().filter(~is_pending))
        self.deadlines.upsert(deadlines.withColumn("_is_pending", is_pending), batch_id)
        alerts = (
            self._changed_alerts(batch_id, clock)
            if state.merged
            else detect_run_alerts(changed_runs, self.stalled_after, clock)
        )
        self.alerts.upsert(alerts, batch_id, clock=clock)

    def _changed_alerts(self, batch_id: int, clock: int) -> DataFrame:
        """Return new and updated alerts, plus a tombstone (null `alert`) for each cleared alert."""
        changed_keys = [
            table.changes.read_batch(batch_id).select(*_RUN_KEY)
            for table in (self.runs, self.deadlines)
        ]
        key_set = KeySet.of(union_by_name(changed_keys))
        new_alerts = stage(
            detect_run_alerts(self.runs.lookup(key_set), self.stalled_after, clock)
        )
        old_alerts = self.alerts.lookup(key_set)
        return union_by_name(
            [
                new_alerts.subtract(old_alerts),
                old_alerts.select(*RUN_KEY).subtract(new_alerts.select(*RUN_KEY)),
            ]
        )


def stream_job_alerts(
    warehouse: Warehouse,
    steps: DataFrame,
    stalled_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Process the step stream, upsert the alerts changed by each batch, and return `job_alerts`."""
    tracker = AlertTracker(warehouse, stalled_after)
    tracker.alerts.create(
        detect_run_alerts(_aggregate_by_run(steps), stalled_after, 0).schema
    )
    process_available_batches(
        steps.drop("number_of_records", "message"),
        tracker.update,
        warehouse,
        "job_alerts",
    )
    return tracker.alerts.read()


def job_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the available job steps and return the runs that have an alert."""
    return stream_job_alerts(
        Warehouse.scratch(spark, "job_alerts"),
        read_feed_stream(spark, data_dir, "job_steps"),
    )


def stream_failure_windows(
    warehouse: Warehouse,
    responses: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Upsert request counts per endpoint and sliding window into `request_windows`; return the windows with failures.

    The counts are a streaming aggregation whose state grows with the number of windows, not with request volume.
    """
    windows = warehouse.keyed("request_windows", ["endpoint", "window_start"])
    counts = (
        responses.groupBy("endpoint", F.window("fetched_at", length, slide))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~F.col("status").eqNullSafe(200)).alias("failed_count"),
            F.count_if(F.col("status") == 429).alias("throttled_count"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    windows.create(counts.schema)
    process_available_batches(
        counts, windows.upsert, warehouse, "request_windows", output_mode="update"
    )
    failure_windows = windows.read().filter(F.col("failed_count") > 0)
    return failure_windows.withColumn(
        "failure_rate", F.col("failed_count") / F.col("request_count")
    )


def lookup_failure_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the recorded responses and return the failure rate per endpoint in sliding one-hour windows."""
    return stream_failure_windows(
        Warehouse.scratch(spark, "failure_windows"),
        read_feed_stream(spark, data_dir, "ticket_responses"),
    )
