"""Reports on a step log, such as the one written by `RunLog`. A run is keyed by job name and execution id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.aggregates import distribution
from loadbay.operators.ordered import (
    with_window_columns,
    previous,
    row_number,
    running_sum,
    with_recent_values,
)
from loadbay.sinks.run_log import FAILED, IN_PROGRESS, LAST_STEP, SUCCESS
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table

RUN_KEY = ["job_name", "job_execution_id"]


def is_failed_step() -> Column:
    return F.col("status") == FAILED


def is_successful_final_step() -> Column:
    return (F.col("step_name") == LAST_STEP) & (F.col("status") == SUCCESS)


def first_failure() -> Column:
    """Aggregate a run's steps to the timestamp and name of its earliest failed step, breaking ties by name."""
    return F.min(F.when(is_failed_step(), F.struct("exec_timestamp", "step_name")))


def _run_status() -> Column:
    """Aggregate a run's steps to its status. A successful final step takes precedence over any failed step."""
    return (
        F.when(F.bool_or(is_successful_final_step()), SUCCESS)
        .when(F.bool_or(is_failed_step()), FAILED)
        .otherwise(IN_PROGRESS)
    )


def run_summary(steps: DataFrame) -> DataFrame:
    """Return each run's status, start and end time, record count and first failure, ignoring duplicate rows."""
    return (
        steps.distinct()
        .groupBy(*RUN_KEY)
        .agg(
            _run_status().alias("status"),
            F.min("exec_timestamp").alias("start_time"),
            F.when(_run_status() != IN_PROGRESS, F.max("exec_timestamp")).alias(
                "end_time"
            ),
            F.max(F.when(is_successful_final_step(), F.col("number_of_records"))).alias(
                "number_of_records"
            ),
            F.count("*").alias("step_count"),
            F.count_if(is_failed_step()).alias("failed_count"),
            first_failure()["step_name"].alias("first_failed_step"),
        )
    )


def summarize_job_health(steps: DataFrame) -> DataFrame:
    """Return each job's latest run, last success and longest failure streak, ordering runs by execution id."""
    is_failed = F.col("state") == FAILED
    is_success = F.col("state") == SUCCESS
    runs = steps.groupBy(*RUN_KEY).agg(_run_status().alias("state"))
    # Gaps and islands: consecutive failures share the same running count of non-failed runs.
    numbered_runs = with_window_columns(
        runs,
        ["job_name"],
        ["job_execution_id"],
        place=row_number(),
        streak=running_sum((~is_failed).cast("int")),
    )
    run = F.struct("job_execution_id", "place", "state")
    streaks = numbered_runs.groupBy("job_name", "streak").agg(
        F.count_if(is_failed).alias("failures"),
        F.max(run).alias("latest"),
        F.max(F.when(is_success, run)).alias("success"),
    )
    latest_run = F.max("latest")
    last_success = F.max("success")
    return streaks.groupBy("job_name").agg(
        latest_run["place"].alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        latest_run["job_execution_id"].alias("latest_run_id"),
        latest_run["state"].alias("latest_status"),
        last_success["job_execution_id"].alias("last_success_id"),
        (latest_run["place"] - F.zeroifnull(last_success["place"])).alias(
            "runs_since_success"
        ),
        F.max("failures").alias("longest_failure_streak"),
    )


def summarize_step_durations(steps: DataFrame) -> DataFrame:
    """Return execution and failure counts and the median, p95 and maximum duration per job and step."""
    run_steps = steps.groupBy(*RUN_KEY, "step_name").agg(
        F.unix_micros(F.max("exec_timestamp")).alias("ended"),
        F.bool_or(is_failed_step()).cast("int").alias("failed"),
    )
    intervals = with_window_columns(
        run_steps, RUN_KEY, ["ended", "step_name"], began=previous(F.col("ended"))
    )
    keys = ["job_name", "step_name"]
    percentiles = {"median_micros": 0.5, "p95_micros": 0.95}
    durations = intervals.withColumn("micros", F.col("ended") - F.col("began"))
    return distribution(
        durations, keys, "micros", percentiles, failed_count=F.col("failed")
    ).select(
        *keys,
        F.col("row_count").alias("step_count"),
        "failed_count",
        F.col("value_count").alias("timed_count"),
        *percentiles,
        F.col("max").alias("max_micros"),
    )


def find_overlapping_runs(steps: DataFrame) -> DataFrame:
    """Return the runs that overlap other runs of the same job, endpoints included, with their overlap counts.

    A sweep line avoids a self-join: a run overlaps all other runs that started by its end, minus those that
    ended before its start.
    """
    runs = steps.groupBy(*RUN_KEY).agg(
        F.min("exec_timestamp").alias("start_time"),
        F.max("exec_timestamp").alias("end_time"),
    )
    is_end = F.col("is_end")
    events = runs.select(
        *RUN_KEY, F.posexplode(F.array("start_time", "end_time")).alias("is_end", "at")
    )
    running_counts = with_window_columns(
        events,
        ["job_name"],
        ["at", "is_end", "job_execution_id"],
        begun=running_sum(1 - is_end),
        over=running_sum(is_end),
    )
    return (
        running_counts.groupBy(*RUN_KEY)
        .agg(
            F.min("at").alias("start_time"),
            F.max("at").alias("end_time"),
            (
                F.sum(F.when(is_end == 1, F.col("begun")).otherwise(-F.col("over"))) - 1
            ).alias("overlap_count"),
        )
        .filter(F.col("overlap_count") > 0)
    )


def detect_volume_anomalies(
    steps: DataFrame, window_size: int = 9, factor: int = 3
) -> DataFrame:
    """Return successful runs whose record count is more than `factor` times above or below the job's rolling median."""
    final_steps = steps.filter(is_successful_final_step()).dropna(
        subset="number_of_records"
    )
    runs = final_steps.groupBy(*RUN_KEY).agg(
        F.max("number_of_records").alias("number_of_records")
    )
    volume, baseline = (
        F.col(name).cast("decimal(19,0)")
        for name in ("number_of_records", "usual_records")
    )
    return (
        with_recent_values(
            runs,
            ["job_name"],
            ["job_execution_id"],
            "number_of_records",
            window_size,
            "recent",
        )
        .filter(F.size("recent") == window_size)
        .withColumn(
            "usual_records", F.get(F.sort_array("recent"), (window_size - 1) // 2)
        )
        .withColumn(
            "direction",
            F.when(volume > baseline * factor, "high").when(
                volume * factor < baseline, "low"
            ),
        )
        .dropna(subset="direction")
        .drop("recent")
    )


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the run summary table and return its contents."""
    table = Warehouse.scratch(spark, "run_summary").snapshot("run_summary")
    table.replace(run_summary(read_table(spark, data_dir, "job_steps")))
    return table.read()


def job_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's latest run, last success and longest failure streak."""
    return summarize_job_health(read_table(spark, data_dir, "job_steps"))


def job_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report step durations and failure counts per job to identify slow or flaky steps."""
    return summarize_step_durations(read_table(spark, data_dir, "job_steps"))


def job_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report concurrent runs of the same job, which may have loaded the same rows."""
    return find_overlapping_runs(read_table(spark, data_dir, "job_steps"))


def job_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful loads with unusually high or low row counts."""
    return detect_volume_anomalies(read_table(spark, data_dir, "job_steps"))
