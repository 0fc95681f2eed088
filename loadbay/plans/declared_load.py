"""Load raw JSON responses against a declared schema, so that no key or record is silently dropped."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import utc_month
from loadbay.operators.incremental import get_new_rows
from loadbay.operators.joins import union_by_name
from loadbay.operators.nested import flatten_structs, stringify_nested
from loadbay.plans.replay import INCREMENTAL_RUNS
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.tables import LogTable, SchemaMismatchError
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.sources.layouts import RecordSchema
from loadbay.staging import stage_with_metrics, unique_name

_MINUTES = "struct<calendar bigint, business bigint>"
FIRST_METRICS_LAYOUT = RecordSchema(
    "ticket_metric",
    "id bigint, ticket_id bigint, replies bigint, reopens bigint, "
    f"reply_minutes {_MINUTES}, resolution_minutes {_MINUTES}, wait_minutes {_MINUTES}",
)
EXTENDED_METRICS_LAYOUT = RecordSchema(
    "ticket_metric", f"{FIRST_METRICS_LAYOUT.fields}, handoffs bigint"
)

_MAX_KEYS_IN_MESSAGE = 10


class RejectedBatchesError(SchemaMismatchError):
    """Raised when some batches contain keys not declared in the schema. All other batches were loaded."""


def batch_month() -> Column:
    """Return a response's batch key: the UTC month in which it was fetched, as `yyyy-MM`."""
    return F.coalesce(
        F.substring_index(utc_month(F.col("fetched_at")).cast("string"), "-", 2),
        F.lit("undated"),
    )


@dataclass(frozen=True)
class DeclaredLoad:
    """Load responses with `fetched_at`, `status`, `body` and a unique, non-null `answer_id` column into four logs:

    - `<target>`: valid records, flattened. A newly declared key adds a column that is null in existing rows.
    - `<target>_quarantine`: records with type mismatches, with their raw JSON and the invalid field paths.
    - `<target>_refusals`: the locations and validation errors, but not the values, of records in rejected batches.
    - `<target>_empty_answers`: responses with status 200 that contain no records.
    """

    warehouse: Warehouse
    target: str
    layout: RecordSchema
    answer_id: str

    def run(self, responses: DataFrame, run: Run) -> None:
        """Load every month that has no undeclared keys, then raise if any month was rejected.

        Each body is parsed in a single pass. Responses can be reprocessed without creating duplicate records.
        """
        successful_df = responses.filter(F.col("status") == 200).select(
            F.lit(run.id).cast("bigint").alias("load_run"),
            batch_month().alias("batch_month"),
            self.answer_id,
            "body",
        )
        lineage_cols = ["load_run", "batch_month", self.answer_id, "record_pos"]
        with RunLog(self.warehouse).job("load_declared", run) as job:
            with job.step("judge") as step:
                rejected_months = F.collect_set(
                    F.when(F.size("undeclared") > 0, F.col("batch_month"))
                )
                validated_df, metrics = stage_with_metrics(
                    self.layout.judge(successful_df),
                    refused=rejected_months,
                    records=F.count("record_pos"),
                )
                step.rows = metrics["records"]
            is_record = F.col("record_pos").isNotNull()
            is_rejected = F.col("batch_month").isin(list(metrics["refused"]))
            rejected_df = validated_df.filter(is_record & is_rejected)
            accepted_df = validated_df.filter(is_record & ~is_rejected)
            valid_df = accepted_df.filter(F.size("mistyped") == 0).select(
                *lineage_cols, "record.*"
            )
            quarantine_df = accepted_df.filter(F.size("mistyped") > 0).select(
                *lineage_cols, "mistyped", "record_text"
            )
            empty_responses_df = validated_df.filter(~is_record).select(
                lineage_cols[:-1]
            )
            rejection_report_df = rejected_df.drop("record", "record_text")
            batch_id = unique_name(f"run{run.id}")
            steps = {
                "load": partial(
                    self._append_once,
                    self.log(),
                    stringify_nested(flatten_structs(valid_df, "_")),
                    batch_id,
                ),
                "quarantine": partial(
                    self._append_once, self.log("quarantine"), quarantine_df, batch_id
                ),
                "report empty answers": partial(
                    self._append_once,
                    self.log("empty_answers"),
                    empty_responses_df,
                    batch_id,
                ),
                "report refusals": partial(
                    self.log("refusals").append, rejection_report_df, batch_id
                ),
            }
            job.rows = job.steps_at_once(steps)["load"]
            if metrics["refused"]:
                raise RejectedBatchesError(
                    f"{', '.join(sorted(metrics['refused']))} refused: {_format_undeclared_keys(rejected_df)}"
                )

    def log(self, report: str | None = None) -> LogTable:
        """Return the target table, or `<target>_<report>` if `report` is given."""
        return self.warehouse.log(f"{self.target}_{report}" if report else self.target)

    def refused_in(self, responses: DataFrame, run: Run) -> DataFrame:
        """Return the responses from the months that `run` rejected."""
        months_df = (
            self.log("refusals")
            .read()
            .filter(F.col("load_run") == run.id)
            .select("batch_month")
            .distinct()
        )
        return responses.filter(
            batch_month().isin([month for (month,) in months_df.collect()])
        )

    def _append_once(self, table: LogTable, df: DataFrame, batch_id: str) -> int:
        existing_df = table.read_if_exists()
        if existing_df is not None:
            table.add_columns(
                [
                    field
                    for field in df.schema.toNullable()
                    if field.name not in existing_df.columns
                ]
            )
        extra_keys = ["record_pos"] if "record_pos" in df.columns else []
        return table.append(
            get_new_rows(df, existing_df, self.answer_id, *extra_keys), batch_id
        )


def _format_undeclared_keys(rejected_df: DataFrame) -> str:
    """Format the most frequent undeclared keys for an error message. `<target>_refusals` has the full list."""
    key_counts = (
        rejected_df.select(F.explode("undeclared").alias("key"))
        .groupBy("key")
        .count()
        .orderBy(F.desc("count"), "key")
    )
    return f"the layout lacks keys such as {', '.join(repr(key) for key, _ in key_counts.take(_MAX_KEYS_IN_MESSAGE))}"


def declared_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticket metrics, retry rejected months with an extended schema, and return each record's outcome per run."""
    responses = read_table(spark, data_dir, "ticket_responses").filter(
        F.col("endpoint") == "metrics"
    )
    warehouse, (first_run, second_run) = (
        Warehouse.scratch(spark, "declared"),
        INCREMENTAL_RUNS,
    )
    initial_load, extended_load = (
        DeclaredLoad(warehouse, "metrics", schema, "response_id")
        for schema in (FIRST_METRICS_LAYOUT, EXTENDED_METRICS_LAYOUT)
    )
    with suppress(RejectedBatchesError):
        initial_load.run(responses, first_run)
    with suppress(RejectedBatchesError):
        extended_load.run(initial_load.refused_in(responses, first_run), second_run)

    logs = {
        "loaded": extended_load.log(),
        "quarantined": extended_load.log("quarantine"),
        "refused": extended_load.log("refusals"),
    }
    outcomes_df = union_by_name(
        [
            log.read().withColumn("outcome", F.lit(outcome))
            for outcome, log in logs.items()
        ]
    )
    invalid_paths = F.array_sort(
        F.flatten(F.array_compact(F.array("undeclared", "mistyped")))
    )
    duration_cols = [
        f"{metric}_minutes_{clock}"
        for metric in ("reply", "resolution", "wait")
        for clock in ("calendar", "business")
    ]
    return outcomes_df.select(
        F.col("load_run").cast("int"),
        "response_id",
        "outcome",
        F.when(F.size(invalid_paths) > 0, F.array_join(invalid_paths, ",")).alias(
            "problem_keys"
        ),
        "id",
        "replies",
        "reopens",
        *duration_cols,
        "handoffs",
    )
