"""The audit tables `job_runs` and `job_steps`.

Each entry is one small JSON file, written immediately and without a Spark job, so the log stays accurate even when
the executors fail. `job_steps` has the schema that the reports in `plans.monitoring` expect.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.files import make_folder, write_text
from loadbay.functions.names import sql_literal
from loadbay.session import run_concurrently
from loadbay.sinks.warehouse import Warehouse
from loadbay.staging import staging_scope, unique_name

IN_PROGRESS = "In Progress"
SUCCESS = "Success"
FAILED = "Failed"
FIRST_STEP, LAST_STEP = "connect", "finish"

_OUTCOME_SCHEMA = "number_of_records bigint, status string, message string"
_AUDIT_TABLE_SCHEMAS = {
    "job_runs": f"job_execution_id bigint, job_name string, start_time timestamp, end_time timestamp, {_OUTCOME_SCHEMA}",
    "job_steps": f"job_execution_id bigint, job_name string, step_name string, exec_timestamp timestamp, {_OUTCOME_SCHEMA}",
}


@dataclass(frozen=True)
class Run:
    """A job run. `id` identifies the batches it appends, and `now` is the timestamp written to its rows."""

    id: int
    now: datetime


@dataclass
class Outcome:
    """The row count and message of a step or run, set by the body of its `with` block."""

    rows: int | None = None
    message: str | None = None


class RunLog:
    """Writes and reads the audit tables of one warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        for name, schema in _AUDIT_TABLE_SCHEMAS.items():
            if warehouse.spark.catalog.tableExists(warehouse.qualified(name)):
                continue
            make_folder(warehouse.spark, warehouse.folder(name))
            warehouse.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {warehouse.qualified(name)} ({schema}) "
                f"USING json LOCATION {sql_literal(warehouse.folder(name))}"
            )

    def runs(self) -> DataFrame:
        return self._read("job_runs")

    def steps(self) -> DataFrame:
        return self._read("job_steps")

    @contextmanager
    def job(self, job_name: str, run: Run) -> Iterator[LoggedJob]:
        """Log a run as in progress, then as a success or failure when the block exits.

        Exceptions propagate to the caller. Data staged in the block is cleaned up either way.
        """
        job = LoggedJob(self, {"job_execution_id": run.id, "job_name": job_name})
        entry_id = unique_name("run")
        start_fields = {**job.identity, "start_time": _utc_now_iso()}
        self.record("job_runs", entry_id, {**start_fields, "status": IN_PROGRESS})
        job.record_step(FIRST_STEP, SUCCESS, Outcome())
        try:
            with staging_scope(self.warehouse.spark):
                yield job
        except BaseException as error:
            failure = replace(_outcome_from_error(error), rows=job.rows)
            self.record(
                "job_runs",
                entry_id,
                {
                    **start_fields,
                    "end_time": _utc_now_iso(),
                    **_build_result_fields(FAILED, failure),
                },
            )
            raise
        job.record_step(LAST_STEP, SUCCESS, Outcome(job.rows))
        self.record(
            "job_runs",
            entry_id,
            {
                **start_fields,
                "end_time": _utc_now_iso(),
                **_build_result_fields(SUCCESS, Outcome(job.rows)),
            },
        )

    def run_in_order(
        self,
        jobs: Mapping[str, Callable[[], object]],
        resume_run_ids: Sequence[int] = (),
    ) -> None:
        """Run `jobs`, keyed by their logged job names, sequentially and raise on the first failure.

        Jobs that already succeeded in any of `resume_run_ids` are skipped.
        """
        completed_jobs = set()
        if resume_run_ids:
            succeeded_df = self.runs().filter(
                F.col("job_execution_id").isin(*resume_run_ids)
                & (F.col("status") == SUCCESS)
            )
            completed_jobs = {
                name for (name,) in succeeded_df.select("job_name").collect()
            }
        for name, job in jobs.items():
            if name not in completed_jobs:
                job()

    def record(self, table: str, entry_id: str, values: dict[str, object]) -> None:
        write_text(
            self.warehouse.spark,
            f"{self.warehouse.folder(table)}/{entry_id}.json",
            json.dumps(values) + "\n",
        )

    def _read(self, name: str) -> DataFrame:
        self.warehouse.spark.catalog.refreshTable(self.warehouse.qualified(name))
        return self.warehouse.read(name)


@dataclass
class LoggedJob:
    """A job run in progress. `rows` is the row count reported in its final log entry."""

    log: RunLog
    identity: dict[str, object]
    rows: int | None = None
    step_prefix: str = ""

    def part(self, name: str) -> LoggedJob:
        """Return a copy scoped to one load within this run. Its steps are logged as `<name>: <step>`."""
        return replace(self, step_prefix=f"{self.step_prefix}{name}: ")

    @contextmanager
    def step(self, name: str) -> Iterator[Outcome]:
        """Log the step's row count or failure when the block exits."""
        outcome = Outcome()
        try:
            yield outcome
        except BaseException as error:
            self.record_step(name, FAILED, _outcome_from_error(error))
            raise
        self.record_step(name, SUCCESS, outcome)

    def steps_at_once(self, steps: Mapping[str, Callable[[], int]]) -> dict[str, int]:
        """Run independent steps concurrently and return the row count from each, keyed by step name."""

        def run_step(name: str) -> int:
            with self.step(name) as outcome:
                outcome.rows = steps[name]()
            return outcome.rows

        return dict(
            zip(
                steps,
                run_concurrently(
                    self.log.warehouse.spark,
                    [partial(run_step, name) for name in steps],
                ),
            )
        )

    def record_step(self, name: str, status: str, outcome: Outcome) -> None:
        step_fields = {
            "step_name": self.step_prefix + name,
            "exec_timestamp": _utc_now_iso(),
        }
        self.log.record(
            "job_steps",
            unique_name("step"),
            {**self.identity, **step_fields, **_build_result_fields(status, outcome)},
        )


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


def _build_result_fields(status: str, outcome: Outcome) -> dict[str, object]:
    return {
        "number_of_records": outcome.rows,
        "status": status,
        "message": outcome.message,
    }


def _outcome_from_error(error: BaseException) -> Outcome:
    """Build an outcome from the error's first line, masking email-like text because Spark quotes offending values."""
    first_line = str(error).strip().partition("\n")[0]
    return Outcome(
        message=f"{type(error).__name__}: "
        + re.sub(r"\S+@\S+", "<address>", first_line)
    )
