"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loadbay.session import BROADCAST_BYTES, HOT_KEY_ROWS, SHORT_LISTING_PAGES
from loadbay.sinks.keyed import BUCKET_ROWS
from loadbay.sinks.tables import VERSION_SUFFIX
from loadbay.staging import unique_name

# Lower the thresholds so a few rows trigger the hot-key, large-dimension, long-listing and full-bucket code paths.
LOW_THRESHOLD_SETTINGS = {
    HOT_KEY_ROWS.setting: 3,
    BROADCAST_BYTES.setting: 256,
    SHORT_LISTING_PAGES.setting: 2,
    BUCKET_ROWS.setting: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write rows as Parquet using the raw table schemas and return the folder path. Omitted columns are null."""
    for name, records in tables.items():
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL from the query's companion `_sql` module, or None if there is none."""
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _plain(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting arrays and structs to tuples and timestamps to UTC."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return [_plain(row) for row in zip(*[column.to_pylist() for column in columns])]


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicate counts, in any order. Floats are compared with a tolerance."""
    got = Counter(rows(actual))
    want = Counter(map(_plain, expected))

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    extra, missing = (
        sorted(diff.elements(), key=non_float_key) for diff in (got - want, want - got)
    )
    unequal = [
        pair
        for pair in zip(extra, missing)
        if len(pair[0]) != len(pair[1]) or not all(map(is_close, *pair))
    ]
    assert (
        len(extra) == len(missing) and not unequal
    ), f"unexpected {extra[:3]}, missing {missing[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as running `sql` in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert_rows(actual, rows(expected))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class Work:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_written: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Work]:
    """Aggregate task metrics for the Spark jobs started in the block. The totals are populated on exit."""
    context = spark.sparkContext
    tag = unique_name("measured")
    totals = Work()
    context.addJobTag(tag)
    try:
        yield totals
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Ignore stages that are no longer tracked: Spark evicts skipped stages first, and they did no work.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
        totals.rows_read += metrics.inputRecords()
        totals.rows_written += metrics.outputRecords()
        totals.rows_shuffled += metrics.shuffleWriteRecords()
        totals.bytes_written += metrics.outputBytes()


class Stopped(RuntimeError):
    """Raised to simulate the process being killed."""


_crash_predicate: ContextVar[Callable[[str], object]] = ContextVar(
    "stops_at", default=lambda statement: False
)


@contextmanager
def stoppable_tables() -> Iterator[None]:
    """Enable crash injection, scoped to the thread that requests the crash and the micro-batches it starts."""
    original_sql = SparkSession.sql
    original_foreach_batch = DataStreamWriter.foreachBatch

    def run_sql_or_crash(
        self: SparkSession, statement: str, *args: object, **kwargs: object
    ) -> DataFrame:
        if _crash_predicate.get()(statement):
            raise Stopped("stopped on purpose")
        return original_sql(self, statement, *args, **kwargs)

    def foreach_batch_with_context(
        self: DataStreamWriter, handler: Callable
    ) -> DataStreamWriter:
        return original_foreach_batch(self, partial(copy_context().run, handler))

    with (
        patch.object(SparkSession, "sql", run_sql_or_crash),
        patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_context),
    ):
        yield


@contextmanager
def _crash_when(is_last: Callable[[str], object]) -> Iterator[None]:
    token = _crash_predicate.set(is_last)
    try:
        yield
    finally:
        _crash_predicate.reset(token)


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject a crash just before the block publishes new rows to `table`, and assert that it is raised."""
    publish_pattern = re.compile(
        rf"(ALTER|CREATE) \w+ \S+\.`{table}({VERSION_SUFFIX})?` ([^(].*LOCATION|AS TABLE)"
    )
    with _crash_when(publish_pattern.match), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def crash_at_each_catalog_change(action: Callable[[], object]) -> Iterator[int]:
    """Rerun `action`, crashing before its first DDL statement, then its second, and so on until it succeeds.

    Yields after each crash so the caller can inspect the intermediate state.
    """
    for crash_index in count():
        ddl_counter = count()
        try:
            with _crash_when(
                lambda sql: re.match("ALTER|CREATE|DROP", sql)
                and next(ddl_counter) >= crash_index
            ):
                action()
            return
        except Stopped:
            yield crash_index


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently with the parameters of each selected test that uses the requesting fixture.

    Jobs on small tables use few cores, so several run at once. Each test then waits on its own future.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
