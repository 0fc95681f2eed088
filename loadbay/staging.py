"""Intermediate results, written to the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor, and can be read back with column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadbay.files import resolve_hadoop_path
from loadbay.functions.names import quoted

PAGE_ROWS = 256
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(PAGE_ROWS)}

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/loadbay/{unique_name(label)}"


def write_with_metrics(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sorted_by: Sequence[str] = (),
    **metrics: Column,
) -> dict[str, Any]:
    """Write Parquet to a new folder and return the `rows` count and the given metrics, observed in the same pass.

    With `sorted_by`, each file is sorted and uses small pages, so filters on those columns can skip most rows.
    """
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    observed_df = df.observe(observation, *metric_exprs)
    if sorted_by:
        writer = observed_df.sortWithinPartitions(
            *map(quoted, [*partition_by, *sorted_by])
        ).write.options(**SMALL_PAGE_OPTIONS)
    else:
        writer = observed_df.write
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return observation.get


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return the staged DataFrame, along with the `rows` count and the given metrics."""
    folder = _new_stage_folder(df.sparkSession)
    metric_values = write_with_metrics(df, folder, **metrics)
    return _read_staged(df, folder), metric_values


def stage(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `df` with the given Parquet writer `options` and return the staged DataFrame."""
    folder = _new_stage_folder(df.sparkSession)
    df.write.options(**(options or {})).parquet(folder)
    return _read_staged(df, folder)


def _read_staged(df: DataFrame, folder: str) -> DataFrame:
    """Read staged data back. Outside a staging scope, the folder is deleted only when the application exits."""
    if _staged_in_scope.get() is None:
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
        fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders staged in this block. Their DataFrames cannot be read afterwards."""
    staged_folders: list[str] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def _new_stage_folder(spark: SparkSession) -> str:
    folder = new_shared_path(spark, "stage")
    staged_folders = _staged_in_scope.get()
    if staged_folders is not None:
        staged_folders.append(folder)
    return folder
