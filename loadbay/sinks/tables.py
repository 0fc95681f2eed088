"""External Parquet tables in the Spark catalog, updated with a write-then-publish pattern.

Every write goes to a new folder, and one `ALTER` statement then points a table, a partition or a view at it. A run that
fails before that statement leaves the table unchanged. This module never deletes data files; `retired_folders` lists
the folders that the storage retention policy can safely expire.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from loadbay.files import list_names, make_folder
from loadbay.functions.names import column, quoted, sql_literal
from loadbay.functions.times import to_micros
from loadbay.sinks.catalog import describe_table
from loadbay.sinks.statistics import BatchStatistics, LogStatistics
from loadbay.staging import SMALL_PAGE_OPTIONS, unique_name, write_with_metrics

BATCH = "load_batch"

# Matches the name suffix of a snapshot table's versioned backing tables.
VERSION_SUFFIX = r"__version_[0-9a-f]{16}"

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATISTICS_PROPERTY = "loadbay.statistics"

Partition = Mapping[str, object]


class StagedBatch(NamedTuple):
    """A written but unpublished batch, with its own statistics and the log's prior statistics, if any."""

    rows: int
    folders: list[tuple[Partition, str]]
    own: BatchStatistics | None = None
    before: LogStatistics | None = None


class SchemaMismatchError(ValueError):
    """Raised when incoming data has columns that the target cannot accept, or is missing required columns."""


def align_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Align `df` to a table's schema by column name. Missing columns become null; unknown columns raise an error."""
    unknown_columns = [name for name in df.columns if name not in schema.fieldNames()]
    if unknown_columns:
        raise SchemaMismatchError(
            f"{table_name} has no column {', '.join(map(repr, unknown_columns))}"
        )
    return df.to(schema.toNullable())


@dataclass(frozen=True)
class Table(ABC):
    """Base class for tables with a qualified `name`, a data `folder` and a catalog definition."""

    spark: SparkSession
    name: str
    folder: str

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists else None

    @abstractmethod
    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""

    def retired_folders(self) -> list[str]:
        """List folders orphaned by overwrites or aborted writes. Safe to expire while no job is writing the table."""
        in_use = {
            part for location in self._locations() for part in location.split("/")
        }
        return [
            f"{self.folder}/{name}"
            for name in list_names(self.spark, self.folder, "rows_")
            if name not in in_use
        ]

    @abstractmethod
    def _locations(self) -> list[str]:
        """Return the folders that the catalog references."""

    def _location(self, table: str, partition: str = "") -> str:
        description = self.spark.sql(f"DESCRIBE EXTENDED {table} {partition}").collect()
        return next(
            value
            for name, value, _ in description
            if name == "Location" and "/" in value
        )

    def _define(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        location: str = "",
    ) -> None:
        if not location:
            location = f"{self.folder}/{unique_name('empty')}"
            make_folder(self.spark, location)
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet {partitioning} "
            f"LOCATION {sql_literal(location)}"
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        if not self.exists:
            self.create(df.schema)
        return align_to_schema(df, self.read().schema, self.name)

    def _new_folder(self) -> str:
        return f"{self.folder}/{unique_name('rows')}"


class SnapshotTable(Table):
    """A table that is always overwritten in full.

    Exposed as a view over its current version. A schema change creates a new version and switches the view atomically.
    """

    def create(self, schema: StructType | str) -> None:
        if not self.exists:
            self._redefine(_as_struct(schema))

    def adopt(self, path: str) -> None:
        """Register the Parquet files at `path` as this table if it does not exist. The files are never modified."""
        if not self.exists:
            self._redefine(self.spark.read.parquet(path).schema, path)

    def reload(self, df: DataFrame) -> int:
        """Overwrite the data, keeping the schema, and return the row count. `df` may read from this same table."""
        if not self.exists:
            return self._write_version(df)
        folder = self._new_folder()
        row_count = write_with_metrics(self._conformed(df), folder)["rows"]
        self._move_to(folder)
        return row_count

    def reload_with_extras(self, df: DataFrame) -> DataFrame:
        """Reload from a superset of the table's columns and return the written data. The table hides the extras."""
        if missing_columns := set(self.read().dtypes) - set(df.dtypes):
            raise SchemaMismatchError(
                f"The rows for {self.name} lack {sorted(missing_columns)}"
            )
        folder = self._new_folder()
        df.write.parquet(folder)
        self._move_to(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def replace(self, df: DataFrame) -> int:
        """Atomically replace the data and, if it differs, the schema. Return the row count."""
        return (
            self.reload(df)
            if self.exists and self.read().dtypes == df.dtypes
            else self._write_version(df)
        )

    @contextmanager
    def replacing(
        self, options: Mapping[str, str]
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Like `replace`, for data that arrives in one or more chunks of the same schema, written with `options`.

        Yields a function that appends a chunk and returns all rows so far. They are published when the block exits.
        """
        folder = self._new_folder()

        def append_chunk(chunk_df: DataFrame) -> DataFrame:
            chunk_df.write.options(**options).parquet(folder, "append")
            return self.spark.read.schema(chunk_df.schema).parquet(folder)

        yield append_chunk
        self._redefine(self.spark.read.parquet(folder).schema, folder)

    def replace_bucketed(
        self, df: DataFrame, keys: Sequence[str], num_buckets: int
    ) -> int:
        """Like `replace`, but bucketed and sorted by `keys`, with one file per bucket."""
        version = self._new_version()
        observation = Observation()
        bucketed_df = df.repartition(num_buckets, *map(quoted, keys)).observe(
            observation, F.count("*").alias("rows")
        )
        writer = bucketed_df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(
            version, "parquet", path=self._new_folder(), **SMALL_PAGE_OPTIONS
        )
        self._switch_to(version)
        return observation.get["rows"]

    def version(self) -> str | None:
        """Return the backing table, versioning a plain table first. None if missing or another kind of view."""
        if get_backing_table(self.spark, self.name) == self.name:
            self._write_version(self.read())
        return get_backing_table(self.spark, self.name)

    def _write_version(self, df: DataFrame) -> int:
        folder = self._new_folder()
        row_count = write_with_metrics(df, folder)["rows"]
        self._redefine(df.schema, folder)
        return row_count

    def _move_to(self, folder: str) -> None:
        if version := get_backing_table(self.spark, self.name):
            self.spark.sql(f"ALTER TABLE {version} SET LOCATION {sql_literal(folder)}")
        else:
            self._redefine(self.read().schema, folder)

    def _redefine(self, schema: StructType, location: str = "") -> None:
        version = self._new_version()
        self._define(version, schema, location=location)
        self._switch_to(version)

    def _switch_to(self, version: str) -> None:
        """Point the view at `version`. Only a plain table created elsewhere needs a one-time drop first."""
        table_type = describe_table(self.spark, self.name).get("type")
        if table_type not in (None, "VIEW", "EXTERNAL"):
            self.spark.sql(f"DROP TABLE {version}")
            raise SchemaMismatchError(
                f"{self.name} is not an external table, so redefining it would delete its files"
            )
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {self.name} AS TABLE {version}"
        )
        for other in self._versions() if table_type else []:
            if (
                other.lower() != version.lower()
                and describe_table(self.spark, other).get("type") == "EXTERNAL"
            ):
                self.spark.sql(f"DROP TABLE {other}")

    def _new_version(self) -> str:
        return unique_name(f"{self.name[:-1]}__version") + "`"

    def _versions(self) -> list[str]:
        database, table_name = self.name[:-1].rsplit(".`", 1)
        tables = self.spark.sql(
            f"SHOW TABLES IN {database} LIKE {sql_literal(f'{table_name}__version_*')}"
        ).collect()
        return [
            f"{database}.{quoted(name)}"
            for _, name, _ in tables
            if re.search(f"{VERSION_SUFFIX}$", name)
        ]

    def _locations(self) -> list[str]:
        return [
            self._location(table)
            for table in {get_backing_table(self.spark, self.name), *self._versions()}
            - {None}
        ]


def get_backing_table(spark: SparkSession, name: str) -> str | None:
    """Return a snapshot's backing table, `name` itself for a plain table, or None for other views and unknown names."""
    metadata = describe_table(spark, name)
    if metadata.get("type") != "VIEW":
        return name if metadata else None
    match = re.fullmatch(f"TABLE (.*{VERSION_SUFFIX}`)", metadata["view_text"])
    return match and match[1]


class _PartitionedTable(Table):
    """Catalog operations for partitioned tables, where each partition has its own folder."""

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns to the schema. Existing files are not rewritten and return null for the new columns."""
        if fields:
            self._alter(f"ADD COLUMNS ({StructType(list(fields)).toDDL()})")

    def partitions(self, **values: object) -> list[dict[str, str]]:
        """List the catalog partitions that match the given values, without reading any data."""
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(values) if values else ''}"
        ).collect()
        return [
            dict(map(unquote, part.split("=", 1)) for part in row.partition.split("/"))
            for row in rows
        ]

    def _locations(self) -> list[str]:
        return [
            self._location(self.name, _partition_clause(partition))
            for partition in self.partitions()
        ]

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _write_split(
        self,
        df: DataFrame,
        partition_column: str,
        sorted_by: Sequence[str] = (),
        **metric_exprs: Column,
    ) -> tuple[dict[str, Any], dict[object, str]]:
        """Write `df` partitioned by an integer column; return the observed metrics and each value's folder."""
        folder = self._new_folder()
        metrics = write_with_metrics(
            df,
            folder,
            [partition_column],
            sorted_by,
            values=F.collect_set(F.struct(partition_column)),
            **metric_exprs,
        )
        return metrics, {
            value: f"{folder}/{partition_column}={_format_partition_value(value)}"
            for (value,) in metrics["values"]
        }

    def _add_partitions(self, folders: Iterable[tuple[Partition, str]]) -> None:
        clauses = [
            f"{_partition_clause(partition)} LOCATION {sql_literal(folder)}"
            for partition, folder in folders
        ]
        if clauses:
            self._alter("ADD " + " ".join(clauses))

    def _move_partition(self, partition: Partition, folder: str) -> None:
        self._alter(
            f"{_partition_clause(partition)} SET LOCATION {sql_literal(folder)}"
        )

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if partitions:
            self._alter(
                "DROP IF EXISTS " + ", ".join(map(_partition_clause, partitions))
            )


@dataclass(frozen=True)
class LogTable(_PartitionedTable):
    """A table loaded by idempotent appends of named batches.

    If `section` names an integer column, each batch is subpartitioned by it. Files are `sorted_by` the given columns.
    `marks` lists the watermark columns (timestamps or integers), whose maximums are observed while a batch is written
    and published with it. Once a column is tracked, it is tracked for every writer.
    """

    section: str | None = None
    sorted_by: Sequence[str] = ()
    marks: Sequence[str] = ()

    def tracking(self, *watermark_columns: str) -> LogTable:
        return replace(self, marks=watermark_columns)

    def create(self, schema: StructType | str) -> None:
        if not self.exists:
            fields = [*_as_struct(schema), StructField(BATCH, StringType())]
            self._define(
                self.name,
                StructType(fields),
                [BATCH, self.section] if self.section else [BATCH],
            )

    def extend(self, schema: StructType) -> None:
        """Create an empty table, or add any missing columns to the existing one."""
        if not self.exists:
            return self.create(schema)
        columns = self.read_with_batch().columns
        self.add_columns(
            [field for field in schema.toNullable() if field.name not in columns]
        )

    def read(self) -> DataFrame:
        return self.read_with_batch().drop(BATCH)

    def read_with_batch(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_batch(self, batch: object) -> DataFrame:
        return self.read_with_batch().filter(F.col(BATCH) == str(batch)).drop(BATCH)

    def read_batches(self, batches: Sequence[str] | None) -> DataFrame:
        """Read the given batches, or the whole table if `batches` is None."""
        return (
            self.read()
            if batches is None
            else self.read_with_batch().filter(F.col(BATCH).isin(batches)).drop(BATCH)
        )

    def read_since(self, timestamp_column: str, since: datetime) -> DataFrame:
        """Read rows where a tracked column is at or after `since`, pruning batches with an earlier watermark."""
        matching_batches = self.statistics().batches_reaching(
            timestamp_column, to_micros(since)
        )
        return self.read_batches(matching_batches).filter(
            column(timestamp_column) >= F.lit(since)
        )

    def batches(self) -> set[str]:
        return (
            {partition[BATCH] for partition in self.partitions()}
            if self.exists
            else set()
        )

    def has_batch(self, batch: object) -> bool:
        return self.exists and bool(self.partitions(**{BATCH: batch}))

    def statistics(self) -> LogStatistics:
        """Return the published watermarks and writer metadata. Only tracking a new column triggers a one-time scan."""
        return (self._statistics() if self.exists else None) or LogStatistics(
            earlier=dict.fromkeys(self.marks)
        )

    def annotate(self, **note: object) -> None:
        """Update the writer metadata without appending a batch."""
        stats = self.statistics()
        self._record(replace(stats, note={**stats.note, **note}))

    def append(self, df: DataFrame, batch: object, **note: object) -> int:
        """Append by column name, unless `batch` already exists. Return the number of rows added."""
        return self.publish(self.write(df, batch), **note)

    def write(
        self, df: DataFrame, batch: object, **metric_exprs: Column
    ) -> StagedBatch:
        """Stage an append: validate the columns and write the files without making them visible to readers."""
        df = self._conformed(df)
        if self.partitions(**{BATCH: batch}):
            return StagedBatch(0, [])
        prior_stats = self._statistics()
        metric_exprs["marks"] = _max_column_values(
            df, prior_stats.earlier if prior_stats else ()
        )
        if self.section:
            metrics, subpartitions = self._write_split(
                df, self.section, self.sorted_by, **metric_exprs
            )
            folders = [
                ({BATCH: batch, self.section: value}, folder)
                for value, folder in subpartitions.items()
            ]
        else:
            folders = [({BATCH: batch}, self._new_folder())]
            metrics = write_with_metrics(
                df, folders[0][1], (), self.sorted_by, **metric_exprs
            )
        row_count = metrics["rows"]
        watermarks = (
            dict(zip(prior_stats.earlier, metrics["marks"])) if prior_stats else {}
        )
        return StagedBatch(
            row_count,
            folders,
            BatchStatistics(str(batch), row_count, watermarks),
            prior_stats,
        )

    def publish(self, staged_batch: StagedBatch, **note: object) -> int:
        """Commit a staged append by registering its partitions in the catalog. Return its row count.

        The updated statistics and `note` are saved first, but take effect only once the batch is registered, so
        they always stay consistent with the data.
        """
        if staged_batch.own and (staged_batch.before or note):
            prior_stats = staged_batch.before or LogStatistics()
            if staged_batch.folders:
                self._record(
                    prior_stats, prior_stats.with_batch(staged_batch.own, note)
                )
            else:
                self.annotate(**note)
        self._add_partitions(staged_batch.folders)
        return staged_batch.rows

    def rewrite(self, partition: Partition, df: DataFrame) -> int:
        """Overwrite one existing partition and return its new row count."""
        folder = self._new_folder()
        row_count = write_with_metrics(
            self._conformed(df).drop(*partition), folder, (), self.sorted_by
        )["rows"]
        self._forget_marks()
        self._move_partition(partition, folder)
        return row_count

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        if partitions:
            self._forget_marks()
            super().drop_partitions(partitions)

    def _forget_marks(self) -> None:
        """Invalidate the watermarks before existing rows change. They are recomputed when next needed."""
        if stats := self._recorded():
            self._record(LogStatistics() if stats.earlier else stats)

    def _statistics(self) -> LogStatistics | None:
        stats = self._recorded()
        watermarks = dict(stats.earlier) if stats else {}
        if watermarks.keys() >= set(self.marks):
            return stats
        column_names = list(watermarks | dict.fromkeys(self.marks))
        note = stats.note if stats else {}
        if not self.partitions():
            return LogStatistics(earlier=dict.fromkeys(column_names), note=note)
        (max_values,) = (
            self.read().agg(_max_column_values(self.read(), column_names)).first()
        )
        computed_stats = LogStatistics(
            earlier=dict(zip(column_names, max_values)), note=note
        )
        self._record(computed_stats)
        return computed_stats

    def _recorded(self) -> LogStatistics | None:
        encoded = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            _STATISTICS_PROPERTY
        )
        if encoded is None:
            return None
        committed, *pending = (
            LogStatistics.from_plain(**fields)
            for fields in json.loads(bytes.fromhex(encoded))
        )
        return (
            pending[0]
            if pending and self.partitions(**{BATCH: pending[0].newest})
            else committed
        )

    def _record(self, committed: LogStatistics, *pending: LogStatistics) -> None:
        """Save statistics as a table property, hex-encoded because Spark redacts values with words such as "token"."""
        encoded = (
            json.dumps(
                [asdict(stats) for stats in (committed, *pending)],
                separators=(",", ":"),
            )
            .encode()
            .hex()
        )
        self._alter(f"SET TBLPROPERTIES ('{_STATISTICS_PROPERTY}' = '{encoded}')")


def _max_column_values(df: DataFrame, column_names: Iterable[str]) -> Column:
    """Build an aggregate struct of each column's maximum as a bigint, with null for columns missing from `df`."""
    data_types = {field.name: field.dataType for field in df.schema}

    def build_max_expr(name: str) -> Column:
        if name not in data_types:
            return F.lit(None)
        return (
            F.unix_micros(F.max(column(name)))
            if isinstance(data_types[name], TimestampType)
            else F.max(column(name))
        )

    return F.struct(*[build_max_expr(name).cast("bigint") for name in column_names])


@dataclass(frozen=True)
class PeriodTable(_PartitionedTable):
    """A table partitioned by the integer column `period`, so each period can be overwritten independently."""

    period: str

    def create(self, schema: StructType | str) -> None:
        if not self.exists:
            self._define(self.name, _as_struct(schema), [self.period])

    def replace_periods(self, df: DataFrame, emptied: Iterable[int] = ()) -> int:
        """Overwrite every period present in `df`, and drop the periods in `emptied` that have no rows in `df`.

        Each partition is swapped atomically, and no other partition is read or written. Return the row count of `df`.
        """
        # Range partitioning keeps a small period in one file and spreads a large one over many tasks.
        repartitioned_df = self._conformed(df).repartitionByRange(
            self.period, F.xxhash64(*map(quoted, df.columns))
        )
        metrics, folders = self._write_split(repartitioned_df, self.period)
        existing_periods = {partition[self.period] for partition in self.partitions()}
        replacements = {
            value: folder
            for value, folder in folders.items()
            if _format_partition_value(value) in existing_periods
        }
        for value, folder in replacements.items():
            self._move_partition({self.period: value}, folder)
        self._add_partitions(
            ({self.period: value}, folders[value])
            for value in folders.keys() - replacements.keys()
        )
        self.drop_partitions(
            [{self.period: value} for value in emptied if value not in folders]
        )
        return metrics["rows"]


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _partition_clause(partition: Partition) -> str:
    values = ", ".join(
        f"{quoted(name)} = {sql_literal(_format_partition_value(value))}"
        for name, value in partition.items()
    )
    return f"PARTITION ({values})"
