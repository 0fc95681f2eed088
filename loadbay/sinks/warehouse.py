"""Spark catalog database wrapper that provides the tables jobs write to."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.names import quoted, sql_literal
from loadbay.session import run_concurrently
from loadbay.sinks.corrections import ENTRY_KIND, SoftDeleteLog
from loadbay.sinks.keyed import KeyedTable, MergeState
from loadbay.sinks.tables import LogTable, PeriodTable, SnapshotTable
from loadbay.staging import new_shared_path, unique_name


class Warehouse:
    """A catalog database, created at `location` (or in the session's warehouse directory) if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        location_clause = f"LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
        self.spark = spark
        self.database = database
        self.location = unquote(spark.catalog.getDatabase(quoted(database)).locationUri)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty database in the shared directory for dry runs and replays."""
        return cls(spark, unique_name(label), new_shared_path(spark, label))

    def qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def folder(self, name: str) -> str:
        return f"{self.location}/{quote(name, safe='')}"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.qualified(name), self.folder(name))

    def replace_all(self, **tables: DataFrame) -> int:
        """Overwrite independent snapshot tables concurrently and return their total row count."""
        return sum(
            run_concurrently(
                self.spark,
                [
                    partial(self.snapshot(name).replace, df)
                    for name, df in tables.items()
                ],
            )
        )

    def log(
        self, name: str, section: str | None = None, sorted_by: Sequence[str] = ()
    ) -> LogTable:
        return LogTable(
            self.spark, self.qualified(name), self.folder(name), section, sorted_by
        )

    def correctable(
        self, name: str, keys: Sequence[str], marks: Sequence[str] = ()
    ) -> SoftDeleteLog:
        entry_log = self.log(f"{name}_entries", ENTRY_KIND, keys).tracking(*marks)
        return SoftDeleteLog(self.qualified(name), entry_log, keys)

    def partition_columns(self, name: str) -> list[str]:
        """Return the partition columns of a table, or of the underlying log for a soft-delete table."""
        physical_name = (
            f"{name}_entries"
            if ENTRY_KIND in self.read(name).columns and self.has(f"{name}_entries")
            else name
        )
        return [
            field.name
            for field in self.spark.catalog.listColumns(self.qualified(physical_name))
            if field.isPartition
        ]

    def by_period(self, name: str, period_column: str) -> PeriodTable:
        return PeriodTable(
            self.spark, self.qualified(name), self.folder(name), period_column
        )

    def keyed(self, name: str, keys: Sequence[str], shown: str = "true") -> KeyedTable:
        change_log = self.log(f"{name}_changes", sorted_by=keys)
        base_table = self.snapshot(f"{name}_base")
        return KeyedTable(self.qualified(name), change_log, base_table, keys, shown)

    def stored_keyed(self, name: str) -> KeyedTable:
        """Open an existing keyed table using the keys and row filter saved by its writer."""
        state = MergeState.of(self.log(f"{name}_changes"))
        if not state.merged:
            raise ValueError(
                f"Nothing has been merged into a keyed table {self.qualified(name)}"
            )
        return self.keyed(name, state.keys, state.shown)

    def compact(self, name: str) -> int:
        """Force compaction of a keyed table and return its base row count. Must not run concurrently with a merge."""
        return self.stored_keyed(name).compact()
