"""A log table that supports row-level soft deletes without rewriting data files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.names import quoted
from loadbay.operators.joins import union_by_name
from loadbay.sinks.catalog import create_or_replace_view
from loadbay.sinks.tables import BATCH, LogTable

# Each batch is partitioned by entry kind, so permanent rows are never joined with tombstones.
ENTRY_KIND = "entry_kind"
PERMANENT, REMOVABLE, MARKER = range(3)

_TOMBSTONED_BATCH = "marked_batch"


@dataclass(frozen=True)
class SoftDeleteLog:
    """A view over the `entries` log that excludes rows matching a tombstone on batch and non-null `keys`.

    Tombstones are stored in the batch that issues them, so its deletes and inserts take effect atomically.
    """

    name: str
    entries: LogTable
    keys: Sequence[str]

    def create(self, schema: StructType) -> None:
        """Create an empty log if it does not exist."""
        self.entries.create(
            StructType(
                [
                    *schema,
                    *StructType.fromDDL(
                        f"{_TOMBSTONED_BATCH} string, {ENTRY_KIND} int"
                    ),
                ]
            )
        )
        self.show_columns()

    def show_columns(self) -> None:
        """Refresh the view definition to match the current schema of `entries`."""
        columns = ", ".join(
            map(quoted, self.entries.read_with_batch().drop(_TOMBSTONED_BATCH).columns)
        )
        join_condition = " AND ".join(
            f"entry.{key} = marker.{key}" for key in map(quoted, self.keys)
        )
        create_or_replace_view(
            self.entries.spark,
            self.name,
            f"SELECT {columns} FROM {self.entries.name} WHERE {ENTRY_KIND} = {PERMANENT} UNION ALL "
            f"SELECT {columns} FROM {self.entries.name} AS entry ANTI JOIN {self.entries.name} AS marker "
            f"ON marker.{ENTRY_KIND} = {MARKER} AND entry.{BATCH} = marker.{_TOMBSTONED_BATCH} AND {join_condition} "
            f"WHERE entry.{ENTRY_KIND} = {REMOVABLE}",
        )

    def read(self) -> DataFrame:
        return self.entries.spark.table(self.name).drop(BATCH, ENTRY_KIND)

    def read_removable(self) -> DataFrame:
        """Return the rows that can still be soft-deleted, including their batch column."""
        return (
            self.entries.spark.table(self.name)
            .filter(F.col(ENTRY_KIND) == REMOVABLE)
            .drop(ENTRY_KIND)
        )

    def added_by(self, batch: object) -> DataFrame:
        return (
            self.entries.read_batch(batch)
            .filter(F.col(ENTRY_KIND) != MARKER)
            .drop(ENTRY_KIND, _TOMBSTONED_BATCH)
        )

    def append(
        self,
        df: DataFrame,
        batch: object,
        is_removable: Column,
        removed: DataFrame | None = None,
        **metadata: object,
    ) -> int:
        """Atomically append `df` and soft-delete `removed`, a subset of `read_removable`; return the insert count."""
        entries = [
            df.withColumn(
                ENTRY_KIND, F.when(is_removable, REMOVABLE).otherwise(PERMANENT)
            )
        ]
        if removed is not None:
            tombstone_columns = [
                *map(quoted, self.keys),
                F.col(BATCH).alias(_TOMBSTONED_BATCH),
            ]
            entries.append(
                removed.select(*tombstone_columns, F.lit(MARKER).alias(ENTRY_KIND))
            )
        pending_batch = self.entries.write(
            union_by_name(entries), batch, rows=F.count_if(F.col(ENTRY_KIND) != MARKER)
        )
        return self.entries.publish(pending_batch, **metadata)

    def purge(self) -> int:
        """Rewrite partitions containing soft-deleted rows and drop the tombstones; return the rewritten row count.

        The view returns the same rows throughout.
        """
        affected_batches = (
            self.entries.read()
            .filter(F.col(ENTRY_KIND) == MARKER)
            .select(_TOMBSTONED_BATCH)
            .distinct()
        )
        rewritten_count = 0
        for (batch,) in affected_batches.toLocalIterator():
            remaining = self.read_removable().filter(F.col(BATCH) == batch).drop(BATCH)
            rewritten_count += self.entries.rewrite(
                {BATCH: batch, ENTRY_KIND: REMOVABLE}, remaining
            )
        self.entries.drop_partitions(self.entries.partitions(**{ENTRY_KIND: MARKER}))
        return rewritten_count
