"""A merge-on-read table with batch upserts by key. A merge reads and writes roughly only the rows for its keys.

Each batch is a partition of the change log `<name>_changes`, sorted by key. Older rows are stored in `<name>_base`,
which is bucketed and sorted by key, and the view `<name>` returns the latest rows per key. Merges trigger compaction:
small batches are combined, and the base is rewritten once the batches reach half its size. Each row is therefore
rewritten a logarithmic number of times, and the cost of a merge does not grow with the number of previous merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.names import quoted
from loadbay.operators.joins import union_by_name
from loadbay.operators.skipping import KeySet
from loadbay.session import SizeThreshold
from loadbay.sinks.catalog import create_or_replace_view
from loadbay.sinks.tables import BATCH, LogTable, SchemaMismatchError, SnapshotTable
from loadbay.staging import stage

BUCKET_ROWS = SizeThreshold("spark.loadbay.bucketRows", 500_000)

_MAX_BUCKETS = 100_000
_MAX_UNCOMPACTED_BATCHES = 8
_COMPACTION_GROWTH_FACTOR = 4
_MAX_TRACKED_RANGES = 32
_BATCH_NUMBER_SQL = f"bigint({BATCH})"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeState:
    """Metadata committed with every batch.

    `merged` lists the merged batch numbers as ranges. `through` is the last batch included in the base, and `sizes`
    holds the batch number and row count of each later partition. `progress` is arbitrary writer checkpoint data.
    """

    keys: Sequence[str] = ()
    shown: str = "true"
    merged: Sequence[Sequence[int]] = ()
    through: int = -1
    base_rows: int | None = None
    sizes: Sequence[Sequence[int]] = ()
    oldest_version: int = -1
    progress: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, changes: LogTable) -> MergeState:
        return cls(**changes.statistics().note)

    @property
    def version(self) -> int:
        """The number of the last merged batch."""
        return self.merged[-1][1] if self.merged else -1

    def has_merged(self, batch: int) -> bool:
        return any(first <= batch <= last for first, last in self.merged)

    def can_show(self, version: int) -> bool:
        """Return whether the table can still be read as of batch `version`."""
        return version >= self.oldest_version and version in [
            self.through,
            *dict(self.sizes),
        ]

    def has_one_layer(self, after: int, until: int) -> bool:
        """Return whether the range covers at most one batch, or only the base, and so needs no deduplication."""
        has_base = self.base_rows is not None and after < self.through
        return until - max(after, self.through) <= (0 if has_base else 1)

    def changed_after(self, version: int) -> bool:
        return version < self.through or any(
            row_count for batch, row_count in self.sizes if batch > version
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table exposing each key's rows from its latest batch. Batch numbers must be non-negative and increasing.

    Rows that fail the SQL predicate `shown` still replace older ones, so they act as tombstones. Columns that begin
    with an underscore are stored but excluded from the view. Data skipping uses the first column in `keys`, which
    should be a high-cardinality integer.
    """

    name: str
    changes: LogTable
    base: SnapshotTable
    keys: Sequence[str]
    shown: str = "true"

    @property
    def spark(self) -> SparkSession:
        return self.changes.spark

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_now(self) -> DataFrame:
        """Read the table as of the last merge. Unlike the view, this skips ranking when there is only one layer."""
        state, df = self.state(), self.read()
        if not state.has_one_layer(-1, state.version):
            return df
        return (
            self._stored(state, -1, state.version)
            .filter(self.shown)
            .select(*map(quoted, df.columns))
        )

    def state(self) -> MergeState:
        return MergeState.of(self.changes)

    def create(self, schema: StructType) -> MergeState:
        """Create an empty table, or add any missing columns to an existing one."""
        self.changes.extend(schema)
        state = self.state()
        if not state.merged and self.changes.batches():
            raise SchemaMismatchError(
                f"{self.changes.name} has batches of which no merge has left a record"
            )
        create_or_replace_view(self.spark, self.name, self._view(state))
        return state

    def upsert(self, rows: DataFrame, batch: int, **progress: object) -> int:
        """Atomically upsert `rows` by key; return the number of rows written.

        Replaying a merged batch is a no-op. A batch number that was previously skipped is rejected.
        """
        state = self.create(rows.schema)
        return (
            self._append(rows, batch, state, progress)
            if self._is_due(batch, state)
            else 0
        )

    def merge(
        self,
        rows: DataFrame,
        batch: int,
        merge_fn: MergeFunction,
        *,
        stored: bool = False,
        **progress: object,
    ) -> int:
        """Upsert `merge_fn(existing rows with matching keys, rows)`. Keys missing from its result are unchanged.

        `rows` is read several times, so it is staged unless `stored` indicates it is already materialized.
        """
        state = self.create(rows.schema)
        if not self._is_due(batch, state):
            return 0
        if not state.merged:
            return self._append(
                merge_fn(self.changes.read().limit(0), rows), batch, state, progress
            )
        rows = rows if stored else stage(rows)
        existing_df = self.lookup(KeySet.of(rows.select(*map(quoted, self.keys))))
        return self._append(merge_fn(existing_df, rows), batch, state, progress)

    def lookup(self, key_set: KeySet, version: int | None = None) -> DataFrame:
        """Return rows whose key prefix is in `key_set`, optionally as of a `version` that `can_show` allows."""
        state = self.state()
        if version is not None and not state.can_show(version):
            raise ValueError(
                f"{self.name} no longer knows its rows after batch {version}"
            )
        until = state.version if version is None else version
        matched_df = key_set.pick(
            self._stored(state, -1, until), self.keys[: len(key_set.keys.columns)]
        )
        return self._newest(matched_df, state.has_one_layer(-1, until)).filter(
            self.shown
        )

    def written_after(self, version: int) -> DataFrame:
        """Return the latest rows, including tombstones, for every key written after batch `version`.

        After a compaction, the result may also include unchanged keys.
        """
        state = self.state()
        return self._newest(
            self._stored(state, version, state.version),
            state.has_one_layer(version, state.version),
        )

    def compact(self) -> int:
        """Write all visible rows to a new base and return their count. The view returns the same rows throughout."""
        state = self.state()
        total_rows = (state.base_rows or 0) + sum(size for _, size in state.sizes)
        num_buckets = min(
            math.ceil(max(total_rows, 1) / BUCKET_ROWS.of(self.spark)), _MAX_BUCKETS
        )
        self.changes.annotate(oldest_version=state.version)
        base_rows = self.base.replace_bucketed(
            self.written_after(-1).filter(self.shown), self.keys, num_buckets
        )
        self._settle(through=state.version, base_rows=base_rows, sizes=[])
        return base_rows

    def start_from(self, query: str) -> None:
        """Replace all rows with the result of `query` without copying data. Its source tables must be immutable."""
        df, state = self.spark.sql(query), self.state()
        self.changes.extend(df.schema)
        create_or_replace_view(self.spark, self.base.name, query)
        batch = state.version + 1
        self._settle(
            **self._with_merged(state, batch),
            through=batch,
            base_rows=df.count(),
            sizes=[],
        )

    def retired_folders(self) -> list[str]:
        return self.changes.retired_folders() + self.base.retired_folders()

    def _is_due(self, batch: int, state: MergeState) -> bool:
        if batch <= state.version and not state.has_merged(batch):
            raise ValueError(
                f"Batch {batch} comes too late for {self.name}; give it a number above all merged ones"
            )
        return batch > state.version

    def _with_merged(self, state: MergeState, batch: int) -> dict[str, object]:
        ranges = [*state.merged, (batch, batch)]
        if state.merged and batch == state.version + 1:
            ranges[-2:] = [(ranges[-2][0], batch)]
        return {
            "keys": list(self.keys),
            "shown": self.shown,
            "merged": ranges[-_MAX_TRACKED_RANGES:],
        }

    def _append(
        self,
        rows: DataFrame,
        batch: int,
        state: MergeState,
        progress: Mapping[str, object],
    ) -> int:
        pending_batch = self.changes.write(rows, batch)
        sizes = [*state.sizes, (batch, pending_batch.rows)]
        progress = {**state.progress, **progress}
        self.changes.publish(
            pending_batch,
            **self._with_merged(state, batch),
            sizes=sizes,
            progress=progress,
        )
        if sum(size for _, size in sizes) >= max(
            BUCKET_ROWS.of(self.spark), (state.base_rows or 0) / 2
        ):
            self.compact()
        elif len(state.sizes) >= _MAX_UNCOMPACTED_BATCHES:
            self._fold()
        return pending_batch.rows

    def _fold(self) -> None:
        """Compact recent batches, except the latest, into one. Stop at the first older batch that is much larger."""
        state = self.state()
        *retained, third_last, second_last, last = state.sizes
        to_compact = [third_last, second_last]
        while retained and retained[-1][1] <= _COMPACTION_GROWTH_FACTOR * sum(
            size for _, size in to_compact
        ):
            to_compact.insert(0, retained.pop())
        target_batch = to_compact[-1][0]
        row_count = self.changes.rewrite(
            {BATCH: target_batch},
            self._newest(self._stored(state, to_compact[0][0] - 1, target_batch)),
        )
        self._settle(sizes=[*retained, (target_batch, row_count), last])

    def _settle(self, **state_updates: object) -> None:
        """Commit the new state, then drop the partitions it no longer references. The last batch stays readable."""
        self.changes.annotate(**state_updates)
        state = self.state()
        create_or_replace_view(self.spark, self.name, self._view(state))
        obsolete_batches = set(map(int, self.changes.batches())) - {
            state.version,
            *dict(state.sizes),
        }
        self.changes.drop_partitions(
            [{BATCH: batch} for batch in sorted(obsolete_batches)]
        )

    def _stored(self, state: MergeState, after: int, until: int) -> DataFrame:
        """Read the rows of batches in (`after`, `until`] with their batch number. The base counts as batch `through`."""
        batch_filter = f"{_BATCH_NUMBER_SQL} > {max(after, state.through)} AND {_BATCH_NUMBER_SQL} <= {until}"
        changes_df = (
            self.changes.read_with_batch()
            .filter(batch_filter)
            .withColumn(BATCH, F.expr(_BATCH_NUMBER_SQL))
        )
        if state.base_rows is None or after >= state.through:
            return changes_df
        return union_by_name(
            [changes_df, self.base.read().withColumn(BATCH, F.lit(state.through))]
        )

    def _newest(self, stored: DataFrame, is_one_layer: bool = False) -> DataFrame:
        if is_one_layer:
            return stored.drop(BATCH)
        batch_rank = F.rank().over(
            Window.partitionBy(*map(quoted, self.keys)).orderBy(F.desc(BATCH))
        )
        return (
            stored.withColumn(BATCH, batch_rank).filter(F.col(BATCH) == 1).drop(BATCH)
        )

    def _view(self, state: MergeState) -> str:
        """Build the view SQL. Only recent rows are ranked; the bucketed base uses an equi-join to avoid a shuffle."""
        columns = [name for name in self.changes.read().columns if name[0] != "_"]
        keys = list(map(quoted, self.keys))
        changes_subquery = f"(SELECT * FROM {self.changes.name} WHERE {_BATCH_NUMBER_SQL} > {state.through}) AS recent"
        batch_rank = f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {_BATCH_NUMBER_SQL} DESC)"
        queries = [
            f"SELECT {', '.join(map(quoted, columns))} FROM (SELECT *, {batch_rank} AS _age FROM {changes_subquery}) "
            f"WHERE _age = 1 AND ({self.shown})"
        ]
        if state.base_rows is not None:
            base_columns = self.base.read().columns
            select_list = ", ".join(
                quoted(name) if name in base_columns else "NULL" for name in columns
            )
            has_null_key = " OR ".join(f"base.{key} IS NULL" for key in keys)
            for equality_op, predicate in (
                ("=", f"NOT ({has_null_key})"),
                ("<=>", has_null_key),
            ):
                join_condition = " AND ".join(
                    f"base.{key} {equality_op} recent.{key}" for key in keys
                )
                anti_join = f"{self.base.name} AS base ANTI JOIN {changes_subquery} ON {join_condition}"
                queries.append(
                    f"SELECT {select_list} FROM {anti_join} WHERE {predicate}"
                )
        return " UNION ALL ".join(queries)
