"""Materialized views that are refreshed incrementally from changes to keyed tables.

A refresh finds the view keys affected by the changes, recomputes only their rows, and writes those that differ:

- A changed source row affects its own key or, in a grouped view, its old and new groups.
- A changed lookup row affects the rows that reference it, if a column selected by the view has changed. They are
  found through `<source>_by_<reference>`, a secondary index of the source's keys sorted by the foreign key.
- Counts and sums are adjusted by the delta. A group is re-aggregated only if its minimum or maximum was removed.

The source versions that a view reflects are published with its rows, so no change is lost or applied twice.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column, quoted
from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.operators.skipping import KeySet
from loadbay.session import run_concurrently
from loadbay.sinks.keyed import KeyedTable
from loadbay.sinks.run_log import LoggedJob, Run
from loadbay.sinks.tables import LogTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.staging import stage, stage_with_metrics

INSERT, UPDATE, DELETE = CHANGES = ("insert", "update", "delete")

_AGGREGATES = {
    "count": F.count,
    "sum": lambda value: F.zeroifnull(F.sum(value)),
    "min": F.min,
    "max": F.max,
}
_EXTREMES = {"min": F.least, "max": F.greatest}
_GROUP_ROW_COUNT = "_members"


@dataclass(frozen=True)
class Lookup:
    """A join to the keyed `table` on the foreign key `reference`. `columns` maps output names to SQL expressions."""

    table: str
    reference: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class View:
    """A view of the keyed table `source`, filtered by the SQL predicate `where` and enriched by `lookups`.

    The view selects the source's key and `columns`. With `group_by` it has one row per non-null value of that column
    instead, and `totals` maps each aggregate column to a function (count, sum, min or max) and a SQL expression. A sum
    of no values is 0; sum integers or decimals, since floats accumulate rounding errors. All tables have one row per
    key, and a view is itself a keyed table, so downstream views can build on it.
    """

    name: str
    source: str
    columns: Sequence[str]
    where: str = "true"
    lookups: Sequence[Lookup] = ()
    group_by: str | None = None
    totals: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(function not in _AGGREGATES for function, _ in self.totals.values()):
            raise ValueError(
                f"The totals of {self.name} must be among {', '.join(_AGGREGATES)}"
            )
        if self.group_by and any(
            lookup.reference != self.group_by for lookup in self.lookups
        ):
            raise ValueError(f"{self.name} can look up only what it is grouped by")

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> View:
        return cls(
            **{
                **settings,
                "lookups": [Lookup(**lookup) for lookup in settings.get("lookups", ())],
            }
        )

    @property
    def inputs(self) -> list[str]:
        return [self.source, *[lookup.table for lookup in self.lookups]]


def refresh_views(
    warehouse: Warehouse, views: Sequence[View], job: LoggedJob, run: Run
) -> int:
    """Refresh views in order, each as a step of `job`, and return the total number of changed rows.

    A failure leaves that view's existing rows in place and skips the remaining views.
    """
    changed_count = 0
    for view in views:
        with job.step(f"refresh {view.name}") as step:
            counts = MaintainedView(warehouse, view).refresh(run)
            step.rows, step.message = counts.total(), ", ".join(
                f"{counts[change]} {change}s" for change in CHANGES
            )
        changed_count += step.rows
    return changed_count


def get_change_log(warehouse: Warehouse, view: View) -> LogTable:
    """Return the view's log of each `change` and its `load_run`. Deletes hold the old values, other changes the new."""
    return warehouse.log(f"{view.name}_log")


class MaintainedView:
    """Keeps a view's materialized `table` in sync with its input tables."""

    def __init__(self, warehouse: Warehouse, view: View) -> None:
        self.warehouse, self.view = warehouse, view
        self.inputs = {name: warehouse.stored_keyed(name) for name in view.inputs}
        self.source = self.inputs[view.source]
        self.keys = [view.group_by] if view.group_by else list(self.source.keys)
        self.totals = (
            {**view.totals, _GROUP_ROW_COUNT: ("count", "1")} if view.group_by else {}
        )
        self.table = warehouse.keyed(view.name, self.keys, f"_change <> '{DELETE}'")

    def rebuilt(self) -> DataFrame:
        """Recompute the entire view from a full read of its inputs."""
        source_df = self.source.read_now().filter(self.view.where)
        lookup_dfs = [
            self.inputs[lookup.table].read_now() for lookup in self.view.lookups
        ]
        return self._finished(
            self._totalled(source_df) if self.totals else source_df, lookup_dfs
        )

    def refresh(self, run: Run) -> Counter[str]:
        """Refresh the view, log its changes and return the counts by change type.

        Falls back to a full diff if the view is new or redefined, or an input was compacted past its processed version.
        """
        state = self.table.state()
        input_states = {name: table.state() for name, table in self.inputs.items()}
        counts = self._log_changes(state.version)
        definition_hash = sha256(json.dumps(asdict(self.view)).encode()).hexdigest()[
            :16
        ]
        processed_versions = (
            state.progress["seen"]
            if state.progress.get("definition") == definition_hash
            else None
        )
        progress = {
            "definition": definition_hash,
            "seen": {
                name: input_state.version for name, input_state in input_states.items()
            },
        }
        if processed_versions == progress["seen"]:
            return counts
        changed_inputs = processed_versions and {
            name: version
            for name, version in processed_versions.items()
            if input_states[name].changed_after(version)
        }
        if processed_versions and not changed_inputs:
            self.table.changes.annotate(progress=progress)
            return counts

        references = {
            self.view.group_by,
            *[lookup.reference for lookup in self.view.lookups],
        }
        index_columns = references - {None, self.source.keys[0]}
        run_concurrently(
            self.warehouse.spark,
            [partial(self._extend_index, reference) for reference in index_columns],
        )
        if processed_versions and all(
            input_states[name].can_show(version)
            for name, version in changed_inputs.items()
        ):
            old_df, new_df = (
                self._regrouped(changed_inputs)
                if self.totals
                else self._recomputed(changed_inputs)
            )
        else:
            new_df = self.rebuilt()
            old_df = (
                self.table.written_after(-1).filter(self.table.shown)
                if state.merged
                else None
            )
        diff_df = _diff_rows(old_df, new_df, self.keys).withColumn(
            "_load_run", F.lit(run.id).cast("bigint")
        )
        self.table.upsert(diff_df, state.version + 1, **progress)
        return counts + self._log_changes(state.version + 1)

    def _recomputed(
        self, changed_inputs: Mapping[str, int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing and recomputed rows for keys affected by changes after the given input versions."""
        lookups = [
            lookup for lookup in self.view.lookups if lookup.table in changed_inputs
        ]

        def find_referencing_keys(lookup: Lookup) -> DataFrame:
            return self._keys_by(
                lookup.reference,
                self._changed_references(lookup, changed_inputs[lookup.table]),
            )

        key_dfs = run_concurrently(
            self.warehouse.spark,
            [partial(find_referencing_keys, lookup) for lookup in lookups],
        )
        if self.view.source in changed_inputs:
            key_dfs.append(
                self.source.written_after(changed_inputs[self.view.source]).select(
                    *map(quoted, self.keys)
                )
            )
        affected_keys = KeySet.of(stage(union_by_name(key_dfs)))
        source_df = self.source.lookup(affected_keys).filter(self.view.where)
        required_columns = {
            *self.keys,
            *self.view.columns,
            *[lookup.reference for lookup in self.view.lookups],
        }
        return self.table.lookup(affected_keys), self._looked_up(
            stage(source_df.drop(*set(source_df.columns) - required_columns))
        )

    def _regrouped(
        self, changed_inputs: Mapping[str, int]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing and recomputed rows for groups affected by changes after the given input versions."""
        group_key, (before_df, after_df) = self.view.group_by, _get_before_and_after(
            self.source, changed_inputs.get(self.view.source)
        )

        def pack_aggregates(
            df: DataFrame, struct_name: str, prefix: str = ""
        ) -> DataFrame:
            aggregates = F.struct(
                *[column(prefix + agg_name).alias(agg_name) for agg_name in self.totals]
            )
            return df.select(quoted(group_key), aggregates.alias(struct_name))

        removed_df, added_df = (
            self._totalled(df.filter(self.view.where)) for df in (before_df, after_df)
        )
        deltas_df = pack_aggregates(removed_df, "_gone").join(
            pack_aggregates(added_df, "_came"), group_key, "full"
        )
        for lookup in self.view.lookups:
            if lookup.table in changed_inputs:
                deltas_df = deltas_df.join(
                    self._changed_references(lookup, changed_inputs[lookup.table]).toDF(
                        group_key
                    ),
                    group_key,
                    "full",
                )
        deltas_df = stage(deltas_df)
        old_df = self.table.lookup(KeySet.of(deltas_df.select(quoted(group_key))))

        updated_aggregates = {}
        needs_recompute = F.lit(False)
        for name, (function, _) in self.totals.items():
            current, removed, added = (
                F.col(struct_name)[name] for struct_name in ("_held", "_gone", "_came")
            )
            if function in _EXTREMES:
                updated_aggregates[name] = _EXTREMES[function](current, added)
                needs_recompute |= removed.eqNullSafe(current) & ~added.eqNullSafe(
                    updated_aggregates[name]
                )
            else:
                total = (
                    F.zeroifnull(current) - F.zeroifnull(removed) + F.zeroifnull(added)
                )
                updated_aggregates[name] = total.cast(added_df.schema[name].dataType)
        groups_df = deltas_df.join(
            pack_aggregates(old_df, "_held", "_"), group_key, "left"
        ).withColumns({**updated_aggregates, "_unsure": needs_recompute})
        groups_df, metrics = stage_with_metrics(
            groups_df.filter(F.col(_GROUP_ROW_COUNT) > 0), unsure=F.count_if("_unsure")
        )
        new_df = groups_df.filter("NOT _unsure").select(*map(quoted, added_df.columns))
        if metrics["unsure"]:
            source_keys_df = stage(
                self._keys_by(
                    group_key, groups_df.filter("_unsure").select(quoted(group_key))
                )
            )
            reaggregated_df = self._totalled(
                self.source.lookup(KeySet.of(source_keys_df)).filter(self.view.where)
            )
            new_df = stage(
                new_df.unionByName(
                    reaggregated_df.join(
                        groups_df.filter("_unsure"), group_key, "left_semi"
                    )
                )
            )
        return old_df, self._looked_up(new_df)

    def _totalled(self, df: DataFrame) -> DataFrame:
        aggregates = [
            _AGGREGATES[function](F.expr(expr)).alias(name)
            for name, (function, expr) in self.totals.items()
        ]
        return (
            df.filter(column(self.view.group_by).isNotNull())
            .groupBy(quoted(self.view.group_by))
            .agg(*aggregates)
        )

    def _looked_up(self, df: DataFrame) -> DataFrame:
        """Build view rows from a small staged DataFrame, reading only the lookup rows that it references."""

        def read_referenced_rows(lookup: Lookup) -> DataFrame:
            return self.inputs[lookup.table].lookup(
                KeySet.of(df.select(quoted(lookup.reference)))
            )

        tasks = [partial(read_referenced_rows, lookup) for lookup in self.view.lookups]
        return self._finished(df, run_concurrently(self.warehouse.spark, tasks))

    def _finished(self, df: DataFrame, lookup_dfs: Sequence[DataFrame]) -> DataFrame:
        """Join the lookups and select the view's columns, plus a hidden copy of each aggregate for the next refresh."""
        for lookup, lookup_df in zip(self.view.lookups, lookup_dfs):
            df = lookup_join(df, self._taken(lookup, lookup_df), [lookup.reference])
        hidden_columns = [column(name).alias(f"_{name}") for name in self.totals]
        return df.select(
            *map(quoted, [*self.keys, *self.view.columns]), *hidden_columns
        )

    def _taken(self, lookup: Lookup, df: DataFrame) -> DataFrame:
        (key,) = self.inputs[lookup.table].keys
        projections = [
            F.expr(expr).alias(name) for name, expr in lookup.columns.items()
        ]
        return df.select(column(key).alias(lookup.reference), *projections)

    def _changed_references(self, lookup: Lookup, version: int) -> DataFrame:
        """Return the lookup table keys whose projected columns have changed since `version`."""
        before_df, after_df = (
            self._taken(lookup, df)
            for df in _get_before_and_after(self.inputs[lookup.table], version)
        )
        return stage(
            _diff_rows(before_df, after_df, [lookup.reference])
            .select(quoted(lookup.reference))
            .dropna()
        )

    def _index(self, reference: str) -> KeyedTable:
        keys = list(dict.fromkeys([reference, *self.source.keys]))
        return self.warehouse.keyed(f"{self.view.source}_by_{reference}", keys)

    def _extend_index(self, reference: str) -> None:
        """Add new entries to the index. Stale ones are never removed, and only cost a read of an unchanged row."""
        index = self._index(reference)
        index_version = index.state().version
        source_version = self.source.state().version
        if index_version < source_version:
            entries_df = self.source.written_after(index_version).select(
                *map(quoted, index.keys)
            )
            index.upsert(
                entries_df.filter(column(reference).isNotNull()), source_version
            )

    def _keys_by(self, reference: str, values_df: DataFrame) -> DataFrame:
        """Return the keys of all source rows whose current or former `reference` is in the staged `values_df`."""
        table = (
            self.source if reference == self.source.keys[0] else self._index(reference)
        )
        return table.lookup(KeySet.of(values_df)).select(*map(quoted, self.source.keys))

    def _log_changes(self, batch: int) -> Counter[str]:
        log = get_change_log(self.warehouse, self.view)
        if batch < 0 or log.has_batch(batch):
            return Counter()
        batch_df = self.table.changes.read_batch(batch)
        visible_columns = [
            quoted(name) for name in batch_df.columns if not name.startswith("_")
        ]
        changes_df = batch_df.selectExpr(
            "_load_run AS load_run", "_change AS change", *visible_columns
        )
        log.extend(changes_df.schema)
        tasks = [
            partial(log.append, changes_df, batch),
            changes_df.groupBy("change").count().collect,
        ]
        return Counter(dict(run_concurrently(self.warehouse.spark, tasks)[1]))


def _get_before_and_after(
    table: KeyedTable, version: int | None
) -> tuple[DataFrame, DataFrame]:
    """For keys written after `version`, return their rows as of that version and their current rows."""
    if version is None:
        return (table.read().limit(0),) * 2
    changes_df = table.written_after(version)
    return table.lookup(
        KeySet.of(changes_df.select(*map(quoted, table.keys))), version
    ), changes_df.filter(table.shown)


def _diff_rows(
    old_df: DataFrame | None, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ, with the change type in `_change`. Key and value comparisons are null-safe."""
    if old_df is None:
        return new_df.withColumn("_change", F.lit(INSERT))
    join_key = F.struct(*map(quoted, keys)).alias("key")
    row_struct = F.struct(*map(quoted, new_df.columns))
    old_row, new_row = F.col("was"), F.col("now")
    aligned_df = union_by_name([old_df, new_df.limit(0)])
    joined_df = aligned_df.select(join_key, row_struct.alias("was")).join(
        new_df.select(join_key, row_struct.alias("now")), "key", "full"
    )
    change_type = (
        F.when(old_row.isNull(), INSERT)
        .when(new_row.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    diff_df = joined_df.filter(~old_row.eqNullSafe(new_row)).select(
        F.coalesce(new_row, old_row).alias("row"), change_type.alias("_change")
    )
    return diff_df.select("row.*", "_change")
