"""Staged publishing and ordered refresh of derived tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadbay.functions.names import quoted
from loadbay.sinks.run_log import LoggedJob
from loadbay.sinks.tables import SchemaMismatchError, SnapshotTable
from loadbay.sinks.warehouse import Warehouse

Definition = str | Callable[[], DataFrame]


def staged_publish(df: DataFrame, target: SnapshotTable, columns: Sequence[str]) -> int:
    """Reload `target` with the given columns of `df`, writing once to a staging directory that is then published.

    Extra columns are dropped. A missing column raises an error before anything is computed.
    """
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaMismatchError(
            f"The rows for {target.name} lack the column {', '.join(map(repr, missing))}"
        )
    return target.reload(df.selectExpr(*map(quoted, columns)))


def refresh_materialized(
    warehouse: Warehouse, definitions: Sequence[tuple[str, Definition]], job: LoggedJob
) -> int:
    """Rebuild derived tables in order, each from a SQL query or a function; return the last table's row count.

    Definitions are evaluated lazily, so each sees the tables refreshed before it. A failure leaves that table
    unchanged and aborts the remaining refreshes.
    """
    row_count = 0
    for name, definition in definitions:
        with job.step(f"refresh {name}") as step:
            derived_df = (
                warehouse.spark.sql(definition)
                if isinstance(definition, str)
                else definition()
            )
            row_count = step.rows = warehouse.snapshot(name).replace(derived_df)
    return row_count
