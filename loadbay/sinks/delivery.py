"""Sync a warehouse table to a relational database table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.operators.joins import lookup_join
from loadbay.sinks.tables import BATCH
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.jdbc import DatabaseTable, delimited, text_literal
from loadbay.staging import stage_with_metrics, unique_name

# Maximum number of batches to list in an IN filter for partition pruning.
_MAX_LISTED_BATCHES = 1024
_NULL_PARTITION_VALUE = "none"


def deliver(warehouse: Warehouse, name: str, target: DatabaseTable) -> int:
    """Sync `target` in one transaction, creating it if needed; return the number of rows sent.

    A snapshot table or view fully reloads the target and preserves its definition. For a log table, only batches that
    are missing from the target or differ in row count are sent; if the log has new columns, the target is recreated.
    Stale batches are listed in a staging table, so the size of the SQL statements does not grow with the backlog.
    """
    source_df = warehouse.read(name)
    partition_columns = warehouse.partition_columns(name)
    if BATCH not in partition_columns:
        return target.reload(source_df)
    if not target.exists:
        return target.create(source_df)
    if set(source_df.columns) - set(target.read().columns):
        return target.replace(source_df)

    stale_partitions, metrics = stage_with_metrics(
        _find_stale_partitions(source_df, partition_columns, target),
        in_target=F.count_if("in_target"),
    )
    if not metrics["rows"]:
        return 0
    updates_df = _filter_to_partitions(
        source_df, stale_partitions.select(*map(column, partition_columns))
    )
    if not metrics["in_target"]:
        return target.append(updates_df)
    with target.work_table(stale_partitions.filter("in_target").drop("in_target")) as (
        staging_table,
        _,
    ):
        conditions = [
            f"{_partition_as_string_sql(part, target)} = CAST(stale.{delimited(part)} AS VARCHAR(255))"
            for part in partition_columns
        ]
        return target.append(
            updates_df,
            f"EXISTS (SELECT 1 FROM {staging_table.name} stale WHERE {' AND '.join(conditions)})",
        )


def _find_stale_partitions(
    source_df: DataFrame, partition_columns: Sequence[str], target: DatabaseTable
) -> DataFrame:
    """Return the partitions with mismatched row counts, as string values with an `in_target` flag.

    The target's counts are pushed down to the database.
    """
    partition_exprs = [
        _partition_as_string_sql(part, target) for part in partition_columns
    ]
    select_list = ", ".join(
        f"{expr} AS part_{index}" for index, expr in enumerate(partition_exprs)
    )
    aliases = ", ".join(f"part_{index}" for index in range(len(partition_columns)))
    count_query = f"SELECT {aliases}, COUNT(*) AS held FROM (SELECT {select_list} FROM {target.name}) parts GROUP BY {aliases}"
    target_counts = target.database.query(count_query).toDF(*partition_columns, "held")
    source_counts = source_df.groupBy(
        *map(_partition_as_string, partition_columns)
    ).agg(F.count("*").alias("stored"))
    mismatched = source_counts.join(
        target_counts, list(partition_columns), "full"
    ).filter("stored IS DISTINCT FROM held")
    return mismatched.select(
        *map(column, partition_columns), F.col("held").isNotNull().alias("in_target")
    )


def _filter_to_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    batches = [
        batch
        for (batch,) in partitions.select(BATCH)
        .distinct()
        .take(_MAX_LISTED_BATCHES + 1)
    ]
    if len(batches) <= _MAX_LISTED_BATCHES:
        df = df.filter(F.col(BATCH).isin(batches))
    join_key = unique_name("partition")
    partition_struct = F.struct(*map(_partition_as_string, partitions.columns))
    partition_keys = partitions.select(partition_struct.alias(join_key))
    return lookup_join(
        df.withColumn(join_key, partition_struct),
        partition_keys,
        [join_key],
        "left_semi",
        stored=True,
    ).drop(join_key)


def _partition_as_string(part: str) -> Column:
    return F.coalesce(column(part).cast("string"), F.lit(_NULL_PARTITION_VALUE)).alias(
        part
    )


def _partition_as_string_sql(part: str, table: DatabaseTable) -> str:
    """Build SQL that casts a partition column to a bounded-length string.

    Some databases cannot group or compare LOBs, and partition values are short enough to fit.
    """
    qualified_column = f"{table.name}.{delimited(part)}"
    cast_expr = (
        f"CAST({qualified_column} AS VARCHAR(255))"
        if part == BATCH
        else f"TRIM(CAST({qualified_column} AS CHAR(20)))"
    )
    return f"COALESCE({cast_expr}, {text_literal(_NULL_PARTITION_VALUE)})"
