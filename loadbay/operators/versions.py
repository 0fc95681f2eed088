"""Operators for version logs: change feeds that emit a new row each time a record changes.

Each row has the record's `id`, an ISO timestamp string `updated_at`, and `export_id`, its position in the feed.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from loadbay.functions.names import column, quoted
from loadbay.functions.times import iso_instant
from loadbay.operators.ordered import (
    with_window_columns,
    next_value,
    previous,
    row_number,
    running_sum,
)

VERSION_KEY = ("id", "updated_at")
VERSION_RANK = ("updated_at", "export_id")


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest `order` for each key, plus any `aggregates` over the key's rows.

    Each input partition shuffles only one row per key, regardless of skew. This holds for both the aggregation and
    the window group limit, which is faster on wide rows.
    """
    if not aggregates:
        row_num = F.row_number().over(
            Window.partitionBy(*map(quoted, keys)).orderBy(*map(F.desc, order))
        )
        return (
            df.withColumn("_standing", row_num)
            .filter(F.col("_standing") == 1)
            .drop("_standing")
        )
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_best"), *agg_exprs
    )
    return latest_df.select(
        *[
            quoted(name) if name in keys else f"_best.{quoted(name)}"
            for name in df.columns
        ],
        *aggregates,
    )


def filter_by_updated_at(feed: DataFrame, since: datetime | None = None) -> DataFrame:
    """Parse `updated_at` as a timestamp and drop rows where it is null, invalid or earlier than `since`.

    If the column is already a timestamp, as in a loaded log, only the filter is applied.
    """
    updated_at = F.col("updated_at")
    if isinstance(feed.schema["updated_at"].dataType, TimestampType):
        return feed.filter(
            updated_at.isNotNull() if since is None else updated_at >= F.lit(since)
        )
    if since is None:
        return feed.withColumn("updated_at", iso_instant(updated_at)).filter(
            updated_at.isNotNull()
        )
    # Pre-filter on the raw string for predicate pushdown. UTC offsets are under a day, so no matching rows are lost.
    recent_df = feed.filter(
        updated_at
        >= (since - timedelta(days=1)).astimezone(timezone.utc).date().isoformat()
    )
    return recent_df.withColumn("updated_at", iso_instant(updated_at)).filter(
        updated_at >= F.lit(since)
    )


def current_version(feed: DataFrame, *cols: str | Column) -> DataFrame:
    """Return `cols` from the latest version of each id, breaking ties by the highest `export_id`."""
    return latest(
        filter_by_updated_at(feed).select("id", *VERSION_RANK, *cols),
        ["id"],
        VERSION_RANK,
    )


def distinct_versions(feed: DataFrame, *cols: str | Column) -> DataFrame:
    """Deduplicate on `id` and `updated_at`, returning `cols` from the row with the highest `export_id`."""
    return latest(
        filter_by_updated_at(feed).select("id", *VERSION_RANK, *cols),
        VERSION_KEY,
        ["export_id"],
    )


def version_history(
    versions: DataFrame,
    key: str = "id",
    time: str = "updated_at",
    *,
    stored: bool = False,
) -> DataFrame:
    """Add the SCD Type 2 columns `version_no`, `valid_from`, `valid_to` and `is_current` to deduplicated versions.

    `valid_to` is exclusive. If a key's first version already has a `version_no`, numbering continues from it.
    """
    increment = (
        F.coalesce("version_no", F.lit(1))
        if "version_no" in versions.columns
        else F.lit(1)
    )
    windowed_df = with_window_columns(
        versions,
        [key],
        [time],
        stored=stored,
        _number=running_sum(increment),
        _next=next_value(column(time)),
    )
    return windowed_df.withColumns(
        {
            "version_no": F.col("_number").cast("int"),
            "valid_to": F.col("_next"),
            "valid_from": column(time),
            "is_current": F.col("_next").isNull(),
        }
    ).drop("_number", "_next")


def collapse_unchanged_versions(
    versions: DataFrame,
    tracked_cols: Sequence[str],
    key: str = "id",
    time: str = "updated_at",
) -> DataFrame:
    """Collapse consecutive versions with equal `tracked_cols` into one row with a validity range and `version_count`."""
    state = F.struct(*map(column, tracked_cols))
    windowed_df = with_window_columns(
        versions.select(key, time, *map(column, tracked_cols)),
        [key],
        [time],
        _place=row_number(),
        _before=previous(state),
        _next_time=next_value(column(time)),
    )
    # Keep only the versions that start an interval, plus each key's last version, which ends the final interval.
    boundaries_df = windowed_df.withColumn(
        "_opens", ~state.eqNullSafe(F.col("_before"))
    ).filter(F.col("_opens") | F.col("_next_time").isNull())
    interval_end = F.struct(
        F.when(F.col("_opens"), column(time)).alias("time"),
        F.when(F.col("_opens"), F.col("_place"))
        .otherwise(F.col("_place") + 1)
        .alias("place"),
    )
    return (
        with_window_columns(
            boundaries_df.drop("_before", "_next_time"),
            [key],
            [time],
            _end=next_value(interval_end),
        )
        .filter("_opens")
        .select(
            key,
            column(time).alias("valid_from"),
            F.col("_end.time").alias("valid_to"),
            *map(column, tracked_cols),
            F.coalesce(F.col("_end.place") - F.col("_place"), F.lit(1)).alias(
                "version_count"
            ),
        )
    )


def deduplicate_versions(
    df: DataFrame, version_keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the row with the highest `order` for each version; `removed` counts the duplicates dropped."""
    return latest(df, version_keys, order, removed=F.count("*") - 1)


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, with both rows as the structs `old` and `new`."""
    joined_df = old_df.select(key, F.struct("*").alias("old")).join(
        new_df.select(key, F.struct("*").alias("new")), key, "full"
    )
    changed_cols = F.concat_ws(
        ",",
        *[
            F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
            for name in compare_cols
        ],
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(changed_cols != "", "update")
    )
    return (
        joined_df.withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull())
        .withColumn(
            "changed_columns", F.when(F.col("change_type") == "update", changed_cols)
        )
    )
