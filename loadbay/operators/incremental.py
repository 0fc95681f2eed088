"""Select the rows for an incremental load based on a watermark read from the target table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column, quoted
from loadbay.functions.times import from_micros
from loadbay.operators.joins import lookup_join
from loadbay.operators.versions import VERSION_KEY, latest


def high_watermark(df: DataFrame | None, time_col: str) -> datetime | None:
    """Return the latest timestamp in a column, or None for an empty or missing table, which needs a full load."""
    return (
        None
        if df is None
        else from_micros(df.agg(F.unix_micros(F.max(column(time_col)))).first()[0])
    )


def frontier(rows: DataFrame) -> str | None:
    """Return a fingerprint made of the latest `updated_at` and the count and checksum of the ids updated then.

    If it matches the previously stored fingerprint, a load can tell that nothing is new without reading its target.
    """
    checksum = F.sum(F.xxhash64("id").cast("decimal(19,0)"))
    stats_df = rows.groupBy(F.unix_micros("updated_at").alias("instant")).agg(
        F.count("*"), checksum
    )
    latest_stats = stats_df.orderBy(F.desc("instant")).first()
    return latest_stats and " ".join(map(str, latest_stats))


def get_new_versions(
    rows: DataFrame, target_df: DataFrame | None, since: datetime | None
) -> DataFrame:
    """Given rows updated at or after `since`, return the latest export of each version not yet in `target_df`.

    Each load re-fetches its boundary second, as more records may have changed within it. Only that overlap is read
    from the target. If `since` is None, the target is assumed to be empty.
    """
    versions = latest(rows, VERSION_KEY, ["export_id"])
    if since is None:
        return versions
    existing_keys = target_df.filter(F.col("updated_at") >= F.lit(since)).select(
        *VERSION_KEY
    )
    return versions.join(existing_keys, list(VERSION_KEY), "left_anti").selectExpr(
        *map(quoted, rows.columns)
    )


def get_changed_keys(
    df: DataFrame,
    key: str,
    time_col: str,
    after: datetime | None,
    until: datetime | None,
) -> DataFrame:
    """Return the distinct keys with a timestamp in (`after`, `until`]. Equal watermarks give an empty result."""
    in_range = column(time_col) <= F.lit(until)
    if after is not None:
        in_range &= column(time_col) > F.lit(after)
    return df.filter(in_range).select(key).distinct()


def get_new_rows(
    rows: DataFrame, target_df: DataFrame | None, offset_col: str, *subkeys: str
) -> DataFrame:
    """Return the rows whose feed offset is not yet in `target_df`; `subkeys` distinguish rows with the same offset.

    A batch spans a narrow range of offsets, and only target files that overlap this range are read.
    """
    if target_df is None:
        return rows
    low, high = rows.agg(F.min(offset_col), F.max(offset_col)).first()
    existing_keys = target_df.filter(
        F.col(offset_col).between(F.lit(low), F.lit(high))
    ).select(offset_col, *subkeys)
    return lookup_join(
        rows, existing_keys, [offset_col, *subkeys], "left_anti", stored=True
    )
