"""Skew-resistant window functions.

A standard window sends all rows of a key to one task. `with_window_columns` samples the sort keys, splits each hot
key into contiguous slices, evaluates the window within each slice, and then propagates one summary row per slice
across the boundaries. Results match the standard window regardless of the split points. A table without partition
keys is treated as a single hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadbay.functions.names import column
from loadbay.operators.nested import with_column_once
from loadbay.session import HOT_KEY_ROWS, SizeThreshold, get_shuffle_partitions
from loadbay.staging import stage_with_metrics

SLICE = "_slice"
_IS_HOT_KEY = "_in_cut_key"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class RunningWindowFunction:
    """A window function that can be evaluated per slice and then combined across slices."""

    within_slice: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> RunningWindowFunction:
    """Compute the cumulative sum of `value`, including the current row."""
    return RunningWindowFunction(
        within_slice=lambda window: F.sum(value).over(_through_current_row(window)),
        summarize=lambda _: F.sum(value),
        across_slices=lambda sums, window: F.sum(sums).over(
            _before_current_row(window)
        ),
        combine=lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def row_number() -> RunningWindowFunction:
    """Compute the 1-based row number within each key, as a bigint."""
    return running_sum(F.lit(1))


def previous(value: Column) -> RunningWindowFunction:
    """Get `value` from the previous row (lag), or null for a key's first row."""
    wrapped = F.struct(value.alias("value"))
    return RunningWindowFunction(
        within_slice=lambda window: F.lag(wrapped).over(window),
        summarize=lambda sort_key: F.max_by(wrapped, sort_key),
        across_slices=lambda last_values, window: F.lag(last_values).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def next_value(value: Column) -> RunningWindowFunction:
    """Get `value` from the next row (lead), or null for a key's last row."""
    wrapped = F.struct(value.alias("value"))
    return RunningWindowFunction(
        within_slice=lambda window: F.lead(wrapped).over(window),
        summarize=lambda sort_key: F.min_by(wrapped, sort_key),
        across_slices=lambda first_values, window: F.lead(first_values).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous_non_null(value: Column) -> RunningWindowFunction:
    """Get the last non-null `value` before the current row."""
    return RunningWindowFunction(
        within_slice=lambda window: F.last(value, ignorenulls=True).over(
            _before_current_row(window)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across_slices=lambda last_values, window: F.last(
            last_values, ignorenulls=True
        ).over(_before_current_row(window)),
        combine=F.coalesce,
    )


def preceding_max(value: Column) -> RunningWindowFunction:
    """Compute the running maximum of `value`, excluding the current row."""
    return RunningWindowFunction(
        within_slice=lambda window: F.max(value).over(_before_current_row(window)),
        summarize=lambda _: F.max(value),
        across_slices=lambda max_values, window: F.max(max_values).over(
            _before_current_row(window)
        ),
        combine=F.greatest,
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    stored: bool = False,
    hot_rows: SizeThreshold = HOT_KEY_ROWS,
    **window_funcs: RunningWindowFunction,
) -> DataFrame:
    """Add a column for each of `window_funcs`, partitioned by `keys` and sorted by `order` ascending.

    `order` must be unique within a key. The input is read several times, so it is staged unless `stored` indicates
    that it is already materialized. Keys with fewer than `hot_rows` rows are never split.
    """
    sliced_df, has_hot_keys = split_hot_keys(
        df, keys, order, stored=stored, hot_rows=hot_rows
    )
    order_cols = [column(name) for name in order]
    window = Window.partitionBy(*map(column, keys), SLICE).orderBy(*order_cols)
    windowed_df = sliced_df.withColumns(
        {name: func.within_slice(window) for name, func in window_funcs.items()}
    )
    if not has_hot_keys:
        final_cols = {
            name: func.combine(F.col(name), F.lit(None))
            for name, func in window_funcs.items()
        }
        return windowed_df.withColumns(final_cols).drop(SLICE)

    carry_cols = {name: f"_carried_{name}" for name in window_funcs}
    summary_window = Window.partitionBy("_cut_key").orderBy("_cut_slice")
    summaries_df = (
        sliced_df.filter(_IS_HOT_KEY)
        .groupBy(_key(keys).alias("_cut_key"), F.col(SLICE).alias("_cut_slice"))
        .agg(
            *[
                func.summarize(F.struct(*order_cols)).alias(carry_cols[name])
                for name, func in window_funcs.items()
            ]
        )
        .withColumns(
            {
                carry_cols[name]: func.across_slices(
                    F.col(carry_cols[name]), summary_window
                )
                for name, func in window_funcs.items()
            }
        )
    )
    # Safe to broadcast: each split adds at most two summaries, and splits scale with shuffle partitions, not data size.
    join_condition = (_key(keys) == F.col("_cut_key")) & (
        F.col(SLICE) == F.col("_cut_slice")
    )
    return (
        windowed_df.join(F.broadcast(summaries_df), join_condition, "left")
        .withColumns(
            {
                name: func.combine(F.col(name), F.col(carry_cols[name]))
                for name, func in window_funcs.items()
            }
        )
        .drop(SLICE, _IS_HOT_KEY, "_cut_key", "_cut_slice", *carry_cols.values())
    )


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    stored: bool = False,
    hot_rows: SizeThreshold = HOT_KEY_ROWS,
) -> tuple[DataFrame, bool]:
    """Add a `SLICE` id that increases with `order` within each key, so (key, slice) groups balance across tasks.

    Return the DataFrame and whether any key was large enough to be split.
    """
    if stored:
        row_count = df.count()
    else:
        df, metrics = stage_with_metrics(df)
        row_count = metrics["rows"]

    sort_key = F.struct(F.xxhash64(_key(keys)).alias("_key_hash"), *map(column, order))
    split_points, hot_key_hashes = _sample_split_points(
        df, sort_key, row_count, hot_rows.of(df.sparkSession)
    )
    if not split_points:
        return df.withColumn(SLICE, F.lit(0)), False

    # Binary search the split points, one tree level per step. They are literals, so a retried task splits at the
    # same rows. If the optimizer collapsed the steps, the expression would grow exponentially.
    sliced_df = df.withColumns(
        {
            _IS_HOT_KEY: sort_key["_key_hash"].isin(hot_key_hashes),
            "_position": sort_key,
            SLICE: F.lit(0),
        }
    )
    level_type = ArrayType(sliced_df.schema["_position"].dataType)
    for height in reversed(range(len(split_points).bit_length())):
        level = F.from_json(
            F.lit(f"[{','.join(split_points[2**height - 1 :: 2 * 2**height])}]"),
            level_type,
            _EXACT_JSON,
        )
        goes_right = F.col(_IS_HOT_KEY) & (
            F.get(level, F.col(SLICE)) <= F.col("_position")
        )
        sliced_df = with_column_once(
            sliced_df, SLICE, 2 * F.col(SLICE) + F.when(goes_right, 1).otherwise(0)
        )
    return sliced_df.drop("_position"), True


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*map(column, keys)) if keys else F.lit(0)


def _sample_split_points(
    df: DataFrame, sort_key: Column, row_count: int, hot_rows: int
) -> tuple[list[str], list[int]]:
    """Return the sorted split points as JSON strings, and the hashes of the keys they split.

    Samples about `_SAMPLES_PER_SLICE` rows per slice, regardless of table size.
    """
    rows_per_slice = max(
        hot_rows,
        row_count // (_SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)),
    )
    if row_count <= rows_per_slice:
        return [], []

    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    split_points_json = F.transform(
        F.sort_array(F.collect_list("cut")), lambda point: F.to_json(point, _EXACT_JSON)
    )
    return (
        df.select(sort_key.alias("position"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy("position._key_hash")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .select(
            F.explode(
                F.filter(
                    "positions", lambda _, index: (index + 1) % samples_per_slice == 0
                )
            ).alias("cut")
        )
        .agg(split_points_json, F.collect_set("cut._key_hash"))
        .first()
    )


def with_recent_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    lookback_rows: int,
    name: str,
) -> DataFrame:
    """Add the array column `name` with the non-null values of `value_col` in the preceding `lookback_rows` rows.

    Rows are numbered and partitioned into blocks. Each block's trailing rows are replicated into the next block so
    that window frames are complete at the boundary.
    """
    rows_per_block = max(lookback_rows, HOT_KEY_ROWS.of(df.sparkSession))
    primary_block, overlap_block = (
        F.floor((F.col("_place") + offset) / rows_per_block)
        for offset in (0, lookback_rows)
    )
    window = (
        Window.partitionBy(*map(column, keys), "_block")
        .orderBy("_place")
        .rowsBetween(-lookback_rows, -1)
    )
    return (
        with_window_columns(df, keys, order, _place=row_number())
        .withColumn("_block", F.explode(F.sequence(primary_block, overlap_block)))
        .withColumn(name, F.collect_list(column(value_col)).over(window))
        .filter(F.col("_block") == primary_block)
        .drop("_place", "_block")
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], name: str = "type", start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start`, sorted by `order`, without moving all rows to a single partition."""
    return with_window_columns(df, [], order, **{name: row_number()}).withColumn(
        name, F.col(name) + (start - 1)
    )
