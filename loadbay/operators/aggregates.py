"""Aggregations beyond Spark's built-ins. Each is partially aggregated map-side or per slice before the final merge."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.operators.joins import lookup_join
from loadbay.operators.ordered import (
    SLICE,
    with_window_columns,
    running_sum,
    split_hot_keys,
)
from loadbay.staging import stage


def group_concat(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    concat_cols: Mapping[str, Column],
    sep: str = ",",
    **sums: Column,
) -> DataFrame:
    """Per key, concatenate the non-null values of each of `concat_cols` and sum each of `sums`.

    Values are sorted by `order_by`; the result is null if there are none. Hot keys are sorted and concatenated in
    slices across many tasks, so only the partial strings are merged in a single task.
    """
    sliced_df, was_split = split_hot_keys(df, keys, order_by)

    def concat_sorted(value: Column, sort_cols: Sequence[Column]) -> Column:
        entry = F.when(
            value.isNotNull(), F.struct(*sort_cols, value.cast("string").alias("_text"))
        )
        return F.when(
            F.count(value) > 0,
            F.array_join(F.sort_array(F.collect_list(entry))["_text"], sep),
        )

    partial_df = sliced_df.groupBy(*map(column, keys), SLICE).agg(
        *[
            concat_sorted(value, [column(name) for name in order_by]).alias(name)
            for name, value in concat_cols.items()
        ],
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    if not was_split:
        return partial_df.drop(SLICE)
    return partial_df.groupBy(*map(column, keys)).agg(
        *[
            concat_sorted(column(name), [F.col(SLICE)]).alias(name)
            for name in concat_cols
        ],
        *[F.sum(name).alias(name) for name in sums],
    )


def having_all(
    df: DataFrame,
    key: str,
    array_col: str,
    required: Sequence[object],
    **aggregates: Column,
) -> DataFrame:
    """Return the keys whose `array_col` arrays together contain every required item, with any extra aggregates."""
    item_flags = [
        F.bool_or(F.array_contains(column(array_col), item)).cast("int")
        for item in required
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    has_all = math.prod(item_flags, start=F.lit(1)) == 1
    return (
        df.groupBy(key)
        .agg(has_all.alias("_has_all"), *extra_aggs)
        .filter("_has_all")
        .drop("_has_all")
    )


def top_k_distinct(df: DataFrame, col_name: str, k: int = 2) -> DataFrame:
    """Return the `k` largest distinct non-null values of a column."""
    return (
        df.select(column(col_name))
        .dropna()
        .distinct()
        .orderBy(column(col_name).desc())
        .limit(k)
    )


def agreement_rate(df: DataFrame, left_col: str, right_col: str) -> float | None:
    """Return the fraction of rows where two columns are equal, ignoring rows where either is null."""
    return df.agg(F.avg((column(left_col) == column(right_col)).cast("int"))).first()[0]


def distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    **sums: Column,
) -> DataFrame:
    """Per key, compute `row_count` and the `value_count`, `mean`, `max` and exact percentiles of an integer column.

    Percentiles use the nearest-rank method (rank ceiling(p * n) of n values) on a cumulative histogram, so no task
    holds all values of a key. Null keys form their own group, and each of `sums` is summed per key.
    """
    frequency = F.col("_uses")
    has_value = F.col("_value").isNotNull()
    histogram = stage(
        df.groupBy(
            F.struct(*map(column, keys)).alias("_group"),
            column(value_col).alias("_value"),
        ).agg(
            F.count("*").alias("_uses"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
    )
    non_null_count = F.when(has_value, frequency).otherwise(0)
    value_counts = histogram.groupBy("_group").agg(
        F.sum(non_null_count).alias("value_count")
    )
    ranked_df = with_window_columns(
        histogram,
        ["_group"],
        ["_value"],
        stored=True,
        _rank=running_sum(non_null_count),
    )

    def percentile(quantile: Fraction) -> Column:
        reaches_rank = (
            F.col("_rank") * quantile.denominator
            >= F.col("value_count") * quantile.numerator
        )
        return F.min(F.when(reaches_rank, F.col("_value")))

    value_sum = F.sum(F.col("_value").cast("decimal(19,0)") * frequency).cast("double")
    return (
        lookup_join(ranked_df, value_counts, ["_group"])
        .groupBy(*[F.col("_group")[key].alias(key) for key in keys], "value_count")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.try_divide(value_sum, F.col("value_count")).alias("mean"),
            F.max("_value").alias("max"),
            *[
                percentile(Fraction(str(quantile))).alias(name)
                for name, quantile in percentiles.items()
            ],
            *[F.sum(name).alias(name) for name in sums],
        )
    )
