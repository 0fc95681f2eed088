"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from math import ceil, isqrt
from operator import and_
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, VariantType

from loadbay.files import get_size_bytes
from loadbay.functions.names import column
from loadbay.operators.bloom import BloomFilter
from loadbay.operators.nested import NESTED_TYPES
from loadbay.operators.ordered import with_window_columns, previous_non_null
from loadbay.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_shuffle_partitions
from loadbay.staging import stage_with_metrics, unique_name

_FIELD_BYTES = 16
_FILE_COUNT_THRESHOLD = 16
_OVERSIZE_FACTOR = 1000
_SALT_BUCKETS_PER_TASK = 4
_MAX_SALT_BUCKETS = 4096
_SAMPLES_PER_HOT_KEY = 16
_MAX_BLOOM_PASS_RATE = 0.6


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `df` in bytes."""
    size = F.lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(column(field.name)))
        elif isinstance(field.dataType, NESTED_TYPES):
            size += F.zeroifnull(F.octet_length(F.to_json(column(field.name))))
    return size


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns that may contain them are cast to string."""
    cols_to_cast = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (*NESTED_TYPES, VariantType))
    }
    return F.xxhash64(
        *[
            column(name).cast("string") if name in cols_to_cast else column(name)
            for name in df.columns
        ]
    )


def _row_salt(df: DataFrame) -> Column:
    """Hash the row and its partition ID into a salt that spreads duplicate rows and is stable across task retries."""
    return F.hash(_row_hash(df), F.spark_partition_id())


def _coerce_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to their common types so that they hash identically on both sides."""
    key_cols = list(map(column, keys))
    common_schema = (
        left.select(key_cols).union(right.select(key_cols)).schema.toNullable()
    )
    return [
        key_col.cast(field.dataType).alias(field.name)
        for key_col, field in zip(key_cols, common_schema)
    ]


def _num_salt_buckets(df: DataFrame) -> int:
    return min(
        _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession),
        _MAX_SALT_BUCKETS,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Scans the data unless its files far exceed the limit."""
    spark = df.sparkSession
    max_bytes = BROADCAST_BYTES.of(df.sparkSession)
    files = df.inputFiles()
    if len(files) > _FILE_COUNT_THRESHOLD:
        sizes = [
            get_size_bytes(spark, unquote(file))
            for file in files[:: len(files) // _FILE_COUNT_THRESHOLD]
        ]
        if fmean(sizes) * len(files) > _OVERSIZE_FACTOR * max_bytes:
            return False
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= max_bytes


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join facts to a dimension with few rows per key; `how` is left, inner, left_semi or left_anti.

    The dimension's size is estimated first, and it is staged in the same pass unless already materialized (`stored`).
    A small dimension is broadcast, and a large one uses `bloom_filtered_join`.
    """
    if stored:
        can_broadcast = fits_broadcast(dimension)
    else:
        dimension, metrics = stage_with_metrics(
            dimension, bytes=F.sum(estimate_row_bytes(dimension))
        )
        can_broadcast = (metrics["bytes"] or 0) <= BROADCAST_BYTES.of(
            facts.sparkSession
        )
    if can_broadcast:
        return facts.join(F.broadcast(dimension), list(keys), how)
    return bloom_filtered_join(facts, dimension, keys, how)


def bloom_filtered_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `salted_join` on only the facts that pass a Bloom filter of the materialized dimension's keys.

    The other facts cannot match. They are dropped or, in a left or anti join, re-read and appended without a shuffle.
    The filter is skipped if it would exceed the broadcast limit, or if most sampled facts pass it.
    """
    key_cols = list(map(column, keys))
    key_hash = F.xxhash64(*_coerce_join_keys(facts, dimension, keys))
    bloom = BloomFilter.of(dimension, key_hash, dimension.count())
    if bloom is None:
        return salted_join(facts, dimension, keys, how)

    flag_col = unique_name("passes")
    flagged_sample = bloom.marked(sample_for_skew(facts.select(key_cols)), flag_col)
    sample, metrics = stage_with_metrics(flagged_sample, passing=F.count_if(flag_col))
    if metrics["passing"] > _MAX_BLOOM_PASS_RATE * metrics["rows"]:
        return salted_join(facts, dimension, keys, how, sample)

    flagged_df = bloom.marked(facts, flag_col)
    # The partition ID makes the filter nondeterministic, which stops Spark pushing a semi or anti join below it.
    candidates = flagged_df.filter(
        F.when(F.spark_partition_id() >= 0, F.col(flag_col))
    ).drop(flag_col)
    joined_df = salted_join(candidates, dimension, keys, how, sample.filter(flag_col))
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.union(
        flagged_df.filter(~F.col(flag_col))
        .drop(flag_col)
        .join(dimension.limit(0), list(keys), how)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the facts of each hot key and replicates its dimension rows to every salt bucket.

    Hot keys are detected from a small sample of the facts, drawn here unless provided. The salt is a hash of the row
    and its partition ID, so duplicate rows are spread too and a retried task assigns every row to the same bucket.
    """
    num_buckets = _num_salt_buckets(facts)
    key_hash = F.xxhash64(*map(column, keys))
    sample = (
        sample_for_skew(facts.select(*map(column, keys))) if sample is None else sample
    )
    hot_hashes = _find_hot_key_hashes(sample, key_hash, num_buckets)
    if not hot_hashes:
        return facts.join(dimension, list(keys), how)

    salt_col = unique_name("lane")
    fact_schema = facts.schema.toNullable()
    salt = F.pmod(_row_salt(facts), F.lit(num_buckets))
    dimension_hash = F.xxhash64(
        *[column(key).try_cast(fact_schema[key].dataType) for key in keys]
    )
    max_salt = F.when(dimension_hash.isin(hot_hashes), num_buckets - 1).otherwise(0)
    return (
        facts.withColumn(salt_col, F.when(key_hash.isin(hot_hashes), salt).otherwise(0))
        .join(
            dimension.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt))),
            [*keys, salt_col],
            how,
        )
        .drop(salt_col)
    )


def partial_broadcast_join(
    facts: DataFrame, dimension: DataFrame, key: str, freq_col: str, how: str = "left"
) -> DataFrame:
    """Left or inner join to a materialized dimension with unique keys; `freq_col` is each key's frequency in `facts`.

    If the whole dimension is too large to broadcast, the rows for its most frequent keys are broadcast and only the
    remaining facts are shuffled. The facts are read several times, so they should be materialized or cheap to compute.
    """
    row_bytes = estimate_row_bytes(dimension)
    freq_bin = F.floor(4 * F.log2(column(freq_col) + 1))
    bytes_by_bin = dict(dimension.groupBy(freq_bin).agg(F.sum(row_bytes)).collect())
    remaining_bytes = BROADCAST_BYTES.of(facts.sparkSession)
    for cutoff in sorted(bytes_by_bin, reverse=True):
        if (remaining_bytes := remaining_bytes - bytes_by_bin[cutoff]) < 0:
            hot_dim = F.broadcast(dimension.filter(freq_bin > cutoff))
            cold_dim = dimension.filter(freq_bin <= cutoff)
            cold_joined_df = salted_join(
                facts.join(hot_dim, key, "left_anti"), cold_dim, [key], how
            )
            return facts.join(hot_dim, key).unionByName(cold_joined_df)
    return facts.join(F.broadcast(dimension), key, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter `df` to the keys in the materialized `keys_df` without shuffling it. False positives may remain."""
    key_hash = F.xxhash64(*_coerce_join_keys(df, keys_df, keys))
    flag_col = unique_name("passes")
    bloom = BloomFilter.of(
        keys_df, key_hash, keys_df.agg(F.approx_count_distinct(key_hash)).first()[0]
    )
    return (
        df
        if bloom is None
        else bloom.marked(df, flag_col).filter(flag_col).drop(flag_col)
    )


def assign_balanced_shards(
    df: DataFrame, key: str, subkey: str, shard_rows: int
) -> tuple[Column, int]:
    """Return a shard ID expression and the number of shards, targeting about `shard_rows` rows per shard.

    Rows with the same key go to the same shard, except that hot keys are split further by `subkey`.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(column(key))
    sample, metrics = stage_with_metrics(sample_for_skew(df.select(column(key))))
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        ceil(metrics["rows"] / _skew_sample_fraction(df) / shard_rows),
    )
    is_hot = key_hash.isin(
        _find_hot_key_hashes(sample, key_hash, _SALT_BUCKETS_PER_TASK * n_shards)
    )
    return (
        F.pmod(
            F.xxhash64(column(key), F.when(is_hot, column(subkey))), F.lit(n_shards)
        ).cast("int"),
        n_shards,
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each side salts its hot keys, and the other side's rows for those keys are replicated to every salt bucket. A key
    that is hot on both sides forms a grid in which each pair of rows is joined in exactly one cell. Both inputs should
    be materialized or cheap to compute.
    """
    num_buckets = _num_salt_buckets(left)
    join_keys = _coerce_join_keys(left, right, keys)
    left_hash, right_hash = (
        F.xxhash64(F.lit(side), *join_keys) for side in ("left", "right")
    )
    all_keys = left.select(left_hash.alias("key")).union(right.select(right_hash))
    hot_hashes = _find_hot_key_hashes(
        sample_for_skew(all_keys), F.col("key"), num_buckets
    )
    if not hot_hashes:
        return left.join(right, list(keys))

    is_hot = [left_hash.isin(hot_hashes), right_hash.isin(hot_hashes)]
    shape = [
        F.when(is_hot[0] & is_hot[1], isqrt(num_buckets) + 1)
        .when(hot, num_buckets)
        .otherwise(1)
        for hot in is_hot
    ]
    cell_col = unique_name("cell")

    def assign_cells(df: DataFrame, axis: int, other_axis: int) -> DataFrame:
        replicated_df = df.withColumn(
            cell_col, F.explode(F.sequence(F.lit(0), shape[other_axis] - 1))
        )
        salts = {axis: F.pmod(_row_salt(df), shape[axis]), other_axis: F.col(cell_col)}
        salted_key = F.struct(
            *join_keys, (salts[0] * num_buckets + salts[1]).alias(cell_col)
        )
        non_null_df = replicated_df.filter(
            reduce(and_, [column(key).isNotNull() for key in keys])
        )
        # Pin the partition count, because AQE would size partitions by the row count before the join fans out.
        return non_null_df.withColumn(cell_col, salted_key).repartition(
            get_shuffle_partitions(df.sparkSession), cell_col
        )

    joined_df = (
        assign_cells(left, 0, 1)
        .join(assign_cells(right, 1, 0).drop(*keys), cell_col)
        .drop(cell_col)
    )
    return joined_df.select(*map(column, [*keys, *joined_df.drop(*keys).columns]))


def sample_for_skew(facts: DataFrame) -> DataFrame:
    """Sample just enough rows to detect hot keys."""
    return facts.sample(_skew_sample_fraction(facts), seed=0)


def _skew_sample_fraction(facts: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS.of(facts.sparkSession))


def _find_hot_key_hashes(
    sample: DataFrame, key_hash: Column, num_buckets: int
) -> list[int]:
    """Return the hashes of keys that exceed one bucket's share of a `sample_for_skew` sample; at most `num_buckets`."""
    count_threshold = min(_SAMPLES_PER_HOT_KEY, HOT_KEY_ROWS.of(sample.sparkSession))
    key_counts = sample.groupBy(key_hash.alias("key")).count()
    staged_counts, metrics = stage_with_metrics(
        key_counts, sampled=F.zeroifnull(F.sum("count"))
    )
    hot_keys = staged_counts.filter(
        F.col("count") > max(count_threshold, metrics["sampled"] / num_buckets)
    )
    return [key for key, _ in hot_keys.collect()]


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window but without shuffling a whole group to one task.

    Null keys form their own group. `df` is read twice, so it should be materialized or cheap to compute.
    """
    keyed_df = df.withColumn("_group", F.struct(*map(column, keys)))
    totals_df = keyed_df.groupBy("_group").agg(
        *[value.alias(name) for name, value in totals.items()]
    )
    return lookup_join(keyed_df, totals_df, ["_group"]).drop("_group")


def semi_join_or_all(df: DataFrame, key: str, values: Sequence[object]) -> DataFrame:
    """Return the rows whose `key` is in a short list of `values`, or all rows if the list is empty."""
    return df.filter(column(key).isin(list(values))) if values else df


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    left_id: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp, or to nulls if none.

    `right` must have one row per key and timestamp, and `left_id` must uniquely identify left rows. The sides are
    unioned into one timeline and forward-filled, so the cost is the sum of their sizes rather than the product.
    """
    value_cols = [name for name in right.columns if name not in keys]
    right_rows = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        column(right_time).alias("_time"),
        F.lit(False).alias("_asks"),
        F.struct(*value_cols).alias("_state"),
    )
    left_rows = left.withColumns({"_time": column(left_time), "_asks": F.lit(True)})
    timeline = with_window_columns(
        union_by_name([left_rows, right_rows]),
        keys,
        ["_time", "_asks", left_id],
        _match=previous_non_null(F.col("_state")),
    )
    return timeline.filter("_asks").select(*map(column, left.columns), "_match.*")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    span: timedelta,
) -> DataFrame:
    """Join rows with equal keys where `right_time` is between `left_time` and `left_time + span`, inclusive.

    Timestamps are binned by `span` and the bin is added to the join key, so a hot key's rows are compared only with
    rows close in time. `grid_join` handles skew within a bin, so both sides should be materialized or cheap to compute.
    """
    width = span // timedelta(microseconds=1)
    left_ts = F.unix_micros(column(left_time))
    right_ts = F.unix_micros(column(right_time))
    first_bin = left_ts - F.pmod(left_ts, F.lit(width))
    left_binned = left.withColumn(
        "_cell", F.explode(F.array(first_bin, first_bin + width))
    )
    right_binned = right.withColumn("_cell", right_ts - F.pmod(right_ts, F.lit(width)))
    return (
        grid_join(left_binned, right_binned, [*keys, "_cell"])
        .filter(right_ts.between(left_ts, left_ts + width))
        .drop("_cell")
    )


def outer_join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join all DataFrames on `key`, returning every combination of their rows per key.

    Each input is shuffled once, and the joined output is never shuffled. A key with a large fan-out is partitioned
    into a grid with one axis per input, and each cell is joined in its own task. The inputs should be materialized or
    cheap to compute.
    """
    hot_key_threshold = HOT_KEY_ROWS.of(dfs[0].sparkSession)
    rows_per_block = max(2, int(hot_key_threshold ** (1 / len(dfs))))
    non_null_dfs = [df.filter(column(key).isNotNull()) for df in dfs]

    def product(factors: Column) -> Column:
        return F.aggregate(
            factors,
            F.lit(1).cast("bigint"),
            lambda acc, factor: acc * F.greatest(factor, F.lit(1)),
        )

    is_hot = product(F.col("_sizes")) > hot_key_threshold
    block_counts = F.transform(
        "_sizes", lambda size: F.greatest(F.ceil(size / rows_per_block), F.lit(1))
    )
    grids, metrics = stage_with_metrics(
        union_by_name(
            [
                df.select(key, F.lit(axis).alias("_axis"))
                for axis, df in enumerate(non_null_dfs)
            ]
        )
        .groupBy(key)
        .agg(
            F.array(
                *[F.count_if(F.col("_axis") == axis) for axis in range(len(dfs))]
            ).alias("_sizes")
        )
        .withColumn("_blocks", F.when(is_hot, block_counts)),
        hot=F.count("_blocks"),
    )
    all_cells = F.sequence(
        F.lit(0), F.coalesce(product(F.col("_blocks")) - 1, F.lit(0))
    )

    def assign_cells(df: DataFrame, axis: int) -> DataFrame:
        """Replicate each row to every grid cell that matches its block along `axis`."""
        if not metrics["hot"]:
            return df.withColumn("_cell", F.lit(0).cast("bigint"))
        num_blocks = F.col("_blocks")[axis]
        stride = product(F.slice("_blocks", 1, axis))
        block = F.pmod(_row_hash(df), num_blocks)
        row_cells = F.filter(
            all_cells,
            lambda cell: (F.floor(cell / stride) % num_blocks).eqNullSafe(block),
        )
        hot_grids = grids.filter(F.col("_blocks").isNotNull()).select(key, "_blocks")
        return (
            lookup_join(df, hot_grids, [key], stored=True)
            .withColumn("_cell", F.explode(row_cells))
            .drop("_blocks")
        )

    # Pin the partition count, because AQE would size partitions by the row count before the join fans out.
    cells = grids.select(key, "_sizes", F.explode(all_cells).alias("_cell"))
    joined_df = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), key, "_cell"
    )
    for axis, df in enumerate(non_null_dfs):
        # Keep unmatched rows only if this input lacks the key entirely, not if one of its blocks happens to be empty.
        joined_df = (
            joined_df.join(
                assign_cells(df, axis).withColumn("_found", F.lit(True)),
                [key, "_cell"],
                "left",
            )
            .filter(F.col("_found") | (F.col("_sizes")[axis] == 0))
            .drop("_found")
        )
    return union_by_name(
        [
            joined_df.drop("_sizes", "_cell"),
            *[df.filter(column(key).isNull()) for df in dfs],
        ]
    )
