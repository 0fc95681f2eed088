"""Partition documents into size-balanced shards that co-locate similar documents, using a k-d tree over metadata.

Each node is split at the exact byte-weighted median of its widest dimension, and each leaf is a shard. The metadata is
sorted once to assign slots, and the texts are shuffled only when the shards are written.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, NumericType, TimestampType

from loadbay.functions.names import column
from loadbay.llm.documents import (
    HOT_DOCUMENTS,
    ROW_KEY,
    build_row_key,
    read_documents,
    join_decisions_sorted,
    row_key,
    text_or_empty,
)
from loadbay.llm.kd_tree import KdTree
from loadbay.operators.ordered import with_window_columns, row_number
from loadbay.staging import stage_with_metrics

RECORD_OVERHEAD_BYTES = 16
CORPUS_SHARDS = 40
CORPUS_DIMENSIONS = ("source", "lang", "n_chars")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `text_crc32`, `shard`, 0-based `slot` and `ROW_KEY`.

    Pass either `target_bytes` per shard or the number of `shards`. `size` is the text's length in UTF-8 bytes (0 for
    null) plus a per-record overhead. Documents are never split, so a shard can miss its target by about the size of
    the largest one, and some shards stay empty if there are too few documents.

    Numeric, date and timestamp dimensions are ordered by value, nulls first. Others are ordered by hash, with null
    treated as a separate value. Ties are broken by id, or by its hash for non-integer ids. Duplicate rows are assigned
    individually, so even heavily skewed values are spread evenly. Other columns only order rows with the same id.
    Empty input returns no rows.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive number of either shards or target_bytes."
        )
    points, metrics = stage_with_metrics(
        docs.select(
            row_key(docs).alias(ROW_KEY),
            F.monotonically_increasing_id().alias("serial"),
            (
                F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
            ).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            F.array(*[_dimension_coordinate(docs, name) for name in dimensions]).alias(
                "coordinates"
            ),
        ),
        bytes=F.sum("size"),
    )
    num_leaves = shards or math.ceil((metrics["bytes"] or 1) / target_bytes)

    points = points.withColumns({"weight": F.col("size"), "ties": _tie_breakers(docs)})
    sharded = (
        KdTree.fit(points, num_leaves)
        .with_leaves(points, "shard")
        .drop("weight", "coordinates", "ties")
    )
    ranked = with_window_columns(
        sharded,
        ["shard"],
        [ROW_KEY, "serial"],
        hot_rows=HOT_DOCUMENTS,
        place=row_number(),
    )
    slot = (F.col("place") - 1).alias("slot")
    return ranked.select(
        f"{ROW_KEY}.doc_id", "size", "text_crc32", "shard", slot, build_row_key(docs)
    )


def _dimension_coordinate(docs: DataFrame, name: str) -> Column:
    data_type = docs.schema[name].dataType
    if isinstance(data_type, (DateType, TimestampType)):
        return column(name).cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        value = column(name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.xxhash64(column(name).cast("string")).cast("double")


def _tie_breakers(docs: DataFrame) -> Column:
    """Encode a row's `ROW_KEY` and `serial` number as an integer array for breaking ties."""
    key = F.col(ROW_KEY)
    has_integer_id = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    doc_id = (
        F.zeroifnull(key["doc_id"]) if has_integer_id else F.xxhash64(key["doc_id"])
    )
    return F.array(key["unnamed"].cast("bigint"), doc_id, key["content"], "serial")


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write `docs` to a new directory, partitioned by shard and sorted by slot as assigned by `assign_shards`.

    A shard larger than one task's share of the data is written by several tasks, as consecutive files. The write fails
    if an assigned document, or one of its columns, is missing.
    """
    sorted_docs = join_decisions_sorted(
        docs, assignments.select(ROW_KEY, "shard", "slot"), ["shard", "slot"]
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard and slot of every document.

    `law` records that shards are balanced by bytes. Adding a shard rebuilds the tree, so `grown_shard` is always null.
    """
    return assign_shards(
        read_documents(spark, data_dir), CORPUS_DIMENSIONS, shards=CORPUS_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
