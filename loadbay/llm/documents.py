"""Helpers to read, sample and key documents, and to apply vectorised functions to their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.files import get_size_bytes
from loadbay.functions.names import column
from loadbay.operators.joins import salted_join
from loadbay.session import HOT_KEY_ROWS, SizeThreshold, get_shuffle_partitions
from loadbay.sources.folders import read_table, table_path
from loadbay.staging import stage, unique_name

WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE}]+"
ROW_KEY = "row_key"

# A source or tree node with fewer documents than this threshold is sorted in a single task.
HOT_DOCUMENTS = SizeThreshold(HOT_KEY_ROWS.setting, 1000)

_SMALLEST_SPLIT_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 20
_DRAWS = 1 << 52
_MOST_ROUTED_TIES = 16

# Takes documents, their decisions and the name of the decisions' range partition column. Returns each document once per
# candidate decision, with that column and any others needed to distinguish the candidates.
Partitioner = Callable[[DataFrame, DataFrame, str], DataFrame]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if its files are too small to give each core an input split."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, table_path(data_dir, "documents"))
        < parallelism * _SMALLEST_SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def bounded_sample(df: DataFrame, most: int) -> DataFrame:
    """Sample about `most` rows, never more, or all rows if they fit. A content hash determines selection and order."""
    row_hash = F.pmod(F.xxhash64(*map(column, df.columns)), F.lit(_DRAWS))
    fraction = min(1.0, most / max(df.count(), 1))
    return df.filter(row_hash < int(fraction * _DRAWS)).orderBy(row_hash).limit(most)


def sample_texts(docs: DataFrame, most: int) -> DataFrame:
    """Return a `bounded_sample` of distinct (`doc_id`, `text`) pairs.

    Only hashes pass through a single task; the texts are joined back afterwards.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    sampled_keys = bounded_sample(keyed.select("key"), most)
    return (
        keyed.join(F.broadcast(sampled_keys), "key", "left_semi").drop("key").distinct()
    )


def row_key(docs: DataFrame) -> Column:
    """Build a surrogate key that identifies a row without carrying its text.

    Keys sort by `doc_id`, nulls last. Duplicate rows share a key.
    """
    hash_inputs = [
        expr
        for name in docs.columns
        for expr in (column(name).isNull(), column(name).cast("string"))
    ]
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64(*hash_inputs).alias("content"),
    )


def build_row_key(docs: DataFrame) -> Column:
    """Return the `ROW_KEY` of a plan for `docs`, recording its source columns as metadata for `join_decisions`."""
    return F.col(ROW_KEY).alias(ROW_KEY, metadata={"made_from": docs.columns})


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join decisions to their documents on `ROW_KEY`, returning one row per decision.

    Texts are shuffled once, and identical rows are deduplicated in that shuffle if ids are not unique. A second shuffle
    happens only if an id is a hot key, to spread its decisions across tasks. Columns may have been added since the
    decisions were made. The job fails if a column was dropped, or a document has changed or is missing.
    """
    return _DecisionJoin(docs, decisions).by_key()


def join_decisions_sorted(
    docs: DataFrame,
    decisions: DataFrame,
    order: Sequence[str],
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Like `join_decisions`, but range-partition and sort by the decision columns in `order`, then by id.

    Range boundaries are computed from the decisions alone, avoiding an extra scan of the texts for sampling. Texts are
    shuffled for the join and again into their range partition. With a `partitioner`, they are shuffled directly to that
    partition and joined there, unless an id has so many rows that replicating them across ranges would cost too much.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_col = unique_name("range")
    partitioned = stage(decisions).repartitionByRange(num_partitions, *order, ROW_KEY)
    decision_join = _DecisionJoin(
        docs, stage(partitioned.withColumn(partition_col, F.spark_partition_id()))
    )
    if partitioner and decision_join.most_rows_of_an_id <= _MOST_ROUTED_TIES:
        joined = decision_join.within_ranges(partitioner, partition_col, num_partitions)
    else:
        joined = decision_join.by_key().repartitionById(num_partitions, partition_col)
    return joined.sortWithinPartitions(
        partition_col, *order, F.asc_nulls_last("doc_id")
    ).drop(partition_col)


class _DecisionJoin:
    """Joins documents and decisions on a common `key`, either directly or within range partitions."""

    def __init__(self, docs: DataFrame, decisions: DataFrame) -> None:
        source_cols = decisions.schema[ROW_KEY].metadata.get("made_from", docs.columns)
        if missing := [name for name in source_cols if name not in docs.columns]:
            raise ValueError(
                f"The plan tells documents apart by columns that these lack: {', '.join(missing)}"
            )
        self.key = unique_name(ROW_KEY)
        self.found = unique_name("found")
        # A persisted key has nullable fields. Cast up front: an implicit cast in the join would reshuffle the texts.
        doc_key = row_key(docs.select(*map(column, source_cols))).cast(
            decisions.schema[ROW_KEY].dataType
        )
        keyed = docs.withColumns({self.key: doc_key, self.found: F.lit(True)})
        self.docs = keyed.drop(*set(decisions.columns) - {ROW_KEY})
        self.decisions = decisions.withColumnRenamed(ROW_KEY, self.key)
        self.most_rows_of_an_id = (
            docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
        )

    def by_key(self) -> DataFrame:
        docs = self._folded(self.docs, [self.key])
        if self.most_rows_of_an_id <= HOT_KEY_ROWS.of(docs.sparkSession):
            return self._checked(self.decisions.join(docs, self.key, "left"))
        return self._checked(salted_join(stage(self.decisions), docs, [self.key]))

    def within_ranges(
        self, partitioner: Partitioner, place: str, num_partitions: int
    ) -> DataFrame:
        """Co-partition both sides on the `place` column. It is a join key, so the join needs no further shuffle."""
        routed = partitioner(self.docs, self.decisions, place).repartitionById(
            num_partitions, place
        )
        join_keys = [name for name in self.decisions.columns if name in routed.columns]
        decisions = self.decisions.repartitionById(num_partitions, place)
        return self._checked(
            decisions.join(
                self._folded(routed, join_keys).hint("merge"), join_keys, "left"
            )
        )

    def _folded(self, docs: DataFrame, keys: list[str]) -> DataFrame:
        return docs.dropDuplicates(keys) if self.most_rows_of_an_id > 1 else docs

    def _checked(self, joined: DataFrame) -> DataFrame:
        unmatched_error = F.raise_error(
            "The plan names a document that has changed or is gone."
        )
        columns = [
            name
            for name in self.docs.columns + self.decisions.columns
            if name not in (self.key, self.found)
        ]
        return joined.filter(F.coalesce(self.found, unmatched_error)).select(
            *map(column, columns)
        )


def map_text_blocks(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to blocks of non-null texts.

    Each block is about one megabyte, so memory use depends on the longest text rather than the batch size.
    """
    return map_column_blocks(docs, text_or_empty(), pc.binary_length, func, schema)


def map_column_blocks(
    df: DataFrame,
    value: Column,
    get_sizes: Callable[[pa.Array], pa.Array],
    func: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to blocks of `value`. No other column leaves the JVM."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in iter_block_bounds(
                get_sizes(batch).to_numpy(), _BLOCK_BYTES
            ):
                results = zip(func(batch[start:end]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The explode blocks predicate pushdown below the UDF, which would otherwise evaluate it twice.
    results = F.explode(F.array(F.arrow_udf(process_batches, result_type)(value)))
    passthrough = F.struct(*map(column, df.drop(*result_type.names).columns))
    return df.select(passthrough.alias("own"), results.alias("results")).select(
        "own.*", "results.*"
    )


def iter_block_bounds(sizes: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over each block's (start, end) indices. A block may exceed `block_size` by less than its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // block_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    binary = strings.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten a numeric list column into a matrix with `width` columns."""
    return pc.list_flatten(lists, recursive=True).to_numpy().reshape(-1, width)
