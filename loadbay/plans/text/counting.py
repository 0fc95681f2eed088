"""Count (context, next word) pairs, optimized for corpora where most pairs occur only once.

A plain aggregation would shuffle about one row per token, several times the size of the corpus. Instead, each task
pre-aggregates one block of pairs at a time and sends each shard its partial counts as one row of sorted, compressed
lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import assign_balanced_shards
from loadbay.session import SizeThreshold

# Pairs a task buffers per block before the shuffle. After the shuffle it holds a shard of about twice as many.
MAX_PAIRS_PER_BLOCK = SizeThreshold("spark.loadbay.blockPairs", 1_000_000)


def count_next_words(pairs: DataFrame) -> DataFrame:
    """Return the `count` of each (`context`, `word`) pair. Both must be non-null and contain no tabs or newlines.

    Rows with the same context are contiguous within one partition, unless the context is a hot key that must be split.
    """
    pairs_per_block = MAX_PAIRS_PER_BLOCK.of(pairs.sparkSession)
    shard_id, num_shards = assign_balanced_shards(
        pairs, "context", "word", 2 * pairs_per_block
    )

    def iter_blocks(
        batches: Iterable[pa.RecordBatch], block_size: int
    ) -> Iterator[pa.Table]:
        block, row_count = [], 0
        for batch in batches:
            block.append(batch)
            if (row_count := row_count + len(batch)) >= block_size:
                yield pa.Table.from_batches(block)
                block, row_count = [], 0
        if row_count:
            yield pa.Table.from_batches(block)

    def count_and_compress(block: pa.Table) -> pa.RecordBatch:
        counts = (
            block.group_by(["shard", "pair"], use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by("shard")
        )
        lines = pc.binary_join_element_wise(
            counts["pair"], counts["count_all"].cast("string"), "\t"
        ).combine_chunks()
        runs = pc.run_end_encode(counts["shard"].combine_chunks())
        codec = pa.Codec("zstd", 3)
        offsets = [0, *runs.run_ends.to_pylist()]
        sorted_lines = pa.concat_arrays(
            [lines[start:end].sort() for start, end in pairwise(offsets)]
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, sorted_lines), "\n")
        compressed = pa.array(
            [codec.compress(text.as_buffer(), asbytes=True) for text in texts]
        )
        return pa.record_batch(
            {"shard": runs.values, "size": pc.binary_length(texts), "lines": compressed}
        )

    def decompress_counts(row: dict) -> pa.RecordBatch:
        text = pa.array(
            [pa.decompress(row["lines"], row["size"], "zstd", asbytes=True)]
        ).cast("string")
        fields = pc.split_pattern(
            pc.split_pattern(text, "\n").flatten(), "\t", max_splits=1, reverse=True
        )
        return pa.record_batch(
            {
                "pair": pc.list_element(fields, 0),
                "count": pc.list_element(fields, 1).cast("int64"),
            }
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(count_and_compress, iter_blocks(batches, pairs_per_block))

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = pa.schema({"pair": pa.string(), "count": pa.int64()}).empty_table()
        for block in iter_blocks(
            (decompress_counts(row) for batch in batches for row in batch.to_pylist()),
            2 * pairs_per_block,
        ):
            sums = (
                pa.concat_tables([counts, block])
                .group_by("pair", use_threads=False)
                .aggregate([("count", "sum")])
            )
            counts = sums.rename_columns({"count_sum": "count"}).combine_chunks()
        for batch in counts.sort_by("pair").to_batches(1 << 16):
            fields = pc.split_pattern(batch["pair"], "\t")
            context, word = (pc.list_element(fields, index) for index in range(2))
            yield pa.record_batch(
                {"context": context, "word": word, "count": batch["count"]}
            )

    return (
        pairs.select(
            shard_id.alias("shard"), F.concat_ws("\t", "context", "word").alias("pair")
        )
        .mapInArrow(compute_partial_counts, "shard int, size int, lines binary")
        .repartitionById(num_shards, "shard")
        .mapInArrow(merge_partial_counts, "context string, word string, count bigint")
    )
