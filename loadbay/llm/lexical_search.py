"""Rank a corpus against many query items at once using reverse search: index the items instead of the corpus.

Each task scores its documents' term counts against a broadcast index of the items and keeps a top-k heap per item.
Only those heaps and the document frequencies of the query terms are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.documents import read_documents, text_or_empty, map_text_blocks
from loadbay.llm.terms import (
    Postings,
    flatten_lists,
    build_translation_table,
    owners,
    split_terms,
)
from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.operators.ordered import with_window_columns, row_number, running_sum
from loadbay.session import BROADCAST_BYTES
from loadbay.sources.folders import literal_rows, read_table
from loadbay.staging import stage_with_metrics

# Every non-alphanumeric ASCII character is a term delimiter.
_TERM_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# A term plus its delimiter is at least two bytes of text and adds under 32 bytes of overhead in the index.
_INDEX_BYTES_PER_TEXT_BYTE = 16
_HEAPS_PER_MERGE = 1024
_HIT_SCHEMA = "item bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    In terms of the standard parameters, `saturation_tenths` is 10 * k1 and `length_percent` is 100 * b.
    """

    saturation_tenths: int = 12
    length_percent: int = 25

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "The saturation cannot be negative, and the length counts by 0 to 100 percent."
            )

    def rarity(self, doc_freq: int, num_docs: int) -> int:
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_factor(self, length: Column, num_docs: int, total_terms: int) -> Column:
        scaled = length.cast("decimal(19,0)") * F.lit(self.length_percent * num_docs)
        return (
            100
            - self.length_percent
            + F.call_function("div", scaled, F.lit(total_terms))
        )

    def saturated(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.saturation_tenths * length_factors)
        )


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index over a block of items: its `vocabulary` and each term's frequency in each item."""

    vocabulary: pa.Array
    postings: Postings

    @classmethod
    def of(cls, texts: pa.Array) -> ItemIndex:
        vocabulary = pc.unique(split_terms(texts, _TERM_TRANSLATION_TABLE)[0])
        _, terms, counts = count_terms(texts, vocabulary)
        return cls(
            vocabulary, Postings.of(*flatten_lists(terms), counts.flatten().to_numpy())
        )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's length in terms, the `vocabulary` indices of its terms, and their frequencies."""
    terms, offsets = split_terms(texts, _TERM_TRANSLATION_TABLE)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    vocab_size = max(len(vocabulary), 1)
    flat_ids, counts = np.unique(
        (owners(offsets) * vocab_size + term_ids)[term_ids >= 0], return_counts=True
    )
    starts = np.searchsorted(flat_ids, np.arange(len(offsets)) * vocab_size)
    arrays = [
        pa.ListArray.from_arrays(starts, values.astype(np.int32))
        for values in (flat_ids % vocab_size, counts)
    ]
    return np.diff(offsets), *arrays


class TopKHeaps:
    """One min-heap per item, holding the `top` highest-scoring documents seen so far."""

    def __init__(self, items: int, top: int) -> None:
        self.top = top
        self.heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(items)]
        self.least_useful = np.ones(items, np.int64)

    def offer(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item score matrix, looping only over scores that could enter a heap."""
        min_scores = self.least_useful
        if len(scores) > self.top:
            min_scores = np.maximum(
                min_scores, np.partition(scores, -self.top, axis=0)[-self.top]
            )
        rows, items = np.nonzero(scores >= min_scores)
        for row, item, score in zip(
            rows.tolist(), items.tolist(), scores[rows, items].tolist()
        ):
            heap = self.heaps[item]
            entry = (score, doc_ids[row] is not None, -(doc_ids[row] or 0))
            (heapq.heappush if len(heap) < self.top else heapq.heappushpop)(heap, entry)
            if len(heap) == self.top:
                self.least_useful[item] = heap[0][0]

    def hits(self, first_item: int) -> pa.RecordBatch:
        records = [
            {"item": item, "doc_id": -negated_id if has_id else None, "score": score}
            for item, heap in enumerate(self.heaps, first_item)
            for score, has_id, negated_id in heap
        ]
        return pa.RecordBatch.from_pylist(
            records, pa.schema(dict.fromkeys(["item", "doc_id", "score"], pa.int64()))
        )


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the `top` documents scoring above 0 for each item (`item_id`, `text`).

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Texts are never truncated. Null
    and empty texts have no terms: such documents are excluded from the corpus statistics, and such items produce no
    rows. An empty input table also produces no rows. Ties are broken by ascending id, nulls last. Duplicate documents
    are counted and ranked individually. Items are deduplicated, but different texts with the same id are ranked
    separately. No other columns are read from either table.

    Items are processed in blocks whose index fits the broadcast limit, although a single oversized item can exceed it.
    Each block scans the corpus once.
    """
    if top < 1:
        raise ValueError("Ask for at least one document per item.")
    block_bytes = max(
        BROADCAST_BYTES.of(docs.sparkSession) // _INDEX_BYTES_PER_TEXT_BYTE, 1
    )
    distinct_items = items.select("item_id", text_or_empty().alias("text")).distinct()
    size = F.octet_length("text") + 1
    with_ids = distinct_items.withColumn("serial", F.monotonically_increasing_id())
    with_totals = with_window_columns(
        with_ids, [], ["serial"], item=row_number(), so_far=running_sum(size)
    )
    staged_items, metrics = stage_with_metrics(
        with_totals.withColumn(
            "block", F.floor((F.col("so_far") - size) / block_bytes)
        ),
        blocks=F.collect_set("block"),
    )
    blocks = [
        staged_items.filter(F.col("block") == block) for block in metrics["blocks"]
    ]
    empty_hits = literal_rows(docs.sparkSession, [], f"{_HIT_SCHEMA}, rank int")
    hits = union_by_name(
        [empty_hits, *[_search_block(docs, block, top, scoring) for block in blocks]]
    )
    hits_with_ids = lookup_join(
        hits, staged_items.select("item", "item_id"), ["item"], "inner", stored=True
    )
    return hits_with_ids.select("item_id", "rank", "doc_id", "score")


def _search_block(
    docs: DataFrame, block: DataFrame, top: int, scoring: Bm25
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    items = block.select("item", "text").toArrow().sort_by("item")
    first_item = items["item"][0].as_py()
    index = ItemIndex.of(items["text"].combine_chunks())
    broadcast_index = sc.broadcast(index)

    def count_query_terms(texts: pa.Array) -> tuple:
        return count_terms(texts, broadcast_index.value.vocabulary)

    # IDF weights depend on the whole corpus, so stage the term counts to avoid scanning the texts twice.
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    counted = map_text_blocks(
        texts, count_query_terms, "length bigint, terms array<int>, counts array<int>"
    ).drop("text")
    term_counts, corpus_stats = stage_with_metrics(
        counted.filter("length > 0"), terms=F.sum("length")
    )
    idf = np.zeros(len(index.vocabulary), np.int64)
    for term, doc_freq in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        idf[term] = scoring.rarity(doc_freq, corpus_stats["rows"])
    broadcast_idf = sc.broadcast(idf)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = TopKHeaps(broadcast_index.value.postings.width, top)
        for batch in batches:
            (terms, offsets), doc_ids = (
                flatten_lists(batch["terms"]),
                batch["doc_id"].to_pylist(),
            )
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            impacts = broadcast_idf.value[terms] * scoring.saturated(
                counts, batch["factor"].to_numpy()[owners(offsets)]
            )
            for start, scores in broadcast_index.value.postings.products(
                terms, offsets, impacts
            ):
                heaps.offer(doc_ids[start : start + len(scores)], scores)
        yield heaps.hits(first_item)

    factor = scoring.length_factor(
        F.col("length"), corpus_stats["rows"], corpus_stats["terms"] or 1
    ).alias("factor")
    hits = term_counts.select("doc_id", "terms", "counts", factor).mapInArrow(
        score_partition, _HIT_SCHEMA
    )
    heaps, metrics = stage_with_metrics(
        hits.withColumn("heap", F.spark_partition_id()), last_heap=F.max("heap")
    )
    broadcast_index.destroy()
    broadcast_idf.destroy()
    return merge_heaps(heaps, top, metrics["last_heap"] or 0)


def merge_heaps(
    heaps: DataFrame, top: int, last_heap: int, at_once: int = _HEAPS_PER_MERGE
) -> DataFrame:
    """Tree-reduce the heaps of each `item`, identified by `heap`, with a fan-in of `at_once`, and add `rank`."""
    rank_window = Window.partitionBy("item", "heap").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    while True:
        merged = heaps.withColumn("heap", F.floor(F.col("heap") / at_once))
        heaps = merged.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= top
        )
        last_heap //= at_once
        if not last_heap:
            return heaps.drop("heap")


def top_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-matching documents for each benchmark item."""
    return search(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
