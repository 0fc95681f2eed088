"""Deduplicate multi-line passages across the corpus.

Uses content-defined chunking: texts are split at the local minima of a rolling hash over their line hashes. A boundary
depends only on the few lines around it, so a passage produces the same chunks wherever it appears.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.documents import read_documents, row_key, text_or_empty
from loadbay.operators.joins import lookup_join
from loadbay.operators.nested import let
from loadbay.staging import stage, unique_name


def chunk_lines(line_hashes: Column, window: int, radius: int) -> Column:
    """Return a text's chunks in order, each with a zero-based line range [`first`, `end`) and a `hash` of those lines.

    A chunk ends at a line whose rolling hash over `window` lines is the minimum within `radius` lines on each side,
    with ties going to the earliest line. Chunks average `2 * radius + 1` lines and have more than `radius` lines
    unless the text itself is shorter.
    """

    def compute_rolling_hash(hashes: Column, i: Column) -> Column:
        """Compute a cyclic polynomial hash: each line's hash is rotated left by its distance from line `i`."""
        lagged = [F.zeroifnull(F.get(hashes, i - lag)) for lag in range(1, window)]
        rotated = [
            F.shiftleft(h, lag).bitwiseOR(F.shiftrightunsigned(h, 64 - lag))
            for lag, h in enumerate(lagged, 1)
        ]
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated, hashes[i])

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            before, after = (
                F.array_min(F.slice(rolling_hashes, start, radius))
                for start in (end - radius, end + 1)
            )
            is_local_min = (rolling_hashes[end - 1] < before) & (
                rolling_hashes[end - 1] <= after
            )
            return F.when(
                (end > radius) & (end < F.size(rolling_hashes) - radius), is_local_min
            )

        offsets = F.sequence(F.lit(0), F.size(rolling_hashes))
        return F.filter(
            offsets,
            lambda end: (end == 0) | (end == F.size(rolling_hashes)) | is_boundary(end),
        )

    def build_chunks(hashes: Column) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            chunk_hashes = F.slice(hashes, start + 1, end - start)
            return F.struct(
                start.alias("first"),
                end.alias("end"),
                F.xxhash64(chunk_hashes).alias("hash"),
            )

        boundaries = let(
            F.transform(hashes, lambda _, i: compute_rolling_hash(hashes, i)),
            find_boundaries,
        )
        return let(
            boundaries,
            lambda b: F.transform(
                F.slice(b, 2, F.size(b)), lambda end, i: build_chunk(b[i], end)
            ),
        )

    return let(line_hashes, build_chunks)


def remove_duplicate_chunks(
    docs: DataFrame,
    window: int = 2,
    radius: int = 1,
    line_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Remove from `text` every chunk of two or more lines that is byte-identical to an earlier chunk.

    Chunks are ordered by document id (nulls last), then by position in the document; a hash of the text breaks ties
    between equal ids. Rows with the same id and text count as one document and get the same result. All rows are
    retained and gain `n_removed_chunks` and `n_removed_lines`, overwriting existing columns with those names. Null,
    empty and single-line texts of any length are unchanged, and empty input produces empty output.

    Only hashes are shuffled to find candidate duplicates. Only candidates are then compared, using map-side partial
    aggregation, so even a passage shared by a third of the corpus shuffles just one row per task.
    """
    key_col = unique_name("document")
    removed_col = unique_name("removed")
    keyed_docs = docs.withColumn(key_col, row_key(docs.select("doc_id", "text")))
    texts = keyed_docs.select(F.col(key_col).alias("document"), "text")
    lines = F.split(text_or_empty(), "\n")

    chunks = chunk_lines(
        F.transform(lines, lambda line: line_hash(line)), window, radius
    )
    candidates = _find_candidate_chunks(
        texts.select("document", F.inline_outer(chunks)).filter(
            F.col("end") - F.col("first") > 1
        )
    )
    duplicates = _verify_duplicate_chunks(texts, candidates).toDF(key_col, removed_col)

    removed_chunks = F.coalesce(removed_col, F.array())
    removed_lines = F.aggregate(
        removed_chunks, F.lit(0), lambda acc, chunk: acc + chunk["end"] - chunk["first"]
    )
    deduped_text = let(
        lines, lambda doc_lines: _drop_chunk_lines(doc_lines, F.col(removed_col))
    )
    output_cols = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            deduped_text
        ),
        "n_removed_chunks": F.size(removed_chunks).cast("bigint"),
        "n_removed_lines": removed_lines.cast("bigint"),
    }
    return (
        lookup_join(keyed_docs, duplicates, [key_col])
        .withColumns(output_cols)
        .drop(key_col, removed_col)
    )


def _find_candidate_chunks(chunks: DataFrame) -> DataFrame:
    """For each `document`, return the `chunks` whose hash occurs more than once in the corpus."""
    chunks = stage(chunks)
    duplicate_hashes = (
        chunks.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = lookup_join(chunks, duplicate_hashes, ["hash"], "left_semi")
    return stage(
        candidates.groupBy("document").agg(
            F.collect_set(F.struct("first", "end")).alias("chunks")
        )
    )


def _verify_duplicate_chunks(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates whose exact content occurs earlier, ruling out hash collisions."""

    def attach_passages(lines: Column) -> Column:
        def get_passage(chunk: Column) -> Column:
            return F.array_join(
                F.slice(lines, chunk["first"] + 1, chunk["end"] - chunk["first"]), "\n"
            )

        return F.transform(
            "chunks",
            lambda chunk: F.struct(
                chunk.alias("chunk"), get_passage(chunk).alias("passage")
            ),
        )

    first_occurrences = (
        lookup_join(texts, candidates, ["document"], "inner", stored=True)
        .select("document", F.inline_outer(let(F.split("text", "\n"), attach_passages)))
        .groupBy(F.xxhash64("passage"), "passage")
        .agg(F.min(F.struct("document", "chunk")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.chunk").alias("firsts"))
    )
    later_chunks = F.sort_array(
        F.array_except("chunks", F.coalesce("firsts", F.array()))
    )
    duplicates = candidates.join(first_occurrences, "document", "left").select(
        "document", later_chunks.alias("chunks")
    )
    return duplicates.filter(F.size("chunks") > 0)


def _drop_chunk_lines(lines: Column, chunks: Column) -> Column:
    """Rebuild the text from the lines outside the given chunks."""
    starts = F.array_prepend(chunks["end"], 0)
    ends = F.array_append(chunks["first"], F.size(lines))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(gaps), "\n")


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text, with counts of the removed chunks and lines."""
    return remove_duplicate_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
