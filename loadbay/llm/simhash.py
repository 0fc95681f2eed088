"""Group near-duplicate documents into connected components by the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadbay.llm.documents import ROW_KEY, read_documents, row_key, map_text_blocks
from loadbay.llm.pigeonhole import BITS, unpack_bits, find_spanning_edges
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import lookup_join
from loadbay.staging import stage, stage_with_metrics, unique_name

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed fingerprint of UTF-8 text. A bit is set if it is set in over half of the word shingle hashes.

    Only A to Z are lower-cased. A text with too few words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little")
        .view(np.int64)
        .item()
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `component_size` and `leader` for each input row.

    Fingerprints within Hamming distance `most_bits` are linked transitively into components. A component's id is its
    smallest `doc_id`, or null if all its ids are null. `leader` is the `ROW_KEY` of a representative row with that id,
    with ties broken by row hash. The full text is hashed. Null and empty texts have fingerprint 0 and are matched like
    any other. Duplicate rows are preserved and count towards the size. Other columns only break ties. Empty input
    returns no rows.

    Fingerprints are deduplicated before the search, so a large group of duplicates costs no more than one text.
    """
    return _assign_representatives(docs, shingle_words, most_bits).drop(ROW_KEY)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, most_bits: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    keyed = docs.select(row_key(docs).alias(ROW_KEY), "text")
    simhashes = stage(
        map_text_blocks(keyed, compute_fingerprints, "fingerprint bigint").drop("text")
    )
    distinct = stage(
        simhashes.groupBy("fingerprint").agg(
            F.min(ROW_KEY).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), most_bits)
    )

    labelled = stage(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("size")
    )
    duplicates = lookup_join(
        labelled, component_stats.filter(F.col("size") > 1), ["component"], "inner"
    )
    leader = F.coalesce("leader", ROW_KEY)
    return lookup_join(
        simhashes, duplicates.select("fingerprint", "leader", "size"), ["fingerprint"]
    ).select(
        f"{ROW_KEY}.doc_id",
        "fingerprint",
        leader["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        leader.alias("leader"),
        ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, per component of `find_near_duplicates`.

    The other rows are removed with an anti-join on their keys, so a retained text is shuffled only if its row has an
    exact duplicate.
    """
    key = unique_name(ROW_KEY)
    is_leader = F.bool_or(F.col(ROW_KEY) == F.col("leader")).alias("leads")
    duplicates = _assign_representatives(docs, shingle_words, most_bits).filter(
        "component_size > 1"
    )
    by_key = duplicates.groupBy(F.col(ROW_KEY).alias(key)).agg(
        is_leader, F.count("*").alias("rows")
    )
    to_drop, metrics = stage_with_metrics(
        by_key.filter("NOT leads OR rows > 1"), repeated_leaders=F.count_if("leads")
    )

    keyed = docs.withColumn(key, row_key(docs))
    deduplicated = lookup_join(
        keyed, to_drop.select(key), [key], "left_anti", stored=True
    )
    if metrics["repeated_leaders"]:
        duplicate_leaders = lookup_join(
            keyed, to_drop.filter("leads").select(key), [key], "left_semi", stored=True
        )
        deduplicated = deduplicated.union(duplicate_leaders.dropDuplicates([key]))
    return deduplicated.drop(key)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded fingerprint and component of every document."""
    components = find_near_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("leader")
