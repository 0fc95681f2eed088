"""Find exact duplicate documents by merging sorted runs of digests in a binomial tree reduction.

Each input partition is a leaf with a rank and one run. In each round, a rank sends its run to its parent (the same rank
with its lowest bits cleared), which merges the runs it receives. Each digest range has its own tree, so the root is
distributed across all tasks, and even a text that makes up a third of the corpus takes only one entry per run.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.documents import WHITESPACE, read_documents, text_or_empty
from loadbay.operators.joins import lookup_join
from loadbay.staging import stage, stage_with_metrics

_RANGE_BYTES = 2


def normalise_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. The pattern skips single spaces, avoiding most replacements."""
    return F.regexp_replace(text, rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<!\x20))", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def merge_runs(
    entries: DataFrame, keys: Sequence[str], last_rank: int, levels_per_round: int
) -> DataFrame:
    """Reduce the leaf `entries` by `keys` to each group's `smallest` identifier and `group_size`.

    The first key is the digest. Entries merge only if all keys match, so additional keys verify the digest at every
    level; `collides` flags digests left with multiple entries. Each round covers `levels_per_round` tree levels,
    merging up to `2 ** levels_per_round` runs at once.
    """
    runs = (
        entries.groupBy("rank", *keys)
        .agg(F.min("identifier").alias("smallest"), F.count("*").alias("group_size"))
        .withColumn("range", F.substring(keys[0], 1, _RANGE_BYTES))
    )
    window = Window.partitionBy("rank", "range", *keys).orderBy("smallest")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for level in range(0, last_rank.bit_length(), levels_per_round):
        runs = (
            runs.withColumn(
                "rank", F.col("rank").bitwiseAND(-1 << (level + levels_per_round))
            )
            .repartition("rank", "range")
            .sortWithinPartitions("rank", "range", *keys, "smallest")
            .withColumns(
                {
                    "place": F.row_number().over(window),
                    "group_size": F.sum("group_size").over(full_window),
                }
            )
            .filter(F.col("place") == 1)
        )
    entries_per_digest = F.count("*").over(Window.partitionBy("rank", "range", keys[0]))
    return runs.select(
        *keys, "smallest", "group_size", (entries_per_digest > 1).alias("collides")
    )


def find_exact_duplicates(
    docs: DataFrame,
    levels_per_round: int = 3,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary text `digest` for each input row.

    Full texts are compared after whitespace normalisation, with null treated as empty. Exactly one row per group is
    marked `kept`, one with the smallest id, even if rows or ids are duplicated. `keep_id` is null only if all ids in
    the group are null. Other columns are not read, and empty input returns no rows.

    The first merge shuffles digests without texts. Rows that share a digest are merged again with their texts, so a
    hash collision never causes a document to be dropped.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "raw_hash", F.xxhash64("text")
    )
    leaves, last_rank = _build_leaf_entries(texts, digest, "raw_hash")
    duplicate_digests = merge_runs(
        leaves, ["digest"], last_rank, levels_per_round
    ).filter(F.col("group_size") > 1)
    # Look up candidates by a cheap hash of the raw text to avoid normalising the whole corpus again.
    candidate_leaves = lookup_join(
        leaves, duplicate_digests.select("digest"), ["digest"], "left_semi"
    )
    candidate_hashes = stage(candidate_leaves.select("raw_hash").distinct())

    candidates, last_rank = _build_leaf_entries(
        lookup_join(texts, candidate_hashes, ["raw_hash"], "left_semi", stored=True),
        digest,
        "text",
    )
    verified = _assign_duplicate_groups(
        candidates,
        merge_runs(candidates, ["digest", "text"], last_rank, levels_per_round),
    )
    unique_docs = (
        lookup_join(leaves, candidate_hashes, ["raw_hash"], "left_anti", stored=True)
        .withColumns({"smallest": F.col("identifier"), "group_size": F.lit(1)})
        .drop("raw_hash")
    )
    return verified.unionByName(unique_docs).select(
        "identifier.doc_id",
        F.col("smallest.doc_id").alias("keep_id"),
        "group_size",
        (F.col("identifier.serial") == F.col("smallest.serial")).alias("kept"),
        "digest",
    )


def _assign_duplicate_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each candidate to its verified group, using the text as a join key only for colliding digests."""
    groups = stage(groups.withColumn("text", F.when(F.col("collides"), F.col("text"))))
    non_colliding = groups.filter(~F.col("collides")).drop("text")
    colliding = groups.filter("collides")
    by_digest = lookup_join(
        candidates.drop("text"), non_colliding, ["digest"], "inner", stored=True
    )
    by_text = lookup_join(
        candidates, colliding, ["digest", "text"], "inner", stored=True
    )
    return by_digest.unionByName(by_text.drop("text")).drop("collides")


def _build_leaf_entries(
    texts: DataFrame, digest: Callable[[Column], Column], extra_col: str
) -> tuple[DataFrame, int]:
    """Return one entry per row and the maximum rank. Staging keeps ranks and serial numbers stable on task retries."""
    identifier = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "serial")
    entries = texts.withColumns(
        {
            "text": normalise_whitespace(F.col("text")),
            "rank": F.spark_partition_id(),
            "serial": F.monotonically_increasing_id(),
        }
    ).select(
        "rank",
        digest(F.col("text")).alias("digest"),
        identifier.alias("identifier"),
        extra_col,
    )
    staged, metrics = stage_with_metrics(entries, last_rank=F.max("rank"))
    return staged, metrics["last_rank"] or 0


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    assignments = find_exact_duplicates(read_documents(spark, data_dir))
    return assignments.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )
