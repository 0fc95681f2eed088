"""Mix sources into a single training order, with weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced knots from the start of training (0) to the end (1), with linear
interpolation between them. Its integral is the source's cumulative demand for words. Each source's documents are
sampled in a shuffled order that repeats every epoch, and a document's position is the time at which cumulative demand
reaches its midpoint.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.documents import (
    HOT_DOCUMENTS,
    ROW_KEY,
    WORD,
    build_row_key,
    read_documents,
    join_decisions_sorted,
    row_key,
    text_or_empty,
)
from loadbay.operators.joins import lookup_join
from loadbay.operators.nested import let
from loadbay.operators.ordered import (
    with_window_columns,
    with_global_row_number,
    running_sum,
)
from loadbay.session import get_shuffle_partitions
from loadbay.staging import stage, stage_with_metrics, unique_name

CORPUS_WEIGHTS = (1.0, 2.0, 3.0)

# Approximate number of sampling key intervals a document is compared with to find its range partition.
_INTERVALS_PER_CELL = 16

# Spark part file names contain a task number and a per-task file counter. Both can exceed their zero padding.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$"


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    The output columns are `doc_id`, `source`, `size` (in words), `source_size`, `target`, `positions` and `ROW_KEY`.

    `schedules` has `source` and a `weights` array. The budget, `budget_ratio` times the corpus word count, is allocated
    in proportion to the schedules' integrals. Each source is capped at `max_epochs` times its size, and the excess is
    redistributed. Documents are sampled whole, once per position, so a source misses its target by at most half a
    document.

    Null is treated as a separate source. Sources without a schedule get no budget, null or negative weights count as 0,
    and the maximum schedule is used if a source has several. Texts without words are never sampled. Duplicate rows are
    sampled individually, and rows with a null id are treated like any other. The plan is deterministic for a given
    `seed`. Empty input produces no rows, and other columns only break ties between rows with the same id.
    """
    doc_stats = stage(
        docs.select(
            row_key(docs).alias(ROW_KEY),
            F.struct("source").alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
            _sampling_key("doc_id", seed).alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _allocate_word_budget(
        sizes.join(_integrate_schedules(schedules), "origin", "left"),
        budget_ratio,
        max_epochs,
    )
    sort_cols = ["draw", ROW_KEY, "serial"]
    with_totals = with_window_columns(
        doc_stats,
        ["origin"],
        sort_cols,
        stored=True,
        hot_rows=HOT_DOCUMENTS,
        so_far=running_sum(F.col("size")),
    )

    midpoints = [
        epoch * F.col("source_size") + F.col("so_far") - F.col("size") / 2
        for epoch in range(max_epochs)
    ]
    in_budget = F.filter(
        F.array(*midpoints),
        lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0),
    )
    positions = F.transform(
        in_budget,
        lambda midpoint: _time_at_demand(
            midpoint / F.col("target") * F.col("integral")
        ),
    )
    output_cols = [
        f"{ROW_KEY}.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
    ]
    return lookup_join(with_totals, sources, ["origin"], stored=True).select(
        *output_cols,
        positions.alias("positions", metadata={"seed": seed}),
        build_row_key(docs),
    )


def _sampling_key(id_col: str, seed: int) -> Column:
    """Return the seeded hash that determines the sampling order within a source."""
    return F.xxhash64(id_col, F.lit(seed))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's `weights` (at least two), the cumulative `demand` at each knot, and the total `integral`."""
    clamped = F.transform(
        F.max("weights"), lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weights = F.col("weights")

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        total = F.aggregate(
            F.slice(weights, 1, knot + 1), F.lit(0.0), lambda acc, value: acc + value
        )
        return (total - (weights[0] + weight) / 2) / (F.size(weights) - 1)

    return (
        schedules.filter(F.size("weights") > 0)
        .groupBy(F.struct("source").alias("origin"))
        .agg(
            F.when(F.size(clamped) == 1, F.concat(clamped, clamped))
            .otherwise(clamped)
            .alias("weights")
        )
        .withColumn("demand", F.transform(weights, integrate_to_knot))
        .withColumn("integral", F.element_at("demand", -1))
    )


def _allocate_word_budget(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until uncapped sources absorb the remaining budget."""
    sources, metrics = stage_with_metrics(sources, words=F.sum("source_size"))
    budget = budget_ratio * (metrics["words"] or 0)
    weight = F.col("integral")
    cap = max_epochs * F.col("source_size")
    level, prev_level = 0.0, -1.0
    while prev_level < level < math.inf:
        is_capped = level * weight >= cap
        capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight)))
            .first()
        )
        prev_level = level
        level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(level * weight, cap)).otherwise(0.0)
    )


def _time_at_demand(demand: Column) -> Column:
    """Return the time at which the row's source reaches `demand`. Between knots, demand is quadratic in time."""
    num_segments = F.size("weights") - 1

    def solve_segment(segment: Column) -> Column:
        start_weight = F.col("weights")[segment]
        end_weight = F.col("weights")[segment + 1]
        residual = (demand - F.col("demand")[segment]) * num_segments
        weight = F.sqrt(
            F.greatest(
                start_weight * start_weight
                + 2 * (end_weight - start_weight) * residual,
                F.lit(0.0),
            )
        )
        return (
            segment + F.zeroifnull(F.try_divide(2 * residual, start_weight + weight))
        ) / num_segments

    return let(
        F.least(F.size(F.filter("demand", lambda value: value <= demand)), num_segments)
        - 1,
        solve_segment,
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document once per position in `plan`, range-partitioned and sorted by position.

    Ties are broken by id. Adds `epoch` and `position`, overwriting existing columns with those names, and passes all
    other columns through. The job fails if a planned document, or one of its columns, is missing.
    """
    samples = F.posexplode("positions").alias("epoch", "position")
    seed = plan.schema["positions"].metadata.get("seed")
    if seed is None or "source" not in plan.columns:
        return join_decisions_sorted(docs, plan.select(ROW_KEY, samples), ["position"])
    key_col = unique_name("queued")
    decisions = plan.select(
        ROW_KEY, F.struct("source", f"{ROW_KEY}.doc_id").alias(key_col), samples
    )
    return join_decisions_sorted(
        docs,
        decisions,
        ["position"],
        partial(_assign_range_partitions, queued=key_col, seed=seed),
    ).drop(key_col)


def _assign_range_partitions(
    docs: DataFrame, takes: DataFrame, place: str, queued: str, seed: int
) -> DataFrame:
    """Assign each document a range partition for every `epoch` it is sampled in, without joining on the row key.

    Within a source and epoch, positions increase with the sampling key, so each partition covers one key interval. The
    interval table scales with sources times partitions, not with the document count. As long as it can be broadcast,
    this step shuffles no text.
    """
    bucket_col, min_col, max_col = map(unique_name, ("cell", "first", "last"))
    bucket_bits = max(
        1,
        (get_shuffle_partitions(docs.sparkSession) // _INTERVALS_PER_CELL).bit_length(),
    )
    plan_key = _sampling_key(f"{queued}.doc_id", seed)
    doc_key = _sampling_key("doc_id", seed)

    def get_bucket(source_col: str, sampling_key: Column) -> Column:
        return F.xxhash64(
            F.xxhash64(source_col), F.shiftright(sampling_key, 64 - bucket_bits)
        )

    intervals = takes.groupBy(
        get_bucket(f"{queued}.source", plan_key).alias(bucket_col), "epoch", place
    ).agg(F.min(plan_key).alias(min_col), F.max(plan_key).alias(max_col))
    joined = lookup_join(
        docs.withColumn(bucket_col, get_bucket("source", doc_key)),
        intervals,
        [bucket_col],
        "inner",
    )
    return joined.filter(doc_key.between(F.col(min_col), F.col(max_col))).drop(
        bucket_col, min_col, max_col
    )


def with_file_sequence(docs: DataFrame) -> DataFrame:
    """Add `sequence`, a zero-based row number in part file order, or null if rows are not read directly from files.

    Spark reads files in arbitrary order, so the order in which a mix was written would otherwise be lost.
    """
    try:
        with_metadata = docs.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return docs.withColumn("sequence", F.lit(None).cast("bigint"))
    task, file_num = (
        F.regexp_extract("file_path", _PART_FILE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    files = (
        with_metadata.groupBy("file_path")
        .count()
        .withColumns({"task": task, "piece": file_num})
    )
    with_totals = with_window_columns(
        files, [], ["task", "piece", "file_path"], so_far=running_sum(F.col("count"))
    )
    file_offsets = with_totals.select(
        "file_path", (F.col("so_far") - F.col("count")).alias("start")
    )
    sequence = F.col("start") + F.col("row_index")
    return lookup_join(with_metadata, file_offsets, ["file_path"]).select(
        *docs.columns, sequence.alias("sequence")
    )


def _sort_in_training_order(df: DataFrame) -> DataFrame:
    sort_cols = [F.asc_nulls_last("position"), F.asc_nulls_last("doc_id")]
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def build_ramp_schedules(
    docs: DataFrame, weights: tuple[float, ...] = CORPUS_WEIGHTS
) -> DataFrame:
    """Build linear schedules that all start at the same weight and whose means are given by `weights`.

    Weights are assigned round-robin to the sources in name order, nulls last.
    """
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    mean = F.lit(list(weights))[F.col("turn") % len(weights)]
    start = min(weights)
    numbered_sources = with_global_row_number(sources, ["unnamed", "source"], "turn")
    return numbered_sources.select(
        "source", F.array(F.lit(start), 2 * mean - start).alias("weights")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first use, with unused documents last."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return _sort_in_training_order(
        plan_mix(docs, build_ramp_schedules(docs)).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            "source",
            F.get("positions", 0).alias("position"),
            F.try_element_at("positions", F.lit(-1)).alias("last_position"),
        )
    )
