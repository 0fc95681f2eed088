"""Approximate aggregations using fixed-size sketches, for queries whose exact result would shuffle the whole feed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import utc_month
from loadbay.operators.joins import union_by_name
from loadbay.operators.versions import filter_by_updated_at
from loadbay.plans.helpdesk.service_levels import calendar_minutes
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.staging import stage_with_metrics

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges all of a group's sketches in a large scan."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))


def requester_summaries(feed: DataFrame) -> DataFrame:
    """Compute a row count and requester HLL sketch per month and priority. Summaries are mergeable across loads."""
    return (
        filter_by_updated_at(feed)
        .dropna(subset="requester_id")
        .select(
            utc_month(F.col("updated_at")).alias("activity_month"),
            "priority",
            "requester_id",
        )
        .withColumn("lane", _merge_bucket())
        .groupBy("activity_month", "priority", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("requester_id", _HLL_BITS).alias("sketch"),
        )
        .groupBy("activity_month", "priority")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_union_agg("sketch").alias("requester_sketch"),
        )
    )


def requester_estimates(summaries: DataFrame) -> DataFrame:
    """Merge stored summaries to estimate distinct requesters per month and priority, per month, and overall."""
    grains = {
        "month_priority": ["activity_month", "priority"],
        "month": ["activity_month"],
        "all": [],
    }
    rollups = [
        summaries.groupBy(*group_keys)
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("requester_sketch")).alias(
                "requesters"
            ),
        )
        .withColumn("grain", F.lit(grain))
        for grain, group_keys in grains.items()
    ]
    return union_by_name(rollups).select(
        "grain", "activity_month", "priority", "row_count", "requesters"
    )


def approx_active_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store requester sketches and use them to estimate distinct requesters at three grains."""
    summary_table = Warehouse.scratch(spark, "requesters").log("requester_summaries")
    summary_table.append(
        requester_summaries(read_table(spark, data_dir, "ticket_export")),
        FULL_LOAD_RUN.id,
    )
    return requester_estimates(summary_table.read())


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 resolution minutes, grouped by the month the metrics were fetched."""
    resolution_times = calendar_minutes(
        read_table(spark, data_dir, "ticket_responses"), "resolution_minutes"
    ).dropna()
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "minutes", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return resolution_times.groupBy(
        utc_month(F.col("fetched_at")).alias("fetch_month")
    ).agg(
        F.count("*").alias("ticket_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find the tags that account for at least `min_support` of all tag occurrences, in a single pass.

    Computes the approximate top-k tags per bucket and sums their counts. Each bucket's error from omitted or
    miscounted tags is under 10% of `min_support`, so the threshold is lowered by that margin.
    """
    top_k = math.ceil(25 / min_support)
    tags = (
        read_table(spark, data_dir, "ticket_export")
        .select(F.explode("tags").alias("tag"))
        .dropna()
    )
    top_tags_by_bucket, metrics = stage_with_metrics(
        tags.withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k(tag, {top_k}, {4 * top_k})").alias("leaders"),
            F.count("*").alias("uses"),
        ),
        total_uses=F.sum("uses"),
    )
    return (
        top_tags_by_bucket.select(F.inline("leaders").alias("tag", "uses"))
        .groupBy("tag")
        .agg(F.sum("uses").alias("estimated_uses"))
        .withColumn("total_uses", F.lit(metrics["total_uses"]).cast("bigint"))
        .filter(F.col("estimated_uses") >= F.col("total_uses") * 0.9 * min_support)
    )
