"""Project reports. Child arrays are deduplicated within each project row to avoid double counting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import total
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import lookup_join, with_group_totals
from loadbay.plans.projects.records import current_projects
from loadbay.sources.folders import read_table
from loadbay.staging import stage, stage_with_metrics


def _distinct_non_null(array_col: Column | str) -> Column:
    return F.array_distinct(F.array_compact(array_col))


def project_fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's wide table row count from its nested children, and its share of the total."""
    children = {
        "service_count": F.filter("bridges", lambda bridge: bridge["type"].isNotNull())[
            "service"
        ],
        "tag_count": "tags",
        "territory_count": "territories",
        "change_count": "stage_history",
        "reason_count": "result_reasons",
    }
    counts = [
        F.zeroifnull(F.array_size(_distinct_non_null(child))).alias(name)
        for name, child in children.items()
    ]
    wide_row_count = F.lit(1).cast("bigint")
    for name in children:
        wide_row_count *= F.greatest(name, F.lit(1))
    projects = current_projects(read_table(spark, data_dir, "project_export"), *counts)
    forecast, metrics = stage_with_metrics(
        projects.select("id", *children, wide_row_count.alias("wide_rows")),
        all=F.sum("wide_rows"),
    )
    return forecast.withColumn(
        "share", F.col("wide_rows") / F.lit(metrics["all"]).cast("bigint")
    )


def project_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition and project counts, durations and the share of the source stage's exits per stage pair."""
    transitions = F.transform(
        _distinct_non_null("stage_history"),
        lambda change: F.struct(
            *[
                change[name].alias(name)
                for name in ("stage_from_id", "stage_to_id", "days")
            ]
        ),
    )
    transition_stats = stage(
        current_projects(
            read_table(spark, data_dir, "project_export"), transitions.alias("moves")
        )
        .select("id", F.inline("moves"))
        .groupBy("stage_from_id", "stage_to_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("id").alias("project_count"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )
    stats_with_totals = with_group_totals(
        transition_stats, ["stage_from_id"], leaving=F.sum("move_count")
    )
    return stats_with_totals.withColumn(
        "share", F.col("move_count") / F.col("leaving")
    ).drop("leaving")


def territory_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, losses, won deal value and the most frequent loss reason per territory (null if unassigned)."""
    projects = current_projects(
        read_table(spark, data_dir, "project_export"),
        F.col("result.status").alias("result"),
        "deal_amount",
        _distinct_non_null("territories.id").alias("territories"),
        _distinct_non_null("result_reasons.title").alias("reasons"),
    )
    is_won = F.col("result") == "won"
    is_lost = F.col("result") == "lost"
    is_total = F.col("reason").isNull()
    # Count each project once under a null reason for the totals. Lost projects also count under each of their reasons.
    reasons = F.array_append(
        F.coalesce(F.when(is_lost, F.col("reasons")), F.array()),
        F.lit(None).cast("string"),
    )
    reason_stats = (
        projects.filter(is_won | is_lost)
        .withColumn("territory_id", F.explode_outer("territories"))
        .withColumn("reason", F.explode(reasons))
        .groupBy("territory_id", "reason")
        .agg(
            F.count_if(is_won).alias("wins"),
            F.count_if(is_lost).alias("losses"),
            total(F.when(is_won, F.col("deal_amount"))).alias("amount"),
        )
    )
    wins = F.sum("wins")
    losses = F.sum(F.when(is_total, F.col("losses")))
    return reason_stats.groupBy("territory_id").agg(
        wins.alias("won"),
        losses.alias("lost"),
        (wins / (wins + losses)).alias("win_rate"),
        total(F.col("amount")).alias("won_amount"),
        F.min_by(
            "reason", F.when(~is_total, F.struct(-F.col("losses"), "reason"))
        ).alias("top_loss_reason"),
    )


def project_bridge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster projects that are connected, directly or transitively, by bridges to the same external record.

    Projects that share a record link to their minimum id rather than pairwise, so the edge count is linear in
    the number of bridges.
    """
    projects = stage(
        current_projects(
            read_table(spark, data_dir, "project_export"), "deal_amount", "bridges"
        )
    )
    resource_key = ["service", "resource_id"]
    bridges = (
        projects.select("id", F.inline("bridges")).select("id", *resource_key).dropna()
    )
    min_ids = bridges.groupBy(*resource_key).agg(F.min("id").alias("least_id"))
    edges = lookup_join(bridges, min_ids, resource_key).select("id", "least_id")
    members = projects.join(
        connected_components(edges).toDF("id", "component"), "id", "left"
    ).select("id", F.coalesce("component", "id").alias("cluster_id"), "deal_amount")
    totals = {
        "cluster_size": F.count("*"),
        "cluster_amount": total(F.col("deal_amount")),
    }
    return with_group_totals(stage(members), ["cluster_id"], **totals).drop(
        "deal_amount"
    )
