"""Reports on follow-up tickets, each of which references a closed parent ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.aggregates import group_concat
from loadbay.operators.graphs import resolve_hierarchy
from loadbay.operators.joins import lookup_join, with_group_totals
from loadbay.operators.versions import current_version
from loadbay.plans.helpdesk.ticket_rows import PARENT
from loadbay.sources.folders import read_table
from loadbay.staging import stage


def followup_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's root ticket, depth and chain size; null for tickets in or descended from a cycle."""
    tickets = current_version(
        read_table(spark, data_dir, "ticket_export"), F.col(PARENT).alias("parent_id")
    )
    chains = with_group_totals(
        resolve_hierarchy(tickets, "id", "parent_id"), ["root"], chain_size=F.count("*")
    )
    chain_size = F.when(F.col("root").isNotNull(), F.col("chain_size"))
    return chains.select(
        "id", F.col("root").alias("root_id"), "depth", chain_size.alias("chain_size")
    )


def ticket_followup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full follow-up list for each closed ticket whose `followup_ids` is missing a follow-up."""
    feed = read_table(spark, data_dir, "ticket_export")
    tickets = stage(
        current_version(
            feed, "status", "followup_ids", F.col(PARENT).alias("parent_id")
        )
    )
    closed_tickets = tickets.filter(F.col("status") == "closed")
    listed_followups = closed_tickets.select(
        "id",
        F.explode(F.array_compact("followup_ids")).alias("followup_id"),
        F.lit(1).alias("listed"),
    )
    children = tickets.filter(F.col("parent_id") != F.col("id")).select(
        F.col("parent_id").alias("id"),
        F.col("id").alias("followup_id"),
        F.lit(0).alias("listed"),
    )
    followups = (
        listed_followups.unionByName(
            lookup_join(children, closed_tickets.select("id"), ["id"], "left_semi")
        )
        .groupBy("id", "followup_id")
        .agg(F.max("listed").alias("listed"))
    )
    followup_lists = group_concat(
        followups,
        ["id"],
        ["followup_id"],
        {"followup_ids": F.col("followup_id")},
        listed_count=F.col("listed"),
        added_count=1 - F.col("listed"),
    )
    return followup_lists.filter(F.col("added_count") > 0).select(
        "id",
        "followup_ids",
        F.col("listed_count").cast("int"),
        F.col("added_count").cast("int"),
    )
