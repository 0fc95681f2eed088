"""Reports with one row per customer account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import exact_sum, or_zero
from loadbay.operators.graphs import resolve_hierarchy
from loadbay.operators.versions import current_version
from loadbay.plans.helpdesk.ticket_rows import UNSOLVED
from loadbay.plans.projects.records import LIVE_STATUSES, current_projects
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_tables


def recognized_revenue(revenue: DataFrame) -> DataFrame:
    """Sum recognized revenue by `account_id`."""
    recognized_df = revenue.filter(F.col("isrecognized") == "T")
    return recognized_df.groupBy("account_id").agg(
        exact_sum(F.col("amount")).alias("recognized_revenue")
    )


def build_account_overview(
    accounts: DataFrame,
    organizations: DataFrame,
    tickets: DataFrame,
    projects: DataFrame,
    revenue: DataFrame,
) -> DataFrame:
    """Compute helpdesk, project and finance totals per account, pre-aggregating each source to one row per join key."""
    tickets_per_organization = (
        current_version(tickets, "organization_id", "status")
        .groupBy(F.col("organization_id").alias("id"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("status").isin(*UNSOLVED)).alias("unsolved"),
        )
    )
    helpdesk_totals = (
        current_version(organizations, "account_id")
        .join(tickets_per_organization, "id", "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("organization_count"),
            F.sum("tickets").alias("ticket_count"),
            F.sum("unsolved").alias("unsolved_count"),
        )
    )
    customer_id = F.col("customer_id").try_cast("bigint")
    project_totals = (
        current_projects(projects, "status", "customer_id", "deal_amount")
        .filter(
            F.col("status").isin(*LIVE_STATUSES)
            & (customer_id.cast("string") == F.col("customer_id"))
        )
        .groupBy(customer_id.alias("account_id"))
        .agg(
            F.count("*").alias("project_count"),
            exact_sum(F.col("deal_amount")).alias("deal_amount"),
        )
    )
    return (
        accounts.select("account_id", "segment")
        .join(helpdesk_totals, "account_id", "left")
        .join(project_totals, "account_id", "left")
        .join(recognized_revenue(revenue), "account_id", "left")
        .fillna(
            0, ["organization_count", "ticket_count", "unsolved_count", "project_count"]
        )
        .withColumns(
            {
                name: or_zero(F.col(name))
                for name in ("deal_amount", "recognized_revenue")
            }
        )
    )


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the account overview snapshot and return it."""
    table_names = (
        "accounts",
        "organization_export",
        "ticket_export",
        "project_export",
        "planned_revenue",
    )
    table = Warehouse.scratch(spark, "accounts").snapshot("account_overview")
    table.replace(build_account_overview(*read_tables(spark, data_dir, *table_names)))
    return table.read()


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root, depth, descendant count and rolled-up revenue; null if its ancestry has a cycle."""
    accounts, revenue = read_tables(spark, data_dir, "accounts", "planned_revenue")
    own_revenue = or_zero(F.col("recognized_revenue"))
    nodes = accounts.join(
        recognized_revenue(revenue), "account_id", "left"
    ).withColumns(
        {
            "own_revenue": own_revenue,
            "total_revenue": own_revenue,
            "members": F.lit(1).cast("bigint"),
        }
    )
    return (
        resolve_hierarchy(
            nodes, "account_id", "parent_account_id", sums=["members", "total_revenue"]
        )
        .join(nodes.select("account_id", "own_revenue"), "account_id")
        .select(
            "account_id",
            F.col("root").alias("top_account_id"),
            "depth",
            (F.col("members") - 1).alias("descendants"),
            "own_revenue",
            "total_revenue",
        )
    )
