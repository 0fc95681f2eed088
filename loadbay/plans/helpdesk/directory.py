"""Reports on users and organizations."""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.aggregates import group_concat, having_all
from loadbay.operators.cleaning import exclude_value, nullify_sentinels
from loadbay.operators.joins import lookup_join
from loadbay.operators.versions import (
    collapse_unchanged_versions,
    current_version,
    distinct_versions,
    snapshot_diff,
)
from loadbay.plans.replay import FIRST_LOAD_AT
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.staging import stage


def organization_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 dimension tracking each organization's name, account, plan and region."""
    feed = read_table(spark, data_dir, "organization_export")
    versions = distinct_versions(
        feed,
        "name",
        "account_id",
        "organization_fields.plan",
        "organization_fields.region",
    )
    table = Warehouse.scratch(spark, "organization_history").snapshot(
        "organization_history"
    )
    table.replace(
        collapse_unchanged_versions(
            nullify_sentinels(versions, [""]), ["name", "account_id", "plan", "region"]
        )
    )
    return table.read()


def organization_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's active user IDs and active agent IDs as comma-separated lists in ascending order."""
    users = current_version(
        read_table(spark, data_dir, "user_export"), "organization_id", "role", "active"
    )
    members = (
        exclude_value(users, "active", False)
        .dropna(subset="organization_id")
        .select("organization_id", "id", "role")
    )
    list_columns = {
        "member_ids": F.col("id"),
        "agent_ids": F.when(F.col("role") == "agent", F.col("id")),
    }
    return group_concat(
        members, ["organization_id"], ["id"], list_columns, member_count=F.lit(1)
    ).select("organization_id", "member_count", *list_columns)


def organizations_with_all_tags(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = ("billing", "login", "outage", "upgrade", "api"),
) -> DataFrame:
    """Return the organizations whose current tickets collectively contain every tag in `tags`."""
    tickets = current_version(
        read_table(spark, data_dir, "ticket_export"), "organization_id", "tags"
    )
    return having_all(
        tickets.dropna(subset="organization_id"),
        "organization_id",
        "tags",
        tags,
        ticket_count=F.count("*"),
        tagged_count=F.count_if(F.arrays_overlap("tags", F.lit(list(tags)))),
    )


def duplicate_user_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who share an email address, each with the lowest user ID for that address.

    Addresses are hashed during the scan, so later stages never see the raw values.
    """
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    email_hash = F.when(normalized_email != "", F.sha2(normalized_email, 256)).alias(
        "address"
    )
    users = stage(
        current_version(read_table(spark, data_dir, "user_export"), email_hash)
        .select("id", "address")
        .dropna()
    )
    email_groups = users.groupBy("address").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("user_count")
    )
    return lookup_join(
        users, email_groups.filter(F.col("user_count") > 1), ["address"], "inner"
    ).drop("address")


def user_snapshot_diff(
    spark: SparkSession, data_dir: str, snapshot_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync a snapshot of active users taken at `snapshot_at`."""
    feed = read_table(spark, data_dir, "user_export")
    compare_columns = ["email", "name", "organization_id", "role", "tags"]
    snapshot, current_users = (
        exclude_value(current_version(df, "active", *compare_columns), "active", False)
        for df in (feed.filter(F.col("synced_at") < F.lit(snapshot_at)), feed)
    )
    return snapshot_diff(snapshot, current_users, "id", compare_columns).select(
        "id",
        "change_type",
        "changed_columns",
        F.col("old.export_id").alias("old_export_id"),
        F.col("new.export_id").alias("new_export_id"),
    )
