"""Watermark, late-arriving data and data quality reports for the incremental feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.times import iso_instant, to_epoch, utc_date, utc_month
from loadbay.operators.aggregates import distribution
from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.operators.ordered import with_window_columns, preceding_max
from loadbay.operators.versions import VERSION_KEY, filter_by_updated_at
from loadbay.sources.folders import literal_rows, read_table
from loadbay.staging import stage

INCREMENTAL_FEEDS = ("ticket_export", "user_export", "organization_export")
TICKET_TEXT_COLUMNS = (
    "updated_at",
    "created_at",
    "status",
    "priority",
    "ticket_type",
    "subject",
    "description",
)

_DIGEST_BYTES = 64


class ForeignKey(NamedTuple):
    """A column in one table that references the key of a target table."""

    table: str
    column: str
    target: str
    key: str


FOREIGN_KEYS = {
    "ticket_organization": ForeignKey(
        "ticket_export", "organization_id", "organization_export", "id"
    ),
    "ticket_requester": ForeignKey(
        "ticket_export", "requester_id", "user_export", "id"
    ),
    "ticket_parent": ForeignKey(
        "ticket_export", "via.source.from_.ticket_id", "ticket_export", "id"
    ),
    "response_ticket": ForeignKey(
        "ticket_responses", "ticket_id", "ticket_export", "id"
    ),
    "user_organization": ForeignKey(
        "user_export", "organization_id", "organization_export", "id"
    ),
    "organization_account": ForeignKey(
        "organization_export", "account_id", "accounts", "account_id"
    ),
    "revenue_account": ForeignKey(
        "planned_revenue", "account_id", "accounts", "account_id"
    ),
    "revenue_period": ForeignKey(
        "planned_revenue", "postingperiod", "accounting_periods", "id"
    ),
}


def get_feed_watermark(feed: DataFrame) -> DataFrame:
    """Return one row with the feed's latest update and sync times.

    `boundary_rows` counts the deliveries that would be fetched again by a read starting at the watermark second.
    """
    changed_at = F.col("changed_at")
    parsed_df = feed.select(
        "export_id", "synced_at", iso_instant(F.col("updated_at")).alias("changed_at")
    )
    boundary_export_id = F.when(
        changed_at == parsed_df.agg(F.max(changed_at)).scalar(), F.col("export_id")
    )
    return parsed_df.withColumn("at_boundary", boundary_export_id).agg(
        F.count("*").alias("row_count"),
        F.count_if(changed_at.isNull()).alias("unreadable_rows"),
        F.max(changed_at).alias("max_updated_at"),
        to_epoch(F.max(changed_at)).alias("start_time"),
        F.count_distinct("at_boundary").alias("boundary_rows"),
        F.max("synced_at").alias("max_synced_at"),
        to_epoch(F.max("synced_at"), fractional=True).alias("sync_epoch"),
    )


def load_watermarks(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = INCREMENTAL_FEEDS
) -> DataFrame:
    """Return the watermark of each incremental feed."""
    watermarks = {
        name: get_feed_watermark(read_table(spark, data_dir, name)) for name in feeds
    }
    return union_by_name(
        [
            watermark_df.select(F.lit(name).alias("feed"), "*")
            for name, watermark_df in watermarks.items()
        ]
    )


def late_versions_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket versions that first arrived behind a daily load's watermark, with the lookback each required."""
    updated_at = F.col("updated_at")
    watermark = F.col("load_mark")
    feed = filter_by_updated_at(read_table(spark, data_dir, "ticket_export"))
    arrivals = stage(
        feed.groupBy(*VERSION_KEY)
        .agg(F.min("synced_at").alias("first_synced_at"))
        .withColumn("day", utc_date(F.col("first_synced_at")))
    )
    daily_max_df = arrivals.groupBy("day").agg(F.max(updated_at).alias("newest"))
    daily_watermarks = with_window_columns(
        daily_max_df, [], ["day"], load_mark=preceding_max(F.col("newest"))
    ).drop("newest")
    return (
        lookup_join(arrivals, daily_watermarks, ["day"], "inner")
        .filter(updated_at < watermark)
        .select(
            *VERSION_KEY,
            "first_synced_at",
            watermark,
            (to_epoch(watermark) - to_epoch(updated_at)).alias("lookback_seconds"),
        )
    )


def feed_arrival_lag(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = INCREMENTAL_FEEDS
) -> DataFrame:
    """Return arrival lag statistics per feed and update month, for sizing the lookback window."""
    percentiles = {"median_seconds": 0.5, "p99_seconds": 0.99}
    arrivals = (
        union_by_name(
            [
                filter_by_updated_at(read_table(spark, data_dir, name)).select(
                    F.lit(name).alias("feed"), *VERSION_KEY, "synced_at"
                )
                for name in feeds
            ]
        )
        .groupBy("feed", *VERSION_KEY)
        .agg(
            (to_epoch(F.min("synced_at")) - to_epoch(F.col("updated_at"))).alias(
                "seconds"
            )
        )
        .withColumn("change_month", utc_month(F.col("updated_at")))
    )
    return distribution(
        arrivals, ["feed", "change_month"], "seconds", percentiles
    ).select(
        "feed",
        "change_month",
        F.col("row_count").alias("version_count"),
        *percentiles,
        F.col("max").alias("max_seconds"),
    )


def profile_text_columns(
    df: DataFrame, columns: Sequence[str], placeholder: str = "X"
) -> DataFrame:
    """Return the null, empty, placeholder and distinct counts and the maximum length of each text column.

    Values are pre-aggregated before the shuffle, and long values are shuffled as their SHA-256 digest.
    """
    text = F.col("text")
    value = F.col("value")
    frequency = F.col("uses")
    value_counts = (
        df.unpivot([], list(columns), "column_name", "text")
        .groupBy(
            "column_name",
            F.when(F.octet_length(text) > _DIGEST_BYTES, F.sha2(text, 256))
            .otherwise(text)
            .alias("value"),
            F.char_length(text).alias("chars"),
            F.octet_length(text).alias("bytes"),
        )
        .agg(F.count("*").alias("uses"))
    )
    conditions = {
        "row": F.lit(True),
        "null": value.isNull(),
        "empty": value == "",
        "placeholder": value == placeholder,
    }
    zero_counts = literal_rows(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, uses bigint",
    )
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            *[
                F.sum(F.when(condition, frequency).otherwise(0)).alias(
                    f"{metric}_count"
                )
                for metric, condition in conditions.items()
            ],
            F.count(value).alias("distinct_count"),
            F.max("chars").alias("max_chars"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def ticket_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ticket feed's text columns to show how many values placeholder cleaning would remove."""
    return profile_text_columns(
        read_table(spark, data_dir, "ticket_export"), TICKET_TEXT_COLUMNS
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Count total rows, null-key rows and orphan rows (key missing from the target) for each foreign key.

    Both sides are reduced to distinct keys first, and all foreign keys are checked in a single join.
    """

    def select_keys(table_name: str, column_name: str, fk: ForeignKey) -> DataFrame:
        target = F.lit(f"{fk.target}.{fk.key}")
        return tables[table_name].select(
            target.alias("target"), F.col(column_name).alias("key")
        )

    child_keys = union_by_name(
        [
            select_keys(fk.table, fk.column, fk).withColumn("relation", F.lit(name))
            for name, fk in foreign_keys.items()
        ]
    )
    targets = {(fk.target, fk.key): fk for fk in foreign_keys.values()}
    parent_keys = union_by_name(
        [select_keys(*target, fk) for target, fk in targets.items()]
    ).distinct()
    joined_df = (
        child_keys.groupBy("relation", "target", "key")
        .agg(F.count("*").alias("uses"))
        .join(parent_keys.withColumn("found", F.lit(True)), ["target", "key"], "left")
    )
    zero_counts = literal_rows(
        child_keys.sparkSession,
        [(name, 0) for name in foreign_keys],
        "relation string, uses bigint",
    )
    frequency = F.col("uses")
    orphan_key = F.when(F.col("found").isNull(), F.col("key"))
    return (
        union_by_name([joined_df, zero_counts])
        .groupBy("relation")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(F.col("key").isNull(), frequency).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(orphan_key.isNotNull(), frequency).otherwise(0)).alias(
                "orphan_rows"
            ),
            F.count(orphan_key).alias("orphan_keys"),
            F.min(orphan_key).alias("lowest_orphan"),
        )
    )


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations between independently loaded tables."""
    table_names = {
        name for fk in FOREIGN_KEYS.values() for name in (fk.table, fk.target)
    }
    return count_orphans(
        {name: read_table(spark, data_dir, name) for name in table_names}, FOREIGN_KEYS
    )
