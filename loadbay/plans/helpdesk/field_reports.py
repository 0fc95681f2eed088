"""Reports on ticket custom field values, in long and wide format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.cleaning import nullify_sentinels, null_if_sentinel
from loadbay.operators.custom_fields import (
    field_ids,
    field_titles,
    field_value,
    new_column_names,
    pivot_custom_fields,
)
from loadbay.operators.ordered import with_window_columns, previous
from loadbay.operators.versions import current_version, distinct_versions
from loadbay.plans.helpdesk.ticket_rows import MISSING_TEXT, PRIVATE_FIELD
from loadbay.sources.folders import read_table, read_tables


def _select_field_titles(field_table: DataFrame) -> DataFrame:
    return field_table.select(F.col("id").alias("field_id"), "title")


def ticket_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tickets' custom field values in long format; `known` is false for ids not in the field table."""
    feed, field_table = read_tables(spark, data_dir, "ticket_export", "ticket_fields")
    value = null_if_sentinel(
        field_value(F.col("fields"), F.col("field_id")), MISSING_TEXT
    )
    return (
        current_version(feed, "fields")
        .withColumn("field_id", F.explode(field_ids(F.col("fields"))))
        .select(F.col("id").alias("ticket_id"), "field_id", value.alias("value"))
        .join(_select_field_titles(field_table), "field_id", "left")
        .select(
            "ticket_id",
            "field_id",
            "title",
            F.col("title").isNotNull().alias("known"),
            F.when(~F.col("title").eqNullSafe(PRIVATE_FIELD), F.col("value")).alias(
                "field_value"
            ),
        )
    )


def ticket_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a public custom field between consecutive versions of a ticket.

    Whole arrays are compared first, so only versions with changes are exploded.
    """
    feed, field_table = read_tables(spark, data_dir, "ticket_export", "ticket_fields")
    old_fields = F.col("before.fields")
    new_fields = F.col("fields")
    version_pairs = with_window_columns(
        distinct_versions(feed, "fields"),
        ["id"],
        ["updated_at"],
        before=previous(F.struct("fields")),
    )
    old_value, new_value = (
        null_if_sentinel(field_value(fields, F.col("field_id")), MISSING_TEXT)
        for fields in (old_fields, new_fields)
    )
    return (
        version_pairs.filter(
            F.col("before").isNotNull() & ~old_fields.eqNullSafe(new_fields)
        )
        .withColumn(
            "field_id",
            F.explode(F.array_union(field_ids(old_fields), field_ids(new_fields))),
        )
        .select(
            "id",
            "updated_at",
            "field_id",
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .join(
            _select_field_titles(field_table).filter(F.col("title") != PRIVATE_FIELD),
            "field_id",
        )
        .select(
            F.col("id").alias("ticket_id"),
            F.col("updated_at").alias("changed_at"),
            "field_id",
            "title",
            "old_value",
            "new_value",
        )
    )


def ticket_custom_field_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current ticket, with each public custom field pivoted into a column."""
    feed, field_table = read_tables(spark, data_dir, "ticket_export", "ticket_fields")
    columns = new_column_names(
        field_titles(field_table.filter(F.col("title") != PRIVATE_FIELD))
    )
    pivoted_df = pivot_custom_fields(
        current_version(feed, "fields").select("id", "fields"), columns
    )
    return nullify_sentinels(pivoted_df.drop("fields"), MISSING_TEXT)


def custom_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current tickets that have and populate each field, to find deprecation candidates and untitled ids."""
    usage = (
        ticket_field_values(spark, data_dir)
        .groupBy("field_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count("field_value").alias("filled_count"),
            F.count_distinct("field_value").alias("distinct_values"),
        )
    )
    return (
        _select_field_titles(read_table(spark, data_dir, "ticket_fields"))
        .join(usage, "field_id", "full")
        .fillna(0)
    )
