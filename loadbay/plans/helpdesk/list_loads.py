"""Full reloads of the helpdesk list endpoints from their raw, cursor-paginated API responses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.nested import (
    explode_with_parent,
    parse_records_with_rejects,
    undeclared_keys,
    with_parsed_json,
)
from loadbay.operators.versions import current_version
from loadbay.plans.helpdesk.ticket_rows import UNSOLVED
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.sources.listings import (
    LISTING_KEY,
    resolve_cursor_listings,
    get_entity_array,
)
from loadbay.sources.schemas import CURSOR_RECORD_SCHEMAS
from loadbay.staging import stage_with_metrics

LIST_ENTITIES = (
    "groups",
    "group_memberships",
    "organization_fields",
    "organization_memberships",
)

# Maps record keys that are SQL reserved words to safe column names.
COLUMN_RENAMES = {
    "default": "is_default",
    "deleted": "is_deleted",
    "key": "field_key",
    "type": "field_type",
}


def entity_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert the records that match their schema into rows of the entity's table."""
    records = (
        parsed_df.filter(F.col("misfit").isNull())
        .select("record.*")
        .withColumnsRenamed(COLUMN_RENAMES)
    )
    if "options" not in records.columns:
        return records
    *leading_columns, created_at, updated_at = records.columns
    return records.select(
        *leading_columns,
        F.json_array_length("options").alias("option_count"),
        created_at,
        updated_at,
    )


def reload_list(
    warehouse: Warehouse, pages: DataFrame, entity: str, run: Run
) -> DataFrame:
    """Reload the table named `entity` from its complete listings, and return it.

    Excluded data is reported in `<entity>_incomplete_listings`, `<entity>_undeclared_keys` and, for records with
    a type mismatch, `<entity>_misfit_records`.
    """
    entity_pages = pages.filter(F.col("entity") == entity)
    schema = CURSOR_RECORD_SCHEMAS[entity]
    with RunLog(warehouse).job(f"reload_{entity}", run) as job:
        with job.step("fetch") as step:
            listings = resolve_cursor_listings(entity_pages, [entity])
            valid_pages, metrics = stage_with_metrics(
                listings.trusted(entity_pages).select("body")
            )
            step.rows = metrics["rows"]
        parsed_df = parse_records_with_rejects(valid_pages, entity, schema)

        def make_report_step(name: str, df: DataFrame) -> Callable[[], int]:
            return partial(warehouse.snapshot(f"{entity}_{name}").replace, df)

        steps = {
            "report listings": make_report_step(
                "incomplete_listings", listings.incomplete
            ),
            "report keys": make_report_step(
                "undeclared_keys", undeclared_keys(valid_pages, entity, schema)
            ),
            "report misfits": make_report_step(
                "misfit_records", parsed_df.select("misfit").dropna()
            ),
            "load": partial(warehouse.snapshot(entity).reload, entity_rows(parsed_df)),
        }
        job.rows = job.steps_at_once(steps)["load"]
    return warehouse.read(entity)


def _run_full_load(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return reload_list(
        Warehouse.scratch(spark, entity),
        read_table(spark, data_dir, "api_pages"),
        entity,
        FULL_LOAD_RUN,
    )


def groups_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all agent groups, including deleted ones."""
    return _run_full_load(spark, data_dir, "groups")


def group_memberships_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all agent-to-group memberships."""
    return _run_full_load(spark, data_dir, "group_memberships")


def organization_fields_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all organization custom field definitions, with their options as JSON strings."""
    return _run_full_load(spark, data_dir, "organization_fields")


def organization_memberships_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all user-to-organization memberships."""
    return _run_full_load(spark, data_dir, "organization_memberships")


def _record_ids(pages: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Extract the listing key, `page_id` and `id` of every record in the pages. Non-integer ids become null."""
    parent_columns = [*LISTING_KEY, "page_id"]
    parsed_df = with_parsed_json(
        pages,
        "page",
        F.col("body"),
        ", ".join(f"{entity} array<struct<id string>>" for entity in entities),
    )
    records = explode_with_parent(
        parsed_df, parent_columns, get_entity_array("page", entities), "record"
    )
    return records.select(
        *parent_columns, F.col("record.id").try_cast("bigint").alias("id")
    )


def cursor_listing_audit(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = LIST_ENTITIES
) -> DataFrame:
    """Report each listing's pagination outcome, record counts, and number of unreachable pages and unusable rows."""
    pages = read_table(spark, data_dir, "api_pages")
    listings = resolve_cursor_listings(pages, entities)
    record_counts = (
        _record_ids(pages.join(listings.visited, "page_id", "left_semi"), entities)
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    return (
        listings.outcomes.join(record_counts, LISTING_KEY, "left")
        .fillna(0, ["record_count", "distinct_ids"])
        .select(
            *LISTING_KEY,
            "outcome",
            "pages_read",
            "record_count",
            "distinct_ids",
            "stray_pages",
            "unusable_rows",
        )
    )


def repeated_list_records(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = LIST_ENTITIES
) -> DataFrame:
    """Find duplicate records stored by a full reload, which would cause fan-out in any join on their id."""
    pages = read_table(spark, data_dir, "api_pages")
    return (
        _record_ids(resolve_cursor_listings(pages, entities).trusted(pages), entities)
        .dropna(subset="id")
        .groupBy("entity", "id")
        .agg(
            F.count("*").alias("copies"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
        .filter(F.col("copies") > 1)
    )


def ticket_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsolved tickets per group and assignee, and flag whether that pair is in the reloaded memberships."""
    tickets = current_version(
        read_table(spark, data_dir, "ticket_export"),
        "status",
        "group_id",
        "assignee_id",
    )
    join_keys = ["group_id", "assignee_id"]
    memberships = (
        group_memberships_full_load(spark, data_dir)
        .select("group_id", F.col("user_id").alias("assignee_id"))
        .distinct()
    )
    return (
        tickets.filter(F.col("status").isin(*UNSOLVED))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("ticket_count"),
            F.min("updated_at").alias("oldest_change"),
        )
        .join(memberships.withColumn("is_member", F.lit(True)), join_keys, "left")
        .fillna({"is_member": False})
    )
