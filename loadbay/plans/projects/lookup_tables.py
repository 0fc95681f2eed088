"""Reload the project system's four lookup tables from API responses paginated by page number."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.cleaning import add_load_metadata
from loadbay.operators.joins import union_by_name
from loadbay.operators.nested import parse_records_with_rejects
from loadbay.plans.projects.records import MAIN_WORKSPACE
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.sources.listings import resolve_numbered_listings
from loadbay.sources.schemas import NUMBERED_RECORD_SCHEMAS
from loadbay.staging import stage_with_metrics


def lookup_rows(
    parsed_df: DataFrame, entity: str, workspace: str, run: Run
) -> DataFrame:
    """Return an entity's valid records.

    Stages are filtered to the workspace and get no load metadata. Metas are filtered to project results.
    """
    records = parsed_df.filter(F.col("misfit").isNull()).select("record.*")
    if entity == "stages":
        return records.filter(F.col("workspace_id") == workspace)
    return add_load_metadata(
        (
            records.filter(F.col("type") == "project_result")
            if entity == "metas"
            else records
        ),
        run.now,
    )


def reload_project_lookups(
    warehouse: Warehouse, pages: DataFrame, run: Run, workspace: str = MAIN_WORKSPACE
) -> None:
    """Reload `stages`, `workspaces`, `territories` and `metas` from complete listings.

    Incomplete listings are reported in `lookup_incomplete_listings`, and records rejected for a type mismatch in
    `lookup_misfit_records`.
    """
    lookup_pages = pages.filter(F.col("entity").isin(*NUMBERED_RECORD_SCHEMAS))
    with RunLog(warehouse).job("reload_project_lookups", run) as job:
        with job.step("fetch") as step:
            listings = resolve_numbered_listings(
                lookup_pages, list(NUMBERED_RECORD_SCHEMAS)
            )
            valid_pages, metrics = stage_with_metrics(
                listings.trusted(lookup_pages).select("entity", "body")
            )
            step.rows = metrics["rows"]
        parsed_dfs = {
            entity: parse_records_with_rejects(
                valid_pages.filter(F.col("entity") == entity), "data", schema
            )
            for entity, schema in NUMBERED_RECORD_SCHEMAS.items()
        }
        rejects = [
            df.select(F.lit(entity).alias("entity"), "misfit").dropna()
            for entity, df in parsed_dfs.items()
        ]
        report_steps = {
            "report listings": partial(
                warehouse.snapshot("lookup_incomplete_listings").replace,
                listings.incomplete,
            ),
            "report misfits": partial(
                warehouse.snapshot("lookup_misfit_records").replace,
                union_by_name(rejects),
            ),
        }
        load_steps = {
            f"load {entity}": partial(
                warehouse.snapshot(entity).reload,
                lookup_rows(df, entity, workspace, run),
            )
            for entity, df in parsed_dfs.items()
        }
        row_counts = job.steps_at_once(report_steps | load_steps)
        job.rows = sum(row_counts[step_name] for step_name in load_steps)


def project_lookups_reload(
    spark: SparkSession, data_dir: str, run: Run = FULL_LOAD_RUN
) -> DataFrame:
    """Reload the four lookup tables and return their union."""
    warehouse = Warehouse.scratch(spark, "project_lookups")
    reload_project_lookups(warehouse, read_table(spark, data_dir, "api_pages"), run)
    tables = [
        warehouse.read(entity)
        .withColumnsRenamed({"value": "name", "order": "stage_order"})
        .withColumn("entity", F.lit(entity))
        for entity in NUMBERED_RECORD_SCHEMAS
    ]
    return union_by_name(tables).select(
        "entity",
        "id",
        "name",
        "status",
        "color",
        "stage_order",
        "created_at",
        "updated_at",
        "date_inserted",
    )
