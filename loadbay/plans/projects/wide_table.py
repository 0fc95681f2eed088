"""The denormalized (wide) project table, for tools that can read only one flat table.

It has a row for each combination of a project's bridge services, tags, territories, stage changes and result
reasons. `project_fanout_forecast` estimates its size, and the child tables hold the same data without the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.strings import strip_chars
from loadbay.operators.cleaning import (
    map_text_columns,
    prefix_columns,
    add_load_metadata,
)
from loadbay.operators.joins import (
    lookup_join,
    outer_join_all,
    union_by_name,
    with_group_totals,
)
from loadbay.operators.nested import (
    expand_struct,
    explode_children,
    explode_with_parent,
    pivot_concat,
)
from loadbay.plans.projects.child_tables import CHILD_SPECS, PARENT_ID_COLUMN
from loadbay.plans.projects.records import (
    LIVE_STATUSES,
    MAIN_WORKSPACE,
    current_projects,
)
from loadbay.plans.replay import FULL_LOAD_RUN
from loadbay.session import run_concurrently
from loadbay.sinks.publishing import staged_publish
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.staging import stage

BRIDGE_TYPES = ("linked", "parent")


def pivot_bridge_services(projects: DataFrame) -> DataFrame:
    """Return one row per project and `bridge_service`, with space-separated external ids for each bridge type."""
    pivoted = pivot_concat(
        projects, "id", "bridges", "service", "type", "resource_id", BRIDGE_TYPES
    )
    return prefix_columns(pivoted, "bridge_", ["service"])


def wide_projects(
    projects: DataFrame, now: datetime, chars_to_strip: str = "'"
) -> DataFrame:
    """Denormalize projects into wide rows, removing `chars_to_strip` from all string columns.

    Tags, territories and stage changes are joined on their own project foreign key, and orphans are preserved.
    Each child type is deduplicated before the join, so the intermediate result is never larger than the output.
    """

    def clean_strings(df: DataFrame) -> DataFrame:
        return map_text_columns(df, partial(strip_chars, chars=chars_to_strip))

    def flatten_child(child: str, skip_prefixes: tuple[str, ...] = ()) -> DataFrame:
        df = explode_children(
            projects, child, CHILD_SPECS[child].named_project_id, "_project"
        )
        columns_to_prefix = [
            name
            for name in df.columns
            if not name.startswith(("_project", *skip_prefixes))
        ]
        return prefix_columns(df, f"{child}_", columns_to_prefix).withColumnRenamed(
            "_project", "id"
        )

    reasons = explode_with_parent(projects, ["id"], "result_reasons", "reason")
    child_dfs = [
        pivot_bridge_services(projects),
        flatten_child("tags"),
        flatten_child("territories"),
        flatten_child("stage_history", skip_prefixes=("stage_from.", "stage_to.")),
        expand_struct(reasons, "reason", "result_reasons_", keep=["id"]),
    ]
    results = (
        clean_strings(expand_struct(projects, "result", "result_"))
        .dropna(how="all")
        .distinct()
    )
    results = results.withColumn("result_id_new", F.col("result_id"))
    flat_projects = clean_strings(projects.drop(*CHILD_SPECS))
    parent_df = lookup_join(flat_projects, results, ["result_id"]).select(
        *flat_projects.columns, *results.columns[1:]
    )
    join_inputs = [parent_df, *[clean_strings(df).distinct() for df in child_dfs]]
    joined = outer_join_all(
        run_concurrently(
            projects.sparkSession, [partial(stage, df) for df in join_inputs]
        ),
        "id",
    )
    # Downstream consumers expect these two always-null columns alongside the flattened stage columns.
    null_string = F.lit(None).cast("string")
    return add_load_metadata(joined, now, stage_from=null_string, stage_to=null_string)


def load_wide_projects(
    warehouse: Warehouse,
    export: DataFrame,
    run: Run,
    workspace: str = MAIN_WORKSPACE,
    statuses: Sequence[str] = LIVE_STATUSES,
) -> DataFrame:
    """Publish and return the `wide_projects` table, keeping its current columns if it already exists."""
    target = warehouse.snapshot("wide_projects")
    with RunLog(warehouse).job("reload_projects", run) as job:
        with job.step("join"):
            project_filter = (F.col("workspace_id") == workspace) & F.col(
                "status"
            ).isin(*statuses)
            wide_df = wide_projects(
                stage(current_projects(export).filter(project_filter)), run.now
            )
        with job.step("load") as step:
            columns = (
                target.read() if target.exists else wide_df.drop("export_id")
            ).columns
            job.rows = step.rows = staged_publish(wide_df, target, columns)
    return target.read()


def project_wide_load(
    spark: SparkSession, data_dir: str, run: Run = FULL_LOAD_RUN
) -> DataFrame:
    """Load the wide table for the main workspace's queued, active and completed projects."""
    return load_wide_projects(
        Warehouse.scratch(spark, "wide_projects"),
        read_table(spark, data_dir, "project_export"),
        run,
    )


def project_bridge_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's linked and parent record ids per external system, for reverse lookups."""
    return pivot_bridge_services(
        current_projects(read_table(spark, data_dir, "project_export"), "bridges")
    )


def project_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting results that share an id. They fan out the wide rows of every project with that result id."""
    results = expand_struct(
        current_projects(read_table(spark, data_dir, "project_export"), "result"),
        "result",
        "result_",
    )
    variants = stage(
        results.dropna(subset="result_id")
        .groupBy(*results.columns)
        .agg(F.count("*").alias("project_count"))
    )
    return with_group_totals(
        variants, ["result_id"], content_count=F.count("*")
    ).filter(F.col("content_count") > 1)


def project_orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child records with a null or unknown project id. They appear in the wide table without a project."""
    foreign_keys = {
        child: spec.named_project_id
        for child, spec in CHILD_SPECS.items()
        if spec.named_project_id != PARENT_ID_COLUMN
    }
    export = read_table(spark, data_dir, "project_export")
    projects = stage(current_projects(export, *foreign_keys))
    child_dfs = [
        explode_children(projects, child, key_path, "named_project_id").select(
            F.lit(child).alias("child"), "named_project_id"
        )
        for child, key_path in foreign_keys.items()
    ]
    counts = (
        union_by_name(child_dfs)
        .groupBy("named_project_id", "child")
        .agg(F.count("*").alias("child_count"))
    )
    return counts.join(
        projects.select(F.col("id").alias("named_project_id")),
        "named_project_id",
        "left_anti",
    )
