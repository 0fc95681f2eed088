"""Normalize projects into a flat parent table and one table per child type, avoiding the wide table's fan-out."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.operators.joins import union_by_name
from loadbay.operators.nested import expand_struct, explode_with_parent, flatten_structs
from loadbay.plans.projects.records import current_projects
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.staging import stage

PARENT_ID_COLUMN = "holder_id"


class ChildSpec(NamedTuple):
    """Names of the flattened columns that hold a child record's id, label and project foreign key."""

    child_id: str
    label: str
    named_project_id: str


CHILD_SPECS = {
    "bridges": ChildSpec("resource_id", "service", PARENT_ID_COLUMN),
    "tags": ChildSpec("id", "label", "association.source_id"),
    "territories": ChildSpec("id", "name", "association.source_id"),
    "stage_history": ChildSpec("id", "stage_to.name", "project_id"),
    "result_reasons": ChildSpec("id", "title", PARENT_ID_COLUMN),
    "result": ChildSpec("id", "value", PARENT_ID_COLUMN),
}


def child_rows(projects: DataFrame, child: str) -> DataFrame:
    """Flatten one child type into rows with all its fields, the parent project id and the array index."""
    parent_id = F.col("id").alias(PARENT_ID_COLUMN)
    if child == "result":
        fields = projects.schema[child].dataType.fieldNames()
        return expand_struct(
            projects, child, keep=[parent_id, F.lit(0).alias("pos")]
        ).dropna(how="all", subset=fields)
    return flatten_structs(
        expand_struct(
            explode_with_parent(projects, [parent_id], child, "child"),
            "child",
            keep=[PARENT_ID_COLUMN, "pos"],
        )
    )


def load_project_tables(warehouse: Warehouse, export: DataFrame) -> int:
    """Overwrite `projects` and the six `project_<child>` tables and return their total row count."""
    projects = stage(current_projects(export))
    children = {
        f"project_{child}": child_rows(projects, child) for child in CHILD_SPECS
    }
    return warehouse.replace_all(projects=projects.drop(*CHILD_SPECS), **children)


def project_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the child tables and return their union; `misfiled` flags a foreign key that differs from the parent id."""
    warehouse = Warehouse.scratch(spark, "project_children")
    load_project_tables(warehouse, read_table(spark, data_dir, "project_export"))
    child_dfs = [
        warehouse.read(f"project_{child}").select(
            F.col(PARENT_ID_COLUMN).alias("project_id"),
            F.lit(child).alias("child"),
            "pos",
            *[column(source).alias(name) for name, source in spec._asdict().items()],
        )
        for child, spec in CHILD_SPECS.items()
    ]
    return union_by_name(child_dfs).withColumn(
        "misfiled", ~F.col("named_project_id").eqNullSafe(F.col("project_id"))
    )
