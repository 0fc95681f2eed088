"""Single-statement helpers for the Spark catalog."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return catalog metadata for a table or view, such as `type` and `view_text`, or `{}` if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Define view `name` as `query` in a single statement, so readers see either the old or the new definition."""
    metadata = describe_table(spark, name)
    if metadata.get("view_text") != query.strip():
        spark.sql(f"{'ALTER' if metadata else 'CREATE'} VIEW {name} AS {query.strip()}")
