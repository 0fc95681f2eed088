"""Discover the JSON paths and value types in raw API responses."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.sources.folders import read_tables, repartition_small_scan

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _count_path_types(body: str) -> Counter[tuple[str, str]]:
    """Count each (path, type) pair below the root. Return an empty counter if the body is not a valid JSON object."""
    try:
        # `int` rejects NaN and Infinity, which Python accepts but are not valid JSON.
        root = json.loads(body, parse_int=float, parse_constant=int)
    except ValueError:
        return Counter()
    nodes = list(root.items()) if isinstance(root, dict) else []
    for path, value in nodes:
        if isinstance(value, dict):
            nodes.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            nodes.extend((f"{path}[]", element) for element in value)
    return Counter((path, _JSON_TYPES[type(value)]) for path, value in nodes)


def _count_path_types_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrence_counts = Counter()
        body_counts = Counter()
        for source, body in zip(batch["source"].to_pylist(), batch["body"].to_pylist()):
            for path_and_type, count in _count_path_types(body).items():
                occurrence_counts[(source, *path_and_type)] += count
                body_counts[(source, *path_and_type)] += 1
        if occurrence_counts:
            columns = [
                *zip(*occurrence_counts),
                occurrence_counts.values(),
                body_counts.values(),
            ]
            yield pa.record_batch(
                list(map(list, columns)),
                names=["source", "path", "json_type", "occurrences", "bodies"],
            )


def discover_json_schema(responses: DataFrame) -> DataFrame:
    """Return every JSON path and type in `body` per `source`, flagging paths with more than one non-null type.

    Spark has no built-in function to traverse JSON of arbitrary depth, so a Python helper does it in a single pass.
    Each batch is pre-aggregated map-side, so only the counts are shuffled.
    """
    counts_schema = "source string, path string, json_type string, occurrences bigint, bodies bigint"
    path_window = Window.partitionBy("source", "path")
    return (
        responses.select("source", "body")
        .dropna()
        .mapInArrow(_count_path_types_in_batches, counts_schema)
        .groupBy("source", "path", "json_type")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("bodies").alias("bodies"))
        .withColumn(
            "conflicting",
            F.count_if(F.col("json_type") != "null").over(path_window) > 1,
        )
    )


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw API pages and ticket responses to surface new keys and type conflicts before they break a load."""
    pages, ticket_responses = read_tables(
        spark, data_dir, "api_pages", "ticket_responses"
    )
    responses = pages.select(
        "page_id", F.col("entity").alias("source"), "status", "body"
    ).union(ticket_responses.select("response_id", "endpoint", "status", "body"))
    return discover_json_schema(
        repartition_small_scan(responses.filter(F.col("status") == 200), "page_id")
    )
