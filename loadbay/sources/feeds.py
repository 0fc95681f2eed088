"""Ingest from incremental export endpoints, which return all records changed since a Unix timestamp in seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import quoted
from loadbay.operators.nested import json_records, undeclared_keys
from loadbay.operators.ordered import (
    with_window_columns,
    with_global_row_number,
    next_value,
)
from loadbay.sinks.tables import LogTable, SchemaMismatchError
from loadbay.sources.folders import literal_rows
from loadbay.sources.rest import RestClient
from loadbay.sources.transport import FEED_CURSORS, add_query_parameter


def ingest_feed(
    client: RestClient,
    url: str,
    start_time: int,
    landing_table: LogTable,
    bookmarks: DataFrame | None = None,
    pages_per_leg: int = 1000,
) -> DataFrame:
    """Write feed pages from `start_time` until `end_of_stream` to the landing table and return the usable ones.

    Cursor pagination is sequential, so it runs in a single task. `bookmarks` (`position`, `cursor`) are known cursors
    that split the feed into segments, which are fetched in parallel. To resume an interrupted run, call again with
    the same arguments: landed pages are not refetched. An incomplete feed raises instead of returning partial results.
    """
    feed_url = add_query_parameter(url, "start_time", start_time)
    start_cursors = literal_rows(
        landing_table.spark, [(None, None)], "position bigint, cursor string"
    )
    if bookmarks is not None:
        start_cursors = start_cursors.unionByName(
            bookmarks.select("position", "cursor")
        )
    segments = with_window_columns(
        start_cursors, [], ["position"], stop_cursor=next_value(F.col("cursor"))
    ).select(
        F.concat_ws("#", F.lit(feed_url), "cursor").alias("chain_id"),
        F.lit(feed_url).alias("url"),
        "position",
        F.col("cursor").alias("start_cursor"),
        "stop_cursor",
    )
    pages = client.cursor_pages(
        segments, FEED_CURSORS, landing_table, pages_per_leg
    ).filter(F.col("url") == feed_url)
    incomplete_count = segments.join(
        pages.filter("is_last"), "chain_id", "left_anti"
    ).count()
    if incomplete_count:
        raise ConnectionError(
            f"{incomplete_count} stretches of the feed did not reach their end; run the read again"
        )
    return pages.filter("usable")


def validate_record_keys(
    pages: DataFrame, records_field: str, schema: str, ignored_keys: Sequence[str] = ()
) -> None:
    """Raise on keys not in `schema` or `ignored_keys`, as their values would be lost once the watermark advances."""
    unknown_keys = undeclared_keys(pages, records_field, schema).filter(
        ~F.col("record_key").isin(list(ignored_keys))
    )
    if examples := [
        row.record_key
        for row in unknown_keys.orderBy(F.desc("record_count"), "record_key").take(10)
    ]:
        raise SchemaMismatchError(
            f"The layout of {records_field} lacks keys such as {', '.join(map(repr, examples))}"
        )


def parse_feed_records(
    pages: DataFrame,
    records_field: str,
    schema: str,
    order_by: Sequence[str] = ("position", "page_no"),
    first_id: int = 0,
) -> DataFrame:
    """Parse pages into records with their fetch time as `synced_at`. A record that violates `schema` fails the job.

    `export_id` numbers the records from `first_id`, ordered by `order_by` and then by position within the page.
    """
    synced_pages = pages.withColumnRenamed("fetched_at", "synced_at")
    records = json_records(
        synced_pages, records_field, schema, [*order_by, "pos", "synced_at"]
    )
    numbered_records = with_global_row_number(
        records, [*order_by, "pos"], "export_id", first_id
    )
    return numbered_records.select(
        "export_id", *map(quoted, records.drop(*order_by, "pos").columns)
    )
