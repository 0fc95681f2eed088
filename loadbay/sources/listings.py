"""Fetch paginated list endpoints and identify the landed pages that form complete listings.

Landed pages have `page_id` (higher for a later attempt), `entity`, `listing_id`, `page_cursor` or `page_no`,
`status` and `body`. They include failed requests, duplicates and unreachable pages. Completeness is checked on a few
narrow columns; response bodies are never collected per listing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import quoted
from loadbay.operators.graphs import find_reachable_nodes
from loadbay.operators.joins import lookup_join, union_by_name
from loadbay.operators.nested import with_parsed_json
from loadbay.operators.versions import latest
from loadbay.session import SHORT_LISTING_PAGES
from loadbay.sinks.tables import LogTable
from loadbay.sources.rest import RestClient
from loadbay.sources.transport import LIST_CURSORS
from loadbay.staging import stage

LISTING_KEY = ["entity", "listing_id"]
COMPLETE = "complete"
MISSING = "missing"
LOOP = "loop"


@dataclass(frozen=True)
class Listings:
    """Resolved listings: `outcomes` has one row per listing; `visited` has the attempt selected for each page."""

    outcomes: DataFrame
    visited: DataFrame

    @property
    def incomplete(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") != COMPLETE).select(
            *LISTING_KEY, "outcome"
        )

    def trusted(self, pages: DataFrame) -> DataFrame:
        """Filter `pages` to those that make up the complete listings."""
        complete_pages = lookup_join(
            self.visited, self.incomplete, LISTING_KEY, "left_anti"
        )
        return pages.join(complete_pages.select("page_id"), "page_id", "left_semi")


def fetch_cursor_listings(
    client: RestClient, endpoints: DataFrame, landing_table: LogTable
) -> DataFrame:
    """Fetch and land the cursor-paginated pages for each `entity`, `listing_id` and `url`.

    A landing table must be used for only one reload and its retries.
    """
    null_cursor = F.lit(None).cast("string")
    chains = endpoints.withColumns(
        {
            "chain_id": F.col("url"),
            "start_cursor": null_cursor,
            "stop_cursor": null_cursor,
        }
    )
    return _as_landed_pages(client.cursor_pages(chains, LIST_CURSORS, landing_table))


def fetch_numbered_listings(client: RestClient, endpoints: DataFrame) -> DataFrame:
    """Fetch and stage all numbered pages for each `entity`, `listing_id` and `url`."""
    return _as_landed_pages(
        client.numbered_pages(endpoints).withColumn(
            "page_cursor", F.lit(None).cast("string")
        )
    )


def _as_landed_pages(responses: DataFrame) -> DataFrame:
    """Assign page IDs and stage the pages. Any unique IDs suffice, as the client never refetches a successful page."""
    page_id = F.monotonically_increasing_id().alias("page_id")
    return stage(
        responses.select(
            page_id,
            *LISTING_KEY,
            "page_cursor",
            "page_no",
            "fetched_at",
            "status",
            "body",
        )
    )


def resolve_cursor_listings(pages: DataFrame, entities: Sequence[str]) -> Listings:
    """Traverse each listing from its null cursor, following `links.next` while `meta.has_more` is true.

    A row is usable if it has status 200 and a JSON body with an array named after its entity. The latest usable
    attempt is selected for each cursor. Outcomes also include `pages_read`, `stray_pages` and `unusable_rows`.
    """
    entity_fields_ddl = ", ".join(
        f"{quoted(entity)} array<struct<>>" for entity in entities
    )
    parsed_pages = with_parsed_json(
        pages.filter(F.col("entity").isin(list(entities))),
        "page",
        _successful_body(),
        f"{entity_fields_ddl}, meta struct<has_more boolean>, links struct<next string>",
    )
    attempts = parsed_pages.select(
        *LISTING_KEY,
        _cursor_key(F.col("page_cursor")).alias("step"),
        get_entity_array("page", entities).isNotNull().alias("usable"),
        "page_id",
        F.when(
            F.col("page.meta.has_more"), _cursor_key(F.col("page.links.next"))
        ).alias("next_step"),
    )
    latest_pages = stage(
        latest(
            attempts,
            [*LISTING_KEY, "step"],
            ["usable", "page_id"],
            unusable_rows=F.count_if(~F.col("usable")),
        )
    )
    visited_pages = stage(_traverse_pages(latest_pages.filter("usable")))

    page_stats = union_by_name(
        [
            latest_pages.select(*LISTING_KEY, "usable", "unusable_rows"),
            visited_pages.select(*LISTING_KEY, "page_id", "is_last", "leads_nowhere"),
        ]
    )
    outcomes = page_stats.groupBy(*LISTING_KEY).agg(
        F.when(F.bool_or("is_last"), COMPLETE)
        .when(F.bool_or("leads_nowhere") | (F.count("page_id") == 0), MISSING)
        .otherwise(LOOP)
        .alias("outcome"),
        F.count("page_id").alias("pages_read"),
        (F.count_if("usable") - F.count("page_id")).alias("stray_pages"),
        F.sum("unusable_rows").alias("unusable_rows"),
    )
    return Listings(outcomes, visited_pages.select(*LISTING_KEY, "page_id"))


def resolve_numbered_listings(pages: DataFrame, entities: Sequence[str]) -> Listings:
    """Resolve each listing as pages 1 to its first page's `meta.last_page`, using the latest usable attempt of each."""
    entity_pages = pages.filter(F.col("entity").isin(list(entities)))
    attempts = with_parsed_json(
        entity_pages,
        "page",
        _successful_body(),
        "data array<struct<>>, meta struct<last_page int>",
    ).select(
        *LISTING_KEY,
        "page_no",
        F.col("page.data").isNotNull().alias("usable"),
        "page_id",
        F.greatest("page.meta.last_page", F.lit(1)).alias("last_page"),
    )
    latest_pages = stage(
        latest(attempts, [*LISTING_KEY, "page_no"], ["usable", "page_id"])
    )
    expected_lengths = latest_pages.filter(
        F.col("usable") & (F.col("page_no") == 1)
    ).select(*LISTING_KEY, F.col("last_page").alias("length"))
    pages_with_length = lookup_join(latest_pages, expected_lengths, LISTING_KEY)
    is_valid_page = F.col("usable") & F.col("page_no").between(1, F.col("length"))
    outcomes = pages_with_length.groupBy(*LISTING_KEY).agg(
        F.when(F.count_if(is_valid_page) == F.max("length"), COMPLETE)
        .otherwise(MISSING)
        .alias("outcome")
    )
    return Listings(
        outcomes,
        pages_with_length.filter(is_valid_page).select(*LISTING_KEY, "page_id"),
    )


def get_entity_array(page_column: str, entities: Sequence[str]) -> Column:
    """Return the parsed page's array field whose name matches the row's `entity`."""
    return F.coalesce(
        *[
            F.when(F.col("entity") == entity, F.col(page_column)[entity])
            for entity in entities
        ]
    )


def _successful_body() -> Column:
    return F.when(F.col("status") == 200, F.col("body"))


def _cursor_key(cursor: Column) -> Column:
    """Return a non-null key for a cursor. The first page's null cursor maps to ''."""
    return F.coalesce(F.concat(F.lit("@"), cursor), F.lit(""))


def _traverse_pages(pages: DataFrame) -> DataFrame:
    """Return the pages reachable from each listing's first page, with `is_last` and `leads_nowhere` flags.

    Listings of up to `SHORT_LISTING_PAGES` pages are traversed within a single row. Longer ones use pointer doubling.
    """
    exceeds_limit = F.col("count") > SHORT_LISTING_PAGES.of(pages.sparkSession)
    long_listings = (
        pages.groupBy(*LISTING_KEY).count().filter(exceeds_limit).drop("count")
    )
    if long_listings.isEmpty():
        return _traverse_in_row(pages)
    short_listing_pages, long_listing_pages = (
        lookup_join(pages, long_listings, LISTING_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _traverse_in_row(short_listing_pages).unionByName(
        _traverse_by_pointer_doubling(long_listing_pages)
    )


def _traverse_in_row(pages: DataFrame) -> DataFrame:
    pages_by_cursor = F.map_from_entries(
        F.collect_list(F.struct("step", F.struct("page_id", "next_step")))
    )

    def get_page(cursor: Column) -> Column:
        return F.try_element_at(F.col("by_step"), cursor)

    def extend_path(path: Column, _: Column) -> Column:
        next_cursor = get_page(F.element_at(path, -1))["next_step"]
        return F.when(
            ~F.array_contains(path, next_cursor), F.array_append(path, next_cursor)
        ).otherwise(path)

    path = F.aggregate(
        F.map_keys("by_step"), F.array(F.lit("")).cast("array<string>"), extend_path
    )
    return (
        pages.groupBy(*LISTING_KEY)
        .agg(pages_by_cursor.alias("by_step"))
        .withColumn("page", F.explode(F.array_compact(F.transform(path, get_page))))
        .select(
            *LISTING_KEY,
            "page.page_id",
            F.col("page.next_step").isNull().alias("is_last"),
            get_page(F.col("page.next_step")).isNull().alias("leads_nowhere"),
        )
    )


def _traverse_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    next_pages = pages.select(
        *LISTING_KEY,
        F.col("step").alias("next_step"),
        F.col("page_id").alias("next_id"),
    )
    edges = stage(
        lookup_join(pages, next_pages, [*LISTING_KEY, "next_step"]).withColumn(
            "is_first", F.col("step") == ""
        )
    )
    return edges.join(
        find_reachable_nodes(edges, "page_id", "next_id", "is_first"),
        "page_id",
        "left_semi",
    ).select(
        *LISTING_KEY,
        "page_id",
        F.col("next_step").isNull().alias("is_last"),
        F.col("next_id").isNull().alias("leads_nowhere"),
    )
