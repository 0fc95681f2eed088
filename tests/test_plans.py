"""Tests that physical plans include the optimizations they need to scale."""

import re

import pytest

from loadbay.functions.times import utc
from loadbay.operators.incremental import get_changed_keys, get_new_versions
from loadbay.operators.nested import json_records
from loadbay.operators.versions import filter_by_updated_at
from loadbay.plans.helpdesk.ticket_history import ticket_current_view
from loadbay.sources.folders import read_table
from loadbay.sources.lookups import replay_retries
from tests.support import data_folder, get_physical_plan


@pytest.fixture
def table(spark):
    return lambda name: read_table(spark, data_folder("sf0.001"), name)


def get_scan_details(plan, field):
    return " ".join(re.findall(rf"^{field}: (.*)$", plan, re.MULTILINE))


def test_current_view_partially_deduplicates_before_single_shuffle(spark):
    plan = get_physical_plan(ticket_current_view(spark, data_folder("sf0.001")))
    assert (
        "row_number(), 1, Partial" in plan
        and len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    )
    assert "fields" not in get_scan_details(plan, "ReadSchema")


def test_watermark_filters_are_pushed_down_to_parquet_scans(table, warehouse):
    feed = table("user_export")
    log = warehouse.log("users")
    watermark = utc(2024, 1, 1)
    assert "GreaterThan(synced_at" in get_scan_details(
        get_physical_plan(
            get_changed_keys(feed, "id", "synced_at", watermark, utc(2024, 2, 1))
        ),
        "PushedFilters",
    )
    log.append(filter_by_updated_at(feed), 1)
    pushed_filters = get_scan_details(
        get_physical_plan(
            get_new_versions(
                filter_by_updated_at(feed, watermark), log.read(), watermark
            )
        ),
        "PushedFilters",
    )
    assert "GreaterThanOrEqual(updated_at,2023-12-31)" in pushed_filters
    assert pushed_filters.count("GreaterThanOrEqual(updated_at") == 2


def test_json_body_is_parsed_once(table):
    assert (
        get_physical_plan(
            json_records(table("api_pages"), "groups", "id bigint").filter("id > 0")
        ).count("from_json(")
        == 1
    )


def test_replay_retries_limits_attempts_before_shuffle(table):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(replay_retries(table("ticket_responses"), 3, 2)),
    )
