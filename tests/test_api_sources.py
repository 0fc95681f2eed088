"""Tests for the API client and validation of ingested listings. All pages and URLs are synthetic."""

import json
from types import SimpleNamespace

import pytest
import requests

from loadbay.sources import transport
from loadbay.sources.feeds import parse_feed_records, ingest_feed
from loadbay.sources.listings import (
    resolve_cursor_listings,
    fetch_cursor_listings,
    fetch_numbered_listings,
    resolve_numbered_listings,
)
from loadbay.sources.lookups import LiveService
from loadbay.sources.rest import RestClient
from tests.fake_api import FakeApi
from tests.support import assert_rows, rows

ENDPOINT_SCHEMA = "entity string, listing_id bigint, url string"


@pytest.fixture
def serve(tmp_path):
    def make_client(responses, concurrency=2):
        return RestClient(
            FakeApi(responses, tmp_path / "requests"), concurrency, backoff_seconds=0
        )

    return make_client


def make_listing_page(next_cursor=None, has_more=True):
    return {
        "groups": [{"id": 1}],
        "meta": {"has_more": has_more},
        "links": {"next": next_cursor},
    }


def test_retries_transient_errors_and_isolates_failures_per_key(serve, frame):
    responses = {
        "t/1": [429, TimeoutError(), {"n": 1}],
        "t/2": [500],
        "t/3": [403, {"n": 3}],
        "t/4": [ConnectionError()],
    }
    client = serve(responses)
    tickets_df = frame(
        [(ticket_id,) for ticket_id in (1, 1, 2, 3, 4)], "ticket_id bigint"
    )
    result_df = LiveService(client, {"metrics": "t/{id}"}).answers(
        tickets_df, "metrics"
    )
    assert_rows(
        result_df.drop("fetched_at"),
        [(1, 200, '{"n": 1}'), (2, 500, None), (3, 403, None), (4, None, None)],
    )
    assert [client.transport.urls().count(url) for url in responses] == [3, 3, 1, 3]


def test_concurrency_setting_limits_request_tasks(spark, serve):
    client = serve({}, concurrency=3)
    assert (
        len(
            rows(
                client.fetch_each(
                    spark.range(40, numPartitions=8).selectExpr("string(id) AS url")
                )
            )
        )
        == 40
    )
    assert len({task for task, _ in client.transport.requests()}) == 3


def test_writes_each_response_once_despite_task_failure(serve, frame, warehouse):
    client = serve(
        {"a": [{}], "b": [RuntimeError("the task dies"), {}], "c": [{}]}, concurrency=1
    )
    warehouse.log("answers").append(
        client.fetch_each(frame([("a",), ("b",), ("c",)], "url string")), 1
    )
    assert_rows(
        warehouse.read("answers").select("url", "status"),
        [("a", 200), ("b", 200), ("c", 200)],
    )


def test_http_transport_sends_headers_and_respects_retry_after(monkeypatch):
    responses = [(429, {"Retry-After": "7"}), (503, {}), (200, {})]
    sent_requests = []
    delays = []

    def fake_get(session, url, timeout):
        sent_requests.append((url, session.headers["X-Team"]))
        status, headers = responses.pop(0)
        return SimpleNamespace(
            status_code=status, headers=headers, content="é".encode()
        )

    monkeypatch.setattr(requests.Session, "get", fake_get)
    monkeypatch.setattr(transport, "time", SimpleNamespace(sleep=delays.append))
    result = transport.ask(
        transport.HttpTransport({"X-Team": "data"}).open(),
        3,
        1,
        {"url": "https://api.example/a"},
    )
    assert (result["attempts"], result["body"], delays) == (3, "é", [7, 2])
    assert set(sent_requests) == {("https://api.example/a", "data")}


def test_pagination_does_not_follow_links_to_other_hosts():
    endpoint = "https://api.example/groups?size=1"
    same_host_link = "https://api.example/groups?after=x"
    assert transport.LIST_CURSORS.url(endpoint, same_host_link) == same_host_link
    assert transport.LIST_CURSORS.url(endpoint, "https://other.example/").startswith(
        endpoint + "&page[after]="
    )


def make_feed_responses(num_pages):
    first_url = "feed?start_time=5"
    return {
        f"{first_url}&cursor=c{page}" if page else first_url: [
            {
                "users": [{"id": 2 * page}, {"id": 2 * page + 1}],
                "cursor": f"c{page + 1}",
                "end_of_stream": page == num_pages - 1,
            }
        ]
        for page in range(num_pages)
    }


def test_feed_resumes_from_last_cursor(serve, warehouse):
    responses = make_feed_responses(5)
    failing_url = "feed?start_time=5&cursor=c3"
    responses[failing_url].insert(0, 403)
    client = serve(responses)
    landing_table = warehouse.log("pages")
    with pytest.raises(ConnectionError):
        ingest_feed(client, "feed", 5, landing_table, pages_per_leg=2)
    pages_df = ingest_feed(client, "feed", 5, landing_table, pages_per_leg=2)
    assert_rows(
        parse_feed_records(pages_df, "users", "id bigint").drop("synced_at"),
        [(i, i) for i in range(10)],
    )
    assert sorted(client.transport.urls()) == sorted([*responses, failing_url])


def test_bookmarks_split_feed_without_gaps_or_overlaps(serve, warehouse, frame):
    client = serve(make_feed_responses(7))
    bookmarks_df = frame([(5, "c5"), (2, "c2")], "position bigint, cursor string")
    pages_df = ingest_feed(client, "feed", 5, warehouse.log("pages"), bookmarks_df)
    assert_rows(
        parse_feed_records(pages_df, "users", "id bigint").drop("synced_at"),
        [(i, i) for i in range(14)],
    )
    assert len(client.transport.urls()) == 7


def test_detects_cursor_cycle_spanning_multiple_batches(serve, warehouse):
    responses = make_feed_responses(4)
    responses["feed?start_time=5&cursor=c3"] = [
        {"users": [], "cursor": "c1", "end_of_stream": False}
    ]
    with pytest.raises(ConnectionError):
        ingest_feed(
            serve(responses), "feed", 5, warehouse.log("pages"), pages_per_leg=2
        )


def test_classifies_fetched_cursor_listings_by_outcome(serve, warehouse, frame):
    responses = {
        "a": [make_listing_page("x")],
        "a?page[after]=x": [500, make_listing_page("past the end", False)],
        "b": [make_listing_page("x")],
    }
    responses |= {
        "c": [make_listing_page("x")],
        "c?page[after]=x": [make_listing_page("x")],
    }
    endpoints_df = frame(
        [("groups", i, url) for i, url in enumerate("abc")], ENDPOINT_SCHEMA
    )
    pages_df = fetch_cursor_listings(
        serve(responses), endpoints_df, warehouse.log("pages")
    )
    outcomes_df = resolve_cursor_listings(pages_df, ["groups"]).outcomes.select(
        "listing_id", "outcome", "pages_read"
    )
    assert_rows(outcomes_df, [(0, "complete", 2), (1, "missing", 1), (2, "loop", 2)])


def test_numbered_listings_with_missing_pages_are_incomplete(serve, frame):
    page = {"data": [], "meta": {"last_page": 3}}
    responses = {
        url: [page]
        for url in ("a?page=1", "a?page=2", "a?page=3", "b?x=1&page=1", "b?x=1&page=3")
    }
    endpoints_df = frame(
        [("stages", i, url) for i, url in enumerate(["a", "b?x=1", "c", "d"])],
        ENDPOINT_SCHEMA,
    )
    pages_df = fetch_numbered_listings(
        serve(responses | {"c?page=1": [{"data": []}]}), endpoints_df
    )
    listings = resolve_numbered_listings(pages_df, ["stages"])
    assert_rows(
        listings.incomplete, [("stages", 1, "missing"), ("stages", 3, "missing")]
    )
    assert_rows(
        listings.trusted(pages_df).select("listing_id", "page_no"),
        [(0, 1), (0, 2), (0, 3), (2, 1)],
    )


def test_resolves_ingested_cursor_chains_of_any_length(frame, any_size):
    def make_row(listing_id, cursor, page, status=200):
        return (
            "groups",
            listing_id,
            cursor,
            status,
            page if isinstance(page, str) else json.dumps(page),
        )

    long_chain = [
        make_row(1, f"c{i}" if i else None, make_listing_page(f"c{i + 1}", i < 19))
        for i in range(22)
    ]
    attempts = [
        make_row(1, "c3", make_listing_page("an earlier attempt")),
        *long_chain,
        make_row(1, "c4", json.dumps(make_listing_page("cut off"))[:-1]),
        make_row(2, None, make_listing_page("")),
        make_row(2, "", make_listing_page("b")),
        make_row(2, "b", make_listing_page("")),
        make_row(3, None, make_listing_page("a")),
        make_row(3, "a", make_listing_page(None, False), status=500),
        make_row(4, "a", make_listing_page(None, False)),
    ]
    schema = "page_id bigint, entity string, listing_id bigint, page_cursor string, status int, body string"
    pages_df = frame(
        [(page_id, *attempt) for page_id, attempt in enumerate(attempts)], schema
    )
    listings = resolve_cursor_listings(pages_df, ["groups"])
    expected = [
        (1, "complete", 20, 2, 1),
        (2, "loop", 3, 0, 0),
        (3, "missing", 1, 0, 1),
        (4, "missing", 0, 1, 0),
    ]
    assert_rows(listings.outcomes.drop("entity"), expected)
    assert_rows(
        listings.trusted(pages_df).select("page_id"),
        [(page_id,) for page_id in range(1, 21)],
    )
