"""Tests for running jobs by name from settings. All services and secrets are fake."""

import uuid
from datetime import date
from pathlib import Path

import pytest

from loadbay import settings as settings_module
from loadbay.cli import JOBS, run_jobs
from loadbay.plans.finance.closed_periods import closed_period_revenue_load
from loadbay.plans.fragments_sql import filled
from loadbay.plans.helpdesk.list_loads_sql import GROUPS_FULL_LOAD
from loadbay.plans.helpdesk.ticket_views_sql import TICKET_VIEWS_REFRESH
from loadbay.plans.replay import FULL_LOAD_RUN, INCREMENTAL_RUNS
from loadbay.settings import read_settings, resolve_secrets
from loadbay.sinks.run_log import RunLog
from loadbay.sinks.tables import SchemaMismatchError
from loadbay.sources.folders import read_table, table_path
from loadbay.sources.schemas import FEED_RECORD_SCHEMAS
from tests.fake_api import FakeApi
from tests.support import assert_rows, data_folder, rows

EXAMPLE_SETTINGS = read_settings(Path(__file__).parent.parent / "settings.example.toml")


def raw(table_name):
    return {"parquet": table_path(data_folder("sf0.001"), table_name)}


@pytest.fixture
def run(spark, warehouse):
    def run_with_settings(jobs, run=FULL_LOAD_RUN, resumes=(), **shared_settings):
        databases = {
            "warehouse": {"database": warehouse.database},
            "landing": {"database": f"{warehouse.database}_raw"},
        }
        run_jobs(
            spark,
            {**databases, "jobs": jobs, **shared_settings},
            list(jobs),
            run,
            resumes,
        )

    return run_with_settings


def test_example_settings_reference_registered_jobs():
    assert EXAMPLE_SETTINGS["jobs"].keys() <= JOBS.keys()


def test_resolves_secrets_from_environment(monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", "a$b")
    assert resolve_secrets({"Authorization": "Bearer ${MADE_UP_TOKEN}"}) == {
        "Authorization": "Bearer a$b"
    }
    with pytest.raises(KeyError):
        resolve_secrets({"password": "${MADE_UP_AND_UNSET}"})


def test_resumed_run_skips_successful_jobs(warehouse, run):
    jobs = {
        "load_users": {"feed": raw("user_export")},
        "refresh_tables": {"copy": "TABLE no_such_table"},
    }
    jobs["load_organizations"] = {"feed": raw("organization_export")}
    with pytest.raises(Exception, match="no_such_table"):
        run(jobs, INCREMENTAL_RUNS[0])
    run(
        jobs | {"refresh_tables": {"copy": "SELECT 1 AS one"}},
        INCREMENTAL_RUNS[1],
        resumes=[1],
    )
    expected = [(1, "load_users", "Success"), (1, "refresh_tables", "Failed")]
    expected += [(2, "refresh_tables", "Success"), (2, "load_organizations", "Success")]
    assert_rows(
        RunLog(warehouse).runs().select("job_execution_id", "job_name", "status"),
        expected,
    )


def test_api_feed_resumes_from_watermark_and_failed_listing_preserves_table(
    warehouse, run, tmp_path, monkeypatch
):
    def make_feed_page(*seconds):
        users = [
            {"id": 1, "updated_at": f"1970-01-01T00:00:{second}Z"} for second in seconds
        ]
        return [{"users": users, "cursor": "end", "end_of_stream": True}]

    groups_page = {
        "groups": [{"id": 5, "new_key": 1}],
        "meta": {"has_more": False},
        "links": {"next": None},
    }
    responses = {
        "users?start_time=0": make_feed_page(10, 20),
        "users?start_time=20": make_feed_page(20, 30),
        "groups": [groups_page, 403],
    }
    monkeypatch.setattr(
        settings_module,
        "HttpTransport",
        lambda headers: FakeApi(responses, tmp_path / "requests"),
    )
    jobs = {
        "load_users": {"feed": {"api": "helpdesk", "url": "users"}},
        "reload_groups": {"pages": {"api": "helpdesk", "urls": {"groups": "groups"}}},
    }
    run(jobs, INCREMENTAL_RUNS[0], apis={"helpdesk": {"concurrency": 1}})
    with pytest.raises(ConnectionError, match="groups"):
        run(jobs, INCREMENTAL_RUNS[1], apis={"helpdesk": {"concurrency": 1}})
    assert rows(warehouse.read("users").orderBy("updated_at").select("export_id")) == [
        (0,),
        (1,),
        (3,),
    ]
    assert rows(warehouse.read("groups").select("id")) == [(5,)]
    assert rows(warehouse.read("groups_undeclared_keys")) == [("new_key", 1)]


@pytest.fixture
def live(run, tmp_path, monkeypatch):
    """Provide a function that runs one job against a fake API and returns all URLs requested so far."""

    def run_with_fake_api(responses, job_name, job_settings, *run_args):
        api = FakeApi(responses, tmp_path / "requests")
        monkeypatch.setattr(settings_module, "HttpTransport", lambda headers: api)
        run({job_name: job_settings}, *run_args, apis={"helpdesk": {"concurrency": 1}})
        return api.urls()

    return run_with_fake_api


def make_user_page(cursor, is_last, **fields):
    return {
        "users": [{"updated_at": "2024-01-01T00:00:00Z", **fields}],
        "cursor": cursor,
        "end_of_stream": is_last,
    }


USER_FEED = {"api": "helpdesk", "url": "users"}


def test_resumed_run_with_new_id_does_not_refetch_ingested_pages(warehouse, live):
    first_url = "users?start_time=0"
    second_url = "users?start_time=0&cursor=a"
    responses = {
        first_url: [make_user_page("a", False, id=1)],
        second_url: [403, make_user_page("b", True, id=2)],
    }
    with pytest.raises(ConnectionError):
        live(responses, "load_users", {"feed": USER_FEED}, INCREMENTAL_RUNS[0])
    assert live(
        responses, "load_users", {"feed": USER_FEED}, INCREMENTAL_RUNS[1], [1]
    ) == [first_url, second_url, second_url]
    assert warehouse.read("users").count() == 2


def test_feed_with_undeclared_key_or_type_mismatch_loads_nothing(warehouse, live):
    responses = {
        "users?start_time=0": [
            make_user_page("a", True, id=1, active="yes", photo={"size": 1})
        ]
    }
    with pytest.raises(SchemaMismatchError, match="'photo.size'"):
        live(responses, "load_users", {"feed": USER_FEED})
    lenient_feed = USER_FEED | {"ignored_keys": ["photo.size"]}
    with pytest.raises(Exception, match="does not fit"):
        live(responses, "load_users", {"feed": lenient_feed})
    assert not warehouse.has("users")
    schema = FEED_RECORD_SCHEMAS["users"].replace("active boolean", "active string")
    live(responses, "load_users", {"feed": lenient_feed | {"layout": schema}})
    assert rows(warehouse.read("users").select("active")) == [("yes",)]


def test_listing_quarantines_type_mismatches_and_loads_valid_records(warehouse, live):
    groups = [{"id": 1}, {"id": 2, "default": "yes"}, {"id": 3}]
    responses = {
        "groups": [
            {"groups": groups, "meta": {"has_more": False}, "links": {"next": None}}
        ]
    }
    live(
        responses,
        "reload_groups",
        {"pages": {"api": "helpdesk", "urls": {"groups": "groups"}}},
    )
    assert_rows(warehouse.read("groups").select("id"), [(1,), (3,)])
    assert rows(warehouse.read("groups_misfit_records")) == [
        ('{"id":2,"default":"yes"}',)
    ]
