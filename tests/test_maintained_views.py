"""Tests for incremental view maintenance over keyed tables, using synthetic records."""

from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest

from loadbay.plans.replay import REPORT_TIME
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.views import Lookup, View, get_change_log, refresh_views
from tests.support import assert_rows, measured_work, rows, stopping_before

TASKS = "id bigint, owner bigint, hours int, state string"
PEOPLE = "id bigint, name string, desk int"
OWNER = Lookup("people", "owner", {"owner_name": "upper(name)"})
OPEN_TASKS = View(
    "open_tasks", "tasks", ["owner", "hours", "owner_name"], "state = 'open'", [OWNER]
)
TOTALS = {
    "tasks": ("count", "1"),
    "all_hours": ("sum", "hours"),
    "least": ("min", "hours"),
    "most": ("max", "hours"),
}
WORKLOAD = View(
    "workload",
    "open_tasks",
    ["owner_name", *TOTALS],
    lookups=[OWNER],
    group_by="owner",
    totals=TOTALS,
)


@pytest.fixture
def tables(warehouse):
    return warehouse.keyed("tasks", ["id"], "state IS NOT NULL"), warehouse.keyed(
        "people", ["id"], "desk IS NOT NULL"
    )


def refresh(warehouse, run_id, views=(OPEN_TASKS, WORKLOAD)):
    with RunLog(warehouse).job("refresh", Run(run_id, REPORT_TIME)) as job:
        return refresh_views(warehouse, views, job, Run(run_id, REPORT_TIME))


def reference_views(tasks, people):
    names = {
        key: name and name.upper()
        for key, name, desk in people.values()
        if desk is not None
    }
    open_tasks = {
        key: (owner, hours, names.get(owner))
        for key, owner, hours, state in tasks.values()
        if state == "open"
    }
    hours_by_owner = defaultdict(list)
    for owner, hours, _ in open_tasks.values():
        hours_by_owner[owner].append(hours)
    workload = {}
    for owner in hours_by_owner.keys() - {None}:
        non_null_hours = [hours for hours in hours_by_owner[owner] if hours is not None]
        min_max = min(non_null_hours, default=None), max(non_null_hours, default=None)
        workload[owner] = (
            names.get(owner),
            len(hours_by_owner[owner]),
            sum(non_null_hours),
            *min_max,
        )
    return open_tasks, workload


def reference_changes(run_id, old, new):
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            yield run_id, change_type, key, *new.get(key, old.get(key))


def test_incremental_refresh_matches_full_rebuild_and_logs_changes(
    warehouse, frame, tables
):
    rng = Random(1)
    tasks = {}
    people = {}
    expected_views = ({}, {})
    expected_logs = ([], [])
    for run_id, (task_count, people_count) in enumerate(
        [(50, 8), (25, 6), (20, 0), (0, 7)]
    ):
        states = ["open", "open", "open", "done", None]
        new_tasks = {
            key: (
                key,
                rng.choice([None, *range(12)]),
                rng.choice([None, *range(6)]),
                rng.choice(states),
            )
            for key in rng.sample([None, *range(60)], task_count)
        }
        new_people = {
            key: (key, rng.choice([None, "a", "A", "b"]), rng.choice([None, 1, 2, 3]))
            for key in rng.sample(range(14), people_count)
        }
        for table, updates, schema in zip(
            tables, (new_tasks, new_people), (TASKS, PEOPLE)
        ):
            table.upsert(frame(list(updates.values()), schema).coalesce(1), run_id)
        refresh(warehouse, run_id)

        tasks = tasks | new_tasks
        people = people | new_people
        previous_views = expected_views
        expected_views = reference_views(tasks, people)
        for view, old, new, changes in zip(
            (OPEN_TASKS, WORKLOAD), previous_views, expected_views, expected_logs
        ):
            changes += reference_changes(run_id, old, new)
            assert_rows(
                warehouse.read(view.name),
                [(key, *values) for key, values in new.items()],
            )
            assert_rows(get_change_log(warehouse, view).read(), changes)


def test_lookup_update_refreshes_only_affected_rows_and_ignores_unselected_columns(
    spark, warehouse, frame, tables
):
    tasks, people = tables
    owner_expr = "if(id % 3 = 0, 0, id % 20000) AS owner"
    tasks.upsert(
        spark.range(200_000, numPartitions=2).selectExpr(
            "id", owner_expr, "1 AS hours", "'open' AS state"
        ),
        0,
    )
    people.upsert(spark.range(20_000).selectExpr("id", "'a' AS name", "1 AS desk"), 0)
    refresh(warehouse, 0, [OPEN_TASKS])

    people.upsert(frame([(7, "b", 1), (0, "a", 2)], PEOPLE), 1)
    with measured_work(spark) as metrics:
        assert refresh(warehouse, 1, [OPEN_TASKS]) == 7
    assert metrics.rows_read < 10_000 and metrics.rows_written < 50
    with measured_work(spark) as metrics:
        assert refresh(warehouse, 2, [OPEN_TASKS]) == 0
    assert metrics.rows_read == metrics.rows_written == 0


def test_changes_apply_exactly_once_across_failures_compaction_and_view_redefinition(
    warehouse, frame, tables
):
    tasks, people = tables
    hours_view = View("hours", "tasks", ["hours"])
    owners_view = View("owners", "tasks", ["owner"])
    people.upsert(frame([], PEOPLE), 0)
    tasks.upsert(frame([(1, 1, 1, "open"), (2, 2, 2, "open")], TASKS), 0)
    refresh(warehouse, 0, [hours_view, owners_view])

    tasks.upsert(frame([(1, 5, 5, "open")], TASKS), 1)
    for table, expected_hours in (
        ("hours_changes", [(1, 1), (2, 2)]),
        ("hours_log", [(1, 5), (2, 2)]),
    ):
        with stopping_before(table):
            refresh(warehouse, 1, [hours_view, owners_view])
        assert_rows(warehouse.read("hours"), expected_hours)
        assert_rows(warehouse.read("owners"), [(1, 1), (2, 2)])

    tasks.upsert(frame([(2, None, None, None)], TASKS), 2)
    tasks.compact()
    refresh(
        warehouse, 2, [hours_view, replace(owners_view, columns=["owner", "state"])]
    )
    assert_rows(
        get_change_log(warehouse, hours_view).read().filter("load_run > 0"),
        [(1, "update", 1, 5), (2, "delete", 2, 2)],
    )
    assert rows(warehouse.read("owners")) == [(1, 5, "open")]
    logged_steps = (
        RunLog(warehouse)
        .steps()
        .filter("job_execution_id = 2 AND step_name = 'refresh hours'")
    )
    assert rows(logged_steps.select("number_of_records", "message")) == [
        (2, "0 inserts, 1 updates, 1 deletes")
    ]
