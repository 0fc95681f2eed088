"""Edge-case tests with hand-computed results, for rules that the raw tables may not exercise."""

import json
from datetime import date
from decimal import Decimal

from loadbay.functions.times import utc
from loadbay.plans.finance.adjustments import account_adjustment_audit
from loadbay.plans.finance.closed_periods import (
    closed_period_backfill,
    closed_period_revenue_load,
)
from loadbay.plans.finance.revenue import account_revenue_movement
from loadbay.plans.helpdesk.field_reports import ticket_field_changes
from loadbay.plans.helpdesk.followups import ticket_followup_repair
from loadbay.plans.helpdesk.service_levels import sla_status_report
from loadbay.plans.helpdesk.ticket_history import (
    ticket_current_view,
    ticket_daily_backlog,
)
from loadbay.plans.helpdesk.ticket_lookups import (
    failed_lookup_log,
    ticket_sla_incremental_load,
)
from loadbay.plans.helpdesk.ticket_views import ticket_views_refresh
from loadbay.plans.helpdesk.version_loads import (
    organization_incremental_load,
    ticket_lookback_append,
    user_incremental_load,
)
from loadbay.plans.monitoring.json_shapes import discover_json_schema
from loadbay.plans.monitoring.runs import job_overlapping_runs
from loadbay.plans.projects.reports import project_fanout_forecast, territory_win_rates
from loadbay.plans.projects.wide_table import project_wide_load
from tests.support import assert_rows, rows, write_tables


def make_feed_rows(*versions):
    """Build feed rows from (id, update date in 2024 as MM-DD, extra fields) tuples, in delivery order."""
    return [
        {
            "export_id": index,
            "id": key,
            "updated_at": f"2024-{day}T00:00:00Z",
            "synced_at": utc(2024, 3, 31),
            **extra,
        }
        for index, (key, day, extra) in enumerate(versions)
    ]


def make_sla_responses(*responses):
    """Build SLA response rows from (ticket ID, HTTP status, policy metrics) tuples, in the given order."""
    return [
        {
            "response_id": response_id,
            "ticket_id": ticket_id,
            "endpoint": "slas",
            "fetched_at": utc(2024, 6, 1),
            "status": status,
            "body": json.dumps({"ticket": {"slas": {"policy_metrics": metrics}}}),
        }
        for response_id, (ticket_id, status, metrics) in enumerate(responses)
    ]


def test_closed_period_load_requires_revenue_and_falls_back_to_full_load(
    spark, tmp_path
):
    end_dates = {
        1: date(2024, 1, 30),
        2: date(2024, 2, 28),
        3: date(2024, 3, 30),
        4: date(2024, 2, 28),
        5: date(2024, 2, 29),
    }
    data_dir = write_tables(
        tmp_path,
        accounting_periods=[
            {"id": period, "enddate": end, "isposting": "T"}
            for period, end in end_dates.items()
        ],
        planned_revenue=[
            {"id": line_id, "postingperiod": period}
            for line_id, period in enumerate([1, 2, 3, 5, None])
        ],
    )
    assert_rows(
        closed_period_revenue_load(spark, data_dir, date(2024, 3, 31)).select(
            "postingperiod"
        ),
        [(1,), (2,)],
    )
    assert closed_period_revenue_load(spark, data_dir, date(2030, 1, 1)).count() == 5


def test_revenue_movement_classifies_monthly_changes(spark, tmp_path):
    amounts = {1: 10, 2: 10, 3: 15, 4: -5, 5: 8, 6: 6}
    data_dir = write_tables(
        tmp_path,
        accounting_periods=[
            {"id": month, "startdate": date(2024, month, 1), "isposting": "T"}
            for month in amounts
        ],
        planned_revenue=[
            {"account_id": 1, "postingperiod": month, "amount": Decimal(amounts[month])}
            for month in amounts
        ],
    )
    movements_df = account_revenue_movement(spark, data_dir).selectExpr(
        "month(revenue_month)", "movement"
    )
    assert_rows(
        movements_df,
        [
            (1, "new"),
            (3, "expansion"),
            (4, "churn"),
            (5, "returning"),
            (6, "contraction"),
        ],
    )


def test_ticket_history_orders_by_parsed_timestamp_and_assigns_midnight_to_new_day(
    spark, tmp_path
):
    changes = [
        ("2024-01-01T10:00:00Z", "open"),
        ("2024-01-03T01:00:00+02:00", "hold"),
        ("2024-01-02T19:00:00-05:00", "solved"),
    ]
    feed = [
        {"export_id": -index, "id": 1, "updated_at": updated_at, "status": status}
        for index, (updated_at, status) in enumerate(changes)
    ]
    data_dir = write_tables(tmp_path, ticket_export=feed)
    assert rows(ticket_current_view(spark, data_dir).select("status")) == [("solved",)]
    assert_rows(
        ticket_daily_backlog(spark, data_dir),
        [(date(2024, 1, day), None, 1, 1) for day in (1, 2)],
    )


def test_incremental_load_uses_inclusive_watermark_across_utc_offsets(spark, tmp_path):
    first_sync = utc(2024, 3, 2)
    second_sync = utc(2024, 5, 1)
    deliveries = [
        (1, "2024-03-01T00:00:00Z", first_sync),
        (1, "2024-03-01T02:00:00+02:00", second_sync),
        (2, "2024-02-29T12:00:00-12:00", second_sync),
        (3, "2024-02-29T23:59:59Z", second_sync),
    ]
    feed = [
        {
            "export_id": export_id,
            "id": user_id,
            "updated_at": updated_at,
            "synced_at": synced_at,
        }
        for export_id, (user_id, updated_at, synced_at) in enumerate(deliveries)
    ]
    assert_rows(
        user_incremental_load(spark, write_tables(tmp_path, user_export=feed)).select(
            "export_id"
        ),
        [(0,), (2,)],
    )


def test_run_overlap_includes_interval_boundaries(spark, tmp_path):
    hours_by_run = {1: (1, 2), 2: (2, 5), 3: (3,), 4: (6, 7)}
    steps = [
        {
            "job_name": "load",
            "job_execution_id": run_id,
            "exec_timestamp": utc(2024, 1, 1, hour),
        }
        for run_id in hours_by_run
        for hour in hours_by_run[run_id]
    ]
    overlaps_df = job_overlapping_runs(spark, write_tables(tmp_path, job_steps=steps))
    assert_rows(
        overlaps_df.select("job_execution_id", "overlap_count"),
        [(1, 1), (2, 2), (3, 1)],
    )


def test_json_schema_discovery_reports_paths_types_and_conflicts(frame):
    # The malformed bodies are synthetic test data.
    bodies = [
        '{"a":[[1,null],"x"],"B":{"c":true}}',
        '{"B":null}',
        "[1]",
        '{"a":NaN}',
        '{"a":',
        None,
    ]
    paths_df = discover_json_schema(
        frame([("s", body) for body in bodies], "source string, body string")
    ).drop("source")
    expected_types = {
        "a": ["array"],
        "a[]": ["array", "string"],
        "a[][]": ["number", "null"],
        "B": ["object", "null"],
        "B.c": ["boolean"],
    }
    assert_rows(
        paths_df,
        [
            (path, dtype, 1, 1, path == "a[]")
            for path in expected_types
            for dtype in expected_types[path]
        ],
    )


def test_ticket_view_counts_distinct_timestamps_and_joins_latest_attributes(
    spark, tmp_path
):
    refs = {"organization_id": 7, "requester_id": 8}
    tickets = [
        (1, "01-01", {}),
        (1, "01-02", {}),
        (1, "01-02", refs),
        (2, "01-01", {"organization_id": 99}),
    ]
    data_dir = write_tables(
        tmp_path,
        ticket_export=make_feed_rows(
            *tickets,
            (3, "01-01", refs),
            (3, "01-02", {"status": "deleted"}),
            (4, "02-30", {}),
        ),
        organization_export=make_feed_rows(
            (7, "02-01", {"organization_fields": {"plan": "gold"}}), (7, "01-01", {})
        ),
        user_export=make_feed_rows(
            (8, "01-01", {"name": "Old"}), (8, "01-01", {"name": "New"})
        ),
    )
    assert_rows(
        ticket_views_refresh(spark, data_dir).select(
            "id", "version_count", "first_updated_at", "plan", "requester_name"
        ),
        [(1, 2, utc(2024, 1, 1), "gold", "New"), (2, 1, utc(2024, 1, 1), None, None)],
    )


def test_lookback_window_is_exactly_seven_days(spark, tmp_path):
    late = {"synced_at": utc(2024, 4, 1)}
    feed = make_feed_rows(
        (1, "03-20", {}),
        (1, "03-20", late),
        (2, "03-13", late),
        (3, "03-12", late),
        (4, "03-20", late),
    )
    loaded_df = ticket_lookback_append(
        spark, write_tables(tmp_path, ticket_export=feed)
    )
    expected = [
        (0, date(2024, 4, 1), False),
        (2, date(2024, 7, 1), True),
        (4, date(2024, 7, 1), False),
    ]
    assert_rows(loaded_df.select("export_id", "run_date", "recovered"), expected)


def test_sla_metrics_are_numbered_consecutively_per_run(spark, tmp_path):
    feed = make_feed_rows(
        (1, "01-01", {}),
        (2, "01-01", {}),
        (3, "01-01", {}),
        (3, "05-01", {"synced_at": utc(2024, 5, 1)}),
    )
    a, b, c = ({"metric": name} for name in "abc")
    responses = make_sla_responses(
        (3, 200, [c]), (1, 200, [b, None, a]), (2, 200, [a]), (2, 500, [a])
    )
    loaded_df = ticket_sla_incremental_load(
        spark, write_tables(tmp_path, ticket_export=feed, ticket_responses=responses)
    )
    march_sync = utc(2024, 3, 31)
    may_sync = utc(2024, 5, 1)
    assert_rows(
        loaded_df.select(
            "load_run", "type", "id", "slas_policy_metrics_metric", "max_ticket_sync"
        ),
        [
            (1, 0, 1, "b", march_sync),
            (1, 1, 1, "a", march_sync),
            (1, 2, 3, "c", march_sync),
            (2, 0, 3, "c", may_sync),
        ],
    )


def test_sla_breach_requires_active_target_due_before_report_time(spark, tmp_path):
    stages = [
        ("active", "2024-07-01T01:59:59+02:00"),
        ("active", "2024-07-01T00:00:00Z"),
        ("active", "unknown"),
        ("paused", "2020-01-01T00:00:00Z"),
        ("Achieved", None),
    ]
    metrics = [
        {"metric": "reply", "stage": stage, "breach_at": breach_at}
        for stage, breach_at in stages
    ]
    data_dir = write_tables(
        tmp_path,
        ticket_export=make_feed_rows(
            (1, "01-01", {}), (2, "01-01", {"status": "deleted"})
        ),
        ticket_responses=make_sla_responses((1, 200, metrics), (2, 200, metrics)),
    )
    assert_rows(
        sla_status_report(spark, data_dir),
        [(None, "reply", 5, 0, 1, 3, 1, utc(2024, 6, 30, 23, 59, 59))],
    )


def test_json_with_trailing_text_is_logged_as_bad_body(spark, tmp_path):
    responses = make_sla_responses((1, 200, []), (2, 200, []))
    # The malformed body is synthetic test data.
    responses[1]["body"] += ',"x":1'
    data_dir = write_tables(
        tmp_path,
        ticket_export=make_feed_rows((1, "01-01", {}), (2, "01-01", {})),
        ticket_responses=responses,
    )
    failures_df = failed_lookup_log(spark, data_dir).filter("endpoint = 'slas'")
    assert_rows(failures_df.select("ticket_id", "reason"), [(2, "bad_body")])


def test_organization_load_encodes_fields_before_converting_empty_strings_to_null(
    spark, tmp_path
):
    populated_org = {"name": "X", "tags": ["a", None, "it's"], "domain_names": []}
    blank_org = {"name": "", "organization_fields": {"contact_email": ""}}
    feed = make_feed_rows((1, "01-01", populated_org), (2, "01-01", blank_org))
    loaded_df = organization_incremental_load(
        spark, write_tables(tmp_path, organization_export=feed)
    )
    expected = [("X", "'a', 'it's'", None, "bm9fZW1haWw="), (None, None, None, None)]
    assert_rows(
        loaded_df.select("name", "tags", "domain_names", "contact_email"), expected
    )


def test_field_changes_are_case_sensitive_and_ignore_order_and_null_placeholders(
    spark, tmp_path
):
    versions = [
        [(1, "a"), (2, "")],
        [(2, "X"), (1, "a"), (3, "p")],
        [(1, "a"), (1, "A")],
        [(2, "b")],
    ]
    fields = [
        {"fields": [{"id": field_id, "value": value} for field_id, value in version]}
        for version in versions
    ]
    data_dir = write_tables(
        tmp_path,
        ticket_export=make_feed_rows(
            *[(9, f"01-0{day}", values) for day, values in enumerate(fields, start=1)]
        ),
        ticket_fields=[
            {"id": 1, "title": "Tier"},
            {"id": 2, "title": "Area"},
            {"id": 3, "title": "Current Summary"},
        ],
    )
    jan_3, jan_4 = utc(2024, 1, 3), utc(2024, 1, 4)
    assert_rows(
        ticket_field_changes(spark, data_dir).select(
            "changed_at", "title", "old_value", "new_value"
        ),
        [
            (jan_3, "Tier", "a", "A"),
            (jan_4, "Tier", "A", None),
            (jan_4, "Area", None, "b"),
        ],
    )


def test_followup_repair_sorts_ids_numerically_and_excludes_self_references(
    spark, tmp_path
):
    def make_parent_ref(parent_id):
        return {"via": {"source": {"from_": {"ticket_id": parent_id}}}}

    parents = [
        (
            1,
            "01-01",
            {
                "status": "closed",
                "followup_ids": [30, 9, 9, None],
                **make_parent_ref(1),
            },
        )
    ]
    parents += [(2, "01-01", {"status": "closed"})]
    children = [
        (9, "01-01", make_parent_ref(1)),
        (10, "01-01", make_parent_ref(2)),
        (10, "01-02", make_parent_ref(1)),
    ]
    repaired_df = ticket_followup_repair(
        spark, write_tables(tmp_path, ticket_export=make_feed_rows(*parents, *children))
    )
    assert rows(repaired_df) == [(1, "9,10,30", 2, 1)]


def test_adjustment_audit_compares_balances_numerically_and_skips_rejected_files(
    spark, tmp_path
):
    raw_lines = [
        ("late", 3, "1,,Bo,-0.5,"),
        ("early", 1, "1,,Cy,5.0,"),
        ("bad", 2, "1,,Di,,"),
        ("bad", 2, "2,,,x,"),
    ]
    lines = [
        {
            "line_id": index,
            "file_name": name,
            "dropped_at": utc(2024, 1, day),
            "line_no": 2 + index,
            "line_text": text,
        }
        for index, (name, day, text) in enumerate(raw_lines)
    ]
    data_dir = write_tables(
        tmp_path,
        adjustment_lines=lines,
        accounts=[{"account_id": 1, "balance": Decimal(5)}],
    )
    assert_rows(
        account_adjustment_audit(spark, data_dir).select(
            "file_name", "column_name", "old_value", "new_value"
        ),
        [
            ("early", "owner", None, "Cy"),
            ("late", "owner", "Cy", "Bo"),
            ("late", "balance", "5.00", "-0.50"),
        ],
    )


def test_backfill_selects_two_highest_period_ids_or_falls_back_to_full_load(
    spark, tmp_path
):
    end_dates = {1: date(2024, 1, 30), 2: date(2024, 2, 28), 3: date(2024, 2, 28)}
    data_dir = write_tables(
        tmp_path,
        accounting_periods=[
            {"id": period, "enddate": end, "isposting": "T"}
            for period, end in end_dates.items()
        ],
        planned_revenue=[
            {"postingperiod": period, "amount": Decimal(10**period)}
            for period in range(4)
        ],
    )
    backfill_df = closed_period_backfill(spark, data_dir).filter(
        "as_of BETWEEN '2024-01-01' AND '2024-03-01'"
    )
    expected = [
        (0, None, None, True, 4, 1111),
        (1, 1, None, False, 1, 10),
        (3, 3, 2, False, 2, 1100),
    ]
    assert rows(backfill_df.orderBy("as_of").drop("as_of")) == expected


def test_win_rates_count_each_project_once_per_territory_and_loss_reason(
    spark, tmp_path
):
    outcomes = [
        ("p", "lost", "N", ""),
        ("p", "won", "NNS", ""),
        ("q", "lost", "N", "bb"),
        ("r", "lost", "N", "a"),
    ]
    projects = [
        {
            "export_id": export_id,
            "id": project_id,
            "deal_amount": Decimal(7),
            "result": {"status": status},
            "territories": [{"id": territory} for territory in territories],
            "result_reasons": [{"title": title} for title in reasons],
        }
        for export_id, (project_id, status, territories, reasons) in enumerate(
            [*outcomes, ("s", "lost", "", "")]
        )
    ]
    assert_rows(
        territory_win_rates(spark, write_tables(tmp_path, project_export=projects)),
        [
            ("N", 1, 2, 1 / 3, 7, "a"),
            ("S", 1, 0, 1.0, 7, None),
            (None, 0, 1, 0.0, 0, None),
        ],
    )
