"""Report tests on small tables with hand-computed results. The email addresses are synthetic test data."""

from decimal import Decimal

from loadbay.functions.times import utc
from loadbay.plans.finance.accounts import account_overview
from loadbay.plans.finance.revenue import revenue_period_rollup
from loadbay.plans.helpdesk.directory import duplicate_user_addresses
from loadbay.plans.monitoring import feeds
from loadbay.plans.monitoring.runs import job_health_board, job_volume_anomalies
from loadbay.plans.projects.reports import project_stage_funnel
from tests.support import assert_rows, write_tables
from tests.test_worked_examples import make_feed_rows


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def make_step_rows(*steps):
    step_rows = records(
        "job_name job_execution_id step_name status number_of_records", *steps
    )
    return [
        step | {"exec_timestamp": utc(2024, 1, 28 - step["job_execution_id"])}
        for step in step_rows
    ]


def test_account_overview_counts_latest_records_once(spark, tmp_path):
    def make_ticket(ticket_id, day, organization_id, status):
        return ticket_id, day, {"organization_id": organization_id, "status": status}

    organizations = [
        (10, "01-01", 2),
        (10, "01-02", 1),
        (11, "01-01", 1),
        (12, "01-01", 9),
    ]
    projects = [
        (1, "p", "Active", "2", Decimal(99)),
        (2, "p", "Queue", "1", Decimal(5)),
        (3, "q", "Completed", "1"),
    ]
    projects += [
        (4, "r", "active", "1", Decimal(7)),
        (5, "s", "Active", "01", Decimal(7)),
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=records("account_id segment", (1, "Retail"), (2, None)),
        organization_export=make_feed_rows(
            *[
                (key, day, {"account_id": account})
                for key, day, account in organizations
            ]
        ),
        ticket_export=make_feed_rows(
            make_ticket(1, "01-01", 10, "open"),
            make_ticket(1, "01-02", 10, "solved"),
            make_ticket(2, "01-01", 11, "hold"),
            make_ticket(3, "01-01", 12, "new"),
        ),
        project_export=records(
            "export_id id status customer_id deal_amount", *projects
        ),
        planned_revenue=records(
            "account_id isrecognized amount",
            (1, "T", Decimal(3)),
            (1, "F", Decimal(4)),
            (2, "T"),
        ),
    )
    assert_rows(
        account_overview(spark, data_dir),
        [(1, "Retail", 2, 2, 1, 2, 5, 3), (2, None, 0, 0, 0, 0, 0, 0)],
    )


def test_duplicate_email_matching_ignores_surrounding_spaces_and_ascii_case(
    spark, tmp_path
):
    emails = [
        " A@x.example",
        "a@X.example ",
        "\ta@x.example",
        "É@x.example",
        "é@x.example",
        " ",
        "",
        "a@x.example",
    ]
    users = [
        (user_id, "01-01", {"email": email}) for user_id, email in enumerate(emails)
    ] + [(7, "01-02", {})]
    data_dir = write_tables(tmp_path, user_export=make_feed_rows(*users))
    assert_rows(duplicate_user_addresses(spark, data_dir), [(0, 0, 2), (1, 0, 2)])


def test_watermark_is_max_parsed_timestamp_not_max_string(spark, tmp_path):
    synced_at = utc(1970, 1, 2).replace(microsecond=250_000)
    watermark = utc(1970, 1, 1, 5)
    changes = [
        (1, "1970-01-01T06:00:00+02:00"),
        (2, "1970-01-01T05:00:00Z"),
        (2, "1970-01-01T05:00:00Z"),
    ]
    changes += [(3, "1970-01-01T00:00:00-05:00"), (4, "unknown")]
    tickets = [
        row | {"synced_at": synced_at}
        for row in records("export_id updated_at", *changes)
    ]
    data_dir = write_tables(
        tmp_path,
        ticket_export=tickets,
        user_export=tickets[-1:],
        organization_export=[],
    )
    expected = [
        ("ticket_export", 5, 1, watermark, 18_000, 2, synced_at, Decimal("86400.25")),
        ("user_export", 1, 1, None, None, 0, synced_at, Decimal("86400.25")),
        ("organization_export", 0, 0, None, None, 0, None, None),
    ]
    assert_rows(feeds.load_watermarks(spark, data_dir), expected)


def test_version_is_missed_only_if_first_synced_behind_earlier_day_watermark(
    spark, tmp_path
):
    deliveries = [
        (1, "01-10", 10),
        (2, "01-05", 10),
        (2, "01-05", 12),
        (3, "01-10", 12),
        (4, "01-09", 12),
    ]
    deliveries += [(5, "01-12", 12), (6, "01-11", 12)]
    tickets = make_feed_rows(
        *[
            (key, day, {"synced_at": utc(2024, 1, sync_day, 9)})
            for key, day, sync_day in deliveries
        ]
    )
    missed_df = feeds.late_versions_missed(
        spark, write_tables(tmp_path, ticket_export=tickets)
    )
    assert_rows(
        missed_df, [(4, utc(2024, 1, 9), utc(2024, 1, 12, 9), utc(2024, 1, 10), 86_400)]
    )


def test_text_profile_matches_placeholders_exactly_and_distinguishes_characters_from_bytes(
    spark, tmp_path
):
    subjects = [None, "", "X", "X", "x", " ", "abc", "é\U0001f600"]
    data_dir = write_tables(
        tmp_path, ticket_export=[{"subject": subject} for subject in subjects]
    )
    null_columns = (
        "updated_at created_at status priority ticket_type description".split()
    )
    expected = [
        ("subject", 8, 1, 1, 2, 6, 3, 6),
        *[(name, 8, 8, 0, 0, 0, None, None) for name in null_columns],
    ]
    assert_rows(feeds.ticket_text_profile(spark, data_dir), expected)


def test_orphan_row_and_key_counts_are_unaffected_by_duplicate_parent_keys(
    spark, tmp_path
):
    followup_via = {"source": {"from_": {"ticket_id": 8}}}
    data_dir = write_tables(
        tmp_path,
        ticket_export=records(
            "id organization_id requester_id via",
            (1, 5, 7),
            (1, 5, 7),
            (2, None, 6, followup_via),
        ),
        ticket_responses=records("ticket_id", (1,), (3,)),
        user_export=[],
        organization_export=records("id account_id", (5, 1), (5, 2)),
        planned_revenue=records("account_id postingperiod", (1, None), (1, 4)),
        accounts=records("account_id", (1,)),
        accounting_periods=records("id", (4,)),
    )
    expected = [
        ("ticket_organization", 3, 1, 0, 0, None),
        ("ticket_requester", 3, 0, 3, 2, 6),
        ("ticket_parent", 3, 2, 1, 1, 8),
        ("response_ticket", 2, 0, 1, 1, 3),
        ("user_organization", 0, 0, 0, 0, None),
        ("organization_account", 2, 0, 1, 1, 2),
        ("revenue_account", 2, 0, 0, 0, None),
        ("revenue_period", 2, 1, 0, 0, None),
    ]
    assert_rows(feeds.reference_integrity_report(spark, data_dir), expected)


def test_revenue_rolls_up_once_per_ancestor_period_even_with_cycles(spark, tmp_path):
    periods = [(1, "Jan", 3), (2, "Feb", 3), (3, "Q1", 99), (4, "A", 5), (5, "B", 4)]
    lines = [
        (1, "p", 7, Decimal(1)),
        (2, "p", 7, Decimal(2)),
        (3, "p", 8, Decimal(4)),
        (4,),
        (99, "p", 7, Decimal(8)),
    ]
    data_dir = write_tables(
        tmp_path,
        accounting_periods=records("id periodname parent_id", *periods),
        planned_revenue=records("postingperiod product account_id amount", *lines),
    )
    expected = [
        (1, "p", "Jan", 1, 1, 1, 1),
        (2, "p", "Feb", 1, 1, 2, 2),
        (3, "p", "Q1", 3, 2, 7, 4),
    ]
    expected += [(4, None, "A", 1, 0, 0, 0), (5, None, "B", 1, 0, 0, 0)]
    assert_rows(revenue_period_rollup(spark, data_dir), expected)


def test_failure_streaks_are_ordered_by_run_id_and_reset_by_in_progress_run(
    spark, tmp_path
):
    steps = [("a", run_id, "load", "Failed") for run_id in (1, 2, 3, 4, 6, 7, 8)]
    steps += [
        ("a", 3, "finish", "Success"),
        ("a", 5, "connect", "Success"),
        ("b", 1, "connect", "Success"),
    ]
    health_df = job_health_board(
        spark, write_tables(tmp_path, job_steps=make_step_rows(*steps))
    )
    assert_rows(
        health_df,
        [("a", 8, 6, 8, "Failed", 3, 5, 3), ("b", 1, 0, 1, "In Progress", None, 1, 0)],
    )


def test_volume_anomaly_requires_over_3x_deviation_from_median_of_previous_nine_runs(
    spark, tmp_path
):
    volumes = [1, 2, 3, 4, 30, 40, 50, 60, None, 9000, 90, 121, 16, 17]
    steps = [
        ("a", run_id, "finish", "Success", volume)
        for run_id, volume in enumerate(volumes)
    ]
    anomalies_df = job_volume_anomalies(
        spark, write_tables(tmp_path, job_steps=make_step_rows(*steps))
    )
    assert_rows(anomalies_df, [("a", 11, 121, 40, "high"), ("a", 12, 16, 50, "low")])


def test_stage_funnel_counts_distinct_transitions_in_latest_export_per_project(
    spark, tmp_path
):
    def make_stage_history(*transitions):
        return records("stage_from_id stage_to_id days", *transitions)

    projects = [
        (1, "p", make_stage_history(("a", "z", 99))),
        (
            2,
            "p",
            [
                None,
                *make_stage_history(
                    ("a", "b", 1), ("a", "b", 1), ("a", "b", 4), (None, "a", None)
                ),
            ],
        ),
        (3, "q", make_stage_history(("a", "b", None), ("a", "c", 7))),
    ]
    data_dir = write_tables(
        tmp_path, project_export=records("export_id id stage_history", *projects)
    )
    expected = [
        ("a", "b", 3, 2, 2.5, 4, 0.75),
        ("a", "c", 1, 1, 7.0, 7, 0.25),
        (None, "a", 1, 1, None, None, 1.0),
    ]
    assert_rows(project_stage_funnel(spark, data_dir), expected)
