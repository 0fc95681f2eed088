"""Schemas of the feeds and API records.

An undeclared field fails an incremental feed load, and is reported when a helpdesk list is reloaded.
"""

_TIMESTAMP_FIELDS = "created_at string, updated_at string"
_AUTHOR_FIELDS = "created_by_type string, created_by_id string, updated_by_type string, updated_by_id string"

# Record schemas of the incremental endpoints.
FEED_RECORD_SCHEMAS = {
    "tickets": """
        id bigint, updated_at string, created_at string, status string, priority string, ticket_type string,
        organization_id bigint, requester_id bigint, assignee_id bigint, group_id bigint,
        subject string, description string, tags array<string>,
        collaborator_ids array<bigint>, follower_ids array<bigint>, email_cc_ids array<bigint>,
        followup_ids array<bigint>, sharing_agreement_ids array<bigint>,
        fields array<struct<id bigint, value string>>,
        via struct<channel string, source struct<from_ struct<ticket_id bigint>>>,
        slas struct<policy_metrics array<struct<metric string, stage string, target struct<minutes int>>>>
    """,
    "users": """
        id bigint, updated_at string, name string, email string, role string, active boolean, organization_id bigint,
        tags array<string>, photo struct<file_name string, thumbnails array<struct<url string>>>
    """,
    "organizations": """
        id bigint, updated_at string, name string, account_id bigint, domain_names array<string>, tags array<string>,
        organization_fields struct<contact_email string, plan string, region string>
    """,
}

# Schemas of the landing tables that can be read as streams.
FEED_SCHEMAS = {
    "ticket_export": f"export_id bigint, synced_at timestamp, {FEED_RECORD_SCHEMAS['tickets']}",
    "user_export": f"export_id bigint, synced_at timestamp, {FEED_RECORD_SCHEMAS['users']}",
    "ticket_responses": """
        response_id bigint, ticket_id bigint, endpoint string, fetched_at timestamp, status int, body string
    """,
    "job_steps": """
        job_execution_id bigint, job_name string, step_name string, exec_timestamp timestamp,
        number_of_records bigint, status string, message string
    """,
}

# A nested value that is declared as a string is kept as JSON text, with all of its keys.
CURSOR_RECORD_SCHEMAS = {
    "groups": f"id bigint, name string, description string, default boolean, deleted boolean, {_TIMESTAMP_FIELDS}",
    "group_memberships": f"id bigint, user_id bigint, group_id bigint, default boolean, {_TIMESTAMP_FIELDS}",
    "organization_memberships": f"id bigint, user_id bigint, organization_id bigint, default boolean, {_TIMESTAMP_FIELDS}",
    "organization_fields": (
        f"id bigint, key string, title string, type string, active boolean, options string, {_TIMESTAMP_FIELDS}"
    ),
    "ticket_fields": f"id bigint, title string, type string, active boolean, {_TIMESTAMP_FIELDS}",
}

NUMBERED_RECORD_SCHEMAS = {
    "stages": (
        "id string, name string, status string, is_active boolean, order int, workspace_id string, "
        f"{_TIMESTAMP_FIELDS}, {_AUTHOR_FIELDS}"
    ),
    "workspaces": f"id string, name string, {_TIMESTAMP_FIELDS}",
    "territories": f"id string, name string, color string, {_TIMESTAMP_FIELDS}",
    "metas": f"id string, type string, value string, status string, {_TIMESTAMP_FIELDS}",
}

_ASSOCIATION_FIELDS = f"color string, {_TIMESTAMP_FIELDS}, association struct<id string, source_id string, target_id string>"

PROJECT_RECORD_SCHEMA = f"""
    id string, title string, status string, health_color string, comment string, deal_amount decimal(18, 2),
    {_TIMESTAMP_FIELDS}, {_AUTHOR_FIELDS}, archived_at string,
    description string, description_text string, description_html string,
    next_step string, next_step_text string, next_step_html string, next_updated_by_id string, next_updated_at string,
    start_date string, due_date string, estimated_start_date string, estimated_end_date string,
    customer_id string, customer_name string, partner_id string, stage_id string, workspace_id string,
    result_id string, template_group_id string,
    total_tasks int, total_completed_tasks int, total_success_criteria int, total_completed_success_criteria int,
    active_days int, stage_active_days int,
    bridges array<struct<service string, type string, resource_id string>>,
    tags array<struct<id string, label string, {_ASSOCIATION_FIELDS}>>,
    territories array<struct<id string, name string, {_ASSOCIATION_FIELDS}>>,
    stage_history array<struct<
        id string, project_id string, stage_from_id string, stage_to_id string, status_from string, status_to string,
        days int, {_TIMESTAMP_FIELDS}, {_AUTHOR_FIELDS},
        stage_from struct<{NUMBERED_RECORD_SCHEMAS["stages"]}>, stage_to struct<{NUMBERED_RECORD_SCHEMAS["stages"]}>
    >>,
    result struct<id string, value string, status string, {_TIMESTAMP_FIELDS}>,
    result_reasons array<struct<id string, title string, {_TIMESTAMP_FIELDS}>>
"""

# The `*_minutes` fields are maps because a key with a null value and a missing key mean different things.
METRICS_RESPONSE_SCHEMA = """
    ticket_metric struct<
        id bigint, replies int, reopens int,
        reply_minutes map<string, string>, resolution_minutes map<string, string>, wait_minutes map<string, string>
    >
"""

SIDE_CONVERSATIONS_RESPONSE_SCHEMA = """
    side_conversations array<struct<id string, subject string, state string, created_at string, participants string>>
"""

SLAS_RESPONSE_SCHEMA = """
    ticket struct<slas struct<policy_metrics array<struct<
        metric string, stage string, breach_at string, target struct<minutes int, business_hours boolean>
    >>>>
"""
