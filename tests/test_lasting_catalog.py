"""Tests for the CLI, run as separate processes that share a persistent embedded Hive catalog."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from loadbay.plans.helpdesk.downstream_views_sql import DOWNSTREAM_VIEWS_MAINTENANCE
from loadbay.plans.replay import FIRST_LOAD_AT
from tests.support import assert_rows, data_folder, rows, run_sql

SETTINGS = """
warehouse = {{ database = "analytics", location = "{folder}/warehouse" }}

[spark]
"spark.master" = "local[4]"
"spark.checkpoint.dir" = "{folder}/scratch"
"spark.sql.shuffle.partitions" = "4"
"spark.loadbay.bucketRows" = "50"

[jobs.maintain_views]
tickets = {{ parquet = "{folder}/ticket_export.parquet" }}
users = {{ parquet = "{folder}/user_export.parquet" }}
organizations = {{ parquet = "{folder}/organization_export.parquet" }}

[[jobs.maintain_views.views]]
name = "support"
source = "synced_tickets"
where = "status IS DISTINCT FROM 'deleted'"
columns = ["status", "user_name"]
lookups = [{{ table = "synced_users", reference = "assignee_id", columns = {{ user_name = "name" }} }}]

[jobs.refresh_tables]
report = "SELECT {reported} FROM analytics.support"
"""


def test_second_process_resumes_from_persisted_state_and_redefines_table(tmp_path):
    raw_dir = data_folder("sf0.001")
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    for run_id, report_columns in ((1, "id"), (2, "*")):
        for feed in ("ticket_export", "user_export", "organization_export"):
            predicate = pc.field("synced_at") < FIRST_LOAD_AT if run_id == 1 else None
            pq.write_table(
                pq.read_table(f"{raw_dir}/{feed}.parquet", filters=predicate),
                tmp_path / f"{feed}.parquet",
            )
        (tmp_path / "settings.toml").write_text(
            SETTINGS.format(folder=tmp_path, reported=report_columns)
        )
        cli_args = [
            "settings.toml",
            "maintain_views",
            "refresh_tables",
            f"--run-id={run_id}",
        ]
        subprocess.run(
            [sys.executable, "-m", "loadbay", *cli_args],
            cwd=tmp_path,
            env=env,
            check=True,
            timeout=600,
        )

    expected_sql = f"""
        SELECT id, status, user_name FROM ({DOWNSTREAM_VIEWS_MAINTENANCE}) WHERE view_name = 'support'
        QUALIFY load_run = max(load_run) OVER (PARTITION BY id) AND change <> 'delete'
    """
    latest_report_dir = max(
        (tmp_path / "warehouse" / "report").glob("rows_*"), key=os.path.getmtime
    )
    assert_rows(pq.read_table(latest_report_dir), rows(run_sql(expected_sql, raw_dir)))
