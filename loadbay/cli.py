"""Run loads by name, in order, with the sources and targets of a settings file."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.database_load import DatabaseTargets, load_database
from loadbay.plans.declared_load import DeclaredLoad
from loadbay.plans.finance.adjustments import apply_adjustment_files
from loadbay.plans.finance.closed_periods import load_closed_period_revenue
from loadbay.plans.finance.revenue import refresh_revenue_feed
from loadbay.plans.helpdesk import ticket_lookups as lookups
from loadbay.plans.helpdesk.downstream_views import (
    DOWNSTREAM_VIEWS,
    SYNCED_COLUMNS,
    maintain_views,
)
from loadbay.plans.helpdesk.list_loads import reload_list
from loadbay.plans.helpdesk.ticket_load import load_tickets, ticket_log
from loadbay.plans.helpdesk.ticket_views import (
    CUSTOMER_VIEWS,
    DIRECTORY_TABLES,
    refresh_ticket_views,
)
from loadbay.plans.helpdesk.version_loads import (
    VersionLoad,
    flat_organizations,
    flat_users,
)
from loadbay.plans.helpdesk.warehouse_load import HelpdeskFeeds, load_helpdesk
from loadbay.plans.inferred_load import InferredLoad
from loadbay.plans.projects.child_tables import load_project_tables
from loadbay.plans.projects.lookup_tables import reload_project_lookups
from loadbay.plans.projects.wide_table import load_wide_projects
from loadbay.plans.ratings import average_ratings
from loadbay.plans.text.answers import answer_prompts
from loadbay.plans.text.kneser_ney import NextWordModel, train_next_word_model
from loadbay.plans.text.next_word_model import evaluate_next_word_model
from loadbay.session import build_session
from loadbay.settings import JobSettings, read_settings
from loadbay.sinks.delivery import deliver
from loadbay.sinks.publishing import refresh_materialized
from loadbay.sinks.replication import (
    UNKNOWN_OBJECT,
    replicate_manifest,
    snapshot_schema,
)
from loadbay.sinks.run_log import Run, RunLog
from loadbay.sinks.views import View
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.layouts import RecordSchema
from loadbay.sources.schemas import CURSOR_RECORD_SCHEMAS
from loadbay.staging import staging_scope
from loadbay.streaming.helpdesk import (
    stream_closing_metrics,
    stream_tickets,
    stream_users,
)
from loadbay.streaming.inbox import stream_adjustment_inbox
from loadbay.streaming.monitoring import stream_failure_windows, stream_job_alerts
from loadbay.streaming.runner import read_feed_stream

Job = Callable[[JobSettings], object]

# Config keys allowed in any job section.
_COMMON_CONFIG_KEYS = ("attach", "deliver")


def _parse_views(job: JobSettings) -> list[View]:
    return list(map(View.from_settings, job.own.get("views", ())))


def _get_options(job: JobSettings, *keys: str) -> dict[str, Any]:
    return {key: job.own[key] for key in keys if key in job.own}


def _run_ticket_load(job: JobSettings) -> None:
    feed = job.feed("tickets", ticket_log(job.warehouse).entries)
    load_tickets(
        job.warehouse,
        feed,
        job.source("fields"),
        job.service(),
        job.run,
        [*CUSTOMER_VIEWS, *_parse_views(job)],
    )


def _versions(
    records: str, flatten: Callable[[DataFrame], DataFrame], job: JobSettings
) -> None:
    target = job.warehouse.log(job.own.get("target", records))
    lookback = timedelta(job.own.get("lookback_days", 0))
    load = VersionLoad(
        f"load_{records}",
        job.feed(records, target, lookback),
        target,
        flatten,
        lookback,
    )
    load.run(RunLog(job.warehouse), job.run)


def _run_helpdesk_load(job: JobSettings) -> None:
    logs = {"tickets": ticket_log(job.warehouse).entries} | {
        name: job.warehouse.log(name) for name in DIRECTORY_TABLES
    }
    feeds = HelpdeskFeeds(
        **{name: job.feed(name, log, name=name) for name, log in logs.items()}
    )
    service = job.service() if "answers" in job.own else None
    load_helpdesk(
        job.warehouse,
        feeds,
        job.source("fields"),
        job.run,
        service,
        [*CUSTOMER_VIEWS, *_parse_views(job)],
    )


def _run_downstream_view_refresh(job: JobSettings) -> None:
    feeds = {name: job.source(name) for name in SYNCED_COLUMNS}
    maintain_views(job.warehouse, feeds, job.run, _parse_views(job) or DOWNSTREAM_VIEWS)


def _run_database_load(job: JobSettings) -> None:
    database = job.database(job.own["database"])
    targets = DatabaseTargets(
        **{name: database.table(table) for name, table in job.own["targets"].items()}
    )
    load_database(
        targets,
        job.source("feed"),
        job.source("fields"),
        job.projects(),
        RunLog(job.warehouse),
        job.run,
    )


def _run_declared_schema_load(job: JobSettings) -> None:
    schema = RecordSchema(job.own["record_path"], job.own["layout"])
    DeclaredLoad(job.warehouse, job.own["target"], schema, job.own["answer_id"]).run(
        job.source("answers"), job.run
    )


def _run_inferred_schema_load(job: JobSettings) -> None:
    load = InferredLoad(
        job.warehouse,
        **_get_options(job, "target", "record_path", "answer_id", "most_columns"),
    )
    load.run(job.source("answers"), job.run)


def _run_changed_ticket_load(lookup: lookups.Lookup, job: JobSettings) -> None:
    lookups.load_changed_tickets(
        lookups.LookupLoad(job.warehouse, lookup, job.service()),
        job.source("feed"),
        job.run,
    )


def _run_lookup_retry(lookup: lookups.Lookup, job: JobSettings) -> None:
    lookups.retry_failed_lookups(
        lookups.LookupLoad(job.warehouse, lookup, job.service()), job.run
    )


def _run_side_conversation_load(job: JobSettings) -> None:
    lookups.load_side_conversations(
        job.warehouse, job.source("feed"), job.service(), job.run
    )


def _run_list_reload(entity: str, job: JobSettings) -> None:
    reload_list(job.warehouse, job.pages(), entity, job.run)


def _run_ticket_view_refresh(job: JobSettings) -> None:
    directory_dfs = [
        job.source(name) if name in job.own else job.warehouse.read(name)
        for name in DIRECTORY_TABLES
    ]
    refresh_ticket_views(job.warehouse, *directory_dfs, job.run)


def _run_project_lookup_reload(job: JobSettings) -> None:
    reload_project_lookups(job.warehouse, job.pages(), job.run, job.own["workspace"])


def _run_wide_project_load(job: JobSettings) -> None:
    load_wide_projects(job.warehouse, job.projects(), job.run, job.own["workspace"])


def _run_project_table_load(job: JobSettings) -> int:
    return load_project_tables(job.warehouse, job.projects())


def _run_revenue_load(job: JobSettings) -> None:
    as_of = job.own.get("as_of", job.run.now.date())
    run_log = RunLog(job.warehouse)
    load_closed_period_revenue(
        job.source("revenue"),
        job.source("periods"),
        job.target(),
        as_of,
        run_log,
        job.run,
    )


def _run_revenue_feed_refresh(job: JobSettings) -> None:
    sources = map(job.source, ("revenue", "periods", "accounts"))
    refresh_revenue_feed(
        job.warehouse, *sources, job.own.get("year", job.run.now.year), job.run
    )


def _run_adjustment_load(job: JobSettings) -> None:
    apply_adjustment_files(
        job.warehouse,
        job.own["ready_folder"],
        job.run,
        job.own.get("dimension", "accounts"),
    )


def _run_ratings_reload(job: JobSettings) -> int:
    return job.target().replace(
        average_ratings(
            job.source("catalogue"), job.source("ratings"), **job.own["columns"]
        )
    )


def _run_table_copy(job: JobSettings) -> int:
    return job.target().replace(job.source("source"))


def _run_manifest_replication(job: JobSettings) -> int:
    source = job.database(job.own["database"]) if "database" in job.own else None
    report_df = replicate_manifest(
        job.source("manifest"),
        job.warehouse,
        job.run,
        job.own.get("live", True),
        source,
    )
    job.warehouse.snapshot("replication_report").replace(report_df)
    return report_df.filter(report_df.object_type != UNKNOWN_OBJECT).count()


def _run_schema_snapshot(job: JobSettings) -> int:
    source = Warehouse(job.warehouse.spark, job.own["source_database"])
    return snapshot_schema(
        source, job.warehouse, job.own["live_prefix"], job.own["view_prefix"]
    ).count()


def _read_feed_stream(job: JobSettings, name: str) -> DataFrame:
    return read_feed_stream(job.warehouse.spark, job.own["folder"], name)


def _run_ticket_stream(job: JobSettings) -> None:
    stream_tickets(
        job.warehouse,
        _read_feed_stream(job, "ticket_export"),
        partial(job.source, "fields"),
    )


def _run_stream(
    watch: Callable[..., DataFrame], feeds: Sequence[str], job: JobSettings
) -> None:
    watch(job.warehouse, *[_read_feed_stream(job, name) for name in feeds])


def _run_inbox_stream(job: JobSettings) -> None:
    stream_adjustment_inbox(
        job.warehouse, job.own["ready_folder"], job.source("accounts")
    )


def _run_next_word_training(job: JobSettings) -> int:
    return train_next_word_model(
        job.warehouse,
        job.source("documents"),
        **_get_options(job, "context_words", "discount"),
    )


def _run_next_word_evaluation(job: JobSettings) -> None:
    options = _get_options(job, "context_words", "discount", "hold_out_every")
    evaluate_next_word_model(job.warehouse, job.source("documents"), job.run, **options)


def _run_prompt_inference(job: JobSettings) -> int:
    model = NextWordModel.load(job.warehouse)
    sampling_options = _get_options(job, "temperature", "seed")
    return job.target().replace(
        answer_prompts(model, job.source("prompts"), **sampling_options)
    )


def _run_ticket_purge(job: JobSettings) -> int:
    return ticket_log(job.warehouse).purge()


def _run_compaction(job: JobSettings) -> int:
    return sum(map(job.warehouse.compact, job.own["tables"]))


def _run_table_export(job: JobSettings) -> int:
    database = job.database(job.own["deliver"]["database"])
    tables = job.own["deliver"]["tables"]
    return sum(
        deliver(job.warehouse, name, database.table(target))
        for name, target in tables.items()
    )


def _run_derived_table_refresh(job: JobSettings) -> None:
    with RunLog(job.warehouse).job("refresh_tables", job.run) as job_log:
        definitions = [
            (name, sql)
            for name, sql in job.own.items()
            if name not in _COMMON_CONFIG_KEYS
        ]
        job_log.rows = refresh_materialized(job.warehouse, definitions, job_log)


def _run_single_step(
    name: str, action: Callable[[JobSettings], int | None], job: JobSettings
) -> None:
    with RunLog(job.warehouse).job(name, job.run) as job_log, job_log.step(
        "load"
    ) as step:
        job_log.rows = step.rows = action(job)


_SINGLE_STEP_JOBS = {
    "reload_project_tables": _run_project_table_load,
    "reload_ratings": _run_ratings_reload,
    "copy_table": _run_table_copy,
    "replicate_manifest": _run_manifest_replication,
    "snapshot_schema": _run_schema_snapshot,
    "compact_tables": _run_compaction,
    "purge_tickets": _run_ticket_purge,
    "train_next_word_model": _run_next_word_training,
    "answer_prompts": _run_prompt_inference,
    "stream_tickets": _run_ticket_stream,
    "stream_users": partial(_run_stream, stream_users, ["user_export"]),
    "stream_closing_metrics": partial(
        _run_stream, stream_closing_metrics, ["ticket_export", "ticket_responses"]
    ),
    "stream_job_alerts": partial(_run_stream, stream_job_alerts, ["job_steps"]),
    "stream_failure_windows": partial(
        _run_stream, stream_failure_windows, ["ticket_responses"]
    ),
    "stream_adjustment_inbox": _run_inbox_stream,
}

# Each key matches the job's name in the run log, which is how a resumed run identifies completed jobs.
JOBS: dict[str, Job] = {
    "load_tickets": _run_ticket_load,
    "load_users": partial(_versions, "users", flat_users),
    "load_organizations": partial(_versions, "organizations", flat_organizations),
    "load_helpdesk": _run_helpdesk_load,
    "load_database": _run_database_load,
    "load_declared": _run_declared_schema_load,
    "load_inferred": _run_inferred_schema_load,
    "load_metrics": partial(_run_changed_ticket_load, lookups.METRICS),
    "load_slas": partial(_run_changed_ticket_load, lookups.SLAS),
    "retry_metrics": partial(_run_lookup_retry, lookups.METRICS),
    "retry_slas": partial(_run_lookup_retry, lookups.SLAS),
    "load_side_conversations": _run_side_conversation_load,
    **{
        f"reload_{entity}": partial(_run_list_reload, entity)
        for entity in CURSOR_RECORD_SCHEMAS
    },
    "refresh_ticket_views": _run_ticket_view_refresh,
    "maintain_views": _run_downstream_view_refresh,
    "reload_project_lookups": _run_project_lookup_reload,
    "reload_projects": _run_wide_project_load,
    "reload_revenue": _run_revenue_load,
    "refresh_revenue_feed": _run_revenue_feed_refresh,
    "apply_adjustments": _run_adjustment_load,
    "refresh_tables": _run_derived_table_refresh,
    "evaluate_next_word_model": _run_next_word_evaluation,
    **{
        name: partial(_run_single_step, name, action)
        for name, action in _SINGLE_STEP_JOBS.items()
    },
}


def run_jobs(
    spark: SparkSession,
    settings: Mapping[str, Any],
    job_names: Sequence[str],
    run: Run,
    resume_ids: Sequence[int] = (),
) -> Warehouse:
    """Run the named jobs in order, raising on the first failure. Skip jobs that succeeded in a run in `resume_ids`.

    The databases in a job's `attach` setting are attached before it runs. Its `deliver` export runs immediately
    afterwards as the job `deliver_<name>`.
    """
    unconfigured_jobs = [name for name in job_names if name not in settings["jobs"]]
    if unconfigured_jobs:
        raise ValueError(
            f"The settings have no section for {', '.join(unconfigured_jobs)}"
        )
    warehouse = Warehouse(spark, **settings["warehouse"])

    def run_job(job: Job, section: str) -> None:
        job_settings = JobSettings(
            settings["jobs"][section], settings, warehouse, run, resume_ids
        )
        for database in job_settings.own.get("attach", ()):
            job_settings.database(database).attach()
        with staging_scope(spark):
            job(job_settings)

    ordered_jobs = {}
    for name in job_names:
        ordered_jobs[name] = partial(run_job, JOBS[name], name)
        if "deliver" in settings["jobs"][name]:
            ordered_jobs[f"deliver_{name}"] = partial(
                run_job,
                partial(_run_single_step, f"deliver_{name}", _run_table_export),
                name,
            )
    RunLog(warehouse).run_in_order(ordered_jobs, resume_ids)
    return warehouse


def main(argv: Sequence[str] | None = None) -> None:
    now = datetime.now(timezone.utc)
    parser = argparse.ArgumentParser(prog="loadbay", description=__doc__)
    parser.add_argument("settings", help="a TOML file like settings.example.toml")
    parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="job", help=", ".join(JOBS)
    )
    parser.add_argument(
        "--run-id",
        type=int,
        default=int(now.timestamp()),
        help="by default the epoch second",
    )
    parser.add_argument(
        "--resume",
        type=int,
        nargs="+",
        default=(),
        metavar="RUN_ID",
        help="skip what these runs finished",
    )
    args = parser.parse_args(argv)

    settings = read_settings(args.settings)
    # Load watermarks are stored in the catalog, so it must persist after the process exits.
    spark = build_session(
        settings={
            "spark.sql.catalogImplementation": "hive",
            **settings.get("spark", {}),
        }
    )
    run_jobs(spark, settings, args.jobs, Run(args.run_id, now), args.resume)
