"""Sources, targets and services as a settings file names them. `settings.example.toml` shows every form."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from loadbay.operators.versions import VERSION_RANK
from loadbay.sinks.run_log import Run
from loadbay.sinks.tables import LogTable, SnapshotTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.csv_files import scan_csv
from loadbay.sources.feeds import parse_feed_records, ingest_feed, validate_record_keys
from loadbay.sources.folders import literal_rows
from loadbay.sources.jdbc import Database, DatabaseTable
from loadbay.sources.listings import (
    resolve_cursor_listings,
    fetch_cursor_listings,
    fetch_numbered_listings,
    resolve_numbered_listings,
)
from loadbay.sources.lookups import LiveService, RecordedService, TicketService
from loadbay.sources.rest import RestClient
from loadbay.sources.schemas import (
    CURSOR_RECORD_SCHEMAS,
    FEED_RECORD_SCHEMAS,
    PROJECT_RECORD_SCHEMA,
)
from loadbay.sources.transport import HttpTransport


def read_settings(path: str) -> dict[str, Any]:
    """Read a TOML settings file. Secrets are referenced as `${VARIABLE}` placeholders and resolved on use."""
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def resolve_secrets(values: Mapping[str, object]) -> dict[str, str]:
    """Convert values to strings and expand `${VARIABLE}` from the environment. Raise KeyError for unset variables."""
    return {
        key: re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], str(value))
        for key, value in values.items()
    }


@dataclass(frozen=True)
class JobSettings:
    """Configuration for one job: its `own` section and the `shared` sections it can reference."""

    own: Mapping[str, Any]
    shared: Mapping[str, Any]
    warehouse: Warehouse
    run: Run
    resumes: Sequence[int] = ()

    def source(self, name: str) -> DataFrame:
        """Read a source from a `parquet` or `csv` path, a catalog `table`, or a `table` or `query` in a `database`."""
        spark = self.warehouse.spark
        match self.own[name]:
            case {"database": database, "query": query}:
                return self.database(database).query(query)
            case {"database": database, "table": table, **split}:
                return self.database(database).table(table).read(**split)
            case {"table": table}:
                return spark.table(table)
            case {"parquet": path}:
                return spark.read.parquet(path)
            case {"csv": path, **layout}:
                return scan_csv(spark, path, **layout)
        raise ValueError(
            f"The source {name} needs a parquet, csv, table or query entry"
        )

    def target(self, name: str = "target") -> SnapshotTable | DatabaseTable:
        """Return the target `table` in the configured `database`, or in the warehouse if none is set."""
        config = self.own[name]
        if "database" in config:
            return self.database(config["database"]).table(config["table"])
        return self.warehouse.snapshot(config["table"])

    def feed(
        self,
        records: str,
        target: LogTable,
        lookback: timedelta = timedelta(0),
        name: str = "feed",
    ) -> DataFrame:
        """Read feed `name` from a landed source, or from an `api` and `url` starting at the target's high watermark.

        API records must match the schema declared in `layout`, except for any `ignored_keys`.
        """
        config = self.own[name]
        if "api" not in config:
            return self.source(name)
        stats = target.tracking(*VERSION_RANK).statistics()
        schema = config.get("layout", FEED_RECORD_SCHEMAS[records])
        watermark = stats.high_watermark("updated_at")
        start_time = int((watermark - lookback).timestamp()) if watermark else 0
        pages = ingest_feed(
            self._client(config["api"]),
            config["url"],
            start_time,
            self._landing(records),
        )
        validate_record_keys(pages, records, schema, config.get("ignored_keys", ()))
        next_id = stats.greatest("export_id") + 1 if watermark else 0
        return parse_feed_records(pages, records, schema, first_id=next_id)

    def pages(self) -> DataFrame:
        """Read `pages` from a landed source, or fetch them from an `api` using its per-entity `urls`."""
        config = self.own["pages"]
        return (
            self._fetch_whole(config["api"], config["urls"])
            if "api" in config
            else self.source("pages")
        )

    def projects(self) -> DataFrame:
        """Read `projects` from a landed source, or fetch them from an `api` and `url`."""
        config = self.own["projects"]
        if "api" not in config:
            return self.source("projects")
        pages = self._fetch_whole(config["api"], {"projects": config["url"]})
        return parse_feed_records(
            pages, "data", config.get("layout", PROJECT_RECORD_SCHEMA), ["page_no"]
        ).drop("synced_at")

    def service(self) -> TicketService:
        """Build the ticket lookup service from `answers`: recorded responses, or an `api` with per-endpoint `urls`."""
        config = self.own["answers"]
        if "api" in config:
            return LiveService(self._client(config["api"]), config["urls"])
        return RecordedService(self.source("answers"))

    def database(self, name: str) -> Database:
        options = resolve_secrets(self.shared["databases"][name])
        return Database(
            self.warehouse.spark,
            options.pop("url"),
            options,
            catalog=f"database_{name}",
        )

    def _fetch_whole(self, api: str, urls: Mapping[str, str]) -> DataFrame:
        """Fetch one listing per entity. With no fallback, an incomplete listing raises to avoid emptying a table."""
        entities, client = list(urls), self._client(api)
        endpoint_rows = [(entity, 0, url) for entity, url in urls.items()]
        endpoints = literal_rows(
            self.warehouse.spark,
            endpoint_rows,
            "entity string, listing_id bigint, url string",
        )
        if urls.keys() <= CURSOR_RECORD_SCHEMAS.keys():
            pages = fetch_cursor_listings(
                client, endpoints, self._landing("_".join(entities))
            )
            listings = resolve_cursor_listings(pages, entities)
        else:
            pages = fetch_numbered_listings(client, endpoints)
            listings = resolve_numbered_listings(pages, entities)
        incomplete_listings = {
            row.entity: row.outcome for row in listings.incomplete.collect()
        }
        if incomplete_listings:
            raise ConnectionError(
                f"These listings are incomplete: {incomplete_listings}"
            )
        return pages

    def _landing(self, name: str) -> LogTable:
        """Return the landing table, kept in a separate database as raw pages hold unmasked addresses and private text.

        A resumed run reuses the earlier run's table, so pages that have already landed are not fetched again.
        """
        landing = Warehouse(self.warehouse.spark, **self.shared["landing"])
        run_ids = [self.run.id, *sorted(self.resumes, reverse=True)]
        tables = [landing.log(f"{name}_pages_{run_id}") for run_id in run_ids]
        return next((table for table in tables if table.exists), tables[0])

    def _client(self, name: str) -> RestClient:
        options = dict(self.shared["apis"][name])
        return RestClient(
            HttpTransport(resolve_secrets(options.pop("headers", {}))), **options
        )
