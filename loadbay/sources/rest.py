"""Read HTTP APIs from Spark tasks. Tasks only fetch; the raw responses are persisted and then parsed in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.operators.nested import with_parsed_json
from loadbay.operators.versions import latest
from loadbay.sinks.tables import LogTable
from loadbay.sources.transport import CursorPagination, Record, Transport, ask, follow
from loadbay.staging import stage, unique_name

_RESPONSE_SCHEMA = "attempts int, status int, body string, fetched_at timestamp"
_CURSOR_PAGE_SCHEMA = f"page_no int, page_cursor string, next_cursor string, usable boolean, is_last boolean, {_RESPONSE_SCHEMA}"
_RESPONSES_PER_BATCH = 256

_RequestHandler = Callable[[Callable[[Record], Record], Record], Iterable[Record]]


@dataclass(frozen=True)
class RestClient:
    """Distributed REST client. Each task sends one request at a time, so `concurrency` (the task count) caps API load."""

    transport: Transport
    concurrency: int = 8
    max_attempts: int = 3
    backoff_seconds: float = 1

    def fetch_each(self, requests: DataFrame) -> DataFrame:
        """Send one request per row and add `attempts`, `status`, `body` and `fetched_at`.

        Failed requests are returned as rows and do not fail the job. Persist the result before reusing it.
        """
        return self._in_tasks(
            requests, _RESPONSE_SCHEMA, lambda get, request: [get(request)]
        )

    def numbered_pages(self, endpoints: DataFrame) -> DataFrame:
        """Fetch the first page of each row's `url`, then the remaining pages up to `meta.last_page` in parallel."""

        def fetch_pages(page_requests: DataFrame) -> DataFrame:
            page_param = F.when(F.col("url").contains("?"), "&page=").otherwise(
                "?page="
            )
            requests = page_requests.withColumns(
                {"_url": F.col("url"), "url": F.concat("url", page_param, "page_no")}
            )
            return stage(
                self.fetch_each(requests).withColumn("url", F.col("_url")).drop("_url")
            )

        first_pages = fetch_pages(endpoints.withColumn("page_no", F.lit(1)))
        remaining_requests = (
            with_parsed_json(
                first_pages.filter(F.col("status") == 200),
                "page",
                F.col("body"),
                "meta struct<last_page int>",
            )
            .filter(F.col("page.meta.last_page") > 1)
            .select(
                *endpoints.columns,
                F.explode(F.sequence(F.lit(2), "page.meta.last_page")).alias("page_no"),
            )
        )
        return first_pages.unionByName(fetch_pages(remaining_requests))

    def cursor_pages(
        self,
        chains: DataFrame,
        pagination: CursorPagination,
        landing: LogTable,
        pages_per_batch: int = 1000,
    ) -> DataFrame:
        """Paginate through each cursor chain, append the pages to `landing`, and return the whole table.

        A chain has a `chain_id`, a `url`, a `start_cursor` (null for the beginning) and a `stop_cursor` (null for
        the end), so a long feed can be split into many chains. Pages are written after each batch, and the landing
        table is the only checkpoint: calling this again resumes each chain from its last successful cursor.
        A chain that fails or hits a cursor cycle is left for the next call and does not block the others.
        """
        pending = (
            _resume_cursor_chains(chains, landing.read())
            if landing.exists
            else chains.withColumn("first_page_no", F.lit(1))
        )
        while True:
            batch_id = unique_name("leg")
            pages = self._in_tasks(
                pending,
                _CURSOR_PAGE_SCHEMA,
                partial(follow, pagination, pages_per_batch),
            )
            if (
                landing.append(
                    pages.drop("start_cursor", "stop_cursor", "first_page_no"), batch_id
                )
                < pages_per_batch
            ):
                return landing.read()
            page_counts = (
                landing.read_batch(batch_id)
                .groupBy("chain_id")
                .agg(F.count_if("usable").alias("pages"))
            )
            active_chains = chains.join(
                page_counts.filter(F.col("pages") == pages_per_batch),
                "chain_id",
                "left_semi",
            )
            pending = _resume_cursor_chains(active_chains, landing.read())

    def _in_tasks(
        self, requests: DataFrame, response_schema: str, handler: _RequestHandler
    ) -> DataFrame:
        """Apply `handler` to each request row across `concurrency` tasks, adding the `response_schema` columns."""
        schema = StructType(
            [*requests.schema, *StructType.fromDDL(response_schema)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)
        transport = self.transport
        retry_args = (self.max_attempts, self.backoff_seconds)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get = partial(ask, transport.open(), *retry_args)
            responses = (
                {**row, **response}
                for batch in batches
                for row in batch.to_pylist()
                for response in handler(get, row)
            )
            while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        return requests.repartition(self.concurrency, *requests.columns).mapInArrow(
            fetch_partition, schema
        )


def _resume_cursor_chains(chains: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Return the unfinished chains without a cursor cycle, each set to resume after its last usable page."""
    # Without a cycle, the n pages of a chain reference n + 1 distinct cursors.
    cursors = F.array(
        *[
            F.struct(F.col(name).alias("cursor"))
            for name in ("page_cursor", "next_cursor")
        ]
    )
    usable_pages = landed_pages.filter("usable").select(
        "chain_id",
        "page_no",
        "next_cursor",
        "is_last",
        F.explode(cursors).alias("_cursor"),
    )
    latest_pages = latest(
        usable_pages, ["chain_id"], ["page_no"], _cursors=F.count_distinct("_cursor")
    )
    has_started = F.col("page_no").isNotNull()
    return (
        chains.join(latest_pages, "chain_id", "left")
        .filter(
            ~has_started | (~F.col("is_last") & (F.col("_cursors") > F.col("page_no")))
        )
        .withColumn(
            "start_cursor",
            F.when(has_started, F.col("next_cursor")).otherwise(F.col("start_cursor")),
        )
        .select(*chains.columns, (F.zeroifnull("page_no") + 1).alias("first_page_no"))
    )
