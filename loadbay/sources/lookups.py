"""Lookup services that make one request per ticket and endpoint, backed by the live API or recorded responses."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.versions import latest
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import read_table
from loadbay.sources.rest import RestClient
from loadbay.sources.transport import Record, Response, Send

REQUEST_KEY = ["ticket_id", "endpoint"]


class TicketService(Protocol):
    def answers(self, tickets: DataFrame, endpoint: str) -> DataFrame:
        """Return one row per distinct `ticket_id` with `status`, `body` and `fetched_at` (null if no response)."""
        ...


@dataclass(frozen=True)
class LiveService:
    """Calls the live API. `urls` maps each endpoint to a URL template with an `{id}` placeholder for the ticket ID."""

    client: RestClient
    urls: Mapping[str, str]

    def answers(self, tickets: DataFrame, endpoint: str) -> DataFrame:
        url = F.replace(
            F.lit(self.urls[endpoint]), F.lit("{id}"), F.col("ticket_id").cast("string")
        )
        requests = tickets.select("ticket_id").distinct().withColumn("url", url)
        return self.client.fetch_each(requests).select(
            "ticket_id", "status", "body", "fetched_at"
        )


@dataclass(frozen=True)
class RecordedService:
    """Serves the latest recorded response for each ticket and endpoint."""

    responses: DataFrame

    def answers(self, tickets: DataFrame, endpoint: str) -> DataFrame:
        return (
            tickets.select("ticket_id")
            .distinct()
            .join(get_latest_responses(self.responses, endpoint), "ticket_id", "left")
        )


def get_latest_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return each ticket's latest recorded response from `endpoint`, whether or not it succeeded."""
    attempts = responses.filter(F.col("endpoint") == endpoint)
    projected_df = attempts.select(
        "ticket_id", "response_id", "status", "body", "fetched_at"
    )
    return latest(projected_df, ["ticket_id"], ["response_id"]).drop("response_id")


def retry_outcome(status: Column) -> Column:
    """Classify a request's final status as 'ok', 'gave_up' (transient failure) or 'refused' (non-retryable)."""
    is_transient = status.isNull() | (status == 429) | (status >= 500)
    return (
        F.when(status == 200, "ok").when(is_transient, "gave_up").otherwise("refused")
    )


class ReplayTransport:
    """Replays the responses in a request's `recording` column, one per attempt."""

    def open(self) -> Send:
        current_request, attempt = None, 0

        def send(request: Record) -> Response:
            nonlocal current_request, attempt
            current_request, attempt = request, (
                attempt + 1 if request is current_request else 1
            )
            entry = request["recording"][attempt - 1]
            return Response(
                entry["status"],
                entry["body"],
                final=attempt == len(request["recording"]),
            )

        return send


def replay_retries(
    responses: DataFrame, max_attempts: int, concurrency: int
) -> DataFrame:
    """Replay recorded traffic through the client's retry policy to see what a configuration would have fetched."""
    # Spark also applies the rank limit map-side, and the client never requests a response beyond `max_attempts`.
    attempt_window = Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
    eligible_responses = responses.withColumn(
        "_attempt", F.row_number().over(attempt_window)
    ).filter(F.col("_attempt") <= max_attempts)
    requests = eligible_responses.groupBy(*REQUEST_KEY).agg(
        F.sort_array(F.collect_list(F.struct("response_id", "status", "body"))).alias(
            "recording"
        )
    )
    client = RestClient(ReplayTransport(), concurrency, max_attempts, backoff_seconds=0)
    last_response_id = F.element_at("recording", F.col("attempts"))["response_id"]
    return (
        client.fetch_each(requests)
        .withColumn("response_id", last_response_id)
        .drop("recording")
    )


def lookup_retry_outcomes(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Replay each recorded ticket and endpoint with bounded retries, land the responses and return their outcomes."""
    responses = replay_retries(
        read_table(spark, data_dir, "ticket_responses"),
        max_attempts,
        spark.sparkContext.defaultParallelism,
    )
    landing_table = Warehouse.scratch(spark, "retries").log("answers")
    landing_table.append(responses, batch=1)
    return landing_table.read().select(
        *REQUEST_KEY,
        "attempts",
        "response_id",
        "status",
        retry_outcome(F.col("status")).alias("outcome"),
    )
