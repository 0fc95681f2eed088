"""Replay a recorded feed, limiting each run to the records that arrived before its run time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import utc
from loadbay.sinks.run_log import Run

# Default replay schedule: an initial load, then an incremental load one quarter later.
FIRST_LOAD_AT = utc(2024, 4, 1)
REPORT_TIME = utc(2024, 7, 1)
INCREMENTAL_RUNS = (Run(1, FIRST_LOAD_AT), Run(2, REPORT_TIME))
FULL_LOAD_RUN = Run(1, REPORT_TIME)


def filter_before_run(
    feed: DataFrame, run: Run, time_col: str = "synced_at"
) -> DataFrame:
    return feed.filter(F.col(time_col) < F.lit(run.now))


def replay_feed(
    feed: DataFrame, runs: Sequence[Run], time_col: str = "synced_at"
) -> Iterator[tuple[Run, DataFrame]]:
    """Yield each run with the records that arrived before it. The last run receives the entire feed."""
    for run in runs[:-1]:
        yield run, filter_before_run(feed, run, time_col)
    yield runs[-1], feed
