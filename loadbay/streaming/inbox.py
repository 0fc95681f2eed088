"""Streaming ingestion of adjustment files from a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadbay.plans.finance.adjustments import (
    accepted_lines,
    validate_files,
    parse_lines,
)
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.drop_folder import (
    archive_files,
    claim_files,
    read_empty_files,
    add_line_numbers,
    with_file_metadata,
)
from loadbay.staging import stage, staging_scope, unique_name
from loadbay.streaming.runner import process_available_batches

_LEDGER_COLUMNS = """
    file_name string, file_path string,
    line_count bigint, bad_lines bigint, repeated_accounts bigint, unknown_lines bigint, outcome string
"""


def stream_adjustment_inbox(
    warehouse: Warehouse,
    ready_folder: str,
    accounts: DataFrame,
    files_per_batch: int = 10_000,
    require_header: bool = True,
) -> DataFrame:
    """Validate each incoming file once, stage the lines of valid files, archive all files, and return the ledger.

    Every file gets a ledger row, even if it is empty or reuses an earlier name. The ledger is written before any
    file is archived and determines which files to move, so replaying a partially archived batch only completes
    the remaining moves.
    """
    spark = warehouse.spark
    staging = warehouse.log("inbox_adjustments")
    ledger = warehouse.log("inbox_ledger")

    def process_batch(batch_df: DataFrame, batch_id: object) -> None:
        if not ledger.has_batch(batch_id):
            parsed_df = stage(parse_lines(add_line_numbers(batch_df)))
            validation_results = stage(
                validate_files(
                    parsed_df, accounts, "file_path", require_header=require_header
                )
            )
            staging.append(
                accepted_lines(parsed_df, validation_results, "file_path"), batch_id
            )
            ledger.append(validation_results, batch_id)
        archive_files(ledger.read_batch(batch_id))

    ledger.create(_LEDGER_COLUMNS)
    claimed_path = claim_files(spark, ready_folder)
    lines = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .text(claimed_path)
    )
    process_available_batches(
        with_file_metadata(lines), process_batch, warehouse, "inbox"
    )

    empty_files = read_empty_files(spark, claimed_path)
    if not empty_files.isEmpty():
        with staging_scope(spark):
            archive_files(ledger.read().join(empty_files, "file_path", "left_semi"))
            process_batch(read_empty_files(spark, claimed_path), unique_name("empty"))
    return ledger.read().drop("file_path")
