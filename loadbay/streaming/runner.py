"""Helpers for reading a feed as a stream and processing it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import table_path
from loadbay.sources.schemas import FEED_SCHEMAS
from loadbay.staging import staging_scope


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a raw table as a file stream, using the feed's declared schema."""
    # A streaming source cannot be a single file, but a glob pattern matches both files and directories.
    pattern = table_path(data_dir, "{" + feed_name + "}")
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def process_available_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    checkpoint_name: str,
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` on each micro-batch of the data that has arrived since the last run, then stop.

    The checkpoint is stored in the warehouse under `checkpoint_name`. An interrupted batch is replayed with the same ID.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(warehouse.spark):
            batch_handler(batch_df, batch_id)

    (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder(f"{checkpoint_name}_progress"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
