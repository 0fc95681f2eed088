"""Ingest text files from a drop folder.

Spark skips files that are empty or whose names begin with a dot or an underscore, and a stream never reads the same
path twice. Files are therefore claimed first by moving them to a sibling folder under a unique name.
They stay there until they are archived, so an interrupted job picks them up on restart.
"""

from __future__ import annotations

import codecs
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.files import resolve_arrow_path, qualify_path
from loadbay.operators.ordered import with_window_columns, row_number
from loadbay.sources.folders import literal_rows
from loadbay.staging import unique_name

_CLAIM_PREFIX_PATTERN = r"\A[0-9a-f]{16}-"
_MAX_CONCURRENT_MOVES = 32
_LINE_METADATA_SCHEMA = (
    "file_path string, dropped_at timestamp, split_start bigint, line_text string"
)


def claim_files(spark: SparkSession, ready_folder: str) -> str:
    """Move every file out of `ready_folder`, regardless of name or size, and return the destination folder."""
    ready_folder = qualify_path(spark, ready_folder)
    claimed_folder = f"{ready_folder}_claimed"
    fs, claimed_path = resolve_arrow_path(claimed_folder)
    fs.create_dir(claimed_path)

    def claim_file(file: FileInfo) -> None:
        # Hadoop parses a colon as a URI scheme delimiter, and `._` can mark a file as still being written.
        escaped_name = (
            file.base_name.replace("%", "%25").replace(":", "%3A").replace("._", ".%5F")
        )
        fs.move(file.path, f"{claimed_path}/{uuid.uuid4().hex[:16]}-{escaped_name}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(claim_file, _list_files(ready_folder)))
    return claimed_folder


def _list_files(folder: str) -> list[FileInfo]:
    fs, path = resolve_arrow_path(folder)
    return [entry for entry in fs.get_file_info(FileSelector(path)) if entry.is_file]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines in a folder as `file_path`, `file_name`, `dropped_at`, `line_no` (1-based) and `line_text`."""
    return add_line_numbers(
        with_file_metadata(spark.read.text(folder)).unionByName(
            read_empty_files(spark, folder)
        )
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path, modification time and split offset to each line of a batch or streaming text read."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("dropped_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def read_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one blank line per empty or BOM-only file, which text scans omit, in the `with_file_metadata` schema."""
    folder = qualify_path(spark, folder)
    fs, _ = resolve_arrow_path(folder)

    def is_empty(file: FileInfo) -> bool:
        if file.size != len(codecs.BOM_UTF8):
            return not file.size
        with fs.open_input_file(file.path) as stream:
            return stream.read() == codecs.BOM_UTF8

    empty_files = filter(is_empty, _list_files(folder))
    rows = [
        (quote(f"{folder}/{file.base_name}", safe="/:@"), file.mtime, 0, "")
        for file in empty_files
    ]
    return literal_rows(spark, rows, _LINE_METADATA_SCHEMA)


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each file's lines by split offset and read order. The input must not have been shuffled.

    `file_name` is the file's original name, before it was claimed.
    """
    indexed_lines = lines.withColumn("turn", F.monotonically_increasing_id())
    encoded_name = F.substring_index("file_path", "/", -1)
    stored_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    original_name = F.url_decode(
        F.replace(
            F.regexp_replace(stored_name, _CLAIM_PREFIX_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return with_window_columns(
        indexed_lines, ["file_path"], ["split_start", "turn"], line_no=row_number()
    ).select(
        "file_path",
        F.when(encoded_name.rlike(_CLAIM_PREFIX_PATTERN), original_name)
        .otherwise(stored_name)
        .alias("file_name"),
        "dropped_at",
        F.col("line_no").cast("int"),
        "line_text",
    )


def archive_files(files: DataFrame) -> int:
    """Move each `file_path` to the sibling folder named by its `outcome`, restoring its original `file_name`.

    The moves run on executors and are idempotent: a missing file is treated as already moved. Archived files are
    never overwritten. Returns the number of files moved.
    """
    # Partition by file name so that concurrent tasks cannot race for the same destination.
    partitioned_files = files.select("file_path", "file_name", "outcome").repartition(
        "file_name"
    )
    return (
        partitioned_files.mapInArrow(_move_files, "moved bigint")
        .agg(F.sum("moved"))
        .first()[0]
        or 0
    )


def _move_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"moved": [sum(_move_file(**row) for row in batch.to_pylist())]}
        )


def _move_file(file_path: str, file_name: str, outcome: str) -> bool:
    fs, path = resolve_arrow_path(unquote(file_path))
    if fs.get_file_info(path).type != FileType.File:
        return False
    archive_folder = posixpath.join(posixpath.dirname(posixpath.dirname(path)), outcome)
    destination = posixpath.join(archive_folder, file_name)
    if fs.get_file_info(destination).type != FileType.NotFound:
        stem, extension = posixpath.splitext(destination)
        destination = unique_name(stem) + extension
    fs.create_dir(archive_folder)
    fs.move(path, destination)
    return True
