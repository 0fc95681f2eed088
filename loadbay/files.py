"""Utilities for individual files and directories in shared storage."""

from __future__ import annotations

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path that Spark would use, with the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and host of the file system Spark resolves it to."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, dir_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(dir_path)


def list_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the sorted names of the directory entries that start with `prefix`."""
    filesystem, dir_path = resolve_hadoop_path(spark, path)
    names = (
        [entry.getPath().getName() for entry in filesystem.listStatus(dir_path)]
        if filesystem.exists(dir_path)
        else []
    )
    return sorted(name for name in names if name.startswith(prefix))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file without running a Spark job."""
    filesystem, file_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(file_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI. Intended for executor tasks, which have no SparkSession."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]://", "s3://", path), safe="/:@")
    )
