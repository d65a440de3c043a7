"""Hadoop FileSystem helpers for operations the DataFrame API lacks. The file system is resolved from each path."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a temporary directory for deletion on exit. Use only for directories this application just created."""
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if ``path`` is a file, and False if it is a directory or does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file by renaming a temporary file. ``path`` must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, text.encode())
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(_resolve_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not write {path}.")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
