"""File utilities built on the Hadoop FileSystem API, so they work on every file system Spark can read."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate input size from plan statistics without running a job. Spark reports unknown sizes as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and independent of the working directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate subfolders of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        entry.getPath().toString() for entry in entries if entry.isDirectory()
    )


class DataFile(NamedTuple):
    path: str
    size: int
    modified_ms: int


def list_data_files(spark: SparkSession, paths: Iterable[str]) -> list[DataFile]:
    """Recursively list the files Spark would read from ``paths``, skipping paths that do not exist."""
    data_files = []
    for path in paths:
        fs, hadoop_path = _resolve_filesystem(spark, path)
        for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
            entry_path = entry.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if entry.isDirectory():
                data_files += list_data_files(spark, [entry_path])
            else:
                data_files.append(
                    DataFile(entry_path, entry.getLen(), entry.getModificationTime())
                )
    return sorted(data_files)


def compute_signature(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes when a data file at or under ``paths`` is added, removed or rewritten."""
    return hashlib.sha256(repr(list_data_files(spark, paths)).encode()).hexdigest()[:16]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def make_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    path = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _resolve_filesystem(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file, failing if it already exists.

    If two writers race on HDFS or a local disk, one of them fails. Object stores do not guarantee this.
    """
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, temp_hadoop_path = _resolve_filesystem(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.getUri().getScheme() != "file":
        rename(spark, temp_path, path)
        return
    # A local rename overwrites an existing target, so use a hard link, which fails instead.
    try:
        os.link(
            temp_hadoop_path.toUri().getPath(),
            _hadoop_path(spark, path).toUri().getPath(),
        )
    finally:
        fs.delete(temp_hadoop_path, False)
