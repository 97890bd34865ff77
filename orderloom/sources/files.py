"""File operations using the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders created by this run. Only these are ever deleted.
_owned_folders: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
    suffixes = (
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Create a small JSON file and its parent folders, renaming a temp file so partial writes are never visible."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_owned_folder(
    spark: SparkSession, path: str, temporary: bool = False
) -> None:
    """Create a folder owned by this run, failing if it exists. Temporary folders are deleted on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    _owned_folders.add(path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this run created it with ``create_owned_folder``, and return whether it was deleted."""
    if path not in _owned_folders:
        return False
    _owned_folders.discard(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    return file_system.delete(hadoop_path, True)
