"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is accessible to all executors and kept until the application exits."""
    path = f"{_shared_root(spark)}/orderloom-{purpose}-{uuid.uuid4().hex}"
    files.create_owned_folder(spark, path, temporary=True)
    return path


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>.parquet`` and return the written tables by name."""
    written_dfs = run_concurrently(
        spark,
        lambda name: write_table(tables[name], f"{folder}/{name}.parquet"),
        tables,
    )
    return dict(zip(tables, written_dfs, strict=True))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table and return that table.

    Unlike a cache, the table survives executor loss and lets Spark plan downstream joins using its actual size.
    """
    return write_table(rows, f"{new_folder(rows.sparkSession, purpose)}/rows")


@contextmanager
def working_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a scratch table that is deleted when the context exits."""
    folder = new_folder(rows.sparkSession, purpose)
    try:
        yield write_table(rows, f"{folder}/rows")
    finally:
        files.remove_if_owned(rows.sparkSession, folder)


class IterationStore:
    """Scratch storage for a loop in which each iteration reads only the previous iteration's output."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, then delete the previous iteration's table."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = new_folder(spark, self._purpose)
        written_df = write_table(rows, f"{self._folder}/rows")
        if previous_folder:
            files.remove_if_owned(spark, previous_folder)
        return written_df
