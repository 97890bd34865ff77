"""Read the raw tables in a source folder with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import timestamp_literal
from orderloom.sources import files
from orderloom.sources.schemas import SCHEMAS


class SourceError(Exception):
    """An input table, or one of its declared columns, is missing."""


class RawTables(Mapping[str, DataFrame]):
    """Maps each table name to the Parquet file or folder ``<source_dir>/<name>.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        schemas: Mapping[str, str | StructType] = SCHEMAS,
    ) -> None:
        self.spark = spark
        self.schemas = schemas
        self.source_dir = source_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(self.schemas[name])
            if not files.exists(self.spark, self._path(name)):
                raise SourceError(f"table {name} is missing from {self.source_dir}")
            self._opened[name] = reader.parquet(self._path(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.schemas)

    def __len__(self) -> int:
        return len(self.schemas)

    def validate(self, but: str | None = None) -> None:
        """Raise a ``SourceError`` listing any missing tables and columns, skipping ``but`` and its child tables.

        With an explicit schema Spark reads a missing column as nulls, so without this check a renamed
        column would silently empty a mart.
        """
        table_names = [name for name in self if name.partition(".")[0] != but]
        errors = [
            error
            for error in run_concurrently(self.spark, self._problem, table_names)
            if error
        ]
        if errors:
            raise SourceError(f"cannot read {self.source_dir}: {'; '.join(errors)}")

    def _path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def _problem(self, name: str) -> str | None:
        if not files.exists(self.spark, self._path(name)):
            return f"table {name} is missing"
        actual_fields = set(
            _field_paths(self.spark.read.parquet(self._path(name)).schema)
        )
        missing_fields = [
            path
            for path in _field_paths(self[name].schema)
            if path not in actual_fields
        ]
        return (
            f"table {name} lacks {', '.join(missing_fields)}"
            if missing_fields
            else None
        )


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name.lower()
            yield path
            yield from _field_paths(field.dataType, f"{path}.")


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and rows where ``is_deleted`` is null."""
    return df.filter(~F.col("is_deleted"))


def filter_by_arrival_time(
    raw_tables: Mapping[str, DataFrame],
    table_names: Iterable[str],
    since: datetime | None,
    until: datetime | None,
) -> dict[str, DataFrame]:
    """Filter the named tables to ``since <= synced_at < until``; pass ``None`` to omit either bound."""
    is_in_range = F.lit(True)
    if since is not None:
        is_in_range &= F.col("synced_at") >= timestamp_literal(since)
    if until is not None:
        is_in_range &= F.col("synced_at") < timestamp_literal(until)
    return {name: raw_tables[name].filter(is_in_range) for name in table_names}


def read_stream(
    spark: SparkSession, landing_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<name>``, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing_dir}/{name}")
