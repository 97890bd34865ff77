"""A versioned Parquet table that is overwritten atomically, so readers never see missing or partial data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources import files


class Version(NamedTuple):
    """Metadata for a fully written version: its number, schema, and the build that wrote it, if any."""

    number: int
    schema: StructType
    build: int | None


class VersionedTable:
    """A table that writes each version to a new ``v<N>`` directory and commits it with a ``_published/<N>`` marker.

    Readers use the latest published version. Its files are immutable, so in-flight reads are unaffected while
    newer versions are written and published.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        if not (
            version_numbers := files.list_entry_numbers(
                self.spark, f"{self.path}/_published"
            )
        ):
            return None
        metadata = files.read_json(
            self.spark, f"{self.path}/_published/{version_numbers[-1]}"
        )
        return Version(
            version_numbers[-1],
            StructType.fromJson(metadata["schema"]),
            metadata["build"],
        )

    def folder(self, number: int) -> str:
        """Return the data directory for a version."""
        return f"{self.path}/v{number}"

    def read(self, version: Version) -> DataFrame:
        """Read the given version of the table."""
        return self.spark.read.schema(version.schema).parquet(
            self.folder(version.number)
        )

    def stage(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], object],
        build: int | None = None,
    ) -> Version:
        """Write ``df`` as a new, unpublished version using ``write_fn``."""
        number = (
            max(files.list_entry_numbers(self.spark, self.path, "v"), default=0) + 1
        )
        files.create_owned_folder(self.spark, self.folder(number))
        write_fn(df, self.folder(number))
        return Version(number, df.schema, build)

    def publish(self, version: Version) -> None:
        """Atomically switch readers to a staged version."""
        metadata = {"schema": version.schema.jsonValue(), "build": version.build}
        files.write_json(
            self.spark, f"{self.path}/_published/{version.number}", metadata
        )

    def obsolete_folders(self) -> list[str]:
        """List all non-current version directories, including superseded, partial and in-progress writes."""
        current = self.current()
        version_numbers = files.list_entry_numbers(self.spark, self.path, "v")
        return [
            self.folder(number)
            for number in version_numbers
            if not current or number != current.number
        ]
