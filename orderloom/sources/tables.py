"""Merge-on-read Parquet tables, updated incrementally in numbered batches.

Parquet cannot be updated in place, and rewriting a large table for every small batch does not scale. Each
batch is instead written to its own directory, committed with a marker file, and merged at read time.
Committed files are immutable, so a crash or a replayed batch cannot corrupt the table or affect its readers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions import ColumnOrName
from orderloom.operators.joins import skew_join
from orderloom.sources import files
from orderloom.sources.scratch import write_table

# Tombstone flag for keyed table batches: when true, deletes the existing rows for that key. Defaults to false.
DELETED = "_deleted"

_BATCH = "_batch"
# Approximate maximum number of ranges that lookup ids are bucketed into for file pruning.
_ID_SPANS = 4096


class BatchedTable(ABC):
    """A table stored as ``batch-N`` directories and ``snapshot-N`` directories that compact batches through N.

    ``sorted_by`` names a non-null integer id column that is immutable per key. When set, each file holds one
    id range. Because ids are assigned in increasing order, recent ids can be read without a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.sorted_by = sorted_by

    @property
    def last_batch(self) -> int | None:
        """The latest committed batch id, or None if no batch has been committed."""
        return max(self._committed("batch"), default=None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, self._marker(f"batch-{batch_id}"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. Batch ids must be increasing."""
        if not self.has_batch(batch_id):
            self._commit(df, "batch", batch_id)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the ``sorted_by`` ids present in ``near``."""
        if not (parts := self._current_parts()):
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        schema = StructType.fromJson(
            files.read_json(self.spark, self._marker(parts[0]))["schema"]
        )
        base, *deltas = (
            [[f"{self.path}/{part}"] for part in parts]
            if near is None
            else self._files_near(parts, near)
        )

        def scan(paths: list[str]) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*paths)
            if near is not None:
                df = skew_join(
                    df,
                    near.select(self.sorted_by).distinct(),
                    self.sorted_by,
                    "left_semi",
                )
            return df

        df = self._merge(scan(base), scan(sum(deltas, []))) if deltas else scan(base)
        df = df.select(*schema.names)
        active_df = df.filter(~F.col(DELETED)) if DELETED in df.columns else df
        return active_df.drop(_BATCH, DELETED)

    def compact(self) -> None:
        """Write the current rows as a snapshot. Subsequent reads skip the batches and snapshots it supersedes."""
        if len(self._current_parts()) > 1:
            self._commit(self.read(), "snapshot", self.last_batch)

    @abstractmethod
    def _merge(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge subsequent batches into the first batch or latest snapshot."""

    def _id_ranges(
        self, df: DataFrame, group_col: ColumnOrName
    ) -> dict[object, list[int]]:
        ranges_df = df.groupBy(group_col).agg(
            F.min(self.sorted_by), F.max(self.sorted_by)
        )
        return {group_key: bounds for group_key, *bounds in ranges_df.collect()}

    def _files_near(self, parts: list[str], near: DataFrame) -> list[list[str]]:
        """Prune each part's files to those whose min/max id range may contain an id from ``near``."""
        ranges = [
            files.read_json(self.spark, self._marker(part))["ranges"] for part in parts
        ]
        id_bounds = [
            bound
            for file_ranges in ranges
            for bounds in file_ranges.values()
            for bound in bounds
        ] or [0]
        bucket = F.width_bucket(
            self.sorted_by, F.lit(min(id_bounds)), F.lit(max(id_bounds)), _ID_SPANS
        )
        lookup_ranges = sorted(self._id_ranges(near, bucket).values())

        def overlaps_lookup(min_id: int, max_id: int) -> bool:
            index = bisect_left(lookup_ranges, min_id, key=lambda id_range: id_range[1])
            return index < len(lookup_ranges) and lookup_ranges[index][0] <= max_id

        return [
            [
                f"{self.path}/{part}/{name}"
                for name, bounds in file_ranges.items()
                if overlaps_lookup(*bounds)
            ]
            for part, file_ranges in zip(parts, ranges, strict=True)
        ]

    def _commit(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df = df.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        part = f"{kind}-{batch_id}"
        written_df = write_table(
            df.orderBy(self.sorted_by) if self.sorted_by else df, f"{self.path}/{part}"
        )
        file_ranges = (
            self._id_ranges(written_df, "_metadata.file_name") if self.sorted_by else {}
        )
        files.write_json(
            self.spark,
            self._marker(part),
            {"schema": df.schema.jsonValue(), "ranges": file_ranges},
        )

    def _marker(self, part: str) -> str:
        return f"{self.path}/_commits/{part}"

    def _committed(self, kind: str) -> list[int]:
        return files.list_entry_numbers(self.spark, f"{self.path}/_commits", f"{kind}-")

    def _current_parts(self) -> list[str]:
        snapshot_id = max(self._committed("snapshot"), default=-1)
        batches = [
            f"batch-{batch_id}"
            for batch_id in self._committed("batch")
            if batch_id > snapshot_id
        ]
        return batches if snapshot_id < 0 else [f"snapshot-{snapshot_id}", *batches]


class KeyedTable(BatchedTable):
    """An upsert table: each batch replaces all earlier rows with the same key. Keys must not be null."""

    def _merge(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        )
        latest_df = (
            delta_df.withColumn("_age", batch_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        return base_df.join(
            delta_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(latest_df)

    def _commit(self, df: DataFrame, kind: str, batch_id: int) -> None:
        # Later batches are read with the first part's schema, so every part needs the tombstone column.
        super()._commit(
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False)),
            kind,
            batch_id,
        )


class TotalsTable(BatchedTable):
    """An aggregate table: each batch's measures are added to the running totals for the same key."""

    def _merge(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in base_df.columns
            if name not in (*self.keys, _BATCH)
        ]
        return (
            base_df.unionByName(delta_df)
            .groupBy(*self.keys)
            .agg(*sum_exprs, F.max(_BATCH).alias(_BATCH))
        )
