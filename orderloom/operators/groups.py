"""Add per-group aggregates to each row, choosing the cheapest plan for the group's size.

Window functions need one shuffle for any number of aggregates, but process a whole group in one task.
``GroupSizes`` therefore counts rows per key first and handles oversized groups with partial aggregates
that are joined back. A transformation written against ``GroupStrategy`` works with both plans.
The remaining groups are repartitioned by key, with a partition count based on the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, is_true, alias_columns, named_struct
from orderloom.operators.joins import skew_join
from orderloom.operators.sequences import exclusive_prefix_totals
from orderloom.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.orderloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
TASK_ROWS_SETTING = "spark.orderloom.rowsPerTask"
DEFAULT_TASK_ROWS = 100_000

# Up to this many oversized keys are matched with an IN filter; beyond that, a join is used.
_MAX_LISTED_KEYS = 100


class GroupAggregate(NamedTuple):
    """An aggregate expression grouped by ``keys``. Null keys are treated as equal."""

    aggregate: Column
    keys: Sequence[ColumnOrName]


class GroupLookup(NamedTuple):
    """A lookup within each ``key``: rows may provide a ``value`` under a ``label`` and request ``wanted`` labels."""

    key: str
    row_id: str
    label: Column
    value: Column
    wanted: Column
    first: int


class GroupStrategy(Protocol):
    """An execution strategy for per-group operations. Grouping keys must include the ``GroupSizes`` key."""

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if this strategy may read it more than once."""

    def attach(self, rows: DataFrame, **columns: GroupAggregate) -> DataFrame:
        """Add each aggregate as a column."""

    def max_before(
        self,
        rows: DataFrame,
        key: str,
        position_col: str,
        value: Column,
        output_col: str,
    ) -> DataFrame:
        """Add the maximum value over the key's rows at lower positions. Key and position must not be null."""

    def collect_wanted(
        self, rows: DataFrame, lookup: GroupLookup, every: str, leading: str
    ) -> DataFrame:
        """Add two sorted arrays of the values that match each row's requested labels.

        Column ``every`` holds all matches; ``leading`` holds the first ``lookup.first`` per label by row ID.
        Both are null if nothing matches. Rows that request no labels add no cost, however many values exist.
        """


def _merge_arrays(arrays: Column) -> Column:
    values = F.flatten(arrays)
    return F.when(F.size(values) > 0, F.sort_array(values))


class WindowGroupStrategy:
    """Window-based strategy for groups that each fit in a single task."""

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows

    def attach(self, rows: DataFrame, **columns: GroupAggregate) -> DataFrame:
        # Sort once by the finer-grained keys; Spark would otherwise sort for a group and again for its subgroups.
        named_keys = [
            tuple(keys)
            for _, keys in columns.values()
            if all(isinstance(key, str) for key in keys)
        ]
        if subgroup_keys := [keys for keys in named_keys if keys[:-1] in named_keys]:
            rows = rows.sortWithinPartitions(*subgroup_keys[0])
        return rows.withColumns(
            {
                name: aggregate.over(Window.partitionBy(*keys))
                for name, (aggregate, keys) in columns.items()
            }
        )

    def max_before(
        self,
        rows: DataFrame,
        key: str,
        position_col: str,
        value: Column,
        output_col: str,
    ) -> DataFrame:
        window = Window.partitionBy(key).orderBy(F.col(position_col).cast("bigint"))
        return rows.withColumn(
            output_col,
            F.max(value).over(window.rangeBetween(Window.unboundedPreceding, -1)),
        )

    def collect_wanted(
        self, rows: DataFrame, lookup: GroupLookup, every: str, leading: str
    ) -> DataFrame:
        # Explode each row into a source row plus one request row per label. In each window, one role collects from
        # the other through a strictly preceding frame, which is empty for the role that does not need the array.
        requests = F.transform(
            F.array_distinct(lookup.wanted),
            lambda label: named_struct(_asks=F.lit(1), _label=label),
        )
        roles = F.array_prepend(
            F.coalesce(requests, F.array()),
            named_struct(_asks=F.lit(0), _label=lookup.label),
        )
        label_window, row_window = (
            Window.partitionBy(lookup.key, name) for name in ("_label", lookup.row_id)
        )
        source_frame = label_window.orderBy("_asks").rangeBetween(
            Window.unboundedPreceding, -1
        )
        request_frame = row_window.orderBy(F.desc("_asks")).rangeBetween(
            Window.unboundedPreceding, -1
        )
        is_source = (F.col("_asks") == 0) & F.col("_label").isNotNull()
        is_leading = is_source & (F.col("_place") <= lookup.first)
        source_values = {
            every: F.when(is_source, lookup.value),
            leading: F.when(is_leading, lookup.value),
        }
        return (
            rows.select("*", F.inline(roles))
            .withColumn(
                "_place",
                F.row_number().over(label_window.orderBy("_asks", lookup.row_id)),
            )
            .withColumns(
                {
                    name: F.collect_list(value).over(source_frame)
                    for name, value in source_values.items()
                }
            )
            .withColumns(
                {
                    name: F.collect_list(name).over(request_frame)
                    for name in source_values
                }
            )
            .filter(F.col("_asks") == 0)
            .withColumns({name: _merge_arrays(F.col(name)) for name in source_values})
            .drop("_asks", "_label", "_place")
        )


class JoinGroupStrategy:
    """Join-based strategy for groups of any size, using map-side aggregation and skew joins."""

    def prepare(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, "groups")

    def attach(self, rows: DataFrame, **columns: GroupAggregate) -> DataFrame:
        result = rows
        for name, (aggregate, keys) in columns.items():
            # Joining on a struct is null-safe, unlike joining on separate keys. The hash only speeds up sorting.
            join_keys = {"_hash": F.xxhash64(*keys), "_keys": F.struct(*keys)}
            per_group = rows.groupBy(*alias_columns(**join_keys)).agg(
                aggregate.alias(name)
            )
            result = self._join_back(
                result.withColumns(join_keys), per_group, list(join_keys)
            ).drop(*join_keys)
        return result

    def max_before(
        self,
        rows: DataFrame,
        key: str,
        position_col: str,
        value: Column,
        output_col: str,
    ) -> DataFrame:
        return self._join_back(
            rows,
            exclusive_prefix_totals(
                rows, [key], position_col, F.max, value, output_col
            ),
            [key, position_col],
        )

    def collect_wanted(
        self, rows: DataFrame, lookup: GroupLookup, every: str, leading: str
    ) -> DataFrame:
        label_keys = [lookup.key, "_label"]
        source_rows = rows.select(
            lookup.key,
            lookup.row_id,
            *alias_columns(_label=lookup.label, _value=lookup.value),
        )
        source_rows = source_rows.filter(F.col("_label").isNotNull())
        # Spark pushes the row number limit down into each task before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(*label_keys).orderBy(lookup.row_id)
        )
        leading_rows = source_rows.withColumn("_place", row_number).filter(
            F.col("_place") <= lookup.first
        )

        rows = rows.withColumn("_wish", F.sort_array(F.array_distinct(lookup.wanted)))
        requests = (
            rows.select(lookup.key, "_wish")
            .distinct()
            .withColumn("_label", F.explode("_wish"))
        )
        for name, values in {every: source_rows, leading: leading_rows}.items():
            per_request = (
                self._join_back(values, requests, label_keys)
                .dropna(subset="_wish")
                .groupBy(lookup.key, "_wish")
            )
            collected = per_request.agg(
                F.sort_array(F.collect_list("_value")).alias(name)
            )
            rows = self._join_back(rows, collected, [lookup.key, "_wish"])
        return rows.drop("_wish")

    @staticmethod
    def _join_back(rows: DataFrame, results: DataFrame, on: Sequence[str]) -> DataFrame:
        # Force a sort-merge join: switching to a broadcast after the shuffle would leave skewed partitions unsplit.
        return skew_join(rows, results.hint("merge"), on)


class GroupSizes:
    """Detect keys with too many rows for a single task. Counting scans only the key column."""

    def __init__(self, table: DataFrame, key: str) -> None:
        spark = table.sparkSession
        max_group_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        oversized_keys = (
            table.groupBy(key)
            .count()
            .filter(F.col("count") > max_group_rows)
            .select(key)
            .dropna()
        )
        self.key = key
        self._few = [row[key] for row in oversized_keys.take(_MAX_LISTED_KEYS + 1)]
        self._many = (
            materialize(oversized_keys, "oversized-keys")
            if len(self._few) > _MAX_LISTED_KEYS
            else None
        )
        self._tasks = ceil(
            table.count()
            / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        )

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to rows derived from the counted table. It must process each key independently.

        A join on the key inside ``transform`` shares its shuffle with the window functions.
        """
        if not self._few:
            return transform(self._dealt(rows), WindowGroupStrategy())
        if self._many is None:
            is_oversized = is_true(F.col(self.key).isin(self._few))
            regular = rows.filter(~is_oversized)
            oversized = rows.filter(is_oversized)
        else:
            regular, oversized = (
                skew_join(rows, self._many, self.key, how)
                for how in ("left_anti", "left_semi")
            )
        return transform(self._dealt(regular), WindowGroupStrategy()).unionByName(
            transform(oversized, JoinGroupStrategy())
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # AQE coalesces partitions by compressed size, ignoring how many window sorts follow.
        # It does not override an explicit partition count.
        if self._tasks <= 1:
            return rows.repartition(self.key)
        return rows.repartition(
            max(self._tasks, rows.sparkSession.sparkContext.defaultParallelism),
            self.key,
        )
