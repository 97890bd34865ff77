"""Helpers for reshaping and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def elements(
    rows: DataFrame, array_column: str, output_column: str, *keep_columns: ColumnOrName
) -> DataFrame:
    """Explode an array into one row per non-null element, returning ``keep_columns`` and ``output_column``."""
    return rows.select(
        *keep_columns, F.explode(array_column).alias(output_column)
    ).filter(F.col(output_column).isNotNull())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
