"""The two order systems, and the ``source`` column that identifies each row's system in shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.joins import clear_output_partitioning, shuffle_join

STOREFRONT = "storefront"
LEGACY = "legacy"

# The systems assign order ids independently, so orders need a composite key.
ORDER_KEY = ("source", "order_id")


def union_systems(storefront: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union the rows of both systems by column name, adding a ``source`` column."""
    dfs_by_source = {STOREFRONT: storefront, LEGACY: legacy}
    return union_all(
        df.select(F.lit(source).alias("source"), "*")
        for source, df in dfs_by_source.items()
    )


def union_systems_in_separate_tasks(
    storefront: DataFrame, legacy: DataFrame
) -> DataFrame:
    """Like ``union_systems``, but compute each system in separate tasks.

    Spark would otherwise merge co-partitioned inputs, and a single task would run the sorts of both.
    """
    return union_systems(
        clear_output_partitioning(storefront), clear_output_partitioning(legacy)
    )


def filter_by_system(df: DataFrame, source: str) -> DataFrame:
    """Filter to one system and drop the ``source`` column. Spark then prunes the other system from the plan."""
    return df.filter(F.col("source") == source).drop("source")


def join_orders(
    df: DataFrame, orders: DataFrame, source: str, *order_columns: str
) -> DataFrame:
    """Inner-join one system's rows to a shared orders table, adding the given order columns.

    Uses a shuffle join: Spark underestimates a narrow projection of the wide table and would broadcast millions of rows.
    """
    return shuffle_join(
        df,
        filter_by_system(orders, source).select("order_id", *order_columns),
        "order_id",
        "inner",
    )
