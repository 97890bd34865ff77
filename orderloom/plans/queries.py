"""Entry points for full warehouse builds from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write all twelve current marts and return each one's row count and control total."""
    warehouse = Warehouse(spark, source_dir, target)
    warehouse.build()
    return warehouse.control_totals()


def warehouse_build_v1(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write all twelve v1 marts alongside the current ones and return their control totals."""
    warehouse = Warehouse(spark, source_dir, target, generation="v1")
    warehouse.build()
    return warehouse.control_totals().drop("schema_name")
