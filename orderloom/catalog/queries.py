"""Catalog views built from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.views import publish


def catalog_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return catalog products and bundles by SKU, using a common schema."""
    return publish(spark, source_dir, "catalog_products")
