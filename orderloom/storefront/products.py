"""Storefront products and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions import alias_columns
from orderloom.operators.frames import elements
from orderloom.sources.raw import exclude_deleted
from orderloom.storefront import metafields


def stage_products(store_products: DataFrame, store_metafields: DataFrame) -> DataFrame:
    """Return non-deleted products with the catalog id and sub-category from their metafields, as raw strings."""
    attributes = metafields.pivot(store_metafields, "product", metafields.PRODUCT_KEYS)
    return (
        exclude_deleted(store_products)
        .join(attributes, "id", "left")
        .select(
            *alias_columns(product_id="id", product_title="title"),
            "product_type",
            "status",
            "created_at",
            "updated_at",
            "published_at",
            *metafields.PRODUCT_KEYS,
            "tags",
            "variants",
        )
    )


def explode_variants(products: DataFrame) -> DataFrame:
    """Explode staged products into one row per variant, keeping the product-level columns."""
    product_columns = (
        "product_id",
        "product_title",
        "product_type",
        "catalog_ref",
        "tags",
    )
    return elements(products, "variants", "variant", *product_columns).select(
        *product_columns,
        *alias_columns(
            variant_id="variant.id", variant_title="variant.title", sku="variant.sku"
        ),
    )
