"""Catalog products and bundles by SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import built_once, alias_columns
from orderloom.functions.money import cents, coalesce_zero

PRODUCT = "Product"
BUNDLE = "Bundle"

# Fields of ``entry`` that classify a product and do not apply to bundles.
PRODUCT_ATTRIBUTES = (
    "category_id",
    "category_name",
    "sub_category_id",
    "sub_category_name",
    "seasonality",
    "collection",
    "style_id",
    "style",
    "length_id",
    "length",
    "shape_id",
    "shape",
    "design",
    "volume_id",
    "volume",
)


@built_once
def is_sellable_type() -> Column:
    """Check whether ``skuable_type`` is a product or a bundle."""
    return F.col("skuable_type").isin(PRODUCT, BUNDLE)


@built_once
def _is_listed() -> Column:
    return is_sellable_type() & F.col("entry").isNotNull()


@built_once
def _fields_for_type(skuable_type: str, *fields: str) -> tuple[Column, ...]:
    entry = F.when(F.col("skuable_type") == skuable_type, F.col("entry"))
    return tuple(entry[field].alias(field) for field in fields)


def list_products(catalog_skus: DataFrame) -> DataFrame:
    """Return one row per SKU whose product or bundle still exists, using a common schema for both."""
    return catalog_skus.filter(_is_listed()).select(
        "sku",
        F.col("skuable_id").alias("catalog_id"),
        "skuable_type",
        F.col("entry.name").alias("title"),
        *_fields_for_type(PRODUCT, *PRODUCT_ATTRIBUTES),
        "entry.status_id",
        *_fields_for_type(PRODUCT, "status"),
        "entry.price",
        "entry.pv",
        *_fields_for_type(PRODUCT, "component", "finish"),
        *_fields_for_type(BUNDLE, "bundle_value"),
    )


def price_list(catalog_skus: DataFrame) -> DataFrame:
    """Return one row per SKU with its type and list price, plus its ids and name if its entry still exists.

    A missing product or bundle price defaults to 0, so it is allocated no share of a kit's price.
    """
    return catalog_skus.select(
        "sku",
        "skuable_type",
        *alias_columns(
            sku_id=F.when(_is_listed(), F.col("sku_id")),
            catalog_id=F.when(_is_listed(), F.col("skuable_id")),
            catalog_name=F.when(_is_listed(), F.col("entry.name")),
            list_price_cents=F.when(
                is_sellable_type(), coalesce_zero(cents("entry.price"))
            ),
        ),
    )
