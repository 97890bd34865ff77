"""Join storefront variants to the catalog on SKU and classify them as bundles or standalone products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.catalog.products import BUNDLE, PRODUCT, PRODUCT_ATTRIBUTES
from orderloom.functions import built_once
from orderloom.functions.text import parse_id
from orderloom.operators.frames import union_all
from orderloom.systems import LEGACY, STOREFRONT

# Storefront product tags that identify bundles, bundle types (in order of precedence) and free gifts.
LOYALTY_BOX = "LoyaltyBox"
_BUNDLE_TAGS = ("Bundle", LOYALTY_BOX)
_BUNDLE_TYPE_TAGS = (LOYALTY_BOX, "Bundle_Fixed", "Bundle_Custom")
_GIFT_TAG = "bogos-gift"


@built_once
def _first_tag(*tags: str) -> Column:
    return F.coalesce(*(F.when(F.array_contains("tags", tag), tag) for tag in tags))


def bundle_variants(variants: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Return bundles found in the storefront, the catalog or both. The catalog id and title take precedence."""
    tagged_variants = variants.filter(_first_tag(*_BUNDLE_TAGS).isNotNull())
    catalog_entries = catalog_products.select(
        "sku", "catalog_id", "skuable_type", "title"
    )
    type_tag = _first_tag(*_BUNDLE_TYPE_TAGS)
    return (
        tagged_variants.join(catalog_entries, "sku", "full")
        .filter(type_tag.isNotNull() | (F.col("skuable_type") == BUNDLE))
        .select(
            F.coalesce("catalog_id", parse_id("catalog_ref")).alias("catalog_id"),
            "product_id",
            "variant_id",
            "sku",
            F.coalesce("title", "product_title").alias("bundle_title"),
            "product_title",
            "variant_title",
            "product_type",
            F.coalesce(type_tag, F.lit(BUNDLE)).alias("bundle_type"),
            F.when(F.col("catalog_id").isNotNull(), LEGACY)
            .otherwise(STOREFRONT)
            .alias("bundle_source"),
        )
    )


def product_variants(
    variants: DataFrame, catalog_products: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Left join catalog products to non-bundle storefront variants; unmatched products appear once.

    A free gift keeps its storefront title to distinguish it from the paid version of the same product.
    """
    standalone_variants = variants.join(bundles, "product_id", "left_anti")
    gift_tag = _first_tag(_GIFT_TAG)
    title = F.when(gift_tag.isNull(), F.col("title"))
    return (
        catalog_products.filter(F.col("skuable_type") == PRODUCT)
        .join(standalone_variants, "sku", "left")
        .withColumn("category_name", F.coalesce("category_name", "product_type"))
        .select(
            "catalog_id",
            "product_id",
            "variant_id",
            "sku",
            F.coalesce(title, "product_title").alias("product_title"),
            "variant_title",
            gift_tag.alias("product_tag"),
            *PRODUCT_ATTRIBUTES,
            "status_id",
            "status",
            "price",
            "pv",
            "component",
        )
    )


def index_variants(products: DataFrame, bundles: DataFrame) -> DataFrame:
    """Combine both variant tables into a lookup keyed by SKU and variant id, to classify order lines in one join.

    ``listings`` maps the id of each product that offers the variant to its type and catalog id.
    """
    key_columns = ["sku", "variant_id"]
    common_columns = [*key_columns, "product_id", "catalog_id"]
    all_variants = union_all(
        [
            products.select(
                *common_columns, "product_tag", F.lit(PRODUCT).alias("skuable_type")
            ),
            bundles.select(
                *common_columns, "bundle_type", F.lit(BUNDLE).alias("skuable_type")
            ),
        ]
    )
    listing = F.struct("product_id", F.struct("skuable_type", "catalog_id"))
    return (
        all_variants.filter(F.col("variant_id").isNotNull())
        .groupBy(*key_columns)
        .agg(
            F.max("bundle_type").alias("bundle_type"),
            F.max("product_tag").alias("product_tag"),
            F.map_from_entries(F.collect_set(listing)).alias("listings"),
        )
    )
