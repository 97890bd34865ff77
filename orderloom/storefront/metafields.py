"""Metafields: key/value rows that extend a customer, order or product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps output column names to metafield keys.
CUSTOMER_KEYS = {
    "member_ref": "LegacyID",
    "sponsor_ref": "MentorID",
    "member_status": "distributor_status",
}
PRODUCT_KEYS = {
    "catalog_ref": "catalog_id",
    "sub_category_name": "product_sub_category",
}


def filter_by_owner_type(
    metafields: DataFrame, owner_type: str, keys: Mapping[str, str]
) -> DataFrame:
    """Filter metafields by key and owner type. Only all-lowercase or all-uppercase owner types match."""
    matches_owner_type = F.col("owner_resource").isin(
        owner_type.lower(), owner_type.upper()
    )
    return metafields.filter(
        matches_owner_type & F.col("meta_key").isin(*keys.values())
    )


def pivot(metafields: DataFrame, owner_type: str, keys: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per owner ``id`` and one column per key. Duplicates resolve to the lexicographic maximum."""
    agg_exprs = (
        F.max(F.when(F.col("meta_key") == key, F.col("meta_value"))).alias(name)
        for name, key in keys.items()
    )
    return (
        filter_by_owner_type(metafields, owner_type, keys)
        .groupBy(F.col("owner_id").alias("id"))
        .agg(*agg_exprs)
    )
