"""Storefront customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import built_once
from orderloom.functions.text import first_capture
from orderloom.sources.raw import exclude_deleted
from orderloom.storefront import metafields


@built_once
def _extract_tag_value(label: str) -> Column:
    """Extract the maximum string following ``label:`` across tags. ``site:`` also matches ``partner_site:``."""
    pattern = rf'(?i){label}:\s*([^"]*)'
    return F.array_max(
        F.transform("tags", lambda tag: first_capture(tag, pattern))
    ).alias(label)


def stage_customers(
    store_customers: DataFrame, store_metafields: DataFrame
) -> DataFrame:
    """Stage non-deleted customers, flattening their member ids, status, site tags and first default address."""
    attributes = metafields.pivot(
        store_metafields, "customer", metafields.CUSTOMER_KEYS
    )
    default_address = F.get(
        F.filter("addresses", lambda address: address["is_default"]), 0
    )
    return (
        exclude_deleted(store_customers)
        .withColumn("address", default_address)
        .join(attributes, "id", "left")
        .select(
            F.col("id").alias("customer_id"),
            *metafields.CUSTOMER_KEYS,
            "email",
            "first_name",
            "last_name",
            _extract_tag_value("site"),
            _extract_tag_value("partner_site"),
            "note",
            "phone",
            "verified_email",
            F.lower("consent_state").alias("consent_state"),
            F.lower("consent_opt_in_level").alias("consent_opt_in_level"),
            "consent_updated_at",
            "address.address_1",
            "address.address_2",
            "address.city",
            F.col("address.province_code").alias("state"),
            "address.country_code",
            "address.zip",
            "address.latitude",
            "address.longitude",
            "created_at",
            "updated_at",
            "metafield",
        )
    )
