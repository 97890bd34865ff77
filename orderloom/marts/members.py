"""Members: storefront customers enriched with the legacy member record they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.text import parse_id
from orderloom.operators.joins import clear_output_partitioning
from orderloom.storefront.metafields import CUSTOMER_KEYS


def unify_members(customers: DataFrame, legacy_members: DataFrame) -> DataFrame:
    """Return one row per staged customer, using the legacy sponsor and status where the storefront value is null.

    A non-numeric storefront sponsor yields null rather than falling back to the legacy value, which may be stale.
    """
    legacy_records = legacy_members.select(
        F.col("member_id").alias("record_id"),
        "member_name",
        *alias_columns(
            legacy_email="email_address",
            legacy_sponsor_id="sponsor_id",
            legacy_status="member_status",
        ),
    )
    sponsor_id = F.when(F.col("sponsor_ref").isNull(), F.col("legacy_sponsor_id"))
    profile_columns = [
        name
        for name in customers.columns
        if name not in ("customer_id", *CUSTOMER_KEYS)
    ]
    # Avoid null-key skew: fall back to customer_id so rows without a member id are spread across partitions.
    join_condition = (
        F.coalesce("member_id", "customer_id") == F.col("record_id")
    ) & F.col("member_id").isNotNull()
    keyed_customers = customers.withColumn("member_id", parse_id("member_ref"))
    return keyed_customers.join(
        clear_output_partitioning(legacy_records), join_condition, "left"
    ).select(
        "customer_id",
        "member_id",
        sponsor_id.otherwise(parse_id("sponsor_ref")).alias("sponsor_id"),
        F.coalesce("member_status", "legacy_status").alias("member_status"),
        "member_name",
        "legacy_email",
        *profile_columns,
    )
