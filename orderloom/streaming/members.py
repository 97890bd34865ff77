"""Streaming jobs on customer metafields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.storefront.metafields import CUSTOMER_KEYS, filter_by_owner_type
from orderloom.streaming.job import StreamJob


class MemberAttributes(StreamJob):
    """Maintains each customer's latest member id, sponsor and status.

    The latest value is the maximum by update time and id, so duplicate and out-of-order rows do not affect it.
    """

    name = "member_attributes"
    sources = ("store_metafields",)
    keys = ("customer_id",)

    def changes(self, metafields: DataFrame) -> DataFrame:
        versioned_value = F.struct("updated_at", "id", "meta_value")

        def get_latest_value(key: str) -> Column:
            return F.max(F.when(F.col("meta_key") == key, versioned_value))[
                "meta_value"
            ]

        latest_values = [
            get_latest_value(key).alias(name) for name, key in CUSTOMER_KEYS.items()
        ]
        return (
            filter_by_owner_type(metafields, "customer", CUSTOMER_KEYS)
            .groupBy(F.col("owner_id").alias("customer_id"))
            .agg(*latest_values, F.max("updated_at").alias("updated_at"))
        )
