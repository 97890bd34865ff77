"""Reports on member purchasing over time, across the legacy and storefront systems.

Orders are heavily skewed toward one house account, so no window partition here holds all of a member's orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.dates import month_index
from orderloom.functions.money import total
from orderloom.operators.sequences import collapse_runs, with_descending_rank
from orderloom.sources.scratch import materialize
from orderloom.systems import LEGACY, ORDER_KEY, STOREFRONT, filter_by_system

_SUBSCRIPTION_TAGS = ["Subscription_First_Order", "Subscription_Recurring_Order"]


def period_volumes(orders: DataFrame, legacy_volumes: DataFrame) -> DataFrame:
    """Aggregate order count, qualifying volume and net sales per member and bonus period.

    The orders table has no volume for legacy orders; ``legacy.orders.compute_net_volumes`` supplies it.
    """
    group_keys = ["member_id", "bonus_period"]
    member_orders = orders.dropna(subset=group_keys).select(
        *ORDER_KEY, *group_keys, "pv_cents", "net_cents"
    )
    legacy_orders = (
        filter_by_system(member_orders, LEGACY)
        .drop("pv_cents")
        .join(legacy_volumes, "order_id")
    )
    return (
        filter_by_system(member_orders, STOREFRONT)
        .unionByName(legacy_orders.withColumnRenamed("net_pv_cents", "pv_cents"))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                pv_cents=total("pv_cents"),
                net_cents=total("net_cents"),
            )
        )
    )


def cohort_retention(volumes: DataFrame) -> DataFrame:
    """Compute monthly member retention for cohorts defined by first-purchase month.

    ``volumes`` comes from ``period_volumes``, so each member's window partition has at most one row per month.
    """
    months_since = month_index("bonus_period") - month_index("cohort_period")
    # Every member is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_period"))
    return (
        volumes.withColumn(
            "cohort_period", F.min("bonus_period").over(Window.partitionBy("member_id"))
        )
        .groupBy("cohort_period", months_since.alias("months_since"))
        .agg(*alias_columns(active_members=F.count("*"), net_cents=total("net_cents")))
        .select(
            "cohort_period",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_members",
            "net_cents",
        )
        .withColumn("retention", F.col("active_members") / F.col("cohort_size"))
    )


def lifetime_values(orders: DataFrame) -> DataFrame:
    """Compute each member's lifetime order metrics, with their rank and decile by net sales."""
    metrics = {
        "legacy_orders": F.count_if(F.col("source") == LEGACY),
        "storefront_orders": F.count_if(F.col("source") == STOREFRONT),
        "first_order_at": F.min("created_at"),
        "last_order_at": F.max("created_at"),
        "refund_cents": total("refund_cents"),
        "net_cents": total("net_cents"),
    }
    member_totals = (
        orders.dropna(subset=["member_id"])
        .groupBy("member_id")
        .agg(*alias_columns(**metrics))
    )
    member_totals = materialize(member_totals, "lifetime-values")
    decile = F.ceil(F.col("value_rank") * 10 / member_totals.agg(F.count("*")).scalar())
    return with_descending_rank(member_totals, "net_cents", "value_rank").select(
        "member_id", *metrics, "value_rank", decile.cast("int").alias("value_decile")
    )


def status_spells(orders: DataFrame) -> DataFrame:
    """Collapse each member's consecutive orders with the same member status into validity intervals."""
    statuses = orders.select(
        *ORDER_KEY, "member_id", "member_status", "created_at"
    ).dropna()
    return collapse_runs(
        statuses, "member_id", "created_at", ORDER_KEY, "member_status"
    ).withColumnsRenamed(
        {
            "run_number": "spell_number",
            "started_at": "valid_from",
            "next_started_at": "valid_to",
            "row_count": "order_count",
        }
    )


def subscription_runs(orders: DataFrame) -> DataFrame:
    """Find each storefront customer's runs of consecutive months with a subscription order.

    A run has lapsed if it ended more than a month before the latest subscription order across all customers.
    """
    is_subscription = F.arrays_overlap("order_tags", F.lit(_SUBSCRIPTION_TAGS))
    subscription_orders = filter_by_system(orders, STOREFRONT).filter(
        is_subscription & F.col("customer_id").isNotNull()
    )
    latest_month = subscription_orders.agg(F.max(month_index("bonus_period"))).scalar()
    # Gaps and islands: the month index minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("bonus_period")
    )
    return (
        subscription_orders.groupBy("customer_id", "bonus_period")
        .agg(*alias_columns(order_count=F.count("*"), net_cents=F.sum("net_cents")))
        .withColumn("run", month_index("bonus_period") - row_number)
        .groupBy("customer_id", "run")
        .agg(
            *alias_columns(
                first_period=F.min("bonus_period"),
                last_period=F.max("bonus_period"),
                month_count=F.count("*").cast("int"),
                order_count=total("order_count"),
                net_cents=total("net_cents"),
            )
        )
        .withColumn("lapsed", latest_month - month_index("last_period") > 1)
        .drop("run")
    )
