"""Sales performance reports for price rules and selling parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns, named_struct
from orderloom.functions.dates import epoch_micros
from orderloom.functions.money import total
from orderloom.functions.text import ascii_lower
from orderloom.marts.discounts import discount_info, redeemed_codes
from orderloom.operators.frames import union_all
from orderloom.operators.joins import skew_join
from orderloom.operators.sequences import exclusive_prefix_totals
from orderloom.storefront.order_notes import ABSENT
from orderloom.storefront.payments import is_not_test
from orderloom.systems import STOREFRONT, filter_by_system

# 2 ** 32 microseconds is a little over an hour.
_TIMELINE_SEGMENT_BITS = 32


def _with_effective_rule(redemptions: DataFrame, rule_codes: DataFrame) -> DataFrame:
    """Add the effective ``rule`` to each redemption of a code in ``rule_codes``.

    This is the most recently started rule at redemption time, or the earliest rule if none had started.
    Rules and redemptions are unioned into one timeline per code and the latest rule is forward-filled,
    which avoids a many-to-many join for heavily used codes that belong to many rules.
    """
    code = ascii_lower("discount_code")
    rule_id = F.col("price_rule_id")
    rules = rule_codes.select(
        *alias_columns(
            code=code,
            # Subtract one microsecond so that a redemption at exactly starts_at sorts after the rule.
            moment=epoch_micros("starts_at") - 1,
            rule=F.struct("price_rule_id", "starts_at", "ends_at"),
            latest_first=named_struct(
                starts_at="starts_at", lowest_id=F.bitwise_not(rule_id)
            ),
            earliest_first=F.struct("starts_at", rule_id),
        )
    )
    redemption_events = redemptions.withColumns(
        {"code": code, "moment": epoch_micros("created_at")}
    )
    timeline = union_all([rules, redemption_events.select("code", "moment")])
    ranked_rule = F.when(F.col("rule").isNotNull(), F.struct("latest_first", "rule"))
    latest_rules = exclusive_prefix_totals(
        timeline,
        ["code"],
        "moment",
        F.max,
        ranked_rule,
        "started",
        _TIMELINE_SEGMENT_BITS,
    )
    first_rules = rules.groupBy("code").agg(
        F.min_by("rule", "earliest_first").alias("first_rule")
    )
    matched_redemptions = skew_join(redemption_events, first_rules, "code", "inner")
    return skew_join(matched_redemptions, latest_rules, ["code", "moment"]).withColumn(
        "rule", F.coalesce("started.rule", "first_rule")
    )


def price_rule_performance(
    store_price_rules: DataFrame, order_amounts: DataFrame
) -> DataFrame:
    """Aggregate usage, discount cost and revenue per price rule over non-test orders from ``with_amounts``.

    Code matching is case-insensitive. An order counts once per rule, even if it used several of the rule's codes.
    """
    redemptions = redeemed_codes(
        order_amounts.filter(is_not_test()), "customer_id", "created_at", "net_cents"
    )
    redeemed_at = F.col("created_at")
    is_outside_rule_dates = (redeemed_at < F.col("rule.starts_at")) | (
        redeemed_at > F.col("rule.ends_at")
    )
    rule_metrics = (
        _with_effective_rule(redemptions, discount_info(store_price_rules))
        .groupBy("rule.price_rule_id", "order_id", "customer_id", "net_cents")
        .agg(
            *alias_columns(
                uses=F.count("*"),
                discount_cents=F.sum("discount_cents"),
                outside=F.count_if(is_outside_rule_dates),
            )
        )
        .groupBy("price_rule_id")
        .agg(
            *alias_columns(
                use_count=F.sum("uses"),
                discount_cents=F.sum("discount_cents"),
                outside_dates=F.sum("outside"),
                order_count=F.count("*"),
                customer_count=F.count_distinct("customer_id"),
                net_cents=F.sum("net_cents"),
            )
        )
    )
    all_rules = store_price_rules.select(F.col("id").alias("price_rule_id"))
    return all_rules.join(rule_metrics, "price_rule_id", "left").fillna(0)


def party_totals(orders: DataFrame) -> DataFrame:
    """Aggregate sales and guest counts per storefront party, with the most frequent host on its orders."""
    party_orders = filter_by_system(orders, STOREFRONT).filter(
        ~F.col("party_id").isin(ABSENT, "")
    )
    hosts = (
        party_orders.filter(~F.col("host_id").isin(ABSENT, ""))
        .groupBy("party_id", "host_id")
        .count()
        .groupBy("party_id")
        .agg(F.min_by("host_id", F.struct(-F.col("count"), "host_id")).alias("host_id"))
    )
    metrics = {
        "order_count": F.count("*"),
        "guest_count": F.count_distinct("customer_id"),
        "reward_orders": F.count_if("redeemed_pop_up"),
        "net_cents": total("net_cents"),
        "pv_cents": total("pv_cents"),
        "first_order_at": F.min("created_at"),
        "last_order_at": F.max("created_at"),
    }
    parties = party_orders.groupBy("party_id").agg(*alias_columns(**metrics))
    return parties.join(hosts, "party_id", "left").select(
        "party_id", "host_id", *metrics
    )
