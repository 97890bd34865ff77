"""The dependency graph of all staging, intermediate and mart DataFrames over one set of raw tables.

Each view is built on first access and remains a lazy plan, so a job reads only the tables it needs.
The only exception is kit and box price allocation, which eagerly counts the lines per order (see ``GroupSizes``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property
from operator import attrgetter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.catalog import products as catalog
from orderloom.catalog import variants
from orderloom.legacy import kits
from orderloom.legacy import lines as legacy_lines
from orderloom.legacy import orders as legacy_orders
from orderloom.legacy.members import stage_members
from orderloom.marts import (
    bundles,
    discounts,
    members,
    migration,
    orders,
    refunds,
    rewards,
)
from orderloom.operators.groups import GroupStrategy, GroupSizes
from orderloom.operators.joins import broadcast_if_small, shuffle_unless_small
from orderloom.sources.raw import RawTables
from orderloom.storefront import lines as storefront_lines
from orderloom.storefront import loyalty_boxes, payments
from orderloom.storefront import orders as storefront_orders
from orderloom.storefront.customers import stage_customers
from orderloom.storefront.discounts import with_discount_applications
from orderloom.storefront.products import explode_variants, stage_products
from orderloom.systems import union_systems


class Views:
    """The views of the current generation.

    ``raw`` maps table names to DataFrames. For ``ignore_null_references`` see ``migration.exclude_migrated_orders``.
    """

    generation = "current"

    def __init__(
        self, raw: Mapping[str, DataFrame], ignore_null_references: bool = False
    ) -> None:
        self.raw = raw
        self.ignore_null_references = ignore_null_references
        self.stored: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, ignore_null_references: bool = False
    ) -> Self:
        """Create views over the raw tables in ``source_dir``."""
        return cls(RawTables(spark, source_dir), ignore_null_references)

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Replace view ``name`` with a stored table for all views built after this call."""
        self.stored[name] = df
        setattr(self, name, df)

    def in_full(self, mart: str) -> DataFrame:
        """Return a mart with a plan optimized for jobs that use all of its columns, such as writing it."""
        if mart not in ("orders", "processed_orders") or "orders" in self.stored:
            return getattr(self, mart)
        # Other marts need only a few order columns, so leave the shared views unchanged.
        full_views = type(self)(self.raw, self.ignore_null_references)
        full_views.storefront_orders = self._conform_orders(in_one_join=True)
        return getattr(full_views, mart)

    # Catalog

    @cached_property
    def catalog_products(self) -> DataFrame:
        return catalog.list_products(self.raw["catalog_skus"])

    @cached_property
    def price_list(self) -> DataFrame:
        return catalog.price_list(self.raw["catalog_skus"])

    # Legacy system

    @cached_property
    def legacy_members(self) -> DataFrame:
        return stage_members(self.raw["legacy_members"])

    @cached_property
    def legacy_orders(self) -> DataFrame:
        return legacy_orders.stage_orders(self.raw["legacy_orders"])

    @cached_property
    def legacy_sales(self) -> DataFrame:
        return legacy_orders.conform_sales(self.legacy_orders)

    @cached_property
    def uncopied_legacy_sales(self) -> DataFrame:
        return migration.exclude_migrated_orders(
            self.legacy_sales, self.order_headers, self.ignore_null_references
        )

    @cached_property
    def legacy_refunds(self) -> DataFrame:
        return legacy_orders.get_paid_refunds(self.legacy_orders)

    @cached_property
    def legacy_lines(self) -> DataFrame:
        return legacy_lines.enrich_lines(
            self.raw["legacy_order_lines"], self.price_list
        )

    @cached_property
    def legacy_lines_with_orders(self) -> DataFrame:
        return legacy_lines.join_orders(self.legacy_lines, self.legacy_orders)

    @cached_property
    def _legacy_order_sizes(self) -> GroupSizes:
        return GroupSizes(
            self.raw["legacy_order_lines"].withColumnRenamed(
                "order_number", "order_id"
            ),
            "order_id",
        )

    def _by_legacy_order(
        self,
        is_refund: bool | None,
        func: Callable[[DataFrame, GroupStrategy], DataFrame],
    ) -> DataFrame:
        predicate = (
            F.col("is_refund").isNotNull()
            if is_refund is None
            else F.col("is_refund") == is_refund
        )
        if is_refund:
            # Refunds are a small fraction of the lines, so filter before repartitioning.
            return self._legacy_order_sizes.apply(
                self.legacy_lines_with_orders.filter(predicate), func
            )

        def join_orders_and_apply(
            lines: DataFrame, strategy: GroupStrategy
        ) -> DataFrame:
            headers = shuffle_unless_small(self.legacy_orders)
            return func(
                legacy_lines.join_orders(lines, headers).filter(predicate), strategy
            )

        return self._legacy_order_sizes.apply(self.legacy_lines, join_orders_and_apply)

    def lines_with_kits(self, is_refund: bool | None = None) -> DataFrame:
        """Return legacy refund lines, sale lines, or both (the default), with their kits identified."""
        return self._by_legacy_order(is_refund, kits.find_kits)

    def lines_with_kit_prices(self, is_refund: bool | None = None) -> DataFrame:
        """Return ``lines_with_kits`` with each kit's price allocated across its components."""
        return self._by_legacy_order(is_refund, kits.allocate)

    @cached_property
    def kit_allocation(self) -> DataFrame:
        return kits.build_allocation_table(
            self.lines_with_kit_prices(is_refund=False), "head_line_id"
        )

    @cached_property
    def refund_kit_allocation(self) -> DataFrame:
        return kits.build_allocation_table(
            self.lines_with_kit_prices(is_refund=True),
            "original_order",
            "quantity_returned",
        )

    @cached_property
    def legacy_sold_lines(self) -> DataFrame:
        return legacy_lines.conform_sold_lines(
            self.lines_with_kit_prices(is_refund=False)
        )

    @cached_property
    def legacy_refunded_lines(self) -> DataFrame:
        return legacy_lines.conform_refunded_lines(
            self.lines_with_kit_prices(is_refund=True)
        )

    # Storefront

    @cached_property
    def storefront_products(self) -> DataFrame:
        return stage_products(self.raw["store_products"], self.raw["store_metafields"])

    @cached_property
    def _storefront_variants(self) -> DataFrame:
        return explode_variants(self.storefront_products)

    @cached_property
    def storefront_customers(self) -> DataFrame:
        return stage_customers(
            self.raw["store_customers"], self.raw["store_metafields"]
        )

    @cached_property
    def order_headers(self) -> DataFrame:
        return storefront_orders.order_headers(self.raw["store_orders"])

    @cached_property
    def real_order_headers(self) -> DataFrame:
        return self.order_headers.filter(payments.is_not_test())

    @cached_property
    def order_amounts(self) -> DataFrame:
        return storefront_orders.with_amounts(
            self.order_headers,
            self.raw["store_order_lines"],
            self.raw["store_transactions"],
        )

    def _conform_orders(self, in_one_join: bool) -> DataFrame:
        return storefront_orders.conform_orders(
            self.order_headers,
            self.raw["store_order_lines"],
            self.raw["store_transactions"],
            self.raw["store_refunds"],
            self.raw["store_metafields"],
            self.members,
            in_one_join,
        )

    @cached_property
    def storefront_orders(self) -> DataFrame:
        return self._conform_orders(in_one_join=False)

    @cached_property
    def storefront_refunds(self) -> DataFrame:
        return payments.paid_refunds(
            self.raw["store_transactions"], self.raw["store_refunds"]
        )

    @cached_property
    def redeemed_codes(self) -> DataFrame:
        return discounts.redeemed_codes(self.order_headers)

    @cached_property
    def storefront_lines(self) -> DataFrame:
        return storefront_lines.stage_lines(self.raw["store_order_lines"])

    @cached_property
    def sku_purchases(self) -> DataFrame:
        return storefront_lines.sku_purchases(
            self.storefront_lines, self.real_order_headers
        )

    @cached_property
    def variant_index(self) -> DataFrame:
        index = variants.index_variants(self.product_variants, self.bundle_variants)
        return broadcast_if_small(index, bounded_by=self.raw["store_products"])

    @cached_property
    def classified_lines(self) -> DataFrame:
        return storefront_lines.classify_lines(
            self.storefront_lines, self.variant_index
        )

    @cached_property
    def _storefront_order_sizes(self) -> GroupSizes:
        return GroupSizes(self.raw["store_order_lines"], "order_id")

    @cached_property
    def lines_with_terms(self) -> DataFrame:
        return with_discount_applications(
            self.storefront_lines, self.raw["store_orders"]
        )

    def _find_boxes(self, lines: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return loyalty_boxes.find_boxes(
            with_discount_applications(
                lines, shuffle_unless_small(self.raw["store_orders"])
            ),
            strategy,
        )

    @cached_property
    def lines_with_boxes(self) -> DataFrame:
        return self._storefront_order_sizes.apply(
            self.storefront_lines, self._find_boxes
        )

    def _with_box_prices(self, staged_lines: DataFrame) -> DataFrame:
        def allocate_prices(lines: DataFrame, strategy: GroupStrategy) -> DataFrame:
            classified_lines = storefront_lines.classify_lines(
                self._find_boxes(lines, strategy), self.variant_index
            )
            return loyalty_boxes.allocate_box_prices(classified_lines, strategy)

        return self._storefront_order_sizes.apply(staged_lines, allocate_prices)

    @cached_property
    def lines_with_box_prices(self) -> DataFrame:
        return self._with_box_prices(self.storefront_lines)

    @cached_property
    def storefront_sold_lines(self) -> DataFrame:
        return storefront_lines.conform_sold_lines(self.lines_with_box_prices)

    @cached_property
    def briefly_boxed_lines(self) -> DataFrame:
        """``storefront_sold_lines`` with each line's boxes truncated to those needed to distinguish purchases."""
        return storefront_lines.conform_sold_lines(
            self.lines_with_box_prices.withColumn("boxes", F.col("first_boxes"))
        )

    @cached_property
    def storefront_refunded_lines(self) -> DataFrame:
        lines = storefront_lines.filter_to_refunded_orders(
            self.storefront_lines, self.raw["store_refunds"]
        )
        sold_lines = storefront_lines.conform_sold_lines(self._with_box_prices(lines))
        return storefront_lines.conform_refunded_lines(
            self.raw["store_refunds"], sold_lines
        )

    # Rewards

    @cached_property
    def rewardable_orders(self) -> DataFrame:
        """Orders whose credits and gift cards are included in rewards. Both generations use the same filter."""
        return orders.filter_processed(self.orders).filter(payments.is_not_test())

    @cached_property
    def legacy_credits(self) -> DataFrame:
        return rewards.legacy_credits(self.legacy_lines, self.rewardable_orders)

    @cached_property
    def pop_up_credits(self) -> DataFrame:
        return rewards.pop_up_credits(self.redeemed_codes, self.rewardable_orders)

    @cached_property
    def gift_card_uses(self) -> DataFrame:
        return rewards.gift_card_uses(
            self.raw["store_transactions"], self.rewardable_orders
        )

    # Marts

    @cached_property
    def bundle_variants(self) -> DataFrame:
        return variants.bundle_variants(
            self._storefront_variants, self.catalog_products
        )

    @cached_property
    def product_variants(self) -> DataFrame:
        return variants.product_variants(
            self._storefront_variants, self.catalog_products, self.bundle_variants
        )

    @cached_property
    def members(self) -> DataFrame:
        return members.unify_members(self.storefront_customers, self.legacy_members)

    @cached_property
    def orders(self) -> DataFrame:
        return orders.unify_orders(self.storefront_orders, self.uncopied_legacy_sales)

    @cached_property
    def processed_orders(self) -> DataFrame:
        return orders.filter_processed(self.orders)

    @cached_property
    def order_lines(self) -> DataFrame:
        return orders.unify_lines(
            self.storefront_sold_lines, self.legacy_sold_lines, self.orders
        )

    @cached_property
    def sold_lines(self) -> DataFrame:
        """A superset of the rows in ``order_lines``, for jobs that join to orders anyway."""
        if "order_lines" in self.stored:
            return self.order_lines
        return union_systems(self.briefly_boxed_lines, self.legacy_sold_lines)

    @cached_property
    def refunds(self) -> DataFrame:
        return refunds.unify_refunds(self.storefront_refunds, self.legacy_refunds)

    @cached_property
    def order_line_refunds(self) -> DataFrame:
        return refunds.unify_refunded_lines(
            self.storefront_refunded_lines, self.legacy_refunded_lines
        )

    @cached_property
    def refunded_lines(self) -> DataFrame:
        """``order_line_refunds`` for jobs that don't need storefront bundle columns; avoids recomputing box prices."""
        if "order_line_refunds" in self.stored:
            return self.order_line_refunds
        unbundled = self.classified_lines.withColumns(
            {"bundle_line_id": F.lit(None), "bundle_properties": F.lit(None)}
        )
        storefront_line_refunds = storefront_lines.conform_refunded_lines(
            self.raw["store_refunds"], unbundled
        )
        return refunds.unify_refunded_lines(
            storefront_line_refunds, self.legacy_refunded_lines
        )

    @cached_property
    def discount_info(self) -> DataFrame:
        return discounts.discount_info(self.raw["store_price_rules"])

    @cached_property
    def order_discounts(self) -> DataFrame:
        return discounts.unify_discounts(
            self.redeemed_codes, self.legacy_lines, self.orders
        )

    @cached_property
    def reward_credits(self) -> DataFrame:
        return rewards.unify_rewards(
            self.redeemed_codes, self.orders, self.legacy_credits
        )

    @cached_property
    def bundle_purchases(self) -> DataFrame:
        return bundles.unify_purchases(self.sold_lines, self.orders)


class V1Views(Views):
    """The previous generation of marts, kept for reports that still depend on it.

    Marts that are not overridden here use the inherited logic, with these overrides as inputs.
    """

    generation = "v1"

    @cached_property
    def bundle_variants(self) -> DataFrame:
        return super().bundle_variants.drop("product_type")

    @cached_property
    def members(self) -> DataFrame:
        return super().members.drop("phone")

    @cached_property
    def orders(self) -> DataFrame:
        return orders.unify_orders_v1(
            self.storefront_orders, self.uncopied_legacy_sales
        )

    @cached_property
    def processed_orders(self) -> DataFrame:
        return orders.filter_processed_v1(self.orders)

    @cached_property
    def order_lines(self) -> DataFrame:
        return super().order_lines.drop("member_status")

    @cached_property
    def reward_credits(self) -> DataFrame:
        return rewards.unify_rewards_v1(self.gift_card_uses, self.legacy_credits)


GENERATIONS = {views_cls.generation: views_cls for views_cls in (Views, V1Views)}

# Staging and intermediate views exposed to analysts, keyed by SQL view name.
PUBLIC_VIEWS: dict[str, Callable[[Views], DataFrame]] = {
    "catalog_products": attrgetter("catalog_products"),
    "legacy_members_staged": attrgetter("legacy_members"),
    "legacy_orders_staged": attrgetter("legacy_orders"),
    "legacy_lines_staged": lambda views: views.legacy_lines_with_orders.select(
        *legacy_lines.STAGED_COLUMNS
    ),
    "legacy_sale_refund_pairs": lambda views: legacy_orders.join_sales_with_refunds(
        views.legacy_orders
    ),
    "legacy_refunds": attrgetter("legacy_refunds"),
    "legacy_kit_allocation": attrgetter("kit_allocation"),
    "legacy_refund_kit_allocation": attrgetter("refund_kit_allocation"),
    "legacy_orders_conformed": attrgetter("legacy_sales"),
    "legacy_lines_conformed": attrgetter("legacy_sold_lines"),
    "legacy_line_refunds": attrgetter("legacy_refunded_lines"),
    "legacy_reward_credits": attrgetter("legacy_credits"),
    "storefront_products": attrgetter("storefront_products"),
    "storefront_customers": attrgetter("storefront_customers"),
    "storefront_refunds": attrgetter("storefront_refunds"),
    "storefront_lines_conformed": attrgetter("storefront_sold_lines"),
    "storefront_line_refunds": attrgetter("storefront_refunded_lines"),
    "storefront_orders_conformed": attrgetter("storefront_orders"),
    "storefront_reward_credits": attrgetter("pop_up_credits"),
    "gift_card_uses": attrgetter("gift_card_uses"),
}


def publish(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one of ``PUBLIC_VIEWS`` over ``source_dir``, register it as a temp view, and return it."""
    df = PUBLIC_VIEWS[name](Views.read(spark, source_dir))
    df.createOrReplaceTempView(name)
    return df
