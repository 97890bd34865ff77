"""Incrementally update the stored orders table by recomputing only orders affected by newly arrived rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.legacy.orders import sale_number
from orderloom.marts import migration
from orderloom.marts.orders import unify_orders
from orderloom.operators.frames import union_all
from orderloom.operators.joins import skew_join
from orderloom.plans.views import Views
from orderloom.sources.raw import filter_by_arrival_time
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import DELETED, KeyedTable
from orderloom.storefront import metafields
from orderloom.storefront.orders import order_headers, refunded_lines, with_order_id
from orderloom.systems import (
    LEGACY,
    ORDER_KEY,
    STOREFRONT,
    union_systems,
    filter_by_system,
)

Tables = Mapping[str, DataFrame]

SOURCE_TABLES = (
    "legacy_orders",
    "legacy_members",
    "store_orders",
    "store_order_lines",
    "store_transactions",
    "store_refunds",
    "store_customers",
    "store_metafields",
)

_TICK = timedelta(microseconds=1)


def _ids(rows: DataFrame, column: str, alias: str = "order_id") -> DataFrame:
    return rows.select(F.col(column).alias(alias))


def _affected_storefront_orders(batch: Tables, sources: Tables) -> DataFrame:
    customer_fields = metafields.filter_by_owner_type(
        batch["store_metafields"], "customer", metafields.CUSTOMER_KEYS
    )
    customer_ids = _ids(batch["store_customers"], "id", "customer_id").union(
        customer_fields.select("owner_id")
    )
    return union_all(
        [
            _ids(batch["store_orders"], "id"),
            _ids(batch["store_order_lines"], "order_id"),
            _ids(batch["store_transactions"], "order_id"),
            _ids(batch["store_refunds"], "order_id"),
            _ids(
                with_order_id(
                    refunded_lines(batch["store_refunds"]), sources["store_order_lines"]
                ),
                "order_id",
            ),
            _ids(batch["store_metafields"], "owner_id"),
            _ids(
                skew_join(
                    sources["store_orders"],
                    customer_ids.distinct(),
                    "customer_id",
                    "left_semi",
                ),
                "id",
            ),
        ]
    )


def _affected_legacy_orders(
    batch: Tables, sources: Tables, ignore_null_references: bool
) -> DataFrame:
    new_headers = order_headers(batch["store_orders"])
    affected_ids = [
        _ids(batch["legacy_orders"], "order_number"),
        _ids(batch["legacy_orders"], "original_order"),
        _ids(migration.find_migrated_orders(new_headers), "order_id"),
    ]
    if not ignore_null_references:
        all_order_ids = _ids(sources["legacy_orders"], "order_number")
        affected_ids.append(
            all_order_ids.filter(migration.any_reference_is_null(new_headers))
        )
    return union_all(affected_ids)


def _prune_sources(affected_keys: DataFrame, sources: Tables) -> Tables:
    """Return the sources with the large tables filtered to the rows needed to recompute the affected orders."""

    def filter_by_ids(table: str, column: str, ids: DataFrame) -> DataFrame:
        return skew_join(sources[table], ids.toDF(column), column, "left_semi")

    storefront_ids = filter_by_system(affected_keys, STOREFRONT)
    store_orders = filter_by_ids("store_orders", "id", storefront_ids)
    owner_ids = storefront_ids.union(store_orders.select("customer_id").distinct())
    legacy_orders = sources["legacy_orders"].withColumn("order_id", sale_number())
    return {
        **sources,
        "legacy_orders": skew_join(
            legacy_orders,
            filter_by_system(affected_keys, LEGACY),
            "order_id",
            "left_semi",
        ),
        "store_orders": store_orders,
        "store_order_lines": filter_by_ids(
            "store_order_lines", "order_id", storefront_ids
        ),
        "store_transactions": filter_by_ids(
            "store_transactions", "order_id", storefront_ids
        ),
        "store_metafields": filter_by_ids("store_metafields", "owner_id", owner_ids),
    }


class IncrementalOrders:
    """Maintain the full orders mart at ``path``. After each ``apply``, it matches a rebuild over all rows so far.

    The batch ID encodes the arrival-time high-water mark, so the data and the watermark are committed
    atomically. Storefront notes that reference legacy copies are stored in a side table, so a refresh parses
    only those notes and new ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, ignore_null_references: bool = False
    ) -> None:
        self.table = KeyedTable(spark, path, ORDER_KEY)
        self.ignore_null_references = ignore_null_references
        self._notes = KeyedTable(spark, f"{path}/notes", ["order_id"])

    @property
    def applied_until(self) -> datetime | None:
        """The exclusive arrival-time watermark of the applied rows, or ``None`` before the first batch."""
        last_batch = self.table.last_batch
        return None if last_batch is None else datetime.min + last_batch * _TICK

    def apply(self, raw: Tables, until: datetime | None = None) -> bool:
        """Merge rows that arrived before ``until`` (default: all rows). Return ``False`` if already applied."""
        since = self.applied_until
        until = until or _exclusive_arrival_bound(raw)
        if since is not None and until <= since:
            return False
        sources, batch = (
            filter_by_arrival_time(raw, SOURCE_TABLES, start, until)
            for start in (None, since)
        )
        batch_id = (until - datetime.min) // _TICK
        self._notes.write(
            migration.filter_migration_headers(order_headers(batch["store_orders"])),
            batch_id,
        )
        if since is None:
            changes = Views(sources, self.ignore_null_references).orders
        else:
            notes = self._notes.read().filter(
                F.col("synced_at") < timestamp_literal(until)
            )
            changes = self._changes(batch, sources, notes)
        self.table.write(changes, batch_id)
        return True

    def compact(self) -> None:
        """Compact the stored batches into a snapshot."""
        self._notes.compact()
        self.table.compact()

    def _changes(self, batch: Tables, sources: Tables, notes: DataFrame) -> DataFrame:
        """Return a tombstone for every affected order, plus an upsert for each one that belongs in the mart."""
        affected_keys = union_systems(
            _affected_storefront_orders(batch, sources),
            _affected_legacy_orders(batch, sources, self.ignore_null_references),
        )
        affected_keys = materialize(affected_keys.dropna().distinct(), "touched-orders")
        views = Views(_prune_sources(affected_keys, sources))
        # Even an unaffected storefront order may reference an affected legacy order as its copy.
        sales = migration.exclude_migrated_orders(
            views.legacy_sales, notes, self.ignore_null_references
        )
        upserts = unify_orders(views.storefront_orders, sales).withColumn(
            DELETED, F.lit(False)
        )
        return union_all([upserts, affected_keys.withColumn(DELETED, F.lit(True))])


def _exclusive_arrival_bound(raw: Tables) -> datetime:
    arrival_times = union_all(raw[name].select("synced_at") for name in SOURCE_TABLES)
    return (arrival_times.agg(F.max("synced_at")).first()[0] or datetime.min) + _TICK
