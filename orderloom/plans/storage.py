"""Access the stored marts and build manifests in a target directory, given only its path."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.functions.money import FRACTIONAL_CENTS_SUM, total
from orderloom.operators.frames import union_all
from orderloom.plans.views import GENERATIONS, PUBLIC_VIEWS, Views
from orderloom.sources import files
from orderloom.sources.flat import FlatTables
from orderloom.sources.order_documents import read_loaded_orders
from orderloom.sources.raw import RawTables, SourceError, filter_by_arrival_time
from orderloom.sources.versions import Version, VersionedTable
from orderloom.systems import ORDER_KEY


class Mart(NamedTuple):
    """A mart's catalog schema, the column summed for its control total, and its primary key, if any."""

    schema: str
    control_column: str | None = None
    key: tuple[str, ...] = ()


MARTS = {
    "bundle_variants": Mart("bundles"),
    "bundle_purchases": Mart("bundles", "pre_tax_cents"),
    "members": Mart("members", key=("customer_id",)),
    "orders": Mart("orders", "net_cents", ORDER_KEY),
    "processed_orders": Mart("orders", "net_cents", ORDER_KEY),
    "order_lines": Mart("orders", "pre_tax_cents", ("source", "order_line_id")),
    "order_line_refunds": Mart("orders", "pre_tax_refund_cents"),
    "order_discounts": Mart("orders", "discount_cents"),
    "discount_info": Mart("orders", "value_cents"),
    "product_variants": Mart("products"),
    "refunds": Mart("transaction_metrics", "refund_cents"),
    "reward_credits": Mart("transaction_metrics", "credit_cents"),
}
_RENAMED_CONTROL_COLUMNS = {("v1", "reward_credits"): "credit_amount"}


@dataclass(frozen=True)
class BuildOptions:
    """The input locations and all other settings that determine a build's output.

    ``flat_sources`` means that arrays are stored as child tables (see ``sources.flat``). ``loaded_orders`` is a
    ``load_documents`` target to read in place of ``store_orders``. For ``ignore_null_references`` see
    ``migration.exclude_migrated_orders``. ``by_period`` partitions marts by bonus period where they have one,
    which costs a shuffle but enables partition pruning. ``synced_before``, an ISO date or timestamp, gives a
    point-in-time build that reads only the rows that arrived before then.
    """

    source_dir: str
    flat_sources: bool = False
    loaded_orders: str | None = None
    ignore_null_references: bool = False
    by_period: bool = False
    synced_before: str | None = None

    def views(
        self, spark: SparkSession, generation: str, validate: bool = False
    ) -> Views:
        """Create new views over the current source files. With ``validate``, fail if any input is missing."""
        raw = (FlatTables if self.flat_sources else RawTables)(spark, self.source_dir)
        if validate:
            raw.validate(but="store_orders" if self.loaded_orders else None)
        overrides = (
            {"store_orders": read_loaded_orders(spark, self.loaded_orders)}
            if self.loaded_orders
            else {}
        )
        tables = ChainMap(overrides, raw)
        if self.synced_before:
            tables = filter_by_arrival_time(
                tables, raw, None, datetime.fromisoformat(self.synced_before)
            )
        return GENERATIONS[generation](tables, self.ignore_null_references)


class BuildManifest(NamedTuple):
    """Metadata written at the start of a build."""

    number: int
    options: BuildOptions
    offered_views: list[str]


class StoredMarts:
    """The marts of one generation, stored as versioned tables in ``<target>/<generation>/<schema>/<mart>``."""

    def __init__(
        self, spark: SparkSession, target: str, generation: str = "current"
    ) -> None:
        self.spark = spark
        self.generation = generation
        self.root = f"{target}/{generation}"

    def table(self, mart: str, table_name: str | None = None) -> VersionedTable:
        """Return a mart's versioned table, or the variant stored under ``table_name``."""
        return VersionedTable(
            self.spark, f"{self.root}/{MARTS[mart].schema}/{table_name or mart}"
        )

    def read(self, mart: str) -> DataFrame:
        """Read the latest complete version of a mart. Later builds do not change or invalidate this snapshot."""
        return self.table(mart).read(self._current(mart))

    def latest_build(self) -> BuildManifest | None:
        """Return the manifest of the most recently started build, if any."""
        if not (
            build_numbers := files.list_entry_numbers(
                self.spark, f"{self.root}/_builds"
            )
        ):
            return None
        payload = files.read_json(
            self.spark, f"{self.root}/_builds/{build_numbers[-1]}"
        )
        return BuildManifest(
            build_numbers[-1],
            BuildOptions(**payload["options"]),
            payload["offered_views"],
        )

    def note_build(self, options: BuildOptions) -> BuildManifest:
        """Assign the next build number and write a manifest with the build's options and public views."""
        latest = self.latest_build()
        manifest = BuildManifest(
            latest.number + 1 if latest else 1, options, list(PUBLIC_VIEWS)
        )
        payload = {"options": asdict(options), "offered_views": manifest.offered_views}
        files.write_json(self.spark, f"{self.root}/_builds/{manifest.number}", payload)
        return manifest

    def views(self, source_dir: str) -> Views:
        """Return views that read the stored marts and compute the rest using the latest build's options."""
        views = replace(self._required_build().options, source_dir=source_dir).views(
            self.spark, self.generation
        )
        for mart, df in self._finished().items():
            views.use_stored(mart, df)
        if missing := sorted(MARTS.keys() - views.stored):
            logging.getLogger(__name__).warning(
                "never built in %s, so computed if needed: %s", self.root, missing
            )
        return views

    def open(self) -> list[str]:
        """Register the stored marts and the latest build's public views as temp views, and return their names.

        The public views are not materialized. They are computed from the source files present at call time.
        """
        manifest = self._required_build()
        views = manifest.options.views(self.spark, self.generation)
        temp_views = {
            name: PUBLIC_VIEWS[name](views) for name in manifest.offered_views
        } | self._finished()
        for name, df in temp_views.items():
            df.createOrReplaceTempView(name)
        return list(temp_views)

    def register(self, marts: Collection[str] = MARTS) -> None:
        """Register the current versions as ``<schema>.<mart>`` catalog views; v1 uses ``<schema>_v1``."""
        suffix = "" if self.generation == "current" else f"_{self.generation}"
        for mart in marts:
            schema = MARTS[mart].schema + suffix
            location = (
                self.table(mart).folder(self._current(mart).number).replace("`", "``")
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{mart} AS SELECT * FROM parquet.`{location}`"
            )

    def control_totals(self, marts: Collection[str] = MARTS) -> DataFrame:
        """Return the row count and control total of each stored mart, for reconciling builds."""
        return union_all(self._control_total(mart) for mart in marts)

    def obsolete_folders(self) -> list[str]:
        """List superseded and incomplete versions, safe to delete once no build or earlier reader is running."""
        return [path for mart in MARTS for path in self.table(mart).obsolete_folders()]

    def remove_obsolete(self) -> list[str]:
        """Delete the ``obsolete_folders`` written by this run, and return those written by other runs."""
        return [
            path
            for path in self.obsolete_folders()
            if not files.remove_if_owned(self.spark, path)
        ]

    def _control_total(self, mart: str) -> DataFrame:
        column = _RENAMED_CONTROL_COLUMNS.get(
            (self.generation, mart), MARTS[mart].control_column
        )
        amount = F.col(column) if column else F.lit(0)
        return self.read(mart).agg(
            *alias_columns(
                table_name=F.lit(mart),
                schema_name=F.lit(MARTS[mart].schema),
                row_count=F.count("*"),
                control_cents=total(amount).cast(FRACTIONAL_CENTS_SUM),
            )
        )

    def _current(self, mart: str) -> Version:
        if not (version := self.table(mart).current()):
            raise SourceError(f"no finished mart {mart} in {self.root}")
        return version

    def _finished(self) -> dict[str, DataFrame]:
        versions = {mart: self.table(mart).current() for mart in MARTS}
        return {
            mart: self.table(mart).read(version)
            for mart, version in versions.items()
            if version
        }

    def _required_build(self) -> BuildManifest:
        if not (manifest := self.latest_build()):
            raise SourceError(
                f"no finished mart in {self.root}: nothing was built there"
            )
        return manifest
