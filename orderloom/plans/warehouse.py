"""Write the marts of one generation. Builds are resumable and do not affect concurrent readers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.plans.period_refresh import PERIOD, write_periods
from orderloom.plans.storage import MARTS, BuildManifest, BuildOptions, StoredMarts
from orderloom.plans.views import Views
from orderloom.session import wide_rows
from orderloom.sources import scratch
from orderloom.sources.raw import SourceError
from orderloom.sources.versions import Version

# Marts depend only on earlier layers, so those within a layer can be written concurrently.
_LAYERS = (
    ("bundle_variants", "members", "refunds", "discount_info"),
    ("product_variants", "orders"),
    (
        "order_lines",
        "order_line_refunds",
        "processed_orders",
        "order_discounts",
        "reward_credits",
    ),
    ("bundle_purchases",),
)

# Most columns in the wide order tables are names, addresses, tokens and timestamps, which are slow to
# dictionary-encode. A small dictionary page size restricts dictionary encoding to low-cardinality columns.
_WIDE_TABLE_COLUMNS = 64
_WIDE_TABLE_OPTIONS = {"parquet.dictionary.page.size": "2048"}


class Warehouse(StoredMarts):
    """Builds the marts from a source directory. ``options`` are passed through to ``BuildOptions``.

    Without a ``target``, marts are written to a scratch directory that lasts for the application's lifetime. Each
    mart is staged as a new version and published once complete, so a failed write leaves the last good version intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target: str | None = None,
        generation: str = "current",
        **options: bool | str | None,
    ) -> None:
        super().__init__(
            spark, target or scratch.new_folder(spark, "warehouse"), generation
        )
        self.options = BuildOptions(str(source_dir), **options)

    def write(self, mart: str, stored_as: str | None = None) -> DataFrame:
        """Compute one mart directly from the sources, publish it, and return the stored table."""
        table = self.table(mart, stored_as)
        version = table.stage(
            self.options.views(self.spark, self.generation).in_full(mart), self.store
        )
        table.publish(version)
        return table.read(version)

    def build(self, marts: Collection[str] = MARTS, resume: bool = False) -> set[str]:
        """Validate the sources, then write the given marts in dependency order. Other marts are left unchanged.

        With ``resume``, continue the latest build, which must have used the same options, and reuse the marts
        it already completed. Return the names of the reused marts.
        """
        if unknown := set(marts) - set(MARTS):
            raise ValueError(f"unknown marts: {', '.join(sorted(unknown))}")
        views = self.options.views(self.spark, self.generation, validate=True)
        previous = self.latest_build() if resume else None
        if previous and previous.options != self.options:
            raise SourceError(
                f"cannot resume build {previous.number}, which had {previous.options}, with {self.options}"
            )
        manifest = previous or self.note_build(self.options)
        reused = self._finished_by(manifest) if previous else {}

        def build_mart(mart: str) -> None:
            table = self.table(mart)
            if not (version := reused.get(mart)):
                version = table.stage(views.in_full(mart), self.store, manifest.number)
                table.publish(version)
            views.use_stored(mart, table.read(version))

        with wide_rows(self.spark):
            for layer in _LAYERS:
                run_concurrently(
                    self.spark,
                    build_mart,
                    [mart for mart in layer if mart in marts or mart in reused],
                )
        return set(reused)

    def store(self, df: DataFrame, path: str) -> None:
        """Write one version of a mart to ``path`` as Parquet."""
        if self.options.by_period and PERIOD in df.columns:
            if not write_periods(df, path).isEmpty():
                return
            # An empty partitioned write produces no data files, so write an empty one for SQL schema inference.
            df = df.limit(0)
        options = _WIDE_TABLE_OPTIONS if len(df.columns) > _WIDE_TABLE_COLUMNS else {}
        df.write.mode("append").options(**options).parquet(path)

    def _finished_by(self, manifest: BuildManifest) -> dict[str, Version]:
        versions = {mart: self.table(mart).current() for mart in MARTS}
        return {
            mart: version
            for mart, version in versions.items()
            if version and version.build == manifest.number
        }


def open_views(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> Views:
    """Return views over ``source_dir``, reusing the stored marts in the ``warehouse`` build target if given."""
    return (
        StoredMarts(spark, warehouse).views(source_dir)
        if warehouse
        else Views.read(spark, source_dir)
    )
