"""Tests for building, rebuilding and resuming builds of the persisted warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.marts.queries import orders_mart_null_safe
from orderloom.plans.storage import MARTS, StoredMarts
from orderloom.plans.views import PUBLIC_VIEWS
from orderloom.plans.warehouse import Warehouse
from orderloom.reports.queries import (
    bundle_sales_by_type,
    monthly_revenue_rollup,
    product_net_sales,
)
from orderloom.sources.raw import SourceError
from orderloom.sources.versions import VersionedTable
from orderloom.storefront.orders import summarize
from tests.support.comparison import (
    SPECIFICATIONS,
    assert_matches_sql,
    get_file_mtimes,
    values,
)

QUICK_MARTS = ["bundle_variants", "discount_info", "product_variants"]


def make_rules_with_code(code):
    return [{"id": 1, "discount_codes": [{"code": code}]}]


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warehouse"))
    Warehouse(spark, sample_dir, target).build()
    return Warehouse(spark, sample_dir, target)


@pytest.fixture
def stop_before_marking(monkeypatch):
    """Return a helper that runs a build and fails it after the given mart is written but before it is published."""

    def run_interrupted_build(warehouse, mart):
        original_publish = VersionedTable.publish

        def failing_publish(table, version):
            if table.path == warehouse.table(mart).path:
                raise OSError("stopped")
            original_publish(table, version)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(VersionedTable, "publish", failing_publish)
            warehouse.build(QUICK_MARTS)

    return run_interrupted_build


@pytest.mark.parametrize("mart", MARTS)
def test_stored_mart_matches_its_specification(built, sample_dir, mart):
    stored_df = built.read(mart).drop("bundle_properties")
    actual_df = (
        summarize(stored_df) if mart in ("orders", "processed_orders") else stored_df
    )
    assert assert_matches_sql(actual_df, SPECIFICATIONS[f"{mart}_mart"], sample_dir) > 0


def test_stored_marts_retain_detail_columns(built):
    assert {"bill_to_zip", "user_agent", "adjustment_cents", "pws"} <= set(
        built.read("processed_orders").columns
    )
    for mart in ("order_lines", "order_line_refunds"):
        kinds_df = (
            built.read(mart)
            .selectExpr("explode(bundle_properties.kind) AS kind")
            .distinct()
        )
        assert values(kinds_df, "kind") == ["box", "kit", "own"]


@pytest.mark.parametrize(
    "report", [monthly_revenue_rollup, product_net_sales, bundle_sales_by_type]
)
def test_reports_can_read_from_stored_marts_only(spark, built, sample_dir, report):
    result_df = report(spark, sample_dir, warehouse=str(Path(built.root).parent))
    assert all(built.root in path for path in result_df.inputFiles())
    assert_matches_sql(result_df, SPECIFICATIONS[report.__name__], sample_dir)


def test_report_rejects_unbuilt_warehouse(spark, sample_dir, tmp_path):
    with pytest.raises(SourceError, match="no finished mart"):
        monthly_revenue_rollup(spark, sample_dir, warehouse=str(tmp_path))


def test_registered_marts_are_queryable_from_catalog(spark, built):
    built.register(["refunds"])
    assert (
        spark.table("transaction_metrics.refunds").count()
        == built.read("refunds").count()
    )


def test_marts_can_be_partitioned_by_period(spark, awkward_dir, tmp_path):
    Warehouse(spark, awkward_dir, str(tmp_path), by_period=True).build(
        ["refunds", "discount_info"]
    )
    refunds_df = Warehouse(spark, awkward_dir, str(tmp_path)).read("refunds")
    assert all("/bonus_period=" in path for path in refunds_df.inputFiles())
    assert_matches_sql(refunds_df, SPECIFICATIONS["refunds_mart"], awkward_dir)


def test_empty_partitioned_mart_is_readable(spark, empty_dir, tmp_path):
    Warehouse(spark, empty_dir, str(tmp_path), by_period=True).write("refunds")
    assert (
        values(
            Warehouse(spark, empty_dir, str(tmp_path)).read("refunds"), "bonus_period"
        )
        == []
    )


def test_rebuild_replaces_previous_build(spark, sources, tmp_path):
    warehouse = Warehouse(spark, sources(), str(tmp_path / "target"))
    for code in ("OLD", "NEW"):
        sources(store_price_rules=[{"id": 1, "discount_codes": [{"code": code}]}])
        assert warehouse.build(["discount_info"]) == set()
        assert values(warehouse.read("discount_info"), "discount_code") == [code]


def test_mart_rewrite_does_not_read_its_own_output(spark, sources, tmp_path):
    source_dir = sources(
        store_price_rules=[{"id": 1, "discount_codes": [{"code": "SAVE"}]}]
    )
    warehouse = Warehouse(spark, source_dir, str(tmp_path / "target"))
    warehouse.write("discount_info")
    assert values(warehouse.write("discount_info"), "discount_code") == ["SAVE"]


def test_resume_reuses_published_marts_and_rebuilds_the_rest(
    spark, sample_dir, tmp_path, stop_before_marking
):
    stop_before_marking(Warehouse(spark, sample_dir, str(tmp_path)), "product_variants")
    restarted = Warehouse(spark, sample_dir, str(tmp_path))
    mtimes = {mart: get_file_mtimes(restarted.table(mart).path) for mart in QUICK_MARTS}

    reused = restarted.build(QUICK_MARTS, resume=True)

    assert reused == {"bundle_variants", "discount_info"}
    assert {
        mart
        for mart in QUICK_MARTS
        if get_file_mtimes(restarted.table(mart).path) == mtimes[mart]
    } == reused
    assert_matches_sql(
        restarted.read("product_variants"),
        SPECIFICATIONS["product_variants_mart"],
        sample_dir,
    )


def test_resume_does_not_reuse_marts_from_earlier_build(
    spark, sample_dir, tmp_path, stop_before_marking
):
    warehouse = Warehouse(spark, sample_dir, str(tmp_path))
    warehouse.build(QUICK_MARTS)
    stop_before_marking(warehouse, "discount_info")
    assert warehouse.build(QUICK_MARTS, resume=True) == {"bundle_variants"}


def test_resume_rejects_changed_options_or_sources(
    spark, sample_dir, empty_dir, tmp_path
):
    Warehouse(spark, empty_dir, str(tmp_path)).build(["discount_info"])
    mtimes = get_file_mtimes(tmp_path)
    for source_dir, options in (
        (empty_dir, {"ignore_null_references": True}),
        (sample_dir, {}),
    ):
        with pytest.raises(SourceError, match="cannot resume build 1"):
            Warehouse(spark, source_dir, str(tmp_path), **options).build(resume=True)
    assert get_file_mtimes(tmp_path) == mtimes


def test_readers_keep_consistent_snapshot_across_failed_and_later_builds(
    spark, sources, tmp_path
):
    class FailingWarehouse(Warehouse):
        def store(self, df, folder):
            super().store(df, folder)
            raise OSError("disk full")

    target = str(tmp_path / "target")
    Warehouse(
        spark, sources(store_price_rules=make_rules_with_code("OLD")), target
    ).build(["discount_info"])
    reader = StoredMarts(spark, target)
    source_dir = sources(store_price_rules=make_rules_with_code("NEW"))
    with pytest.raises(OSError, match="disk full"):
        FailingWarehouse(spark, source_dir, target).build(["discount_info"])
    snapshot_df = reader.read("discount_info")
    Warehouse(spark, source_dir, target).build(["discount_info"])
    assert values(snapshot_df, "discount_code") == ["OLD"]

    table = reader.table("discount_info")
    Path(table.folder(9)).mkdir()
    assert reader.obsolete_folders() == [table.folder(version) for version in (1, 2, 9)]
    assert reader.remove_obsolete() == reader.obsolete_folders() == [table.folder(9)]
    assert values(reader.read("discount_info"), "discount_code") == ["NEW"]


def test_partial_build_keeps_other_marts_published(spark, empty_dir, tmp_path):
    warehouse = Warehouse(spark, empty_dir, str(tmp_path), ignore_null_references=True)
    warehouse.build(["discount_info", "refunds"])
    warehouse.build(["refunds"])
    views = StoredMarts(spark, str(tmp_path)).views(empty_dir)
    assert (
        views.stored.keys() == {"discount_info", "refunds"}
        and views.ignore_null_references
    )


def test_null_safe_orders_are_written_to_separate_table(spark, built, empty_dir):
    mtimes = get_file_mtimes(built.table("orders").path)
    orders_mart_null_safe(spark, empty_dir, str(Path(built.root).parent))
    assert get_file_mtimes(built.table("orders").path) == mtimes
    assert built.table("orders", "orders_null_safe").current()


def test_new_session_opens_stored_marts_and_live_source_views(spark, sources, tmp_path):
    def make_refunds(count):
        return [
            {"id": refund_id, "order_id": 1, "kind": "refund"}
            for refund_id in range(count)
        ]

    Warehouse(
        spark, sources(store_transactions=make_refunds(1)), str(tmp_path / "target")
    ).build(["refunds"])
    sources(store_transactions=make_refunds(3))
    session = spark.newSession()
    assert StoredMarts(session, str(tmp_path / "target")).open() == [
        *PUBLIC_VIEWS,
        "refunds",
    ]
    assert session.sql(
        "SELECT (SELECT count(*) FROM refunds), count(*) FROM storefront_refunds"
    ).first() == (1, 3)


def test_generations_are_isolated(spark, sample_dir, tmp_path):
    current, v1 = (
        Warehouse(spark, sample_dir, str(tmp_path), generation)
        for generation in ("current", "v1")
    )
    current.build(["bundle_variants"])
    mtimes = get_file_mtimes(current.root)
    v1.build(["bundle_variants"])
    assert get_file_mtimes(current.root) == mtimes
    added_columns = set(current.read("bundle_variants").columns) - set(
        v1.read("bundle_variants").columns
    )
    assert added_columns == {"product_type"}


def test_missing_column_fails_build_before_any_write(spark, sources, tmp_path):
    refunds_path = Path(sources()) / "store_refunds.parquet"
    pq.write_table(pq.read_table(refunds_path).drop_columns("restock"), refunds_path)
    with pytest.raises(SourceError, match="store_refunds lacks restock"):
        Warehouse(spark, str(refunds_path.parent), str(tmp_path / "target")).build()
    assert not (tmp_path / "target").exists()


def test_build_error_lists_all_missing_tables(spark, tmp_path):
    with pytest.raises(
        SourceError, match="legacy_orders is missing.*store_price_rules is missing"
    ):
        Warehouse(spark, str(tmp_path), str(tmp_path / "target")).build()


def make_rules_synced_at(**times):
    return [
        {"id": n, "discount_codes": [{"code": code}], "synced_at": time}
        for n, (code, time) in enumerate(times.items())
    ]


def test_point_in_time_build_reads_sources_in_place(spark, sources, tmp_path):
    source_dir = sources(
        store_price_rules=make_rules_synced_at(
            EARLY="2023-03-31T23:59:59", LATE="2023-04-01"
        )
    )
    warehouse = Warehouse(
        spark, source_dir, str(tmp_path / "target"), synced_before="2023-04-01"
    )
    warehouse.build(["discount_info"])
    assert values(warehouse.read("discount_info"), "discount_code") == ["EARLY"]
    assert warehouse.latest_build().options == warehouse.options


def test_rebuild_refreshes_point_in_time_build(spark, sources, tmp_path):
    source_dir = sources(
        store_price_rules=make_rules_synced_at(EARLY="2024-06-30", LATE="2024-07-02")
    )
    as_of_warehouse = Warehouse(
        spark, source_dir, str(tmp_path / "target"), synced_before="2024-07-01"
    )
    as_of_warehouse.build(["discount_info"])
    snapshot_df = as_of_warehouse.read("discount_info")
    Warehouse(spark, source_dir, str(tmp_path / "target")).build(["discount_info"])
    assert values(snapshot_df, "discount_code") == ["EARLY"]
    assert values(as_of_warehouse.read("discount_info"), "discount_code") == [
        "EARLY",
        "LATE",
    ]


def test_wide_tables_dictionary_encode_only_low_cardinality_columns(
    spark, sources, tmp_path
):
    orders = [
        {"id": n, "user_agent": f"browser {n % 500}", "financial_status": "paid"}
        for n in range(4000)
    ]
    warehouse = Warehouse(spark, sources(store_orders=orders), str(tmp_path / "target"))
    warehouse.store(
        warehouse.options.views(spark, "current").orders.coalesce(1),
        str(tmp_path / "stored"),
    )
    [parquet_file] = map(pq.ParquetFile, (tmp_path / "stored").glob("part-*.parquet"))
    columns = parquet_file.metadata.row_group(0).to_dict()["columns"]
    dictionary_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert (
        "financial_status" in dictionary_encoded
        and "user_agent" not in dictionary_encoded
    )
    assert sorted(parquet_file.read()["user_agent"].to_pylist()) == sorted(
        order["user_agent"] for order in orders
    )
