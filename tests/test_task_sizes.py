"""Check that pricing bounds the number of order lines per task, regardless of input size or compression ratio."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins
from orderloom.operators.groups import TASK_ROWS_SETTING
from orderloom.plans.views import PUBLIC_VIEWS, V1Views, Views
from orderloom.plans.warehouse import Warehouse
from orderloom.reports.queries import bundle_sales_by_type
from orderloom.session import session_settings
from tests.support.comparison import physical_plan, values
from tests.support.rows import write_sources

ORDERS, LINES, TASK_ROWS = 1000, 2000, 100


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("many-lines"),
        store_orders=[{"id": n} for n in range(ORDERS)],
        store_order_lines=[
            {"id": n, "order_id": n % ORDERS, "sku": "A"} for n in range(LINES)
        ],
        legacy_orders=[{"order_number": n} for n in range(ORDERS)],
        legacy_order_lines=[
            {"id": n, "order_number": n % ORDERS, "order_line": n, "item_code": "A"}
            for n in range(LINES)
        ],
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(
        spark,
        {
            TASK_ROWS_SETTING: str(TASK_ROWS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def underestimated_tables(spark, monkeypatch):
    """Simulate tables that exceed the broadcast file size limit but that Spark would auto-broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        yield


def assert_partitioned_by_line_count(df, systems=1):
    partition_counts = re.findall(
        r"hashpartitioning\(order_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(df),
    )
    assert len(partition_counts) == systems and all(
        int(count) >= LINES / TASK_ROWS for count in partition_counts
    )


def assert_bounded_partition_sizes(sizes, total=LINES):
    assert sum(sizes) == total and max(sizes) < 2 * TASK_ROWS


def rows_per_task(df):
    return [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]


def assert_one_system_per_task(df):
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.collect_set("source"), F.max(F.hash("*")))
        .collect()
    )
    assert {tuple(row[1]) for row in partition_stats} == {("storefront",), ("legacy",)}


def assert_orders_are_shuffled(spark, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        join_strategies = re.findall(
            r"(\w+Join) \[order_id#\w+\], \[order_id#\w+\], Inner", physical_plan(job())
        )
    assert join_strategies.count("SortMergeJoin") >= 2


def rows_per_file_and_system(output_dir):
    tables = (
        pq.read_table(path, columns=["source"])
        for path in Path(output_dir).rglob("part-*.parquet")
    )
    return [
        count
        for table in tables
        for count in Counter(table["source"].to_pylist()).values()
    ]


@pytest.mark.parametrize(
    "name", ["legacy_kit_allocation", "legacy_line_refunds", "storefront_line_refunds"]
)
def test_public_view_partitions_scale_with_line_count(spark, source_dir, name):
    assert_partitioned_by_line_count(PUBLIC_VIEWS[name](Views.read(spark, source_dir)))


def test_storefront_sold_lines_have_bounded_partition_sizes(spark, source_dir):
    assert_bounded_partition_sizes(
        rows_per_task(Views.read(spark, source_dir).storefront_sold_lines)
    )


def test_legacy_sold_lines_have_bounded_partition_sizes(spark, source_dir):
    assert_bounded_partition_sizes(
        rows_per_task(Views.read(spark, source_dir).legacy_sold_lines)
    )


def test_build_writes_order_lines_with_bounded_partition_sizes(
    spark, source_dir, tmp_path
):
    Warehouse(spark, source_dir, str(tmp_path)).build(["order_lines"])
    assert_bounded_partition_sizes(rows_per_file_and_system(tmp_path), total=2 * LINES)


def test_v1_order_line_partitions_scale_with_line_count(spark, source_dir):
    assert_partitioned_by_line_count(
        V1Views.read(spark, source_dir).order_lines, systems=2
    )


def test_bundle_sales_partitions_scale_with_line_count(spark, source_dir):
    assert_partitioned_by_line_count(bundle_sales_by_type(spark, source_dir), systems=2)


def test_bundle_purchase_partitions_scale_with_line_count(spark, source_dir):
    assert_partitioned_by_line_count(
        Views.read(spark, source_dir).bundle_purchases, systems=2
    )


def test_v1_bundle_purchase_partitions_scale_with_line_count(spark, source_dir):
    assert_partitioned_by_line_count(
        V1Views.read(spark, source_dir).bundle_purchases, systems=2
    )


def test_v1_build_writes_order_lines_with_bounded_partition_sizes(
    spark, source_dir, tmp_path
):
    Warehouse(spark, source_dir, str(tmp_path), "v1").build(["order_lines"])
    assert_bounded_partition_sizes(rows_per_file_and_system(tmp_path), total=2 * LINES)


def test_order_line_partitions_scale_with_line_count(spark, source_dir):
    assert_partitioned_by_line_count(
        Views.read(spark, source_dir).order_lines, systems=2
    )


@pytest.mark.parametrize("generation", [V1Views, Views])
def test_order_lines_have_one_source_system_per_partition(
    spark, source_dir, generation
):
    assert_one_system_per_task(generation.read(spark, source_dir).order_lines)


@pytest.mark.parametrize("generation", ["v1", "current"])
def test_build_writes_order_lines_with_one_source_system_per_task(
    spark, source_dir, tmp_path, generation
):
    Warehouse(spark, source_dir, str(tmp_path), generation).build(["order_lines"])
    assert_bounded_partition_sizes(
        [pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")],
        total=2 * LINES,
    )


@pytest.mark.parametrize("generation", [V1Views, Views])
def test_bundle_purchases_have_one_source_system_per_partition(
    spark, sources, generation
):
    custom_bundle_properties = [{"value": "Gift set"}, {"value": "$10"}]
    order_ids = range(2 * TASK_ROWS)
    source_dir = sources(
        catalog_skus=[{"sku": "KIT", "skuable_type": "Bundle"}],
        store_orders=[{"id": n} for n in order_ids],
        store_order_lines=[
            {"id": n, "order_id": n, "sku": "A", "properties": custom_bundle_properties}
            for n in order_ids
        ],
        legacy_orders=[{"order_number": n} for n in order_ids],
        legacy_order_lines=[
            {"id": n, "order_number": n, "order_line": 1, "item_code": "KIT"}
            for n in order_ids
        ],
    )
    assert_one_system_per_task(generation.read(spark, source_dir).bundle_purchases)


def test_v1_order_lines_use_sort_merge_join_with_orders(spark, source_dir):
    assert_orders_are_shuffled(
        spark, lambda: V1Views.read(spark, source_dir).order_lines
    )


@pytest.mark.usefixtures("underestimated_tables")
def test_box_pricing_does_not_broadcast_large_orders_table(spark, source_dir):
    assert "BroadcastHashJoin [order_id" not in physical_plan(
        Views.read(spark, source_dir).storefront_sold_lines
    )


@pytest.mark.usefixtures("underestimated_tables")
def test_kit_pricing_does_not_broadcast_large_orders_table(spark, source_dir):
    assert "BroadcastHashJoin [order_id" not in physical_plan(
        Views.read(spark, source_dir).legacy_sold_lines
    )


@pytest.mark.usefixtures("underestimated_tables")
def test_bundle_sales_do_not_broadcast_large_orders_table(spark, source_dir):
    """Each source system joins to its orders twice: once for pricing and once for the purchase timestamp."""
    assert (
        physical_plan(bundle_sales_by_type(spark, source_dir)).count(
            "SortMergeJoin [order_id"
        )
        >= 4
    )


@pytest.mark.parametrize("generation", ["v1", "current"])
def test_materialized_orders_use_single_join_for_all_child_tables(
    spark, source_dir, tmp_path, generation
):
    """Expect two left joins: storefront orders to their child tables, and legacy sales to their refunds."""
    plans = []

    class PlanCapturingWarehouse(Warehouse):
        def store(self, df, output_dir):
            plans.append(physical_plan(df))

    warehouse = PlanCapturingWarehouse(spark, source_dir, str(tmp_path), generation)
    warehouse.build(["orders"])
    warehouse.write("processed_orders")
    assert [
        len(re.findall(r"Join \[order_id#\w+\], \[order_id#\w+\], LeftOuter", plan))
        for plan in plans
    ] == [2, 2]


def test_single_join_returns_same_orders_as_per_child_joins(spark, awkward_dir):
    views = V1Views.read(spark, awkward_dir)
    single_join_df = views.in_full("orders")
    multi_join_df = views.orders
    assert single_join_df.schema == multi_join_df.schema
    assert (
        Counter(map(repr, single_join_df.collect()))
        == Counter(map(repr, multi_join_df.collect()))
        != Counter()
    )


def test_null_member_ids_cause_no_skew_and_match_no_member(spark, sources):
    ids = range(400)
    source_dir = sources(
        store_customers=[{"id": n} for n in ids],
        store_metafields=[
            {"id": 1, "owner_id": 3, "meta_key": "LegacyID", "meta_value": "7"}
        ],
        legacy_members=[{"member_id": n, "member_name": f"Member {n}"} for n in ids],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        members_df = Views.read(spark, source_dir).members
        assert_bounded_partition_sizes(rows_per_task(members_df), total=len(ids))
    assert values(
        members_df.dropna(subset="member_name"), "customer_id", "member_name"
    ) == [(3, "Member 7")]


@pytest.mark.usefixtures("underestimated_tables")
def test_refunds_do_not_broadcast_large_legacy_sales_table(spark, source_dir):
    assert "BroadcastHashJoin" not in physical_plan(
        Views.read(spark, source_dir).legacy_refunds
    )


@pytest.mark.usefixtures("underestimated_tables")
def test_orders_do_not_broadcast_large_members_table(spark, source_dir):
    assert "SortMergeJoin [customer_id" in physical_plan(
        Views.read(spark, source_dir).orders
    )
