"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom.audits.queries import kit_allocation_audit
from orderloom.legacy.queries import legacy_lines_conformed
from orderloom.marts.queries import legacy_kit_purchases
from orderloom.operators import joins
from orderloom.operators.frames import union_all
from orderloom.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    GroupSizes,
    GroupAggregate,
)
from orderloom.plans.views import Views
from orderloom.plans.warehouse import Warehouse
from orderloom.reports.queries import (
    party_sales,
    product_net_sales,
    subscription_streaks,
)
from orderloom.session import session_settings, wide_rows
from orderloom.sources import scratch
from orderloom.sources.raw import RawTables
from orderloom.storefront.loyalty_boxes import box_links
from orderloom.storefront.queries import storefront_lines_conformed
from tests.support.comparison import physical_plan

# Simulate large inputs: disable automatic broadcast joins and lower the AQE size thresholds to a few kilobytes.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 60,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(60_000, numPartitions=8).withColumns(
        {"key": key, "payload": F.xxhash64("id")}
    )


def largest_task_share(df):
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def scanned_tables(df):
    return {re.search(r"(\w+)\.parquet", path)[1] for path in df.inputFiles()}


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    dimension = skewed.groupBy("key").count()
    assert largest_task_share(joins.skew_join(skewed, dimension, "key")) < 0.1
    assert largest_task_share(skewed.join(dimension, "key", "left")) > 0.33


@pytest.mark.usefixtures("as_if_large")
def test_oversized_group_is_split_across_tasks(spark, skewed):
    def add_group_size(df, groups):
        return groups.attach(
            groups.prepare(df), size=GroupAggregate(F.count("*"), ["key"])
        )

    with session_settings(
        spark,
        {MAX_GROUP_ROWS_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "2k"},
    ):
        assert (
            largest_task_share(GroupSizes(skewed, "key").apply(skewed, add_group_size))
            < 0.1
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(joins.MAX_BROADCAST_FILE_BYTES, True), (100, False)]
)
def test_catalog_is_broadcast_only_within_size_limit(
    spark, sample_dir, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", limit)
    assert (
        "Broadcast" in physical_plan(Views.read(spark, sample_dir).legacy_lines)
    ) == is_broadcast


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [legacy_lines_conformed, storefront_lines_conformed])
def test_pricing_shuffles_lines_and_orders_once_each(spark, sample_dir, job):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        physical_plan(job(spark, sample_dir)),
    )
    assert [re.sub("#.*", "", keys) for keys in shuffle_keys if "order" in keys] == [
        "order_id",
        "order_id",
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "table", "n_scans", "most_shuffles"),
    [
        (kit_allocation_audit, "legacy_order_lines", 1, 2),
        (
            lambda spark, source_dir: Views.read(spark, source_dir).bundle_purchases,
            "store_order_lines",
            1,
            10,
        ),
        (product_net_sales, "store_order_lines", 2, 15),
    ],
    ids=["kit audit", "bundle purchases", "net sales"],
)
def test_line_pricing_is_not_recomputed(
    spark, sample_dir, job, table, n_scans, most_shuffles
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(job(spark, sample_dir))
    assert plan.count(f"{table}.parquet") == n_scans
    non_catalog_shuffles = re.findall(
        r"Exchange hashpartitioning\((?!sku|product_id)(.*)", plan
    )
    assert len(non_catalog_shuffles) <= most_shuffles and not any(
        "bundle" in keys for keys in non_catalog_shuffles
    )


def test_kit_sum_adds_no_extra_sort(spark, empty_dir):
    assert (
        physical_plan(legacy_lines_conformed(spark, empty_dir)).count("Sort [order_id")
        == 3
    )


def test_skew_join_does_not_modify_session_conf(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    joins.skew_join(session.range(1), session.range(1), "id")
    assert session.conf.getAll == original_conf


def test_build_skips_whole_stage_codegen_for_wide_order_rows(
    spark, empty_dir, tmp_path
):
    plans = []

    class PlanRecordingWarehouse(Warehouse):
        def store(self, df, path):
            plans.append(physical_plan(df))
            super().store(df, path)

    PlanRecordingWarehouse(spark, empty_dir, str(tmp_path)).build(
        ["orders", "processed_orders"]
    )
    assert "FileScan" in plans[-1] and "*(1)" not in plans[-1]


def test_conf_is_restored_only_after_last_overlapping_build_exits(spark):
    original_conf = spark.conf.getAll
    first_context = wide_rows(spark)
    second_context = wide_rows(spark)
    first_context.__enter__()
    build_conf = spark.conf.getAll
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == build_conf != original_conf
    assert spark.conf.getAll == original_conf


def test_iteration_store_keeps_only_latest_iteration(spark):
    iteration_store = scratch.IterationStore("test")
    first_df = iteration_store.store(spark.range(3))
    second_df = iteration_store.store(first_df.filter("id > 0"))
    assert second_df.count() == 2
    assert not any(Path(urlparse(path).path).exists() for path in first_df.inputFiles())


@pytest.mark.parametrize(
    "max_group_rows", ["1000000", "1000"], ids=["windowed", "split"]
)
def test_box_linking_runs_in_linear_time_for_large_order(
    spark, sources, max_group_rows
):
    """Attaching every box to every line would take four billion operations on this input and run for many minutes."""
    box_discount = {"application_index": 0, "title": "Monthly - BOX"}
    source_dir = sources(
        store_orders=[{"id": 1, "discount_applications": [box_discount]}]
    )
    raw = RawTables(spark, source_dir)
    line_id = F.col("id")
    lines = spark.range(200_000).select(
        line_id,
        F.lit(1).alias("order_id"),
        F.when(line_id % 10 == 1, "BOX").otherwise("A").alias("sku"),
        F.when(
            line_id == 0, F.expr("array(named_struct('application_index', 0))")
        ).alias("discount_allocations"),
    )
    views = Views(
        {**raw, "store_order_lines": union_all([raw["store_order_lines"], lines])}
    )
    start_time = time.monotonic()
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        assert box_links(views.lines_with_boxes).select(
            "order_line_id", F.size("boxes")
        ).collect() == [(0, 20_000)]
    assert time.monotonic() - start_time < 90


def test_pricing_shuffles_lines_once_when_orders_are_broadcast(spark, sample_dir):
    assert (
        physical_plan(storefront_lines_conformed(spark, sample_dir)).count(
            "hashpartitioning(order_id"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (subscription_streaks, {"store_orders", "store_transactions"}),
        (party_sales, {"store_orders", "store_transactions", "store_metafields"}),
        (
            legacy_kit_purchases,
            {"legacy_orders", "legacy_order_lines", "catalog_skus", "store_orders"},
        ),
    ],
)
def test_jobs_scan_only_required_tables(spark, sample_dir, job, tables):
    assert scanned_tables(job(spark, sample_dir)) == tables


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    orders = Views.read(spark, sample_dir).legacy_orders
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(orders.filter("order_source = 904").select("ship_to_zip"))
    assert "Not(EqualTo(is_deleted,true)), EqualTo(order_source,904)" in plan
    assert (
        "ReadSchema: struct<order_source:int,ship_to:struct<zip:string>,is_deleted:boolean>"
        in plan
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "test")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
