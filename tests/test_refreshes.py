"""Tests for incremental refreshes of stored tables."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.plans.incremental_orders import IncrementalOrders
from orderloom.plans.period_refresh import read_periods, refresh_periods
from orderloom.sources.raw import RawTables
from orderloom.sources.scratch import CHECKPOINT_SETTING
from orderloom.sources.tables import DELETED, KeyedTable, TotalsTable
from orderloom.storefront.orders import summarize
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import (
    SPECIFICATIONS,
    assert_matches_sql,
    get_file_mtimes,
    values,
)
from tests.support.rows import write_sources

CUTOFF = datetime(2024, 4, 1)
LATE = {"synced_at": datetime(2024, 5, 1)}
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_incremental_orders_match_full_build_across_batches_and_compactions(
    spark, awkward_dir, tmp_path
):
    orders = IncrementalOrders(spark, str(tmp_path / "orders"))
    tables = generate_edge_case_tables(seed=1)
    for batch_id, cutoff in enumerate(
        [datetime(2023, 5, 1), datetime(2024, 10, 3), datetime(2025, 1, 1)]
    ):
        assert orders.apply(RawTables(spark, awkward_dir), cutoff)
        synced_tables = {
            name: [row for row in rows if row["synced_at"] < cutoff]
            for name, rows in tables.items()
        }
        snapshot_dir = write_sources(tmp_path / f"arrived-{batch_id}", **synced_tables)
        assert_matches_sql(
            summarize(orders.table.read()), SPECIFICATIONS["orders_mart"], snapshot_dir
        )
        assert orders.applied_until == cutoff
        orders.compact()


def test_late_arriving_rows_update_only_affected_orders(spark, sources, tmp_path):
    source_dir = sources(
        store_orders=[{"id": n, "customer_id": 100 + n} for n in range(1, 8)]
        + [{"id": 8, "note": "\n\n:22", **LATE}],
        store_order_lines=[
            {"id": 1, "order_id": 1, "price": 1, **LATE},
            {"id": 3, "order_id": 3},
        ],
        store_transactions=[{"id": 1, "order_id": 2, "amount": 2, **LATE}],
        store_refunds=[
            {
                "id": 1,
                "order_id": 8,
                "line_refunds": [{"order_line_id": 3, "subtotal": 3}],
                **LATE,
            }
        ],
        store_customers=[{"id": 105}, {"id": 106, **LATE}],
        store_metafields=[
            {
                "id": 4,
                "owner_id": 4,
                "meta_key": "pv_qualifying_amount",
                "meta_value": "4",
                **LATE,
            },
            {
                "id": 5,
                "owner_id": 105,
                "meta_key": "LegacyID",
                "meta_value": "500",
                **LATE,
            },
            {"id": 6, "owner_id": 106, "meta_key": "LegacyID", "meta_value": "600"},
        ],
        legacy_orders=[{"order_number": order_number} for order_number in (21, 22, 23)]
        + [
            {
                "order_number": 24,
                "order_source": 904,
                "original_order": 21,
                "price_1": 21,
                **LATE,
            }
        ],
    )
    orders = IncrementalOrders(spark, str(tmp_path / "orders"))
    raw = RawTables(spark, source_dir)
    orders.apply(raw, CUTOFF)
    orders.apply(raw)

    columns = (
        "subtotal_cents",
        "invoice_cents",
        "subtotal_refund_cents",
        "pv_cents",
        "member_id",
    )
    sums_by_order = {
        row.order_id: sum(row[name] or 0 for name in columns)
        for row in orders.table.read().collect()
    }
    assert sums_by_order == {
        1: 100,
        2: 200,
        3: 300,
        4: 400,
        5: 500,
        6: 600,
        7: 0,
        8: 0,
        21: 2100,
        23: 0,
    }
    rewritten_df = spark.read.parquet(
        str(tmp_path / "orders" / f"batch-{orders.table.last_batch}")
    )
    assert {7, 23}.isdisjoint(values(rewritten_df, "order_id"))

    mtimes_before = get_file_mtimes(tmp_path / "orders")
    assert not orders.apply(raw)
    assert get_file_mtimes(tmp_path / "orders") == mtimes_before


def test_late_arriving_null_note_deletes_all_stored_legacy_orders(
    spark, sources, tmp_path
):
    source_dir = sources(
        legacy_orders=[{"order_number": 1}],
        store_orders=[{"id": 2, "note": None, **LATE}],
    )
    orders = IncrementalOrders(spark, str(tmp_path / "orders"))
    raw = RawTables(spark, source_dir)
    for cutoff, expected in ((CUTOFF, [("legacy", 1)]), (None, [("storefront", 2)])):
        orders.apply(raw, cutoff)
        assert values(orders.table.read(), "source", "order_id") == expected


def test_period_refresh_overwrites_only_changed_partitions(spark, tmp_path):
    path = str(tmp_path / "refunds")

    def refresh(*rows):
        source_df = spark.createDataFrame(
            rows, "bonus_period date, cents bigint"
        ).coalesce(1)
        replaced_periods = refresh_periods(source_df, path)
        assert values(read_periods(source_df, path), *source_df.columns) == values(
            source_df, *source_df.columns
        )
        return replaced_periods

    assert refresh((JANUARY, None), (FEBRUARY, 2), (MARCH, 3), (None, 4)) == {
        JANUARY,
        FEBRUARY,
        MARCH,
        None,
    }
    january_mtimes = get_file_mtimes(f"{path}/bonus_period={JANUARY}")
    assert refresh((JANUARY, None), (FEBRUARY, 2), (FEBRUARY, 2), (None, 5)) == {
        FEBRUARY,
        MARCH,
        None,
    }
    assert refresh((JANUARY, None), (FEBRUARY, 2), (FEBRUARY, 2)) == {None}
    assert refresh((JANUARY, None), (FEBRUARY, 2), (FEBRUARY, 2)) == set()
    assert (
        january_mtimes
        and get_file_mtimes(f"{path}/bonus_period={JANUARY}") == january_mtimes
    )


def test_period_refresh_evaluates_input_once_and_removes_staging_table(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(value):
        udf_calls.add(1)
        return value

    df = spark.range(5, numPartitions=1).select(
        F.lit(JANUARY).alias("bonus_period"), count_calls("id").alias("cents")
    )
    assert refresh_periods(df, str(tmp_path / "refunds")) == {JANUARY}
    assert udf_calls.value == 5
    assert not list(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("orderloom-fresh-*"))


def test_keyed_table_inserts_updates_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])

    def write_batch(batch_id, *rows):
        table.write(
            spark.createDataFrame(
                rows, f"key int, value string, {DELETED} boolean"
            ).coalesce(1),
            batch_id,
        )
        return values(table.read(), "key", "value")

    assert write_batch(0, (1, "a", False), (2, "b", False), (2, "c", False)) == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
    ]
    assert write_batch(1, (1, None, True), (2, "d", False)) == [(2, "d")]
    assert write_batch(1, (3, "repeated batch", False)) == [(2, "d")]
    assert write_batch(2, (2, "e", False)) == [(2, "e")]
    table.compact()
    assert write_batch(10, (1, "f", False)) == [(1, "f"), (2, "e")]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot-2",
        "batch-10",
    }
    assert write_batch(11, (1, None, True), (2, None, True), (2, "g", False)) == [
        (2, "g")
    ]


def test_pruned_read_returns_only_latest_rows_for_requested_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], sorted_by="id")
    for batch_id, ids_df in enumerate(
        [spark.range(10), spark.range(0), spark.range(4, 6), spark.range(50, 60)]
    ):
        table.write(ids_df.withColumn("batch", F.lit(batch_id)), batch_id)
    pruned_df = table.read(near=spark.range(3, 5))
    assert values(pruned_df, "id", "batch") == [(3, 0), (4, 2)]
    assert {path.split("/")[-2] for path in pruned_df.inputFiles()} == {
        "batch-0",
        "batch-2",
    }
    assert table.read(near=spark.range(0)).collect() == []


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), ["key"])
    df = spark.range(1).selectExpr("'a' AS key", "5L AS amount")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(df, 0)
    df.write.parquet(str(tmp_path / "batch-1"))
    assert values(table.read(), "amount") == [5]
    table.write(df, 1)
    table.compact()
    table.write(df, 2)
    assert values(table.read(), "amount") == [15]
