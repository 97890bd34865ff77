"""Compare the estimates in sketch-based reports with exact results."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom.reports import audiences
from orderloom.reports.queries import (
    approx_active_buyers,
    approx_category_buyer_overlap,
    approx_order_value_quantiles,
)
from tests.support.comparison import SPECIFICATIONS, connect, values

CUSTOMER_ORDERS_SQL = "(SELECT * FROM store_orders WHERE NOT is_deleted AND test IS NOT TRUE AND customer_id IS NOT NULL)"


@pytest.fixture(params=["awkward_dir", "large_sample_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_active_buyers(spark, source_dir, tmp_path):
    buyers_by_month = defaultdict(list)
    for created_at, customer_id in (
        connect(source_dir)
        .sql(f"SELECT created_at, customer_id FROM {CUSTOMER_ORDERS_SQL}")
        .fetchall()
    ):
        buyers_by_month[created_at.year * 12 + created_at.month].append(customer_id)
    estimates = approx_active_buyers(spark, source_dir, str(tmp_path))
    assert all("buyer_sketches" in path for path in estimates.inputFiles())
    rows_by_month = {
        row.order_month.year * 12 + row.order_month.month: row
        for row in estimates.collect()
    }
    assert rows_by_month.keys() == buyers_by_month.keys()
    for month, row in rows_by_month.items():
        assert row.order_count == len(buyers_by_month[month])
        for column, n_months in (("buyers", 1), ("buyers_3m", 3), ("buyers_12m", 12)):
            exact = {
                customer_id
                for lag in range(n_months)
                for customer_id in buyers_by_month.get(month - lag, [])
            }
            assert row[column] == pytest.approx(len(exact), rel=0.05, abs=2)


def test_category_overlap(spark, source_dir):
    buyers_sql = f"""
        SELECT category_name, list(DISTINCT customer_id)
        FROM {CUSTOMER_ORDERS_SQL} o JOIN store_order_lines l ON l.order_id = o.id
        JOIN ({SPECIFICATIONS["catalog_products"]}) USING (sku)
        WHERE category_name IS NOT NULL GROUP BY ALL"""
    buyers = {
        category: set(customers)
        for category, customers in connect(source_dir).sql(buyers_sql).fetchall()
    }
    rows = sorted(approx_category_buyer_overlap(spark, source_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(buyers), 2))
    for row in rows:
        a = buyers[row.category_a]
        b = buyers[row.category_b]
        assert (row.buyers_a, row.buyers_b) == pytest.approx(
            (len(a), len(b)), rel=0.05, abs=2
        )
        assert row.shared_buyers == pytest.approx(
            len(a & b), abs=max(2, 0.05 * len(a | b))
        )


def test_category_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    headers = spark.range(500_000).selectExpr("id AS order_id", "id AS customer_id")
    orders_a = headers.filter("order_id < 300000")
    orders_b = headers.filter("order_id >= 200000")
    lines = orders_a.withColumn("sku", F.lit("A")).union(
        orders_b.withColumn("sku", F.lit("B"))
    )
    catalog = spark.createDataFrame(
        [("A", "Brush"), ("B", "Serum")], "sku string, category_name string"
    )
    overlap = audiences.category_overlaps(
        audiences.category_buyer_sketches(lines, headers, catalog)
    )
    [estimates] = values(overlap, "buyers_a", "buyers_b", "shared_buyers")
    assert estimates == pytest.approx((300_000, 300_000, 100_000), rel=0.05)


def test_order_value_quantiles(spark, source_dir):
    invoices_sql = f"""
        SELECT source, bonus_period, list(invoice_cents) FROM ({SPECIFICATIONS["processed_orders_mart"]})
        WHERE bonus_period IS NOT NULL AND invoice_cents IS NOT NULL GROUP BY ALL"""
    invoices = {
        row[:2]: row[2] for row in connect(source_dir).sql(invoices_sql).fetchall()
    }
    rows = approx_order_value_quantiles(spark, source_dir).collect()
    assert {row[:2]: row.order_count for row in rows} == {
        key: len(amounts) for key, amounts in invoices.items()
    }
    for row in rows:
        amounts = invoices[row[:2]]
        for quantile, estimate in (
            (0.5, row.p50_cents),
            (0.9, row.p90_cents),
            (0.99, row.p99_cents),
        ):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / len(amounts)
                <= quantile + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts) / len(amounts)
                >= quantile - 0.005
            )
