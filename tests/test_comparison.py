"""Example-based tests for comparing two warehouse builds."""

import math

from orderloom.plans.comparison import compare_builds, diff_by_key
from orderloom.plans.warehouse import Warehouse
from tests.support.comparison import get_file_mtimes, values


def test_diff_is_null_and_nan_safe_but_sensitive_to_array_order(spark):
    unchanged_row = (1, math.nan, None)
    old_df, new_df = (
        spark.createDataFrame(
            [unchanged_row, *rows], "id int, x double, tags array<string>"
        )
        for rows in (
            [(2, None, ["a", "b"]), (3, 1.0, [])],
            [(2, 0.0, ["b", "a"]), (4, 1.0, [])],
        )
    )
    changes = diff_by_key(old_df, new_df, ["id"])
    assert values(changes, "change", "old.id", "new.id", "changed_columns") == [
        ("added", None, 4, None),
        ("changed", 2, 2, ["tags", "x"]),
        ("removed", 3, None, None),
    ]


def test_builds_are_compared_by_key_or_as_multisets(spark, sources, tmp_path):
    marts = ["discount_info", "members"]

    def build(name, codes, emails):
        customers = [
            {"id": customer_id, "email": email} for customer_id, email in emails.items()
        ]
        rules = [{"id": 1, "discount_codes": [{"code": code} for code in codes]}]
        source_dir = sources(store_price_rules=rules, store_customers=customers)
        warehouse = Warehouse(spark, source_dir, str(tmp_path / "builds" / name))
        warehouse.build(marts)
        return warehouse

    old = build("old", "AAAB", {1: "a", 2: "b", 3: None})
    new = build("new", "ABBC", {2: "c", 3: None, 4: "d", 5: "e"})
    mtimes_before = get_file_mtimes(tmp_path / "builds")

    summary = compare_builds(old, new, str(tmp_path / "diff"), marts)

    assert values(summary, *summary.columns) == [
        ("discount_info", 2, 2, 0, 2, []),
        ("members", 2, 1, 1, 1, ["email"]),
    ]
    changed_members = spark.read.parquet(str(tmp_path / "diff" / "members")).filter(
        "change = 'changed'"
    )
    assert values(changed_members, "old.email", "new.email") == [("b", "c")]
    assert get_file_mtimes(tmp_path / "builds") == mtimes_before
