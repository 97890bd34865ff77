"""Tests for building from flat child tables and loaded order documents as alternatives to nested tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.plans.warehouse import Warehouse
from orderloom.sources.flat import FlatTables, child_tables, flat_schemas
from orderloom.sources.order_documents import JSON_DIALECT, load_documents
from orderloom.sources.raw import RawTables, SourceError
from orderloom.storefront.orders import summarize
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import SPECIFICATIONS, assert_matches_sql, values
from tests.support.rows import write_sources


def write_flat_sources(source_dir, tables, without=()):
    source_dir.mkdir()
    for name, schema in flat_schemas().items():
        if name not in without:
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def test_arrays_are_rebuilt_in_position_order(spark, tmp_path):
    tables = {
        "store_orders": [{"id": 1}, {"id": 2}],
        "store_orders.tags": [
            {"parent_id": 1, "position": i, "value": tag}
            for i, tag in ((7, "a"), (0, "z"), (3, "z"))
        ],
        "store_orders.shipping_lines": [
            {"parent_id": 1, "position": i} for i in (1, 0)
        ],
        "store_orders.shipping_lines.tax_lines": [
            {"parent_id": 1, "parent_position": 1, "position": i, "title": title}
            for i, title in ((1, "A"), (0, "B"))
        ],
    }
    orders = FlatTables(spark, write_flat_sources(tmp_path / "flat", tables))[
        "store_orders"
    ]
    orders = orders.withColumn(
        "taxes", F.transform("shipping_lines", lambda line: line.tax_lines.title)
    )
    assert values(orders, "id", "tags", "taxes") == [
        (1, ["z", "z", "a"], [None, ["B", "A"]]),
        (2, None, None),
    ]
    assert len(child_tables()) == 14


def test_missing_child_table_fails_build_before_any_write(spark, tmp_path):
    source_dir = write_flat_sources(
        tmp_path / "flat", {}, without=["store_refunds.adjustments"]
    )
    with pytest.raises(SourceError, match="store_refunds.adjustments is missing"):
        Warehouse(
            spark, source_dir, str(tmp_path / "target"), flat_sources=True
        ).build()
    assert not (tmp_path / "target").exists()


def test_orders_mart_built_from_documents_matches_specification(
    spark, awkward_dir, tmp_path
):
    documents_dir = str(tmp_path / "json")
    loaded_dir = str(tmp_path / "loaded")
    RawTables(spark, awkward_dir)["store_orders"].write.options(**JSON_DIALECT).json(
        documents_dir
    )
    load_documents(spark, documents_dir, loaded_dir)
    source_dir = write_sources(
        Path(tmp_path, "sources"),
        **{**generate_edge_case_tables(seed=1), "store_orders": []},
    )

    warehouse = Warehouse(spark, source_dir, loaded_orders=loaded_dir)
    warehouse.build(["orders"])

    assert (
        assert_matches_sql(
            summarize(warehouse.read("orders")),
            SPECIFICATIONS["orders_mart"],
            awkward_dir,
        )
        > 0
    )
