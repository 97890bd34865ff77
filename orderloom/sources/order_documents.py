"""Load storefront orders from JSON Lines into a flat order table and its child tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.frames import cached
from orderloom.sources.flat import child_tables, nest_child_rows
from orderloom.sources.raw import RawTables
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.scratch import write_tables
from orderloom.storefront.orders import flat_addresses, nested_addresses

JSON_DIALECT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_NESTED_COLUMNS = (
    "tags",
    "discount_codes",
    "discount_applications",
    "shipping_lines",
    "shipping_address",
    "billing_address",
)


class LoadedOrders(NamedTuple):
    """The output tables.

    Child rows have ``order_id`` and ``position``; ``quarantine`` holds each invalid ``document``.
    """

    orders: DataFrame
    tags: DataFrame
    discount_codes: DataFrame
    discount_applications: DataFrame
    shipping_lines: DataFrame
    quarantine: DataFrame


def _parse(json_lines: DataFrame) -> DataFrame:
    """Parse each line into columns, keeping the raw text in ``document`` if it is malformed or has no id."""
    options = {**JSON_DIALECT, "columnNameOfCorruptRecord": "unparsed"}
    order = F.from_json("value", f"{SCHEMAS['store_orders']}, unparsed string", options)
    is_invalid = F.col("unparsed").isNotNull() | F.col("id").isNull()
    return (
        json_lines.filter(F.trim("value") != "")
        .select("value", F.inline(F.array(order)))
        .withColumn("document", F.when(is_invalid, F.col("value")))
        .withColumnRenamed("id", "order_id")
        .drop("value", "unparsed")
    )


def _split_into_tables(parsed: DataFrame) -> LoadedOrders:
    valid_orders = parsed.filter(F.col("document").isNull()).drop("document")

    def explode_array(array_column: str, element_name: str) -> DataFrame:
        exploded = valid_orders.select(
            "order_id", F.posexplode(array_column).alias("position", element_name)
        )
        return exploded.filter(F.col(element_name).isNotNull())

    def build_child_table(array_column: str) -> DataFrame:
        return explode_array(array_column, "child").select(
            "order_id", "position", "child.*"
        )

    return LoadedOrders(
        orders=valid_orders.select("*", *flat_addresses()).drop(*_NESTED_COLUMNS),
        tags=explode_array("tags", "tag"),
        discount_codes=build_child_table("discount_codes"),
        discount_applications=build_child_table("discount_applications"),
        shipping_lines=build_child_table("shipping_lines"),
        quarantine=parsed.select("document").dropna(),
    )


def load_documents(
    spark: SparkSession, documents_dir: str, target_dir: str
) -> LoadedOrders:
    """Parse every document once and write the ``LoadedOrders`` tables under ``target_dir``.

    Invalid documents go only to the quarantine table and are never partially loaded.
    """
    with cached(_parse(spark.read.text(documents_dir))) as parsed:
        return LoadedOrders(
            **write_tables(spark, _split_into_tables(parsed)._asdict(), target_dir)
        )


def read_loaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild raw ``store_orders`` from ``load_documents`` output, raising ``SourceError`` if it is incomplete."""
    empty_tables = _split_into_tables(
        _parse(spark.range(0).select(F.lit("").alias("value")))
    )._asdict()
    loaded_tables = RawTables(
        spark, folder, {name: df.schema for name, df in empty_tables.items()}
    )
    loaded_tables.validate(but="quarantine")
    orders = (
        loaded_tables["orders"]
        .withColumnRenamed("order_id", "id")
        .withColumns(nested_addresses())
    )
    for child in (child for child in child_tables() if child.parent == "store_orders"):
        child_df = loaded_tables[child.column].withColumnsRenamed(
            {"order_id": "parent_id", "tag": "value"}
        )
        orders = nest_child_rows(orders, child_df, child)
    return orders.select(*StructType.fromDDL(SCHEMAS["store_orders"]).names)
