"""Rebuild the storefront's array columns from the flat child tables that its replica delivers.

The ``tags`` array of ``store_orders`` is stored as the table ``store_orders.tags``, with one row per element:
the ``parent_id``, the element's ``position``, and its struct fields or scalar ``value``. Rows of a nested
array, like ``store_orders.shipping_lines.tax_lines``, also have the enclosing element's ``parent_position``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from orderloom.sources.raw import RawTables
from orderloom.sources.schemas import SCHEMAS

# Order line properties arrive already nested, so they have no child table.
_DELIVERED_NESTED = {"store_order_lines.properties"}


class ChildTable(NamedTuple):
    """The child table for an array column. ``parent_keys`` maps parent key columns to this table's foreign keys."""

    name: str
    element: DataType
    parent_keys: dict[str, str]

    @property
    def parent(self) -> str:
        """The name of the parent table."""
        return self.name.rpartition(".")[0]

    @property
    def column(self) -> str:
        """The name of the array column in the parent table."""
        return self.name.rpartition(".")[2]


def _iter_child_tables(
    name: str, row_type: DataType, parent_keys: dict[str, str]
) -> Iterator[ChildTable]:
    for field in row_type if isinstance(row_type, StructType) else ():
        path = f"{name}.{field.name}"
        if isinstance(field.dataType, ArrayType) and path not in _DELIVERED_NESTED:
            element_type = field.dataType.elementType
            yield ChildTable(path, element_type, parent_keys)
            yield from _iter_child_tables(
                path,
                element_type,
                {"parent_id": "parent_id", "position": "parent_position"},
            )


@cache
def child_tables() -> tuple[ChildTable, ...]:
    """Return all child tables, with parents ordered before their children."""
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in SCHEMAS.items()}
    return tuple(
        child
        for name, schema in schemas.items()
        for child in _iter_child_tables(name, schema, {"id": "parent_id"})
    )


def flat_schemas() -> dict[str, StructType]:
    """Return the declared schemas of all parent and child tables."""
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in SCHEMAS.items()}
    for child in child_tables():
        keys = [*child.parent_keys.values(), "position"]
        element_fields = (
            child.element.fields
            if isinstance(child.element, StructType)
            else [StructField("value", child.element)]
        )
        key_fields = [
            StructField(key, LongType() if key == "parent_id" else IntegerType())
            for key in keys
        ]
        schemas[child.name] = StructType(key_fields + element_fields)
        schemas[child.parent] = StructType(
            [field for field in schemas[child.parent] if field.name != child.column]
        )
    return schemas


def nest_child_rows(
    parent_df: DataFrame, child_df: DataFrame, child: ChildTable
) -> DataFrame:
    """Collect each parent's child rows into an array column ordered by position, or null if it has none."""
    element = (
        F.struct(*child.element.names)
        if isinstance(child.element, StructType)
        else F.col("value")
    )
    sorted_elements = F.sort_array(
        F.collect_list(F.struct("position", element.alias("element")))
    )["element"]
    arrays_df = (
        child_df.groupBy(*child.parent_keys.values())
        .agg(sorted_elements)
        .toDF(*child.parent_keys, child.column)
    )
    return parent_df.join(arrays_df, list(child.parent_keys), "left")


class FlatTables(Mapping[str, DataFrame]):
    """Maps each raw table name to its nested form, rebuilt from a folder of flat tables.

    All child tables join on the parent's id, so the parent is shuffled once, and Spark prunes unused joins.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self._stored = RawTables(spark, source_dir, flat_schemas())
        self._nested: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._nested:
            df = self._stored[name]
            for child in (child for child in child_tables() if child.parent == name):
                df = nest_child_rows(df, self[child.name], child)
            self._nested[name] = df
        return self._nested[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def validate(self, but: str | None = None) -> None:
        """Raise a ``SourceError`` listing any missing parent tables, child tables and columns."""
        self._stored.validate(but)
