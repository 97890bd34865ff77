"""Write small source tables from dictionaries, using defaults for the fields a test omits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.schemas import SCHEMAS

NOON = datetime(2024, 3, 15, 12)

_DEFAULTS = {
    "legacy_orders": {
        "order_source": 1,
        "order_status": 5,
        "bonus_period": "202103",
        "entry_date": date(2021, 3, 15),
        "entry_time": 12_00_00_00,
        "is_deleted": False,
    },
    "legacy_order_lines": {
        "kit_line": 0,
        "flag_2": "N",
        "price_1": 0,
        "quantity_ordered": 1,
        "is_deleted": False,
    },
    "catalog_skus": {
        "sku_id": 1,
        "skuable_id": 1,
        "skuable_type": "Product",
        "entry": {},
    },
    "store_orders": {"order_number": 1, "note": "", "test": False, "is_deleted": False},
    "store_order_lines": {"price": 0, "quantity": 1, "total_discount": 0},
    "store_transactions": {
        "kind": "sale",
        "status": "success",
        "gateway": "card",
        "test": False,
    },
    "store_customers": {"is_deleted": False},
    "store_metafields": {"owner_resource": "customer"},
    "store_products": {"is_deleted": False},
}
_DEFAULT_TIMESTAMPS = dict.fromkeys(
    ["created_at", "updated_at", "starts_at", "synced_at"], NOON
)


def _convert(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_list(data_type):
        return [_convert(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            name: _convert(field, data_type.field(name).type)
            for name, field in value.items()
        }
    return value


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows of a raw table to one Parquet file. Accepts any number for decimals and ISO strings for timestamps."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    defaults = {
        name: ts for name, ts in _DEFAULT_TIMESTAMPS.items() if name in schema.names
    } | _DEFAULTS.get(table, {})
    records = [_convert({**defaults, **row}, pa.struct(schema)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables to ``folder`` and return its path. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)
