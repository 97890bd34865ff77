"""Schema for the array of structs that holds an order line's kit, boxes or line-level properties.

Both systems share the element schema, so their lines can be unioned, grouped and stored together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import named_struct

KIT = "kit"
BOX = "box"
KIND_OWN = "own"

_FIELD_TYPES = {
    "name": "string",
    "value": "string",
    "bundle_line_id": "bigint",
    "sku": "string",
    "quantity": "int",
    "price_cents": "bigint",
    "subtotal_cents": "bigint",
    "total_cents": "bigint",
}


def bundle_property(kind: str, **fields: Column) -> Column:
    """Build one ``bundle_properties`` struct; fields that do not apply to its kind are null."""
    null_defaults = {
        name: F.lit(None).cast(data_type) for name, data_type in _FIELD_TYPES.items()
    }
    return named_struct(kind=F.lit(kind), **{**null_defaults, **fields})
