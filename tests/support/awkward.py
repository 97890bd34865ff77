"""Generate random raw tables with the edge cases that the source data contracts allow.

Values are sampled from small pools to produce key collisions, orphaned or circular references, and order IDs
shared by both systems. Foreign keys are skewed: a single order, customer and member account for a third of the
rows. Any optional value may be null, including array elements.
All names, addresses and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.sources.schemas import SCHEMAS

_ROW_COUNTS = {
    "legacy_orders": 120,
    "legacy_order_lines": 2500,
    "legacy_members": 60,
    "store_orders": 160,
    "store_order_lines": 900,
    "store_transactions": 900,
    "store_refunds": 80,
    "store_customers": 50,
    "store_metafields": 1500,
    "store_products": 12,
    "store_price_rules": 25,
}
_NON_NULL_COLUMNS = {
    "legacy_order_lines": {"order_number", "order_line"},
    "catalog_skus": {"sku_id"},
    "store_orders": {"order_number", "created_at", "updated_at", "note"},
    "store_order_lines": {"order_id", "price", "quantity"},
    "store_transactions": {"order_id", "kind", "created_at"},
    "store_refunds": {"order_id", "created_at"},
    "store_customers": {"created_at", "updated_at"},
    "store_metafields": {"owner_id", "owner_resource", "meta_key", "updated_at"},
    "store_products": {"created_at"},
    "store_price_rules": {"created_at", "starts_at"},
}
_REDELIVERED_TABLES = ("legacy_members", "store_transactions", "store_metafields")
_NULL_RATE = 0.06

_CATALOG_SKUS = [
    "A",
    "B",
    "C",
    "D",
    "E",
    "0",
    "2836",
    "1835",
    "é",
    "𝒜",
    "ｚ",
    "Discount",
]
_SKUS = [*_CATALOG_SKUS, "A", "A", "B", "B", " A", "a", "", " ", "gone", "HOSTCREDIT"]
_TEXTS = [
    "x",
    "Y",
    "",
    " padded ",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "Émile 𝒜",
    "Big Perk Pack",
    "\\N",
]
_NUMBERS = [
    *map(str, range(1, 25)),
    " 7 ",
    "007",
    "",
    "n/a",
    "-3",
    "1.005",
    "-2.345",
    "4.",
    "5\n",
    "1e3",
    "٣",
]
_STATUS_TEXTS = [
    "Consumer Order",
    "Affiliate Order",
    "Distributor Order",
    "consumer order",
    "D",
    "C",
]
# Covers both daylight saving time transitions, month boundaries, and the cutoffs used by the refresh tests.
_BASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 10),
    datetime(2023, 3, 12, 8, 50),
    datetime(2023, 4, 1),
    datetime(2023, 5, 1, 3),
    datetime(2023, 11, 5, 7, 40),
    datetime(2024, 6, 30, 23, 50),
    datetime(2024, 8, 27),
    datetime(2024, 10, 2),
]
_OFFSET_SECONDS = [
    0,
    0,
    0.5,
    599.5,
    600,
    600.000001,
    1200,
    1799.999999,
    1800,
    3600,
    86400.5,
    259200,
    259201,
]
_ORDER_TAGS = [
    "Enrollment Order",
    "Subscription First Order",
    "Subscription Recurring Order",
    "Pop-Up Code",
]

_CHOICES = {
    "is_deleted": [False] * 12 + [True],
    "test": [False] * 6 + [True],
    "order_source": [1, 1, 903, 904, 904, 905, 915],
    "order_status": [1, 5, 5, 5, 9],
    "bonus_period": ["201912", "202001", "202001", "202303", "202304", "202305"] * 3
    + ["202113", "000001", "20211"],
    "entry_time": [0, 99, 9_05_07_12, 23_59_59_99] * 3
    + [-1, 24_00_00_00, 12_60_00_00, 12_00_60_00],
    "post_time": [5, 18_30_00_00, 2_000_000_000],
    "member_status": ["D", "C", "C", "A", "T", "", "unknown"],
    "order_line": list(range(1, 12)),
    "kit_line": [0, 0, 0, 1, 1, 1, 2, 2, 3, -1],
    "flag_2": ["M", "P", "N", "N", ""],
    "promo_id": ["0"] * 6 + ["7"],
    "sku": _SKUS,
    "item_code": _SKUS,
    "skuable_type": ["Product"] * 5 + ["Bundle"] * 4 + ["Sample"],
    "category_name": ["Brush", "Serum", "Étui", "unknown"],
    "email": [
        "a@x.test",
        " A@X.TEST ",
        "É@x.test",
        "é@x.test",
        "",
        " ",
        *(f"{n}@x.test" for n in range(90)),
    ],
    "phone": [
        "+1 (555) 010-0000",
        "15550100000",
        "123456",
        "12-3456",
        *(f"555{n:04}" for n in range(90)),
    ],
    "financial_status": ["paid", "paid", "refunded", "Paid"],
    "fulfillment_status": ["fulfilled"] * 4 + ["cancelled", "unfulfilled", "Cancelled"],
    "store_orders.tags": [*_ORDER_TAGS, "enrollment order"],
    "store_customers.tags": [
        "site: a",
        "SITE:\tb",
        'partner_site: c"d',
        "x Partner_Site:",
        "site: z site: a",
        "vip",
    ],
    "store_products.tags": [
        "Bundle",
        "Bundle",
        "Bundle_Fixed",
        "Bundle_Custom",
        "LoyaltyBox",
        "bogos-gift",
        "new",
    ],
    "code": ["POP-1", "pop-1", "GIFTS", "É1", "é1", "SAVE", ""],
    "code_type": ["shipping", "percentage"],
    "discount_applications.title": [
        "Box - A",
        "-Box--  B-x",
        "Box - A ",
        "Box - ",
        "Box",
        "Box-C",
    ],
    "target_selection": ["explicit"] * 4 + ["all"],
    "target_type": ["line_item"] * 4 + ["shipping_line"],
    "allocation_method": ["across"] * 4 + ["each"],
    "application_index": [0, 1, 2],
    "properties.value": [
        "$39.505",
        " $ 2 ",
        "-0.005",
        "3",
        " 12 ",
        "1234567",
        "B,,A, B,B",
        "",
        "free",
        "1.2.3",
    ],
    "store_transactions.kind": [
        "sale",
        "sale",
        "sale",
        "refund",
        "refund",
        "authorization",
        "capture",
    ],
    "store_transactions.status": ["success"] * 5 + ["failure", "error", "pending"],
    "store_transactions.amount": [10, 10, 10, Decimal("19.99"), 0, -5],
    "gateway": ["card", "card", "gift_card", "unknown"],
    "adjustments.kind": ["shipping_refund", "refund_discrepancy", "restocking_fee"],
    "owner_resource": [
        "customer",
        "CUSTOMER",
        "Customer",
        "order",
        "product",
        "PRODUCT",
    ],
    "meta_key": [
        "LegacyID",
        "LegacyID",
        "MentorID",
        "distributor_status",
        "catalog_id",
        "pv_qualifying_amount",
    ],
    "meta_value": _NUMBERS + _STATUS_TEXTS * 2,
    "variant_id": [1, 2],
    "variants.id": [1, 2],
    "product_id": list(range(1, 13)),
    "sponsor_id": list(range(1, 64)),
    "owner_id": list(range(1, 130)),
}
_CHOICES["email_address"] = _CHOICES["email"]
_FOREIGN_KEY_RANGES = {
    "order_number": 125,
    "original_order": 125,
    "order_id": 165,
    "customer_id": 52,
    "member_id": 62,
    "refund_id": 84,
    "order_line_id": 930,
}


def _random_note(rng: random.Random) -> str:
    order_number = rng.randint(2, 130)
    legacy_ref = rng.choice(
        [
            f"{order_number}",
            f"  {order_number}",
            f"{order_number} ",
            f"0{order_number}",
            f"{order_number}\r",
            f"{order_number}:1",
            "x",
        ]
    )
    return rng.choice(
        [
            "",
            "",
            "thanks",
            "a\nb:c",
            f"Copied\nRelay: r{order_number}\nLegacy:{legacy_ref}",
        ]
    )


def _random_note_attributes(rng: random.Random) -> str:
    def random_attribute() -> str:
        name = rng.choice(
            ["PartyID", "partyid", "HostID", "HostID", "pws", "SponsorID"]
        )
        whitespace = rng.choice(["", " \t"])
        value = rng.choice(["1", "1", "2", "3", "", "NONE", 'a\\"b', "é"])
        return f'{{"name"{whitespace}:"{name}",{whitespace}"order_id":{rng.choice(["null"] * 5 + ["1"])},"value":{whitespace}"{value}"}}'

    text = f"[{','.join(random_attribute() for _ in range(rng.randint(0, 5)))}]"
    return text[: rng.randint(0, len(text))] if rng.random() < 0.2 else text


def _random_amount(rng: random.Random) -> Decimal:
    return (
        Decimal(
            rng.choice(
                [
                    0,
                    50,
                    1000,
                    1000,
                    -250,
                    rng.randint(1, 20_000),
                    rng.randint(1, 20_000),
                ]
            )
        )
        / 100
    )


_GENERATORS: dict[str, Callable[[random.Random], object]] = {
    "store_orders.note": _random_note,
    "note_attributes": _random_note_attributes,
    "decimal(12,2)": _random_amount,
    "string": lambda rng: rng.choice(_TEXTS),
    "int": lambda rng: rng.choice([0, 1, 1, 1, 2, 3]),
    "bigint": lambda rng: rng.randint(1, 5),
    "double": lambda rng: rng.uniform(-90, 90),
    "boolean": lambda rng: rng.random() < 0.5,
    "date": lambda rng: date(2023, 3, rng.randint(10, 14)),
    "timestamp_ntz": lambda rng: rng.choice(_BASE_TIMESTAMPS)
    + timedelta(seconds=rng.choice(_OFFSET_SECONDS)),
}


def _value(rng: random.Random, parent: str, name: str, data_type: DataType) -> object:
    if (
        name != "synced_at"
        and name not in _NON_NULL_COLUMNS.get(parent, ())
        and rng.random() < _NULL_RATE
    ):
        return None
    if isinstance(data_type, ArrayType):
        length = (
            rng.choice([0, 0, 0, 0, 2, 5, 5])
            if name == "properties"
            else rng.randint(0, 3)
        )
        items = [
            _value(rng, parent, name, data_type.elementType) for _ in range(length)
        ]
        return items + items[:1] if rng.random() < 0.2 else items
    if isinstance(data_type, StructType):
        return {
            field.name: _value(rng, name, field.name, field.dataType)
            for field in data_type
        }
    for key in (f"{parent}.{name}", name, data_type.simpleString()):
        if key in _CHOICES:
            return rng.choice(_CHOICES[key])
        if key in _FOREIGN_KEY_RANGES:
            return (
                1 if rng.random() < 1 / 3 else rng.randint(1, _FOREIGN_KEY_RANGES[key])
            )
        if key in _GENERATORS:
            return _GENERATORS[key](rng)
    raise LookupError(f"no values for {parent}.{name}")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table. Storefront notes are never null, so legacy orders reach the marts."""
    rng, tables = random.Random(seed), {}
    for table, ddl in SCHEMAS.items():
        key_field, *fields = StructType.fromDDL(ddl)
        key_values = (
            _CATALOG_SKUS
            if table == "catalog_skus"
            else range(1, _ROW_COUNTS[table] + 1)
        )
        rows = [
            {key_field.name: value}
            | {
                field.name: _value(rng, table, field.name, field.dataType)
                for field in fields
            }
            for value in key_values
        ]
        tables[table] = (
            rows + rng.choices(rows, k=len(rows) // 5)
            if table in _REDELIVERED_TABLES
            else rows
        )
    return tables
