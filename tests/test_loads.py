"""Tests for loading CSV extracts and JSON documents. All malformed records are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from orderloom.sources.legacy_extract import extract_schema, load_extract
from orderloom.sources.order_documents import load_documents
from orderloom.sources.raw import RawTables
from tests.support.comparison import values

VALID_ORDER = {
    "order_source": 1,
    "bonus_period": 202103,
    "entry_date": "2021-03-15",
    "entry_time": 0,
    "total_invoice": 1,
}


@pytest.fixture
def load_csv(spark, tmp_path):
    """Return a function that writes and loads a CSV extract with one record per dict of raw field values."""

    def load(records, header=None):
        columns = extract_schema().names
        rows = [header or columns]
        rows += [
            [str({**VALID_ORDER, **record}.get(column, "")) for column in columns]
            for record in records
        ]
        (tmp_path / "extract.csv").write_bytes(
            "".join(",".join(row) + "\n" for row in rows).encode()
        )
        return load_extract(
            spark, str(tmp_path / "extract.csv"), str(tmp_path / "loaded")
        )

    return load


def test_extract_preserves_special_characters_and_nulls(load_csv):
    fields = {"": None, '""': "", '"a,""b""\\"': 'a,"b"\\', '"a\r\nb\n"': "a\r\nb\n"}
    fields |= {unquoted: unquoted for unquoted in (" a ", "É𝒜", "\\N")}
    loaded = load_csv(
        [{"order_number": n, "ship_to_name": field} for n, field in enumerate(fields)]
    )
    assert values(loaded.legacy_orders, "order_number", "ship_to.name") == list(
        enumerate(fields.values())
    )


def test_invalid_rows_are_quarantined_with_first_matching_reason(
    spark, load_csv, tmp_path
):
    cases = {
        "malformed": {"total_invoice": "lots"},
        "no_number": {"order_number": ""},
        "no_source": {"order_source": "", "bonus_period": "x"},
        "bad_period": {"bonus_period": 202113, "entry_time": -1},
        "bad_entry_time": {"entry_time": 24_00_00_00, "total_invoice": ""},
        "no_total": {"total_invoice": "", "order_source": 904},
        "no_original": {"order_source": 904},
    }
    records = [
        {"order_number": 2, "order_type": reason, **overrides}
        for reason, overrides in cases.items()
    ]
    loaded = load_csv([{"order_number": 1}, *records])
    assert values(loaded.quarantine, "order_type", "reject_reason") == [
        (reason, reason) for reason in sorted(cases)
    ]
    assert "lots" in values(loaded.quarantine, "raw_record")[0]
    assert values(
        RawTables(spark, str(tmp_path / "loaded"))["legacy_orders"], "order_number"
    ) == [1]


def test_extract_with_mismatched_header_raises(load_csv):
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        load_csv([{"order_number": 1}], header=extract_schema().names[::-1])


def test_splits_documents_into_tables_and_quarantines_malformed_records(
    spark, tmp_path
):
    order = {
        "id": 1,
        "created_at": "2023-03-12T02:30:00",
        "note": "a\nb é",
        "tags": ["x", None, "x"],
        "discount_codes": [{"code": "SAVE", "amount": 1.1}],
        "shipping_lines": [{"discounted_price": 4, "tax_lines": [{"price": 0.25}]}],
        "shipping_address": {"province_code": "ID"},
    }
    truncated = json.dumps({**order, "id": 2})[:-1]
    wrong_type = json.dumps({**order, "id": 3, "test": "perhaps"})
    malformed = [truncated, wrong_type, "{}", "[1]", "null"]
    (tmp_path / "orders.json").write_text(
        "\n".join([json.dumps(order), "", *malformed])
    )

    loaded = load_documents(
        spark, str(tmp_path / "orders.json"), str(tmp_path / "loaded")
    )

    assert values(loaded.quarantine, "document") == sorted(malformed)
    [stored] = values(loaded.orders, "created_at", "note", "ship_to_state")
    assert stored == (datetime(2023, 3, 12, 2, 30), order["note"], "ID")
    assert values(loaded.tags, "order_id", "tag") == [(1, "x"), (1, "x")]
    assert values(loaded.discount_codes, "order_id", "code", "amount") == [
        (1, "SAVE", Decimal("1.10"))
    ]
    assert values(loaded.shipping_lines, "order_id", "tax_lines.price") == [
        (1, [Decimal("0.25")])
    ]
    assert loaded.discount_applications.isEmpty()
