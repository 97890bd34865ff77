"""Extract attributes and cross-system references from the free-text fields of storefront orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import built_once
from orderloom.functions.text import first_capture

# Sentinel value for a missing attribute.
ABSENT = "NONE"

# Maps output column names to note attribute names.
_ATTRIBUTE_NAMES = {
    "sponsor_id": "SponsorID",
    "party_id": "PartyID",
    "host_id": "HostID",
    "date_of_birth": "dateOfBirth",
    "referrer": "referrer",
    "pws": "pws",
    "party_web_alias": "PartyWebAlias",
}

# Matches one serialized attribute. The JSON is often truncated, so use a regex instead of a parser.
_ATTRIBUTE_PATTERN = r'(?i)"name"\s*:\s*"{name}"\s*,\s*"order_id"\s*:\s*null\s*,\s*"value"\s*:\s*"([^"]*)"'


def _parse_note_line(line_number: int) -> Column:
    line = F.split_part("note", F.lit("\n"), F.lit(line_number))
    return F.split_part(line, F.lit(":"), F.lit(2))


@built_once
def legacy_reference() -> Column:
    """Extract the untrimmed legacy order number: empty if the note has none, null if the note was erased."""
    return _parse_note_line(3)


@built_once
def attribute_columns() -> dict[str, Column]:
    """Return expressions that extract each attribute from a raw order's ``note_attributes``, by column name."""
    return {
        column: F.coalesce(
            first_capture("note_attributes", _ATTRIBUTE_PATTERN.format(name=name)),
            F.lit(ABSENT),
        )
        for column, name in _ATTRIBUTE_NAMES.items()
    }


@built_once
def reference_columns() -> dict[str, Column]:
    """Return expressions that extract the relay and legacy references from a raw order's ``note``, by column name."""
    return {
        "relay_reference": _parse_note_line(2),
        "legacy_reference": legacy_reference(),
    }
