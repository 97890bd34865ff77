"""Text parsing and normalization helpers. Malformed input returns null instead of failing the job."""

from __future__ import annotations

import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName


def parse_id(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, ignoring surrounding spaces. Return null for any other input."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def first_capture(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match. Return null if nothing matches, as distinct from an empty capture."""
    return F.when(F.rlike(text, F.lit(pattern)), F.regexp_extract(text, pattern, 1))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all leading and trailing ASCII whitespace, not just spaces."""
    return F.btrim(text, F.lit(string.whitespace))


def extract_digits(text: ColumnOrName) -> Column:
    """Keep only ASCII digits, e.g. to strip the punctuation from a phone number."""
    return F.regexp_replace(text, "[^0-9]", "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def tag_values(**values: Column) -> Column:
    """Return the non-null values as an array of ``keyword:value`` strings, so different kinds never collide."""
    return F.array_compact(
        F.array(*(F.concat(F.lit(f"{tag}:"), value) for tag, value in values.items()))
    )


def _build_accent_map() -> dict[str, str]:
    """Map Latin letters to their lowercase ASCII base letters, based on their Unicode names."""
    name_pattern = re.compile(r"LATIN (?:SMALL|CAPITAL) LETTER ([A-Z])(?: WITH .*)?")
    matches = {
        letter: name_pattern.fullmatch(unicodedata.name(letter, ""))
        for letter in map(chr, range(0x250))
    }
    return {letter: match[1].lower() for letter, match in matches.items() if match}


_ACCENT_MAP = _build_accent_map()


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase Latin letters and strip their accents."""
    return F.translate(text, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))


def similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Levenshtein similarity, normalized by the longer length, from 0 to 1 (identical)."""
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )
