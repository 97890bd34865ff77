"""Replace PII with keyed, format-preserving pseudonyms using only built-in Spark functions.

Each value is matched by regex, validated, and permuted within the valid values of its format. For a given key,
equal values map to the same pseudonym in every document, distinct values map to distinct pseudonyms, and text
length is preserved. No lookup table or shuffle is needed.
"""

from __future__ import annotations

import calendar
import hashlib
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import named_struct
from orderloom.llm.feistel import permute
from orderloom.llm.frames import let, with_fields

# Dates are permuted within this range. Each of its 73,049 days is encoded as a two-digit mixed-radix number.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = 17, 4297

_ALPHANUMERIC = "[0-9A-Za-z]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"{_HEX}{{1,4}}"
# First group of a global or local address. Distinguishes compressed addresses from code like ``add::dec``.
_IPV6_START = f"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)"
_US_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
# Label required before a phone number that cannot be recognized by its digit grouping alone.
_PHONE_LABEL = r"(?i:t[eé]l|tel[eé]fono?|t[eé]l[eé]phone|phone|mobile|fax)\.?:? ?"
_ISO_DATE = r"(\d{4})-(\d\d)-(\d\d)"
# Credentials are detected by a preceding config key name or a known access key prefix.
_SECRET_LABEL = r"""(?i:\w{0,30}?(?:password|passwd|secret|token|api_?key))(?: ?= ?["']?|["']?: ?["'])"""
_KEY_PREFIX = r"(?:A[KS]IA(?=[0-9A-Z]{16}\b)|gh[pousr]_|sk_live_|xox[bp]-)"
# Cheap prefilter: every supported PII value matches it, but most texts do not.
_PII_PREFILTER = r"""[0-9@=_:"']|A[KS]IA|xox"""


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(segments, "")


def _extract_alphanumerics(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_ALPHANUMERIC), 0)


def _scramble(text: Column, key: Column, n_letters: int = 26) -> Column:
    """Permute digits within 0-9 and letters within the first ``n_letters``, preserving case and other characters."""

    def ascii_base(code: Column) -> Column:
        return (
            F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )

    def permute_chars(codes: Column) -> Column:
        radices = F.transform(
            codes, lambda code: F.when(code >= ord("A"), n_letters).otherwise(10)
        )
        digits = permute(
            F.transform(codes, lambda code: code - ascii_base(code)), radices, key
        )
        return F.zip_with(
            codes, digits, lambda code, digit: F.char(ascii_base(code) + digit)
        )

    return _replace_matches(
        text,
        _ALPHANUMERIC,
        let(F.transform(_extract_alphanumerics(text), F.ascii), permute_chars),
    )


def _scramble_between(
    value: Column, key: Column, head: str = "", tail: str = "", n_letters: int = 26
) -> Column:
    """Scramble ``value``, preserving the prefix matched by ``head`` and the suffix matched by ``tail``."""
    prefix, middle, suffix = (
        F.regexp_extract(value, f"^({head})(.*?)({tail})$", group)
        for group in (1, 2, 3)
    )
    return F.concat(prefix, _scramble(middle, key, n_letters), suffix)


def _luhn_remainder(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    terms = F.transform(
        F.reverse(_extract_alphanumerics(number)).cast("array<int>"), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10)


def _pseudonymize_card(value: Column, key: Column) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return F.concat_ws(
            "", payload, (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
        )

    payload = _scramble_between(F.left(value, F.length(value) - 1), key, head=r"\d")
    return F.when(_luhn_remainder(value) == 0, let(payload, append_check_digit))


def _iban_remainder(country: Column, check_digits: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat_ws("", remainder, F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        _extract_alphanumerics(F.concat(account, country, check_digits)),
        F.lit(0),
        update_remainder,
    )


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    country = F.substring(value, 1, 2)
    check_digits = F.substring(value, 3, 2)
    account = F.substr(value, F.lit(5))

    def format_iban(bban: Column) -> Column:
        return F.format_string(
            "%s%02d%s", country, 98 - _iban_remainder(country, F.lit("00"), bban), bban
        )

    return F.when(
        _iban_remainder(country, check_digits, account) == 1,
        let(_scramble(account, key), format_iban),
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return F.when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)

    octets = F.split(value, r"\.").cast("array<int>")
    radices = F.transform(
        octets,
        lambda octet: F.when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10),
    )
    digits = permute(
        F.transform(octets, lambda octet: octet - lower_bound(octet)), radices, key
    )
    return F.array_join(
        F.zip_with(
            octets,
            digits,
            lambda octet, digit: (lower_bound(octet) + digit).cast("string"),
        ),
        ".",
    )


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Map an SSN to a valid pseudonym: no part is 0, and the area number is below 900 and not 666."""

    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(permute(digits, F.lit([898, 99, 9999]), key), format_ssn)


def _pseudonymize_date(
    value: Column, key: Column, to_iso: str, from_iso: str
) -> Column:
    """Pseudonymize a date consistently across formats, using ``to_iso`` and ``from_iso`` to reorder its fields."""
    parsed = F.regexp_replace(value, r"(\d+)\D(\d+)\D(\d+)", to_iso).try_cast("date")
    day_offset = F.datediff(parsed, F.lit(FIRST_DAY))
    low_radix = _DAY_RADICES[1]
    digits = permute(
        F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
        F.lit(list(_DAY_RADICES)),
        key,
    )
    new_date = F.date_add(
        F.lit(FIRST_DAY),
        let(digits, lambda pair: pair[0] * low_radix + pair[1]).cast("int"),
    )
    return F.when(
        parsed.between(FIRST_DAY, LAST_DAY),
        F.regexp_replace(new_date.cast("string"), _ISO_DATE, from_iso),
    )


def _pseudonymize_unpadded_date(value: Column, key: Column, day_first: bool) -> Column:
    """Pseudonymize a date, preserving field widths. For days 29-31, which some months lack, only the year changes."""
    first, second, year = (
        F.split(value, "[./]")[part].cast("int") for part in range(3)
    )
    starts_with_day = value.contains(".") | F.lit(day_first)
    day = F.when(starts_with_day, first).otherwise(second)
    month = F.when(starts_with_day, second).otherwise(first)

    def make_domain(start: Column | int, count: int, step: int = 1) -> Column:
        return named_struct(least=F.lit(start), radix=F.lit(count), step=F.lit(step))

    def field_domain(field: Column, max_value: int) -> Column:
        return (
            F.when(day > 28, make_domain(field, 1))
            .when(field < 10, make_domain(1, 9))
            .otherwise(make_domain(10, max_value - 9))
        )

    def permute_fields(domains: Column) -> Column:
        digits = F.zip_with(
            F.array(day, year, month),
            domains,
            lambda field, dom: (field - dom.least) / dom.step,
        )
        return F.zip_with(
            permute(digits, domains.radix, key),
            domains,
            lambda digit, dom: dom.least + digit * dom.step,
        )

    def format_date(fields: Column) -> Column:
        ordered = F.when(
            starts_with_day, F.array(fields[0], fields[2], fields[1])
        ).otherwise(F.array(fields[2], fields[0], fields[1]))
        return _replace_matches(value, r"\d+", ordered.cast("array<string>"))

    years = range(FIRST_DAY.year, LAST_DAY.year + 1)
    leap_years = list(filter(calendar.isleap, years))
    leap_domain = F.when(
        (month == 2) & (day == 29), make_domain(leap_years[0], len(leap_years), 4)
    )
    domains = F.array(
        field_domain(day, 28),
        leap_domain.otherwise(make_domain(years[0], len(years))),
        field_domain(month, 12),
    )
    is_valid = (
        F.concat_ws("-", year, month, day).try_cast("date").between(FIRST_DAY, LAST_DAY)
    )
    return F.when(is_valid, let(let(domains, permute_fields), format_date))


class _PiiFormat(NamedTuple):
    """A PII format. ``pseudonym`` takes a matching value and a key, and returns null if the value is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def _build_pii_formats(day_first: bool) -> list[_PiiFormat]:
    """Return the supported PII formats in match priority order."""
    slash_order = ("$3-$2-$1", "$3/$2/$1") if day_first else ("$3-$1-$2", "$2/$3/$1")
    return [
        _PiiFormat(
            "email",
            r"[\p{L}\w.%+-]{1,64}+@(?:[\p{L}\w-]{1,63}\.){1,8}\p{L}{2,24}",
            partial(_scramble_between, tail=r"\.\p{L}+"),
        ),
        _PiiFormat(
            "secret",
            rf"{_SECRET_LABEL}[\w/+-]{{8,}}+|{_KEY_PREFIX}[\w-]{{16,}}+",
            partial(_scramble_between, head=f"(?:{_SECRET_LABEL})?{_KEY_PREFIX}?"),
        ),
        _PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
            _pseudonymize_iban,
        ),
        _PiiFormat(
            "phone",
            rf"(?:\+1[ .-]?)?{_US_PHONE}|\+1(?:[ ()-]{{0,2}}\d){{10}}|\+[2-9](?:[ ()-]{{0,2}}\d){{7,14}}(?!\.\d)"
            rf"|\+[2-9]\d(?:\.\d{{1,4}}){{3,5}}"
            rf"|{_PHONE_LABEL}(?!(?:1[ .-])?{_US_PHONE})\(?\d(?:[ ()./-]{{0,2}}\d){{6,12}}",
            partial(_scramble_between, head=rf"\+[17]|\+\d\d|{_PHONE_LABEL}|"),
        ),
        _PiiFormat(
            "card",
            r"(?<!\d\.)\d{13,19}|(?!19|20)\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
            _pseudonymize_card,
        ),
        _PiiFormat(
            "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn
        ),
        _PiiFormat(
            "ip",
            rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
            _pseudonymize_ip_address,
        ),
        _PiiFormat(
            "ip",
            rf"{_IPV6_GROUP}(?::{_IPV6_GROUP}){{7}}|{_IPV6_START}(?::{_IPV6_GROUP}){{0,5}}:(?::{_IPV6_GROUP}){{1,6}}",
            partial(_scramble_between, head=_IPV6_GROUP, n_letters=6),
        ),
        _PiiFormat(
            "mac", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}", partial(_scramble, n_letters=6)
        ),
        _PiiFormat(
            "date",
            _ISO_DATE,
            partial(_pseudonymize_date, to_iso="$1-$2-$3", from_iso="$1-$2-$3"),
        ),
        _PiiFormat(
            "date",
            r"\d\d\.\d\d\.\d{4}",
            partial(_pseudonymize_date, to_iso="$3-$2-$1", from_iso="$3.$2.$1"),
        ),
        _PiiFormat(
            "date",
            r"\d\d/\d\d/\d{4}",
            partial(_pseudonymize_date, to_iso=slash_order[0], from_iso=slash_order[1]),
        ),
        _PiiFormat(
            "date",
            r"\d{4}/\d\d/\d\d",
            partial(_pseudonymize_date, to_iso="$1-$2-$3", from_iso="$1/$2/$3"),
        ),
        _PiiFormat(
            "date",
            r"(?<!\d[./])[1-9]\d?(?:/[1-9]\d?/|\.[1-9]\d?\.)\d{4}(?!\.\d)",
            partial(_pseudonymize_unpadded_date, day_first=day_first),
        ),
    ]


def _build_combined_pattern(formats: list[_PiiFormat]) -> str:
    """Build one regex for all formats. A match cannot be part of a longer token, but may be followed by a time."""
    return rf"(?<!{_ALPHANUMERIC})(?:{'|'.join(fmt.pattern for fmt in formats)})(?:(?!{_ALPHANUMERIC})|(?=T\d\d:))"


def _find_pii(text: Column, key: str, formats: list[_PiiFormat]) -> Column:
    """Return the ``kind``, ``value`` and ``pseudonym`` of each match. The pseudonym is null for invalid values."""
    if not key:
        raise ValueError("the key must not be empty")

    def build_finding(value: Column) -> Column:
        candidates = []
        for kind, pattern, pseudonym_fn in formats:
            derived_key = F.lit(hashlib.sha256(f"{kind}:{key}".encode()).hexdigest())
            finding = named_struct(
                kind=F.lit(kind),
                value=value,
                pseudonym=pseudonym_fn(value, derived_key),
            )
            candidates.append(F.when(value.rlike(f"^(?:{pattern})$"), finding))
        return F.coalesce(*candidates)

    prefiltered = F.when(text.rlike(_PII_PREFILTER), text).otherwise("")
    return F.transform(
        F.regexp_extract_all(prefiltered, F.lit(_build_combined_pattern(formats)), 0),
        build_finding,
    )


def _pseudonymization_result(text: Column, key: str, day_first: bool) -> Column:
    formats = _build_pii_formats(day_first)

    def apply_pseudonyms(findings: Column) -> Column:
        replacements = F.transform(
            findings, lambda finding: F.coalesce(finding.pseudonym, finding.value)
        )
        kinds = F.filter(findings, lambda finding: finding.pseudonym.isNotNull()).kind
        new_text = F.when(
            F.size(findings) > 0,
            _replace_matches(text, _build_combined_pattern(formats), replacements),
        ).otherwise(text)
        return named_struct(
            text=new_text,
            n_pseudonyms=F.size(kinds).cast("bigint"),
            pii_kinds=F.array_distinct(kinds),
        )

    return let(_find_pii(text, key, formats), apply_pseudonyms)


def pseudonymized_text(text: Column, key: str, day_first: bool = False) -> Column:
    """Return the text produced by ``pseudonymize`` as a column expression."""
    return _pseudonymization_result(text, key, day_first).text


def pseudonymize(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Replace the PII in ``text`` and add the replacement count ``n_pseudonyms`` and the types ``pii_kinds``.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, IP and MAC addresses, dates from
    1900 to 2099, phone numbers, email addresses and credentials. Pseudonyms pass the same validation as the
    originals, and invalid values are left unchanged. A card's first digit, country codes, top-level domains
    and the first group of an IPv6 address are preserved. ``day_first`` controls how 01/02/2003 is parsed. Unpadded
    dates like 1/2/2003 must keep their length, so their pseudonyms are only consistent across unpadded formats.

    Anyone with access to ``key`` or the query plan can reverse the pseudonyms.

    Null and empty texts are returned unchanged with 0 pseudonyms. Long texts are not truncated. If matches overlap,
    the leftmost is used. All rows are preserved, and existing columns with the output names are overwritten.
    """
    return with_fields(
        docs, _pseudonymization_result(F.col("text").cast("string"), key, day_first)
    )


def pseudonym_edits(text: Column, key: str, day_first: bool = False) -> Column:
    """Return the edits ``pseudonymize`` makes: character counts to ``keep`` and ``delete``, and text to ``insert``."""
    formats = _build_pii_formats(day_first)

    def build_edit(gap: Column, finding: Column) -> Column:
        replacement = F.coalesce(finding.pseudonym, finding.value)
        return named_struct(
            keep=F.length(gap), delete=F.length(finding.value), insert=replacement
        )

    def build_edits(findings: Column) -> Column:
        gaps = F.split(
            F.when(F.size(findings) > 0, text).otherwise(""),
            _build_combined_pattern(formats),
        )
        return F.zip_with(F.slice(gaps, 1, F.size(findings)), findings, build_edit)

    return let(_find_pii(text, key, formats), build_edits)
