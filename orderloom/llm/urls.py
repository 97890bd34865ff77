"""Parse URLs and hosts, and match them against allow and block rules."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import named_struct

ALLOW, BLOCK = "allow", "block"

# The most common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.id",
    "co.il",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.hk",
    "com.mx",
    "com.sg",
    "com.tr",
    "com.tw",
    "com.ua",
    "edu.au",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.br",
    "org.uk",
)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host, with A-Z lowercased, and its path.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def parse_host(
    host: Column, suffixes: Iterable[str] = TWO_LABEL_SUFFIXES
) -> dict[str, Column]:
    """Extract a host's public ``suffix``, registered ``domain`` and ``site`` (the host without userinfo or port).

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    site = F.regexp_replace(host, r"^.*@|\.?(:\d*)?\z", "")
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")
    suffix_pattern = "|".join([*map(re.escape, suffixes), "[^.]*"])
    suffix = F.regexp_extract(site, rf"(?:^|\.)({suffix_pattern})\z", 1)
    domain = F.regexp_extract(site, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))\z", 1)
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "site": site,
    }


def find_matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null if no rule matches.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to a verdict. A rule matches its host
    and all subdomains. Block rules take precedence over allow rules of the same length.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        rule_host, slash, path_prefix = rule.partition("/")
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule_host.lower()}"
        ) & path.startswith(slash + path_prefix)
        cases.append(
            F.when(is_match, named_struct(rule=F.lit(rule), verdict=F.lit(rules[rule])))
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
