"""Tests for URL rules and host reputation. All hosts and their outcomes are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.llm.host_reputation import classify_urls
from orderloom.llm.queries import URL_RULES
from orderloom.llm.urls import parse_host, find_matching_rule
from tests.llm.samples import table
from tests.support.comparison import values

OUTCOME_SCHEMA = "url string, is_bad boolean"


def make_outcomes(host, n_bad, n_good):
    return [
        (f"https://{host}/", is_bad) for is_bad in [True] * n_bad + [False] * n_good
    ]


def score_hosts(spark, hosts, outcomes):
    pages = table(spark, [(f"http://{host}/page",) for host in hosts], "url string")
    return {
        row.host: row
        for row in classify_urls(
            pages, table(spark, outcomes, OUTCOME_SCHEMA)
        ).collect()
    }


def test_applies_rules_to_edge_case_urls_without_labels(spark):
    expected = [
        (
            "HTTP://Blog.EXAMPLE.org/es/X?q=/#f",
            "blog.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("x://É.com/de/#http://a.org/", "É.com", "/de/", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://telecom?/de/", "telecom", "", None, "allow"),
        (
            f"http://{'a' * 100_000}.com/fr/",
            f"{'a' * 100_000}.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, row[0], "mine") for n, row in enumerate(expected)]
    pages = table(spark, rows, "host_key long, url string, verdict string")
    classified_df = classify_urls(
        pages, table(spark, [(None, None)], OUTCOME_SCHEMA), URL_RULES
    )
    assert [
        row[1:]
        for row in values(
            classified_df, "host_key", "url", "host", "path", "rule", "verdict"
        )
    ] == expected
    assert set(values(classified_df, "n_labelled", "bad_rate")) == {(0, 0.5)}


def test_block_takes_precedence_among_equal_length_rules(spark):
    matched_rule = find_matching_rule(
        F.lit("a.org"), F.lit("/en"), {"a.org/": "allow", "org/en": "block"}
    )
    assert spark.range(1).select(matched_rule).first()[0] == ("org/en", "block")


def test_parse_host_extracts_suffix_domain_and_hostname(spark):
    expected = {
        "a.b.example.org": ("org", "example.org", "a.b.example.org"),
        "me@shop.example.co.uk.:80": ("co.uk", "example.co.uk", "shop.example.co.uk"),
        "192.0.2.1:8080": ("", "192.0.2.1", "192.0.2.1"),
        "intranet": ("intranet", "intranet", "intranet"),
        "": ("", "", ""),
    }
    hosts = table(spark, zip(expected), "host string")
    parsed_rows = hosts.select(
        "host", *alias_columns(**parse_host(F.col("host")))
    ).collect()
    assert {row[0]: row[1:] for row in parsed_rows} == expected


def test_hosts_with_few_labels_inherit_from_their_domain_and_suffix(spark):
    outcomes = make_outcomes("unlucky.good0.test", 1, 0) + make_outcomes(
        "rogue.good1.test", 300, 10
    )
    for domain in range(12):
        for host in range(4):
            outcomes += make_outcomes(f"h{host}.good{domain}.test", 1, 19)
            outcomes += make_outcomes(f"h{host}.any{domain}.invalid", 19, 1)
    for host in range(12):
        outcomes += make_outcomes(f"h{host}.spam.test", 19, 1)
    expected = {
        "unlucky.good0.test": "allow",
        "rogue.good1.test": "block",
        "new.good1.test": "allow",
        "new.spam.test": "block",
        "new.unseen.test": "allow",
    }
    host_scores = score_hosts(spark, [*expected, "new.unseen.invalid"], outcomes)
    assert {host: host_scores[host].verdict for host in expected} == expected
    assert (
        host_scores["new.unseen.test"].bad_rate < 0.3
        and host_scores["new.unseen.invalid"].bad_rate > 0.8
    )


def test_estimates_outperform_raw_rates_and_lower_bounds_are_calibrated(spark):
    rng = random.Random(1)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(60):
        domain_mean = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.test" for i in range(10)):
            true_rates[host] = rng.betavariate(20 * domain_mean, 20 * (1 - domain_mean))
            n_bad = sum(rng.random() < true_rates[host] for _ in range(6))
            raw_rates[host], outcomes = n_bad / 6, outcomes + make_outcomes(
                host, n_bad, 6 - n_bad
            )
    host_scores = score_hosts(spark, true_rates, outcomes)
    squared_error = sum(
        (host_scores[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()
    )
    assert squared_error < 0.4 * sum(
        (raw_rates[host] - rate) ** 2 for host, rate in true_rates.items()
    )
    coverage_flags = [
        host_scores[host].bad_rate_bound < rate for host, rate in true_rates.items()
    ]
    assert sum(coverage_flags) / len(coverage_flags) == pytest.approx(0.95, abs=0.05)


def test_handles_empty_input(spark):
    assert score_hosts(spark, [], []) == {}
