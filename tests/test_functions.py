"""Tests for the money, text and date/time column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from orderloom.functions import dates, money, text


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates an expression on each input, given as a single value or a tuple."""

    def evaluate_expression(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema)
            .coalesce(1)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def prorate_exactly(amount, weight, total_weight):
    value = Fraction(amount * weight, total_weight) if total_weight else Fraction(0)
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths) / 100


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(-(10**7), 10**7)] * 3), min_size=50))
@example([(1, 1, 8), (-1, 1, 8), (1, 1, -8), (5, 3, 0), (10**13, 10**13, 3 * 10**13)])
@example([(1, 49_999_999, 10**10)])
def test_prorate_rounds_once_half_away_from_zero(evaluate, cases):
    prorated = evaluate(
        money.prorate("a", "b", of="c"), "a bigint, b bigint, c bigint", cases
    )
    assert prorated == [prorate_exactly(*case) for case in cases]


def test_prorate_returns_zero_for_null_share_and_null_for_null_amount(evaluate):
    cases = [(100, None, 3), (100, 1, None), (None, 1, 3), (None, 0, 0)]
    assert evaluate(
        money.prorate("a", "b", of="c"), "a bigint, b bigint, c bigint", cases
    ) == [0, 0, None, None]


def test_sum_as_cents_skips_nulls(evaluate):
    arrays = [[Decimal("1.25"), None, Decimal("-0.05")], [], None]
    assert evaluate(money.sum_as_cents("x"), "x array<decimal(12,2)>", arrays) == [
        120,
        0,
        0,
    ]


def test_parse_cents_accepts_only_plain_decimals(evaluate):
    valid = {" 1.005 ": 101, "-1.005": -101, "1.00" + "4" + "9" * 60: 100, "999": 99900}
    cases = valid | dict.fromkeys(["1000", "1.", ".5", "+1", "1e2", "1\n", "", None])
    assert evaluate(money.parse_cents("x", max_digits=3), "x string", cases) == list(
        cases.values()
    )


def test_parse_id_accepts_only_ascii_digits(evaluate):
    cases = {" 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["1" * 19, "-1", "1.0", "\t1", "1\n", "٣", "", None]
    )
    assert evaluate(text.parse_id("x"), "x string", cases) == list(cases.values())


def test_first_capture_distinguishes_no_match_from_empty_match(evaluate):
    assert evaluate(
        text.first_capture("x", "<(.*?)>"), "x string", ["<a><b>", "<>", "a"]
    ) == ["a", "", None]


def test_folding_lowercases_and_strips_accents(evaluate):
    assert evaluate(text.fold_case_and_accents("x"), "x string", ["Ørü-Šé Łz 7"]) == [
        "oru-se lz 7"
    ]


def test_parse_period_accepts_only_valid_months(evaluate):
    valid = {"202402": date(2024, 2, 1), "000112": date(1, 12, 1)}
    cases = valid | dict.fromkeys(
        ["202413", "202400", "000001", "20242", "202402\n", " 202402", None]
    )
    assert evaluate(dates.parse_period("x"), "x string", cases) == list(cases.values())


def test_combine_date_and_time_parses_integer_encoded_times(evaluate):
    day = date(2023, 3, 12)
    valid = {99: "00:00:00", 2_30_05_99: "02:30:05", 23_59_59_99: "23:59:59"}
    cases = valid | dict.fromkeys([-1, 24_00_00_00, 60_00_00, 60_00, 2**31 - 1, None])
    timestamps = evaluate(
        dates.combine_date_and_time("d", "t"),
        "d date, t int",
        [(day, encoded) for encoded in cases],
    )
    assert timestamps == [
        time and datetime.fromisoformat(f"{day} {time}") for time in cases.values()
    ]


def test_to_local_time_handles_dst_transitions(evaluate):
    utc = [
        datetime(2023, 3, 12, 8, 59),
        datetime(2023, 3, 12, 9),
        datetime(2023, 11, 5, 8),
    ]
    local = [
        datetime(2023, 3, 12, 1, 59),
        datetime(2023, 3, 12, 3),
        datetime(2023, 11, 5, 1),
    ]
    assert evaluate(dates.to_local_time("x"), "x timestamp_ntz", utc) == local


def test_negative_intervals_round_down(evaluate):
    intervals = [timedelta(seconds=1.9), timedelta(seconds=-0.1), timedelta(seconds=-2)]
    assert evaluate(
        dates.interval_seconds("x"), "x interval day to second", intervals
    ) == [1, -1, -2]
