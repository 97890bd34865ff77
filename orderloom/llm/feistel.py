"""A keyed permutation of mixed-radix numbers, as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.frames import let

ROUNDS = 10


def _as_text(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")


def _random_bits(seed: Column, position: Column) -> Column:
    """Derive 60 pseudo-random bits from a seed and a position."""
    return F.conv(
        F.substring(F.sha2(F.concat_ws(":", seed, position), 256), 1, 15), 16, 10
    ).cast("bigint")


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of digits. Each input and output digit is less than its radix.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round derives offsets
    from the key and one half with SHA-256 and adds them to the other half modulo the radices, so it is invertible.
    """

    def apply_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_fixed(position: Column) -> Column:
                return (position + round_number) % 2 == 0

            def shift_digits(seed: Column) -> Column:
                return F.transform(
                    state,
                    lambda digit, i: F.when(is_fixed(i), digit).otherwise(
                        (digit + _random_bits(seed, i)) % F.get(bases, i)
                    ),
                )

            fixed_half = F.filter(state, lambda _, i: is_fixed(i))
            return let(
                F.sha2(
                    F.concat_ws(
                        ":", key, round_number, _as_text(bases), _as_text(fixed_half)
                    ),
                    256,
                ),
                shift_digits,
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            digits.cast("array<bigint>"),
            apply_round,
        )

    return let(radices, apply_rounds)
