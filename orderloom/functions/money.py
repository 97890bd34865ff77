"""Exact monetary arithmetic. Sources store decimal dollars; the warehouse stores cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

# Prices prorated across several lines are stored as cents with two decimal places.
FRACTIONAL_CENTS = "decimal(18,2)"
FRACTIONAL_CENTS_SUM = "decimal(28,2)"


def cents(dollars: ColumnOrName) -> Column:
    """Convert a dollar amount with at most two decimal places to integer cents."""
    return (as_column(dollars) * 100).cast("bigint")


def round_to_integer(amount: ColumnOrName) -> Column:
    """Round a decimal to the nearest integer, half away from zero."""
    return F.round(amount).cast("bigint")


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null amounts with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(amount))


def sum_as_cents(dollar_amounts: ColumnOrName) -> Column:
    """Sum an array of dollar amounts as cents, treating null arrays and null elements as 0."""
    zero = F.lit(0).cast("bigint")
    return coalesce_zero(
        F.aggregate(
            dollar_amounts, zero, lambda acc, amount: acc + coalesce_zero(cents(amount))
        )
    )


def prorate(amount: ColumnOrName, weight: ColumnOrName, of: ColumnOrName) -> Column:
    """Compute ``amount * weight / of``, rounded exactly to two decimal places, half away from zero.

    The ratio ``weight / of`` is treated as 0 if either value is null or 0; a null amount returns null.

    Decimal division rounds its quotient, so double rounding can push a value just below the midpoint
    over it. Integer division to thousandths only truncates, which never changes the final rounding.
    """
    wide_decimal = "decimal(38,0)"
    divisor = coalesce_zero(of)
    dividend = (
        as_column(amount).cast(wide_decimal)
        * F.when(divisor != 0, coalesce_zero(weight)).otherwise(0)
        * 1000
    )
    thousandths = F.call_function(
        "div", dividend, F.when(divisor != 0, divisor).otherwise(1).cast(wide_decimal)
    )
    return (thousandths.cast("decimal(19,0)") / 1000).cast(FRACTIONAL_CENTS)


def parse_cents(text: ColumnOrName, max_digits: int) -> Column:
    """Parse a plain decimal string such as `` -12.345`` to cents, rounded half away from zero, or null if invalid.

    ``max_digits`` limits the number of digits before the decimal point.
    """
    trimmed = F.trim(text)
    is_valid = trimmed.rlike(rf"\A-?[0-9]{{1,{max_digits}}}(\.[0-9]+)?\z")
    return F.when(is_valid, cents(trimmed.try_cast("decimal(18,2)")))
