"""Exact monetary arithmetic, null-safe sums and binning."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"

# A double preserves up to 15 significant decimal digits.
_MAX_EXACT_CENTS = 1e15
_LOW_BITS = 20


def is_finite(column: str) -> Column:
    """Check that a floating-point column is neither NaN nor infinite. Null input gives null."""
    return F.abs(column) < float("inf")


def to_money(column: str) -> Column:
    """Cast to a decimal rounded half up to cents, so sums do not depend on row order."""
    return F.col(column).cast(MONEY_TYPE)


def cents(column: str) -> Column:
    """Return ``to_money(column)`` as integer cents, far cheaper to sum, sort and shuffle."""
    amount = F.col(column)
    nearest_cents = F.rint(amount * 100)
    is_whole_cents = (nearest_cents / 100 == amount) & (
        F.abs(nearest_cents) < _MAX_EXACT_CENTS
    )
    half_up_cents = (to_money(column) * 100).cast("bigint")
    return F.when(is_whole_cents, nearest_cents.cast("bigint")).otherwise(half_up_cents)


def from_cents(amount_cents: Column, result_type: str = MONEY_TYPE) -> Column:
    """Convert integer cents to a monetary amount."""
    return (amount_cents * Decimal("0.01")).cast(result_type)


def money_sum(column: str) -> Column:
    """Sum a double column exactly, rounding each amount half up to cents.

    Returns null if there are no values. The high and low bits of the cents are summed separately
    to avoid integer overflow.
    """
    high_sum = F.sum(F.shiftright(cents(column), _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(cents(column).bitwiseAND((1 << _LOW_BITS) - 1))
    return from_cents(high_sum * (1 << _LOW_BITS) + low_sum)


def decimal_sum(column: str) -> Column:
    """Sum a column that already holds exact amounts, returning null if there are no values."""
    return F.sum(column).cast(MONEY_TYPE)


def sum_or_zero(value: Column | str, result_type: str = "bigint") -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(result_type)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))
