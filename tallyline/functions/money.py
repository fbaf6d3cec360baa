"""Aggregation and rounding of monetary amounts stored as doubles.

Floating-point sums depend on row order, and therefore on partitioning and batch boundaries. Doubles
add integers exactly up to 2**53, so amounts are summed in cents. Unlike decimals, this keeps the
arithmetic on primitive types and preserves NaN and fractional cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat sums this close to half a cent as rounding ties, to allow for floating-point representation error.
_TIE_TOLERANCE_CENTS = 1e-6


def to_cents(amount: Column) -> Column:
    whole_cents = F.rint(amount * 100)
    return F.when(whole_cents / 100 == amount, whole_cents).otherwise(amount * 100)


def sum_cents(amount_col: str = "amount") -> Column:
    """Return an aggregate expression that sums an amount column in cents."""
    return F.sum(to_cents(F.col(amount_col)))


def from_cents(cents: Column) -> Column:
    return cents / 100


def round_cents(cents: Column) -> Column:
    """Round to whole cents, half-up (ties away from zero). Adding zero normalizes -0.0 to 0.0."""
    nearest, sign = F.rint(cents), F.signum(cents)
    return nearest + F.when(
        (cents - nearest) * sign >= 0.5 - _TIE_TOLERANCE_CENTS, sign
    ).otherwise(0.0)


def to_rounded_amount(cents: Column) -> Column:
    """Convert cents to an amount, rounded half-up to the nearest cent."""
    return from_cents(round_cents(cents))


def exceeds(amount: Column, limit: Column | float) -> Column:
    """Return ``amount > limit``, but false for NaN, which Spark treats as greater than any number."""
    return (amount > limit) & ~F.isnan(amount)
