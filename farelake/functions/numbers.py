"""Numeric expressions for rounding to cents, logarithmic bucketing and clamping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, log1p, rint, signum, when

from farelake.functions.missing import as_column, is_finite

# Below this limit, amount * 100 is accurate to 0.001 cents, and a sum of ten fits in 64 bits.
ORDINARY_AMOUNT = 1e10


def exact_cents(amount: Column | str) -> Column:
    """Round to whole cents as a decimal; null unless the amount is finite and below 10 ** 31.

    Rounding uses the amount's printed decimal representation, with ties away from zero. For
    example, 10.075 becomes 1008 cents even though the underlying double is slightly smaller.
    """
    return (as_column(amount).try_cast("decimal(33, 2)") * 100).cast("decimal(33, 0)")


def cents(amount: Column | str) -> Column:
    """Return `exact_cents` as a bigint that saturates on overflow; null for non-finite amounts.

    Only amounts close to a half-cent tie incur the cost of a decimal allocation.
    """
    amount = as_column(amount)
    scaled = amount * 100
    near_tie = (F.abs(scaled - rint(scaled)) > 0.49) & (F.abs(amount) < ORDINARY_AMOUNT)
    rounded = when(near_tie, exact_cents(amount).cast("bigint")).otherwise(
        floor(scaled + 0.5)
    )
    return when(is_finite(amount), rounded)


def value_band(column: Column | str, resolution: int) -> Column:
    """Return a logarithmic bucket index, with a relative bucket width of about 1 / `resolution`.

    The index is monotonically non-decreasing in the input value.
    """
    return floor(signum(column) * log1p(F.abs(column)) * resolution)


def clamp(column: Column | str, low: float, high: float) -> Column:
    return least(greatest(column, lit(low)), lit(high))
