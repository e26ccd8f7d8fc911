"""Monetary sums that are independent of partitioning.

Amounts are doubles, and floating-point summation is order-dependent, so equal revenues may no longer
tie. Whole cents sum exactly (up to 2**53 cents), as fast as a plain sum and without the overflow risk
of a decimal type. Fractional cents are summed separately.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

_TOLERANCE_CENTS = 1e-6
# Doubles of at least this magnitude have no fractional part, and converting to cents could overflow.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def exact_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return the unrounded sum of non-null amounts, as an aggregate or over `window`.

    The result can be summed again, which allows multi-stage aggregation.
    """
    cents = when(F.abs(amount) >= _INTEGRAL_DOUBLE_THRESHOLD, 0.0).otherwise(
        rint(amount * 100)
    )
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(amount - cents / 100)
    if window is not None:
        cents_sum = cents_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return cents_sum / 100 + remainder_sum


def round_money(amount: Column) -> Column:
    """Round `amount` to two decimals, half away from zero, allowing for floating-point error."""
    cents = F.abs(amount) * 100 + (0.5 + _TOLERANCE_CENTS)
    # Adding zero turns -0.0 into 0.0.
    rounded = signum(amount) * (cents - cents % 1) / 100 + 0.0
    return when(F.abs(amount) >= _INTEGRAL_DOUBLE_THRESHOLD, amount).otherwise(rounded)


def money_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return `exact_sum` rounded to two decimals, or null if there are no non-null amounts."""
    return round_money(exact_sum(amount, window))
