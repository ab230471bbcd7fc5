"""Exact arithmetic on monetary amounts.

Floating-point sums depend on the order of addition, which is nondeterministic on a cluster and could create or break
a tie between two customers. Amounts are therefore summed as integer cents. Partial sums also merge without rounding
error, so batch jobs, streams and incremental loads produce identical results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import AMOUNT_STATISTICS
from riskloom.functions.numbers import number

MOMENTS = ("amount_count", "cents", "cents_squared")


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents; null if it is missing."""
    return F.rint(number(amount) * 100).cast("bigint").cast("decimal(18,0)")


def from_cents(cents: Column) -> Column:
    """Convert a sum of cents to an amount, treating null (an empty sum) as 0."""
    return F.coalesce(cents.cast("double") / 100, F.lit(0.0))


def exact_sum(amount: Column | str) -> Column:
    """Return an aggregate expression that sums the non-missing amounts, exact to the cent."""
    return from_cents(F.sum(to_cents(amount)))


def amount_moments(amount: Column | str) -> dict[str, Column]:
    """Return a row's contribution to each of the ``MOMENTS``."""
    cents = F.coalesce(to_cents(amount), F.lit(0))
    return dict(
        zip(MOMENTS, (number(amount).isNotNull().cast("bigint"), cents, cents * cents))
    )


def amount_statistics() -> dict[str, Column]:
    """Compute the total, mean, count and sample standard deviation from the summed ``MOMENTS`` columns.

    Squares are centered on the integer part of the mean using integer arithmetic. This avoids catastrophic
    cancellation and gives identical amounts a standard deviation of exactly 0.
    """
    count, cents, sum_squares = map(F.col, MOMENTS)
    divisor = F.greatest(count, F.lit(1))
    integer_mean = F.call_function("div", cents, divisor)
    remainder = cents % divisor
    sum_sq_dev = (sum_squares - integer_mean * (cents + remainder)).cast(
        "double"
    ) - remainder.cast("double") ** 2 / divisor
    stddev = F.when(count > 1, F.sqrt(sum_sq_dev / (count - 1)) / 100).otherwise(0.0)
    total = from_cents(cents)
    return dict(
        zip(AMOUNT_STATISTICS, (total, F.try_divide(total, count), count, stddev))
    )
