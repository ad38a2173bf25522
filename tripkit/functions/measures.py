"""Aggregate measures over money and distances.

Amounts are dollars with cents and distances are hundredths of a mile, so both are
fixed-point values with two decimals. Sums and means accumulate the exact number of
cents in a 64-bit integer: the result is the same whatever the partitioning or
summation order, and the aggregate stays a fast hash aggregate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 100  # two decimal places


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _cents(c) -> Column:
    return F.round(_col(c) * SCALE).cast("bigint")


def exact_sum(c) -> Column:
    """Sum of the non-null values, null when there are none."""
    return F.sum(_cents(c)).cast("double") / SCALE


def exact_mean(c) -> Column:
    """Mean of the non-null values, null when there are none."""
    return F.sum(_cents(c)).cast("double") / SCALE / F.count(_col(c))


def percent_share(part, total) -> Column:
    """``part / total * 100``, null when the total is zero."""
    return F.try_divide(_col(part).cast("double"), _col(total)) * 100
