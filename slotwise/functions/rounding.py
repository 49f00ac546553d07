"""Half-even rounding. Spark's ``round`` rounds half up, and ``bround`` uses a double's decimal string form."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_whole(value: Column) -> Column:
    """Round to the nearest integer, with ties to even."""
    return F.rint(value).cast("long")


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to an integer, or null if ``count`` is zero."""
    return round_whole(F.try_divide(total, count))


def round_tenth(value: Column) -> Column:
    """Round the exact value of a double to one decimal place, never returning negative zero.

    Multiplying by ten can turn a near-tie into an apparent tie. Writing the product as 8x + 2x recovers
    its rounding error exactly (Dekker, 1971), and the sign of that error breaks the tie.
    """
    tenths = value * 10
    error = (value * 8 - tenths) + value * 2
    correction = F.when(
        F.abs(tenths - F.rint(tenths)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.rint(tenths + correction) / 10 + 0.0


def round_scaled_tenth(value: Column) -> Column:
    """Multiply by ten, round to an integer and divide by ten, never returning negative zero."""
    return F.rint(value * 10) / 10 + 0.0


def mean_of_tenths(score: Column) -> Column:
    """Return an aggregate expression for the mean of one-decimal scores, rounded to one decimal place.

    Scores are summed as integer tenths, so summation order cannot affect how ties are rounded.
    """
    return F.rint(F.avg(F.rint(score * 10))) / 10
