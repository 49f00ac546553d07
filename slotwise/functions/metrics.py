"""Target attainment and forecast error metrics."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.rounding import round_tenth

# Minimum attainment percentages for a target to count as met or nearly met.
TARGET_MET_PCT = 100
TARGET_NEAR_PCT = 80


@cache
def achieved_pct(actual: str = "actual_rev", target: str = "target_rev") -> Column:
    """Return ``actual`` as a percentage of ``target``, to one decimal place; null unless the target is positive."""
    return F.when(F.col(target) > 0, round_tenth(F.try_divide(actual, target) * 100))


def band(pct: Column) -> Column:
    """Classify attainment as ``met``, ``near`` or ``missed``. Null counts as missed."""
    return (
        F.when(pct >= TARGET_MET_PCT, "met")
        .when(pct >= TARGET_NEAR_PCT, "near")
        .otherwise("missed")
    )


def relative_error(actual: Column, prediction: Column) -> Column:
    """Return the absolute error divided by the actual value, which must be positive."""
    return F.abs(actual - prediction) / actual


def mape(actual: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the unrounded mean absolute percentage error."""
    return F.avg(relative_error(actual, prediction)) * 100
