"""Multi-week target forecasts and staffing plans."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.calendar import get_next_week_range
from slotwise.functions.cells import is_whole_hour
from slotwise.functions.rounding import rounded_mean
from slotwise.operators.targets import DAY_KEY, targets_between

HORIZON_WEEKS = 4
CUPS_PER_STAFF_HOUR = 20


def multi_week_targets(
    sales: DataFrame, as_of: date, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Apply the two-week average recursively from next week, treating each target as one row of history.

    Each store, weekday and slot is an independent series, so the recurrence is computed across the columns
    of one aggregated row. ``week_0`` and ``week_1`` are the two weeks before the forecast horizon.
    """
    if weeks < 1:
        raise ValueError("the horizon must be at least one week")
    history_start = get_next_week_range(as_of)[0] - timedelta(weeks=2)
    day_offset = F.datediff("date", F.lit(history_start))
    series = (
        sales.filter(day_offset.between(0, 13))
        .groupBy("store_id", (day_offset % 7).alias("weekday_num"), "time")
        .agg(
            _week_totals(day_offset < 7).alias("week_0"),
            _week_totals(day_offset >= 7).alias("week_1"),
        )
    )
    horizon = range(2, weeks + 2)
    for week in horizon:
        series = series.withColumn(
            f"week_{week}",
            _average_week_totals(F.col(f"week_{week - 2}"), F.col(f"week_{week - 1}")),
        )
    exploded_targets = F.posexplode(
        F.array(*[f"week_{week}" for week in horizon])
    ).alias("index", "target")
    return series.select("store_id", "weekday_num", "time", exploded_targets).select(
        "store_id",
        (F.lit(history_start) + (F.col("index") + 2) * 7 + F.col("weekday_num")).alias(
            "date"
        ),
        "time",
        (F.col("index") + 1).alias("weeks_ahead"),
        F.col("target.cups").alias("target_cups"),
        F.col("target.revenue").alias("target_rev"),
    )


def staffing_plan(
    sales: DataFrame, as_of: date, capacity: int = CUPS_PER_STAFF_HOUR
) -> DataFrame:
    """Estimate next week's staffing per store and day, assuming ``capacity`` cups per person per hour."""
    if capacity <= 0:
        raise ValueError("capacity must be positive")
    staff = F.col("staff")
    return (
        targets_between(sales, *get_next_week_range(as_of))
        .filter(is_whole_hour(F.col("time")))
        .withColumn(
            "staff", F.greatest(F.ceil(F.col("target_cups") / capacity), F.lit(0))
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("target_cups").alias("target_cups"),
            F.sum(staff).alias("staff_hours"),
            F.count_if(staff > 0).cast("int").alias("staffed_slots"),
            F.max(staff).alias("peak_staff"),
            F.min_by("time", F.struct(-staff, "time")).alias("peak_time"),
        )
    )


def _week_totals(in_week: Column) -> Column:
    totals = [
        F.sum(F.when(in_week, F.col(name)).otherwise(0)).alias(name)
        for name in ("cups", "revenue")
    ]
    return F.struct(F.count_if(in_week).alias("entries"), *totals)


def _average_week_totals(first_week: Column, second_week: Column) -> Column:
    entry_count = first_week["entries"] + second_week["entries"]
    means = [
        rounded_mean(first_week[name] + second_week[name], entry_count).alias(name)
        for name in ("cups", "revenue")
    ]
    return F.struct(F.lit(1).alias("entries"), *means)
