"""Add holiday flags, names and labels to DataFrames with a ``date`` column.

The holiday table may contain duplicate dates and conflicting or missing names, so it is deduplicated by
date before joining. Date-only lookups are broadcast, since the supported range has at most 73,049 dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import labels
from slotwise.functions.calendar import FIRST_DAY, LAST_DAY, is_weekend
from slotwise.operators.skew import join_lookup

# Minimum number of consecutive days off in a long weekend.
LONG_WEEKEND_DAYS = 3


def with_holiday_flag(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add ``is_holiday``: 1 if the date is in the holiday table, with or without a name."""
    return _with_date_flag(df, holidays_df, "is_holiday")


def with_holiday_name(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add ``holiday``: the date's lexicographically first holiday name, or an empty string if it has none."""
    names_df = (
        _filter_named_holidays(holidays_df)
        .groupBy("date")
        .agg(F.min("holiday").alias("holiday"))
    )
    return join_lookup(df, names_df, ["date"], "left").fillna({"holiday": ""})


def with_day_label(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add ``day_label``, marking named holidays with a star."""
    label = labels.day_label(F.col("date"), F.col("_is_named") == 1)
    return (
        _with_date_flag(df, _filter_named_holidays(holidays_df), "_is_named")
        .withColumn("day_label", label)
        .drop("_is_named")
    )


def with_long_weekend_flag(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add ``is_long_weekend``: 1 for dates in a run of at least three consecutive weekend days or holidays.

    Such a run must include a weekday holiday, so only the date ranges around those holidays are checked.
    """
    day, first_day = F.col("date"), F.col("first_day")
    date_range = F.sequence(first_day, first_day + (LONG_WEEKEND_DAYS - 1))
    long_weekends_df = (
        holidays_df.select("date")
        .filter(~is_weekend(day))
        .select(
            day,
            F.explode(F.sequence(day - (LONG_WEEKEND_DAYS - 1), day)).alias(
                "first_day"
            ),
        )
        .groupBy(first_day)
        .agg(F.size(F.collect_set(day)).alias("free_working_days"))
        .filter(
            F.col("free_working_days") + F.size(F.filter(date_range, is_weekend))
            == LONG_WEEKEND_DAYS
        )
        .select(F.explode(date_range).alias("date"))
    )
    return _with_date_flag(df, long_weekends_df, "is_long_weekend")


def _filter_named_holidays(holidays_df: DataFrame) -> DataFrame:
    return holidays_df.filter(F.col("holiday") != "")


def _with_date_flag(df: DataFrame, dates_df: DataFrame, flag_col: str) -> DataFrame:
    lookup_df = (
        dates_df.filter(F.col("date").between(FIRST_DAY, LAST_DAY))
        .select("date")
        .distinct()
    )
    flagged_df = df.join(
        F.broadcast(lookup_df.withColumn(flag_col, F.lit(1))), "date", "left"
    )
    return flagged_df.select(
        *df.columns, F.coalesce(flag_col, F.lit(0)).alias(flag_col)
    )
