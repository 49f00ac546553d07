"""Data quality checks for manually entered hourly rows: coverage and missing, duplicate, invalid or late entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import cells
from slotwise.functions.calendar import STANDARD_SLOTS, week_label, week_start
from slotwise.operators.cleaning import (
    filter_valid_dates,
    entry_date,
    has_invalid_date,
    standardize_entries,
    parse_entries,
)
from slotwise.operators.slot_grid import slot_cells, sum_by_slot
from slotwise.operators.targets import DAY_KEY, SLOT_KEY

# Minimum data required for a complete day, target history, a backtest and a test week.
MIN_DAY_ROWS = 5
MIN_HISTORY_DAYS = 14
MIN_BACKTEST_WEEKS = 3
MIN_TEST_ROWS = 10

# A row is late if it was entered at least this many days after its sales date.
LATE_THRESHOLD_DAYS = 2

# Maps the hourly sheet's numeric headers, as shown to staff, to their column names.
_NUMERIC_COLUMNS = {
    "order_counts": "order_counts",
    "cups": "cups",
    "revenues": "revenue",
}


def is_training_row() -> Column:
    """Return a predicate for forecast training rows: positive revenue and a slot label that contains an hour."""
    return (F.col("revenue") > 0) & cells.has_hour(F.col("time"))


def coverage_profile(entries: DataFrame) -> DataFrame:
    """Profile each store's usable history, including stores with no valid rows."""
    day, is_day = F.col("date"), F.col("is_day")
    days_and_slots = (
        parse_entries(entries)
        .select("store_id", day, F.when(day.isNotNull(), F.col("time")).alias("time"))
        .groupingSets(
            [["store_id", "date"], ["store_id", "time"]], "store_id", "date", "time"
        )
        .agg((F.grouping("date") == 0).alias("is_day"), F.count("*").alias("entries"))
    )
    store_stats = days_and_slots.groupBy("store_id").agg(
        _sum_where(is_day, "entries").alias("raw_rows"),
        _sum_where(day.isNotNull(), "entries").alias("sales_rows"),
        F.count(day).alias("days"),
        F.size(F.collect_set(week_start(day))).cast("long").alias("weeks"),
        F.count("time").alias("slots"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    return store_stats.withColumns(
        {
            f"{bound}_week": week_label(F.col(f"{bound}_date"))
            for bound in ("first", "last")
        }
    )


def sufficiency_checks(entries: DataFrame) -> DataFrame:
    """Check whether each store has enough valid data for targets, backtests and model comparison."""
    weekly_stats = (
        parse_entries(entries)
        .groupBy("store_id", "week_start")
        .agg(
            F.bool_or(has_invalid_date()).alias("has_bad_dates"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, weekday(date))"))).alias("days"),
            F.count_if(F.col("date").isNotNull() & is_training_row()).alias(
                "model_rows"
            ),
        )
    )
    active_week = F.when(F.col("model_rows") > 0, F.col("week_start"))
    store_stats = weekly_stats.groupBy("store_id").agg(
        F.bool_or("has_bad_dates").alias("has_bad_dates"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("days"),
        F.count(active_week).alias("active_weeks"),
        F.coalesce(F.max_by("model_rows", active_week), F.lit(0)).alias("test_rows"),
    )
    return store_stats.select(
        "store_id",
        (F.col("days") == 0).alias("is_empty"),
        "has_bad_dates",
        "days",
        (F.col("days") < MIN_HISTORY_DAYS).alias("short_history"),
        "active_weeks",
        (F.col("active_weeks") < MIN_BACKTEST_WEEKS).alias("skip_backtest"),
        "test_rows",
        (F.col("test_rows") < MIN_TEST_ROWS).alias("small_test"),
    )


def incomplete_days(sales: DataFrame, min_rows: int = MIN_DAY_ROWS) -> DataFrame:
    """Return store-days with fewer than ``min_rows`` rows, counting zero-valued and duplicate rows."""
    daily_stats = sales.groupBy(*DAY_KEY).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("revenue") > 0).alias("active_entries"),
        F.sum("revenue").alias("revenue"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return daily_stats.filter(F.col("entries") < min_rows)


def missing_slots(sales: DataFrame, slots: Sequence[str] = STANDARD_SLOTS) -> DataFrame:
    """Return standard slots that are missing from a non-empty store-day but used by that store on other days."""
    grid = slot_cells(
        sum_by_slot(sales, F.lit(1), slots), slots, used_within=["store_id"]
    )
    return grid.filter(F.isnull("total")).select(
        *SLOT_KEY, F.col("gaps").alias("missing_that_day")
    )


def find_duplicate_slot_entries(sales: DataFrame) -> DataFrame:
    """Return slots with multiple entries. ``versions`` is 1 for exact duplicates and higher if values conflict."""
    slot_stats = sales.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("entries"),
        F.count_distinct("order_counts", "cups", "revenue").alias("versions"),
        F.min("entry_id").alias("first_entry_id"),
        F.max("entry_id").alias("last_entry_id"),
        F.sum("revenue").alias("total_rev"),
        F.max_by("revenue", "entry_id").alias("last_rev"),
    )
    return slot_stats.filter(F.col("entries") > 1).withColumn(
        "surplus_rev", F.col("total_rev") - F.col("last_rev")
    )


def profile_coerced_cells(entries: DataFrame) -> DataFrame:
    """Count the cells that are coerced to zero or truncated on load, per store and numeric column.

    Nearly all cells are plain integers and are only counted; the rest are parsed once per distinct raw value.
    """
    cell, number = F.col("cell"), F.col("number")
    numeric_columns = [
        F.col(name).alias(header) for header, name in _NUMERIC_COLUMNS.items()
    ]
    value_counts = (
        filter_valid_dates(standardize_entries(entries))
        .unpivot(["store_id", "entry_id"], numeric_columns, "measure", "cell")
        .withColumn("cell", F.when(cells.is_plain_amount(cell), "0").otherwise(cell))
        .groupBy("store_id", "measure", "cell")
        .agg(F.count("*").alias("cells"), F.min("entry_id").alias("entry_id"))
        .withColumn("number", cells.to_number(cell))
    )
    is_unparseable = number.isNull() & ~cells.is_blank(cell)
    return value_counts.groupBy("store_id", "measure").agg(
        F.sum("cells").alias("cells"),
        _sum_where(cells.is_blank(cell), "cells").alias("blank_cells"),
        _sum_where(is_unparseable, "cells").alias("unreadable_cells"),
        _sum_where(number != F.floor(number), "cells").alias("fractional_cells"),
        _sum_where(number < 0, "cells").alias("negative_cells"),
        F.min_by(cell, F.when(is_unparseable, F.col("entry_id"))).alias(
            "first_unreadable"
        ),
    )


def late_entry_impact(
    sales: DataFrame, late_after_days: int = LATE_THRESHOLD_DAYS
) -> DataFrame:
    """Return store-days with late-arriving entries, comparing late and on-time row counts and revenue."""
    delay_days = F.datediff(entry_date(), "date")
    is_late = delay_days >= late_after_days
    daily_stats = sales.groupBy(*DAY_KEY).agg(
        F.count_if(is_late).alias("late_rows"),
        F.count_if(~is_late).alias("on_time_rows"),
        _sum_where(is_late, "revenue").alias("late_rev"),
        _sum_where(~is_late, "revenue").alias("on_time_rev"),
        F.max(delay_days).alias("max_delay_days"),
    )
    return daily_stats.filter(F.col("late_rows") > 0)


def _sum_where(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))
