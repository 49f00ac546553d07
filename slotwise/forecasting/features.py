"""Training data preparation, calendar features and train/test splits for the forecast models."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import is_weekend
from slotwise.functions.cells import slot_hour
from slotwise.operators.holidays import with_holiday_flag
from slotwise.operators.quality import (
    MIN_BACKTEST_WEEKS,
    incomplete_days,
    is_training_row,
)
from slotwise.operators.skew import join_lookup, aggregate_store_totals
from slotwise.operators.summaries import WEEK_KEY
from slotwise.operators.targets import DAY_KEY
from slotwise.sources.scratch import materialize

# Calendar features are known in advance. Holdout evaluation uses a past week, so its row counts are known too.
CALENDAR_FEATURES = ("weekday_num", "hour", "is_weekend", "is_holiday")
HOLDOUT_FEATURES = (*CALENDAR_FEATURES, "is_incomplete_day")

# An hour has at most two digits, so there are at most 7 x 100 x 2 x 2 = 2,800 feature combinations.
HOURS = range(100)

MIN_TRAIN_WEEKS = MIN_BACKTEST_WEEKS - 1


def weekday_features(date_col: Column) -> dict[str, Column]:
    """Return expressions for ``weekday_num`` (Monday = 0, Sunday = 6) and the 0/1 flag ``is_weekend``."""
    return {
        "weekday_num": F.weekday(date_col),
        "is_weekend": is_weekend(date_col).cast("int"),
    }


def materialize_typed_sales(sales: DataFrame) -> DataFrame:
    """Materialize the typed columns that models need, to avoid re-parsing the raw cells on every pass."""
    return materialize(
        sales.select("entry_id", *DAY_KEY, "week_start", "time", "revenue"),
        "typed-sales",
    )


def prepare_model_rows(sales: DataFrame) -> DataFrame:
    """Keep sales rows with positive revenue and a parseable hour, and add weekday, hour and weekend features."""
    valid_sales = sales.filter(is_training_row()).select(
        "entry_id", *DAY_KEY, "week_start", "time", "revenue"
    )
    return valid_sales.withColumns(
        {**weekday_features(F.col("date")), "hour": slot_hour(F.col("time"))}
    )


def build_calendar_features(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the output of ``prepare_model_rows`` with all ``CALENDAR_FEATURES``."""
    return with_holiday_flag(prepare_model_rows(sales), holidays)


def forecast_features(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return ``prepare_model_rows`` output with all ``HOLDOUT_FEATURES``. Rows per day are counted before filtering."""
    incomplete = incomplete_days(sales).select(
        *DAY_KEY, F.lit(1).alias("is_incomplete_day")
    )
    features = join_lookup(
        build_calendar_features(sales, holidays), incomplete, DAY_KEY, "left"
    )
    return features.fillna({"is_incomplete_day": 0}).select(
        "entry_id", *DAY_KEY, "week_start", "time", *HOLDOUT_FEATURES, "revenue"
    )


def holdout_split(df: DataFrame, test_week: date | None) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``test_week`` and test rows within it. Both are empty if it is None."""
    week_start = F.col("week_start")
    test_start = F.lit(test_week).cast("date")
    return df.filter(week_start < test_start), df.filter(week_start == test_start)


def get_latest_week(df: DataFrame) -> date | None:
    """Return the latest ``week_start`` across all stores, or None if there are no rows."""
    return df.agg(F.max("week_start")).first()[0]


def build_walk_forward_folds(
    df: DataFrame, min_train_weeks: int = MIN_TRAIN_WEEKS
) -> DataFrame:
    """Build each store's backtest folds: a test week and the training weeks before it. Empty weeks are skipped."""
    by_week = Window.partitionBy("store_id").orderBy("week_start")
    prior_weeks = by_week.rowsBetween(Window.unboundedPreceding, -1)
    weekly_counts = df.groupBy(*WEEK_KEY).agg(F.count("*").alias("test_rows"))
    folds = weekly_counts.select(
        "store_id",
        F.col("week_start").alias("test_week"),
        (F.row_number().over(by_week) - 1).alias("train_weeks"),
        F.min("week_start").over(prior_weeks).alias("first_train_week"),
        F.max("week_start").over(prior_weeks).alias("last_train_week"),
        F.sum("test_rows").over(prior_weeks).alias("train_rows"),
        "test_rows",
        F.lead("week_start").over(by_week).isNull().alias("is_last"),
    )
    return folds.filter(F.col("train_weeks") >= min_train_weeks)


def aggregate_revenue(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count (``rows``) and total ``revenue`` per key."""
    aggs = [F.count("*").alias("rows"), F.sum("revenue").alias("revenue")]
    return (
        aggregate_store_totals(df, keys, *aggs)
        if "store_id" in keys
        else df.groupBy(*keys).agg(*aggs)
    )


def backtest_columns() -> list[str | Column]:
    """Return the columns that identify a test row in forecast output, plus its revenue as ``actual``."""
    return ["entry_id", *DAY_KEY, "time", F.col("revenue").alias("actual")]
