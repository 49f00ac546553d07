"""Parse raw sheets of string columns into typed tables.

Rows with a valid date are kept even if their times or numbers are malformed, and are not deduplicated.
Building a cell expression takes hundreds of JVM calls, so each expression is cached.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import cells
from slotwise.functions.calendar import week_start

# Maps hourly sheet headers to standard column names.
HEADER_ALIASES = {
    "Date": "date",
    "Weekday": "weekday",
    "Week_num": "week_num",
    "Time": "time",
    "revenues": "revenue",
}
SALES_CELLS = ("date", "weekday", "week_num", "time", "order_counts", "cups", "revenue")
REQUIRED_SALES_CELLS = ("date", "time", "cups", "revenue")


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], name: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the sheet."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"the {name} lacks these columns: {', '.join(missing)}"
        )


@cache
def _parse_date_cell() -> Column:
    return cells.evaluate_once(cells.to_date(F.col("date_cell")))


def with_parsed_date(raw_df: DataFrame) -> DataFrame:
    """Parse ``date`` (null if invalid) and keep the raw value as ``date_cell``."""
    return raw_df.withColumnRenamed("date", "date_cell").withColumn(
        "date", _parse_date_cell()
    )


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Parse ``date``, keep the rows where it is valid, and add ``week_start``."""
    date_col = F.col("date")
    return (
        with_parsed_date(raw_df)
        .filter(date_col.isNotNull())
        .withColumn("week_start", week_start(date_col))
    )


def has_invalid_date() -> Column:
    """Return a predicate for non-blank dates that failed to parse. Use after ``with_parsed_date``."""
    return F.col("date").isNull() & ~cells.is_blank(F.col("date_cell"))


@cache
def label_columns(*names: str) -> tuple[Column, ...]:
    """Return the named columns as raw text, replacing nulls with empty strings."""
    return tuple(cells.raw_text(F.col(name)).alias(name) for name in names)


@cache
def amount_columns(*names: str, truncate: bool = True) -> tuple[Column, ...]:
    """Parse the named columns as counts or monetary amounts, defaulting to 0 for non-numeric values."""
    return tuple(cells.to_amount(F.col(name), truncate).alias(name) for name in names)


@cache
def number_in(name: str) -> Column:
    """Parse the named column as a double, returning null for non-numeric values."""
    return cells.to_number(F.col(name))


@cache
def slot_column() -> Column:
    """Normalize the ``time`` column to a slot label."""
    return cells.raw_text(cells.to_slot(F.col("time"))).alias("time")


@cache
def sales_columns(truncate: bool = True) -> tuple[Column, ...]:
    """Return the typed sales columns. ``date`` must already be parsed."""
    return (
        F.col("date"),
        week_start(F.col("date")).alias("week_start"),
        *label_columns("weekday", "week_num"),
        slot_column(),
        *amount_columns("order_counts", "cups", "revenue", truncate=truncate),
    )


def standardize_entries(entries_df: DataFrame) -> DataFrame:
    """Standardize the hourly sheet's column names and add missing optional columns as nulls."""
    entries_df = entries_df.withColumnsRenamed(HEADER_ALIASES)
    require_columns(
        entries_df, ("entry_id", "store_id", *REQUIRED_SALES_CELLS), "hourly sheet"
    )
    missing = [name for name in SALES_CELLS if name not in entries_df.columns]
    return (
        entries_df.withColumns({name: F.lit(None).cast("string") for name in missing})
        if missing
        else entries_df
    )


def parse_entries(entries_df: DataFrame, truncate: bool = True) -> DataFrame:
    """Parse all hourly rows into typed columns. ``date`` is null where ``date_cell`` cannot be parsed."""
    entries_df = standardize_entries(entries_df)
    optional_cols = ["entered_at"] if "entered_at" in entries_df.columns else []
    return with_parsed_date(entries_df).select(
        "entry_id", "store_id", *sales_columns(truncate), *optional_cols, "date_cell"
    )


def clean_sales(entries_df: DataFrame, truncate: bool = True) -> DataFrame:
    """Build the typed sales table, with one row per hourly entry that has a valid date.

    Unknown columns are dropped, and ``entered_at`` is kept if present. With ``truncate=False``,
    measures keep their decimals.
    """
    return (
        parse_entries(entries_df, truncate)
        .filter(F.col("date").isNotNull())
        .drop("date_cell")
    )


def entry_date() -> Column:
    """Return the date a sales row was entered. Evaluating it fails the job if ``entered_at`` is null."""
    message = "this job needs entered_at on every hourly row; a CSV export without that column leaves it empty"
    return F.coalesce(F.col("entered_at").cast("date"), F.raise_error(message))


def rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return the hourly rows that ``clean_sales`` drops, with their raw values and a rejection ``reason``."""
    raw_date = F.col("date")
    reason = F.when(cells.is_blank(raw_date), "blank_date").otherwise("bad_date")
    rejected_df = standardize_entries(entries_df).filter(
        cells.to_date(raw_date).isNull()
    )
    return rejected_df.withColumnRenamed("revenue", "revenues").withColumn(
        "reason", reason
    )


def summarize_rejected_entries(rejected_df: DataFrame) -> DataFrame:
    """Select the fields a store needs to correct rejected rows: reason, raw date and time, and excluded revenue."""
    return rejected_df.select(
        "entry_id",
        "store_id",
        "reason",
        F.col("date").alias("date_cell"),
        F.col("time").alias("time_cell"),
        cells.to_amount(F.col("revenues")).alias("revenue"),
    )


def clean_targets(raw_df: DataFrame, keep_blanks: bool = False) -> DataFrame:
    """Parse the target sheet. Blank targets become 0, or null with ``keep_blanks``."""
    measures = ("target_cups", "target_rev")
    require_columns(
        raw_df,
        ("row_id", "store_id", "date", "week_num", "time", *measures),
        "target sheet",
    )
    amounts = amount_columns(*measures)
    if keep_blanks:
        amounts = [
            F.when(~cells.is_blank(F.col(name)), amount).alias(name)
            for name, amount in zip(measures, amounts)
        ]
    return filter_valid_dates(raw_df).select(
        "row_id",
        "store_id",
        "date",
        "week_start",
        *label_columns("week_num"),
        slot_column(),
        *amounts,
    )


def clean_daily_summaries(raw_df: DataFrame) -> DataFrame:
    """Parse a daily summary sheet. Blank measures become 0, but missing attainment stays null."""
    labels = ("weekday", "week_num")
    measures = ("target_cups", "target_rev", "actual_cups", "actual_rev")
    require_columns(
        raw_df,
        ("row_id", "store_id", "date", *labels, *measures, "achieved_pct"),
        "daily sheet",
    )
    return filter_valid_dates(raw_df).select(
        "row_id",
        "store_id",
        "date",
        "week_start",
        *label_columns(*labels),
        *amount_columns(*measures),
        number_in("achieved_pct").alias("achieved_pct"),
    )


def clean_weekly_summaries(raw_df: DataFrame) -> DataFrame:
    """Parse the weekly summary rows that have a ``week_num``. Blank measures become 0; other columns pass through."""
    required_cols = (
        "week_num",
        "actual_cups",
        "actual_rev",
        "avg_cups_per_hour",
        "peak_hour",
    )
    require_columns(raw_df, required_cols, "weekly sheet")
    return raw_df.filter(~cells.is_blank(F.col("week_num"))).select(
        *[name for name in raw_df.columns if name not in required_cols],
        *label_columns("week_num"),
        *amount_columns("actual_cups", "actual_rev"),
        *amount_columns("avg_cups_per_hour", truncate=False),
        *label_columns("peak_hour"),
    )


def filter_by_weeks(df: DataFrame, week_starts: Sequence[date]) -> DataFrame:
    """Filter rows to the weeks that start on the given Mondays."""
    non_mondays = [week for week in week_starts if week.weekday() != 0]
    if non_mondays:
        raise ValueError(
            f"a week is named by its Monday, and {non_mondays[0]} is not one"
        )
    return df.filter(F.col("week_start").isin(list(week_starts)))
