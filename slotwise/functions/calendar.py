"""Weeks, weekdays and opening hours. Weeks run Monday to Sunday and are identified by their Monday."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date range. Its 73,049 days bound the size of any table with one row per date or week.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# The hourly slots of a standard trading day, 10:00 to 22:00.
STANDARD_SLOTS = tuple(f"{hour:02d}:00" for hour in range(10, 23))

# Date format used in spreadsheets.
SHEET_DATE_FORMAT = "yyyy/MM/dd"


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``. Unlike a week label, it sorts correctly across year boundaries."""
    return F.trunc(day, "week")


def week_label(day: Column) -> Column:
    """Return ``W`` followed by the two-digit ISO week number."""
    return F.concat(F.lit("W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(day) >= 5


def get_next_week_range(as_of: date) -> tuple[date, date]:
    """Return the Monday and Sunday of the week after the one containing ``as_of``."""
    monday = as_of + timedelta(days=7 - as_of.weekday())
    return monday, monday + timedelta(days=6)
