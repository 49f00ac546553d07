"""Display formatting for dates, amounts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.calendar import SHEET_DATE_FORMAT, week_label
from slotwise.functions.rounding import round_tenth, round_whole

# Date formats and symbols used in reports.
DAY_FORMAT = "MM/dd(EEE)"
RANGE_FORMAT = "MM/dd"
WEEK_TITLE = "%s\u3000%s ～ %s"
HOLIDAY_MARK = " ★"
NO_VALUE = "—"
UP, DOWN = "↑", "↓"

# Dashboard card captions: daily average, days, target and peak slot.
CUPS_PER_DAY_CAPTION = "均 %s 杯/日"
DAYS_CAPTION = "%s 天"
TARGET_CAPTION = "目標 %s"
PEAK_CAPTION = "高峰時段：%s（%s 杯\u3000%s）"


def sheet_date(day: Column) -> Column:
    """Format a date for spreadsheets, e.g. ``2025/12/01``."""
    return F.date_format(day, SHEET_DATE_FORMAT)


def day_name(day: Column) -> Column:
    """Return the full weekday name, e.g. ``Monday``."""
    return F.date_format(day, "EEEE")


def day_label(day: Column, is_marked: Column) -> Column:
    """Format a date like ``10/18(Sat)``, appending a star if ``is_marked`` is true."""
    return F.concat(
        F.date_format(day, DAY_FORMAT), F.when(is_marked, HOLIDAY_MARK).otherwise("")
    )


def week_title(first_day: Column, last_day: Column) -> Column:
    """Return the week label followed by its date range."""
    formatted_days = (F.date_format(day, RANGE_FORMAT) for day in (first_day, last_day))
    return F.format_string(WEEK_TITLE, week_label(first_day), *formatted_days)


def one_decimal(value: Column) -> Column:
    """Format a number to one decimal place, e.g. ``100.0``, without scientific notation or negative zero."""
    return round_tenth(value).cast("decimal(38,1)").cast("string")


def percent_label(pct: Column) -> Column:
    """Format a percentage, e.g. ``80.0%``. Null becomes a dash."""
    return F.coalesce(F.concat(one_decimal(pct), F.lit("%")), F.lit(NO_VALUE))


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return F.format_number(count, 0)


def money_label(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``$12,345``."""
    return F.concat(F.lit("$"), count_label(amount))


def thousands_label(amount: Column) -> Column:
    """Format an amount in thousands, e.g. ``$12K``."""
    return F.concat(F.lit("$"), round_whole(amount / 1000).cast("string"), F.lit("K"))


def change_label(change: Column, prior_week: Column) -> Column:
    """Format a change, e.g. ``↑ $2,208 vs W41``. Zero gets an up arrow; a null week gives an empty label."""
    arrow = F.when(change >= 0, UP).otherwise(DOWN)
    label = F.concat_ws(
        " ", arrow, money_label(F.abs(change)), F.lit("vs"), week_label(prior_week)
    )
    return F.when(prior_week.isNotNull(), label).otherwise("")


def yes_no_label(flag: Column) -> Column:
    """Return ``yes`` if the flag is 1, otherwise ``no``."""
    return F.when(flag == 1, "yes").otherwise("no")
