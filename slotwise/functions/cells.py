"""Parse manually entered spreadsheet cells as text, dates, numbers and hourly slots.

Cells can contain arbitrary text, so they are validated with a regex before casting. This rejects values
that Spark's casts would accept (``12d``, ``NaN``) and behaves the same with ANSI mode on or off. Each
parser tries the canonical format first as a fast path, so most rows skip the general pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of this magnitude or more are treated as data entry errors.
NUMBER_LIMIT = 1e12

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_DAY_PATTERN = r"((?:19|20)[0-9]{2}([/-])[0-9]{1,2}\2[0-9]{1,2})"
_TIME_PATTERN = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
_DATE_PATTERN = (
    rf"\A{_PADDING_PATTERN}{_DAY_PATTERN}{_TIME_PATTERN}{_PADDING_PATTERN}\z"
)
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"

_CANONICAL_DATE_PATTERN = r"\A20[0-9][0-9]/[0-9][0-9]/[0-9][0-9]\z"
_CANONICAL_AMOUNT_PATTERN = r"\A[0-9]{1,12}\z"
_CANONICAL_FRACTION_PATTERN = r"\A0\.[0-9]++\z"
_CANONICAL_SLOTS = [f"{hour:02d}:00" for hour in range(24)]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that Spark evaluates it once per row.

    Predicate pushdown inlines a plain expression into every downstream filter on its column. Filters are
    not pushed through a generator, so the expression is wrapped in a single-element ``explode``.
    """
    return F.explode(F.array(expr))


def raw_text(cell: Column) -> Column:
    """Return the cell's untrimmed text, or an empty string for null."""
    return F.coalesce(cell, F.lit(""))


def strip_whitespace(cell: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.regexp_extract(
        raw_text(cell),
        rf"(?s){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?",
        0,
    )


def is_blank(cell: Column) -> Column:
    """Return true if the cell is null, empty or only whitespace."""
    return ~raw_text(cell).rlike(_NON_WHITESPACE_PATTERN)


def to_date(cell: Column) -> Column:
    """Parse a year/month/day or year-month-day date from 1900 to 2099, returning null if invalid.

    A trailing time of day is allowed and ignored.
    """
    date_text = F.when(cell.rlike(_CANONICAL_DATE_PATTERN), cell).when(
        cell.rlike(_DATE_PATTERN), F.regexp_extract(cell, _DATE_PATTERN, 1)
    )
    return F.replace(date_text, F.lit("/"), F.lit("-")).try_cast("date")


def to_number(cell: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double, returning null if invalid."""
    number = strip_whitespace(cell).try_cast("double")
    return F.when(
        cell.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < NUMBER_LIMIT, number)
    )


def is_plain_amount(cell: Column) -> Column:
    """Return true if the cell consists of 1 to 12 digits."""
    return cell.rlike(_CANONICAL_AMOUNT_PATTERN)


def to_amount(cell: Column, truncate: bool = True) -> Column:
    """Parse a count or monetary amount, defaulting to 0 if the cell is not a valid number.

    The result is a long truncated toward zero, or a double if ``truncate`` is false.
    """
    if not truncate:
        return F.coalesce(to_number(cell), F.lit(0.0))
    truncated = F.when(is_plain_amount(cell), cell.cast("long")).otherwise(
        to_number(cell).cast("long")
    )
    return F.coalesce(truncated, F.lit(0))


def to_slot(cell: Column) -> Column:
    """Return the trimmed slot label, converting a spreadsheet day fraction to the nearest ``HH:00``."""
    fraction = F.when(
        cell.rlike(_CANONICAL_FRACTION_PATTERN), cell.cast("double")
    ).otherwise(to_number(cell))
    hour = F.lpad(F.rint(fraction * 24).cast("int").cast("string"), 2, "0")
    return (
        F.when(cell.isin(_CANONICAL_SLOTS), cell)
        .when(F.floor(fraction) == 0, F.concat(hour, F.lit(":00")))
        .otherwise(strip_whitespace(cell))
    )


def is_whole_hour(slot: Column) -> Column:
    """Return true if the slot has the exact format ``HH:00``."""
    return slot.rlike(r"\A[0-9][0-9]:00\z")


def has_hour(slot: Column) -> Column:
    """Return true if the slot starts with one or two digits and a colon."""
    return slot.isin(_CANONICAL_SLOTS) | slot.rlike(r"\A[0-9]{1,2}:")


def slot_hour(slot: Column) -> Column:
    """Extract the hour from a slot such as ``9:00`` or ``11:30``, returning null if it has none."""
    return F.when(has_hour(slot), F.substring_index(slot, ":", 1).try_cast("int"))
