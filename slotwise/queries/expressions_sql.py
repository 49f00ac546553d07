"""DuckDB expression builders shared by the reference SQL queries."""

SLOTS_SQL = "SELECT printf('%02d:00', hour) AS time FROM range(10, 23) AS hours(hour)"

_WHITESPACE_PATTERN = r"[\x09-\x0D\x85\p{Z}]"


def strip_whitespace(column: str) -> str:
    """Strip leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({column}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date(column: str) -> str:
    """Parse a date, returning null for invalid input."""
    pattern = r"(19|20)\d\d(/\d\d?/|-\d\d?-)\d\d?( \d\d?:\d\d(:\d\d)?)?"
    parsed_date = f"try_cast(replace(split_part({strip_whitespace(column)}, ' ', 1), '/', '-') AS DATE)"
    return f"CASE WHEN regexp_full_match({strip_whitespace(column)}, '{pattern}') THEN {parsed_date} END"


def parse_number(column: str) -> str:
    """Parse a number, returning null for invalid or out-of-range input."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    value = f"try_cast({strip_whitespace(column)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip_whitespace(column)}, '{pattern}') AND abs({value}) < 1e12 THEN {value} END"


def parse_amount(column: str) -> str:
    """Parse a number and truncate it toward zero, returning 0 for invalid input."""
    return f"coalesce(trunc({parse_number(column)}), 0)::BIGINT"


def parse_slot(column: str) -> str:
    """Parse a slot label, converting day fractions to ``HH:00`` and trimming other values."""
    hour_label = (
        f"printf('%02d:00', {round_to_integer(f'{parse_number(column)} * 24')})"
    )
    return f"CASE WHEN floor({parse_number(column)}) = 0 THEN {hour_label} ELSE {strip_whitespace(column)} END"


def round_to_integer(value: str) -> str:
    """Round a double half-even to an integer."""
    return f"round_even(({value})::DOUBLE, 0)::BIGINT"


def round_to_one_decimal(value: str) -> str:
    """Round a double's exact value half-even to one decimal place. Only multiples of 0.25 can be exact ties."""
    x = f"({value})::DOUBLE"
    is_quarter = f"{x} * 4 = floor({x} * 4)"
    return f"(CASE WHEN {is_quarter} THEN round_even({x} * 10, 0) / 10 ELSE printf('%.1f', {x})::DOUBLE END + 0.0)"


def attainment(actual: str = "actual_rev", target: str = "target_rev") -> str:
    """Compute actual as a percentage of target to one decimal place, or null if the target is not positive."""
    return f"CASE WHEN {target} > 0 THEN {round_to_one_decimal(f'{actual}::DOUBLE / {target}::DOUBLE * 100')} END"


def attainment_band(pct: str) -> str:
    """Classify an attainment percentage as ``met``, ``near`` or ``missed``."""
    return f"CASE WHEN {pct} >= 100 THEN 'met' WHEN {pct} >= 80 THEN 'near' ELSE 'missed' END"


def truncate_to_week(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_trunc('week', {day})::DATE"


def week_label(day: str) -> str:
    """Return the ISO week label for a date."""
    return f"printf('W%02d', week({day}))"


def holiday_name(day: str) -> str:
    """Return a date's first non-empty holiday name in sort order, or an empty string. ``day`` must be qualified."""
    return f"coalesce((SELECT min(h.holiday) FROM holidays h WHERE h.date = {day} AND h.holiday <> ''), '')"


def holiday_flag(day: str) -> str:
    """Return 1 if a date is in the holidays table, otherwise 0."""
    return f"({day} IN (SELECT date FROM holidays))::INT"


def day_label(day: str) -> str:
    """Format a date as a chart label. ``day`` must be qualified."""
    return f"strftime({day}, '%m/%d(%a)') || CASE WHEN {holiday_name(day)} <> '' THEN ' ★' ELSE '' END"


def mape(actual: str, prediction: str) -> str:
    """Compute the mean absolute percentage error of a group."""
    return f"100 * avg(abs({actual} - {prediction}) / {actual})"
