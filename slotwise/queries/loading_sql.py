"""DuckDB SQL queries that parse raw inputs into typed tables."""

from slotwise.queries.expressions_sql import (
    parse_amount,
    parse_date,
    holiday_name,
    truncate_to_week,
    parse_number,
    parse_slot,
    strip_whitespace,
)

SALES_SQL = f"""
SELECT entry_id, store_id, day AS date, {truncate_to_week("day")} AS week_start,
       coalesce(weekday, '') AS weekday, coalesce(week_num, '') AS week_num, {parse_slot("time")} AS time,
       {parse_amount("order_counts")} AS order_counts, {parse_amount("cups")} AS cups,
       {parse_amount("revenues")} AS revenue, entered_at
FROM (SELECT *, {parse_date("date")} AS day FROM slot_entries) WHERE day IS NOT NULL
"""

CLEAN_SALES_SQL = f"SELECT * EXCLUDE (entered_at) FROM ({SALES_SQL})"

REJECTED_ENTRIES_SQL = f"""
SELECT entry_id, store_id, CASE WHEN {strip_whitespace("date")} = '' THEN 'blank_date' ELSE 'bad_date' END AS reason,
       date AS date_cell, time AS time_cell, {parse_amount("revenues")} AS revenue
FROM slot_entries ANTI JOIN ({SALES_SQL}) USING (entry_id)
"""

CLEAN_TARGETS_SQL = f"""
SELECT row_id, store_id, day AS date, {truncate_to_week("day")} AS week_start, coalesce(week_num, '') AS week_num,
       {parse_slot("time")} AS time, {parse_amount("target_cups")} AS target_cups,
       {parse_amount("target_rev")} AS target_rev
FROM (SELECT *, {parse_date("date")} AS day FROM stored_targets) WHERE day IS NOT NULL
"""

CLEAN_SUMMARIES_SQL = f"""
SELECT row_id, store_id, day AS date, {truncate_to_week("day")} AS week_start,
       coalesce(weekday, '') AS weekday, coalesce(week_num, '') AS week_num,
       {parse_amount("target_cups")} AS target_cups, {parse_amount("target_rev")} AS target_rev,
       {parse_amount("actual_cups")} AS actual_cups, {parse_amount("actual_rev")} AS actual_rev,
       {parse_number("achieved_pct")} AS achieved_pct, {holiday_name("sheet.day")} AS holiday
FROM (SELECT *, {parse_date("date")} AS day FROM daily_archive) sheet WHERE day IS NOT NULL
"""

CLEAN_WEEKLY_SUMMARIES_SQL = f"""
SELECT row_id, store_id, week_num, {parse_amount("actual_cups")} AS actual_cups, {parse_amount("actual_rev")} AS actual_rev,
       coalesce({parse_number("avg_cups_per_hour")}, 0) AS avg_cups_per_hour, coalesce(peak_hour, '') AS peak_hour
FROM weekly_archive WHERE {strip_whitespace("week_num")} <> ''
"""
