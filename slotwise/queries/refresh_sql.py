"""DuckDB SQL queries for the outputs of the refresh and export jobs run on 2026-01-11 and 2026-01-25."""

from slotwise.queries.expressions_sql import (
    SLOTS_SQL,
    truncate_to_week,
    strip_whitespace,
    week_label,
    round_to_integer,
)
from slotwise.queries.loading_sql import CLEAN_SALES_SQL, CLEAN_TARGETS_SQL, SALES_SQL
from slotwise.queries.summaries_sql import (
    DAILY_SUMMARY_SQL,
    WEEKLY_SUMMARY_SQL,
    build_daily_summary_sql,
)
from slotwise.queries.targets_sql import SLOT_TARGETS_SQL


def _build_upsert_sql(stored_sql: str) -> str:
    return f"""
    WITH computed AS ({SLOT_TARGETS_SQL})
    SELECT * FROM computed UNION ALL
    SELECT * EXCLUDE (row_id) FROM ({stored_sql}) ANTI JOIN computed USING (store_id, date, time)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY store_id, date, time)
    """


def _build_dense_grid_sql(stored_sql: str) -> str:
    return f"""
    WITH sales AS ({SALES_SQL}),
    days AS (
        SELECT store_id, min(date) + 7 + unnest(range(max(date) - min(date)))::INT AS date FROM sales GROUP BY store_id
    ),
    grid AS (SELECT *, unnest((SELECT list(time) FROM ({SLOTS_SQL}))) AS time FROM days)
    SELECT 0 AS row_id, g.store_id, g.date, {truncate_to_week("g.date")} AS week_start, {week_label("g.date")} AS week_num,
           g.time, {round_to_integer("avg(cups)")} AS target_cups, {round_to_integer("avg(revenue)")} AS target_rev
    FROM grid g LEFT JOIN sales s ON s.store_id = g.store_id AND s.time = g.time AND g.date - s.date IN (7, 14)
    GROUP BY g.store_id, g.date, g.time
    UNION ALL SELECT * FROM ({stored_sql}) ANTI JOIN days USING (store_id, date)
    """


def _build_target_sheet_sql(targets_sql: str) -> str:
    return f"""
    SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY t.date, time) AS line_no,
           strftime(t.date, '%Y/%m/%d') AS date, week_num, time, coalesce(target_cups::VARCHAR, '') AS target_cups,
           coalesce(target_rev::VARCHAR, '') AS target_rev
    FROM ({targets_sql}) t
    """


MERGED_TARGETS_SQL = _build_upsert_sql(CLEAN_TARGETS_SQL)

REFRESHED_DAILY_SUMMARY_SQL = build_daily_summary_sql(MERGED_TARGETS_SQL)

DENSE_TARGET_TABLE_SQL = (
    f"SELECT * EXCLUDE (row_id) FROM ({_build_dense_grid_sql(CLEAN_TARGETS_SQL)})"
)

STACKED_SUMMARIES_SQL = f"""
SELECT store_id, 'day' AS grain, date AS period_start, week_num, target_cups, target_rev, actual_cups, actual_rev,
       achieved_pct, NULL::DOUBLE AS avg_cups_per_hour, NULL::VARCHAR AS peak_hour
FROM ({DAILY_SUMMARY_SQL})
UNION ALL
SELECT store_id, 'week', week_start, week_num, NULL, NULL, actual_cups, actual_rev, NULL, avg_cups_per_hour,
       peak_hour
FROM ({WEEKLY_SUMMARY_SQL})
"""

TARGETS_AFTER_TWO_RUNS_SQL = f"""
WITH early AS (SELECT * FROM ({SALES_SQL}) WHERE entered_at < '2026-01-12'),
early_dates AS (
    SELECT store_id, date FROM early
    UNION SELECT store_id, DATE '2026-01-12' + unnest(range(7))::INT
    FROM early GROUP BY store_id HAVING max(date) >= '2025-12-28'
),
first_run AS (
    SELECT d.store_id, d.date, s.time, {round_to_integer("avg(cups)")} AS cups, {round_to_integer("avg(revenue)")} AS revenue
    FROM early_dates d JOIN early s ON s.store_id = d.store_id AND d.date - s.date IN (7, 14)
    GROUP BY d.store_id, d.date, s.time
)
SELECT store_id, date, time, coalesce(n.target_cups, cups) AS target_cups,
       coalesce(n.target_rev, revenue) AS target_rev,
       CASE WHEN n.target_rev IS NULL OR (n.target_cups = cups AND n.target_rev = revenue) THEN 1 ELSE 2 END
           AS changed_in_run
FROM first_run FULL JOIN ({SLOT_TARGETS_SQL}) n USING (store_id, date, time)
"""

DAILY_SHEET_SQL = f"""
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY d.date))::INT AS line_no,
       strftime(d.date, '%Y/%m/%d') AS date, weekday, week_num, target_cups::VARCHAR AS target_cups,
       target_rev::VARCHAR AS target_rev, actual_cups::VARCHAR AS actual_cups, actual_rev::VARCHAR AS actual_rev,
       coalesce(printf('%.1f', achieved_pct), '') AS achieved_pct
FROM ({DAILY_SUMMARY_SQL}) d
"""

WEEKLY_SHEET_SQL = f"""
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY week_start))::INT AS line_no,
       week_num, actual_cups::VARCHAR AS actual_cups, actual_rev::VARCHAR AS actual_rev,
       printf('%.1f', avg_cups_per_hour) AS avg_cups_per_hour, peak_hour
FROM ({WEEKLY_SUMMARY_SQL})
"""

TARGET_SHEET_SQL = _build_target_sheet_sql(MERGED_TARGETS_SQL)

_TARGETS_WITH_BLANKS = f"""
SELECT typed.* REPLACE (
    CASE WHEN {strip_whitespace("sheet.target_cups")} <> '' THEN typed.target_cups END AS target_cups,
    CASE WHEN {strip_whitespace("sheet.target_rev")} <> '' THEN typed.target_rev END AS target_rev
)
FROM ({CLEAN_TARGETS_SQL}) typed JOIN stored_targets sheet USING (row_id)
"""

WRITTEN_BACK_TARGET_SHEET_SQL = _build_target_sheet_sql(
    _build_upsert_sql(_build_dense_grid_sql(_TARGETS_WITH_BLANKS))
)

SALES_EXTRACT_SQL = f"SELECT * FROM ({CLEAN_SALES_SQL}) WHERE date BETWEEN '2025-12-22' AND '2026-01-04'"
