"""DuckDB SQL queries for the summary and attainment tables."""

from slotwise.queries.expressions_sql import (
    attainment,
    attainment_band,
    week_label,
    round_to_integer,
)
from slotwise.queries.loading_sql import CLEAN_TARGETS_SQL, SALES_SQL
from slotwise.queries.targets_sql import SLOT_TARGETS_SQL


def build_daily_summary_sql(targets_sql: str) -> str:
    """Build the daily summary query, comparing actuals with the hourly targets from ``targets_sql``."""
    return f"""
    WITH actuals AS (
        SELECT store_id, date, week_start, arg_min(weekday, entry_id) AS weekday,
               arg_min(week_num, entry_id) AS week_num, sum(cups)::BIGINT AS actual_cups,
               sum(revenue)::BIGINT AS actual_rev
        FROM ({SALES_SQL}) GROUP BY store_id, date, week_start
    ),
    planned AS (
        SELECT store_id, date, sum(target_cups)::BIGINT AS cups, sum(target_rev)::BIGINT AS revenue
        FROM ({targets_sql}) GROUP BY store_id, date
    )
    SELECT store_id, date, week_start, weekday, week_num, coalesce(cups, 0) AS target_cups,
           coalesce(revenue, 0) AS target_rev, actual_cups, actual_rev,
           {attainment("actual_rev", "revenue")} AS achieved_pct
    FROM actuals LEFT JOIN planned USING (store_id, date)
    """


def _with_slot_cups(week_col: str) -> str:
    return f"(SELECT *, sum(cups) OVER (PARTITION BY store_id, {week_col}, time) AS slot_cups FROM ({SALES_SQL}))"


_WEEKLY_MEASURES = f"""
sum(cups)::BIGINT AS actual_cups, sum(revenue)::BIGINT AS actual_rev,
coalesce({round_to_integer("sum(cups) / nullif(count(*) FILTER (cups > 0), 0) * 10")} / 10, 0) AS avg_cups_per_hour,
first(time ORDER BY slot_cups DESC, time) AS peak_hour
"""

DAILY_SUMMARY_SQL = build_daily_summary_sql(CLEAN_TARGETS_SQL)

WEEKLY_SUMMARY_SQL = f"""
SELECT store_id, week_start, {week_label("week_start")} AS week_num, {_WEEKLY_MEASURES}
FROM {_with_slot_cups("week_start")} GROUP BY store_id, week_start
"""

WEEKLY_SUMMARY_BY_LABEL_SQL = f"""
SELECT store_id, week_num, {_WEEKLY_MEASURES}, min(date) AS first_date, max(date) AS last_date,
       count(*) AS entries, count(*) FILTER (week_num <> {week_label("date")}) AS off_calendar_rows
FROM {_with_slot_cups("week_num")} GROUP BY store_id, week_num
"""

DAILY_ATTAINMENT_SQL = f"""
SELECT * EXCLUDE (weekday, week_num), {attainment_band("achieved_pct")} AS band
FROM ({build_daily_summary_sql(SLOT_TARGETS_SQL)})
"""

SLOT_ATTAINMENT_SQL = f"""
WITH sold AS (
    SELECT store_id, date, time, count(*) AS copies, sum(revenue)::BIGINT AS revenue
    FROM ({SALES_SQL}) GROUP BY store_id, date, time
),
slots AS (
    SELECT store_id, date, time, coalesce(copies, 0) AS entries, coalesce(revenue, 0) AS actual_rev, target_rev
    FROM sold FULL JOIN ({SLOT_TARGETS_SQL}) USING (store_id, date, time)
)
SELECT *, actual_rev - coalesce(target_rev, 0) AS gap_rev, {attainment()} AS achieved_pct
FROM slots SEMI JOIN sold USING (store_id, date)
"""

CHAIN_ATTAINMENT_SQL = f"""
WITH days AS ({DAILY_ATTAINMENT_SQL}),
periods AS (
    SELECT 'day' AS grain, date AS period_start, * FROM days
    UNION ALL SELECT 'week', week_start, * FROM days
    UNION ALL SELECT 'all', min(date) OVER (), * FROM days
)
SELECT grain, period_start, count(DISTINCT store_id) AS stores, sum(p.actual_rev)::BIGINT AS actual_rev,
       sum(p.target_rev)::BIGINT AS target_rev,
       {attainment("sum(p.actual_rev)", "sum(p.target_rev)")} AS achieved_pct,
       count(*) FILTER (band = 'met') AS met_days, count(*) FILTER (band = 'near') AS near_days,
       count(*) FILTER (band = 'missed') AS missed_days,
       count(*) FILTER (p.achieved_pct IS NULL) AS untargeted_days
FROM periods p GROUP BY grain, period_start
"""

STORE_RANKING_SQL = f"""
WITH weeks AS (
    SELECT week_start, store_id, sum(actual_rev)::BIGINT AS actual_rev, sum(target_rev)::BIGINT AS target_rev
    FROM ({DAILY_ATTAINMENT_SQL}) GROUP BY week_start, store_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY achieved_pct DESC) AS week_rank,
           count(*) OVER (PARTITION BY week_start) AS ranked_stores
    FROM (SELECT *, {attainment()} AS achieved_pct FROM weeks WHERE target_rev > 0)
)
SELECT *, lag(week_rank) OVER (PARTITION BY store_id ORDER BY week_start) AS prev_rank FROM ranked
"""

MISSED_TARGET_STREAKS_SQL = f"""
WITH days AS (
    SELECT *, max(date) OVER (PARTITION BY store_id) AS latest,
           row_number() OVER (PARTITION BY store_id ORDER BY date)
           - row_number() OVER (PARTITION BY store_id, achieved_pct < 80 ORDER BY date) AS streak
    FROM ({DAILY_ATTAINMENT_SQL}) WHERE achieved_pct IS NOT NULL
)
SELECT store_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days,
       sum(target_rev - actual_rev)::BIGINT AS shortfall_rev, max(date) = latest AS is_open
FROM days WHERE achieved_pct < 80 GROUP BY store_id, latest, streak HAVING count(*) >= 3
"""
