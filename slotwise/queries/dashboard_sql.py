"""DuckDB reference SQL for the weekly and daily dashboard views after a refresh."""

from slotwise.queries.refresh_sql import REFRESHED_DAILY_SUMMARY_SQL
from slotwise.queries.reports_sql import (
    CHANGE_LABEL,
    DAY_REPORT_SQL,
    PCT_LABEL,
    WEEK_TITLE,
    build_week_report_sql,
)
from slotwise.queries.summaries_sql import WEEKLY_SUMMARY_SQL

WEEK_VIEW_SQL = f"""
SELECT store_id, week_start, week_num, days, total_rev, total_cups, total_target, achieved_pct, rev_change,
       avg_cups_per_hour, peak_hour, {WEEK_TITLE} AS title, {PCT_LABEL} AS pct_label, {CHANGE_LABEL} AS change_label,
       '均 ' || cups_per_day || ' 杯/日' AS cups_per_day_label, days || ' 天' AS days_label
FROM ({build_week_report_sql(REFRESHED_DAILY_SUMMARY_SQL)}) JOIN ({WEEKLY_SUMMARY_SQL}) USING (store_id, week_start, week_num)
"""

DAY_VIEW_SQL = f"""
SELECT store_id, date, day_name, holiday, actual_rev, target_rev, actual_cups, target_cups, achieved_pct,
       printf('$%,d', actual_rev) AS rev_label, printf('目標 $%,d', target_rev) AS rev_target_label,
       actual_cups::VARCHAR AS cups_label, '目標 ' || target_cups AS cups_target_label, {PCT_LABEL} AS pct_label,
       '高峰時段：' || peak_time || printf('（%d 杯\N{IDEOGRAPHIC SPACE}$%,d）', peak_cups, peak_rev) AS peak_caption
FROM ({REFRESHED_DAILY_SUMMARY_SQL})
JOIN (SELECT store_id, date, day_name, holiday, peak_time, peak_cups, peak_rev FROM ({DAY_REPORT_SQL}))
    USING (store_id, date)
"""
