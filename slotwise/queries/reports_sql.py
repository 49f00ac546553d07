"""DuckDB SQL queries for the dashboard datasets."""

from slotwise.queries.expressions_sql import (
    SLOTS_SQL,
    parse_amount,
    attainment,
    attainment_band,
    parse_date,
    day_label,
    holiday_name,
    truncate_to_week,
    parse_number,
    parse_slot,
    round_to_one_decimal,
    week_label,
    round_to_integer,
)
from slotwise.queries.loading_sql import CLEAN_SUMMARIES_SQL, SALES_SQL
from slotwise.queries.summaries_sql import DAILY_SUMMARY_SQL


def build_week_report_sql(daily_summary_sql: str) -> str:
    """Build the weekly report query from a daily summary subquery."""
    return f"""
    SELECT *, {attainment("total_rev", "total_target")} AS achieved_pct,
           floor(total_cups / days)::BIGINT AS cups_per_day, floor(total_rev / days)::BIGINT AS rev_per_day,
           lag(week_start) OVER store AS prev_week_start, total_rev - lag(total_rev) OVER store AS rev_change
    FROM (
        SELECT store_id, week_start, {week_label("week_start")} AS week_num, min(date) AS first_date,
               max(date) AS last_date, count(*)::INT AS days, sum(actual_rev)::BIGINT AS total_rev,
               sum(actual_cups)::BIGINT AS total_cups, sum(target_rev)::BIGINT AS total_target
        FROM ({daily_summary_sql}) GROUP BY store_id, week_start
    )
    WINDOW store AS (PARTITION BY store_id ORDER BY week_start)
    """


PCT_LABEL = f"coalesce(printf('%.1f%%', {round_to_one_decimal('achieved_pct')}), '—')"
WEEK_TITLE = "week_num || '\N{IDEOGRAPHIC SPACE}' || strftime(first_date, '%m/%d ～ ') || strftime(last_date, '%m/%d')"
CHANGE_LABEL = f"""coalesce(printf(
    '%s $%,d vs %s', CASE WHEN rev_change < 0 THEN '↓' ELSE '↑' END, abs(rev_change), {week_label("prev_week_start")}
), '')"""

WEEK_REPORT_SQL = build_week_report_sql(DAILY_SUMMARY_SQL)

WEEK_KPI_CARDS_SQL = f"""
SELECT store_id, week_start, {WEEK_TITLE} AS title,
       printf('$%,d', total_rev) AS rev_label, printf('%,d', total_cups) AS cups_label,
       printf('$%,d', rev_per_day) AS rev_per_day_label, {PCT_LABEL} AS pct_label, {CHANGE_LABEL} AS change_label
FROM ({build_week_report_sql(CLEAN_SUMMARIES_SQL)})
"""

WEEK_DAY_REPORT_SQL = f"""
SELECT row_id, store_id, date, week_start, {day_label("d.date")} AS day_label, actual_rev,
       nullif(target_rev, 0) AS target_rev, achieved_pct, {attainment_band("achieved_pct")} AS band, {PCT_LABEL} AS pct_label
FROM ({CLEAN_SUMMARIES_SQL}) d
"""

WEEKLY_TREND_SQL = f"""
SELECT store_id, week_start, {week_label("week_start")} AS week_num,
       (row_number() OVER (PARTITION BY store_id ORDER BY week_start))::INT AS position,
       sum(revenue)::BIGINT AS actual_rev, printf('$%dK', {round_to_integer("sum(revenue) / 1000")}) AS rev_label,
       week_start = max(week_start) OVER (PARTITION BY store_id) AS is_selected
FROM ({SALES_SQL}) GROUP BY store_id, week_start
"""

SLOT_HEATMAP_SQL = f"""
WITH sales AS ({SALES_SQL}),
days AS (SELECT *, {day_label("d.date")} AS day_label FROM (SELECT DISTINCT store_id, week_start, date FROM sales) d),
slots AS (SELECT DISTINCT store_id, week_start, time FROM sales WHERE time IN ({SLOTS_SQL}))
SELECT store_id, week_start, date, day_label, time, coalesce(sum(cups), 0)::BIGINT AS cups
FROM days JOIN slots USING (store_id, week_start) LEFT JOIN sales USING (store_id, week_start, date, time)
GROUP BY store_id, week_start, date, day_label, time
"""

_WEEKDAY_CUPS = ", ".join(
    f"max(cups) FILTER (isodow(date) = {iso_weekday}) AS cups_{day_name}"
    for iso_weekday, day_name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), 1
    )
)

LATEST_WEEK_HEATMAP_SQL = f"""
SELECT store_id, week_start, time, {_WEEKDAY_CUPS}
FROM ({SLOT_HEATMAP_SQL})
JOIN (SELECT store_id, max(week_start) AS week_start FROM ({SALES_SQL}) GROUP BY store_id)
    USING (store_id, week_start)
GROUP BY store_id, week_start, time
"""

DAY_REPORT_SQL = f"""
WITH peaks AS (
    SELECT * FROM ({SALES_SQL})
    QUALIFY row_number() OVER (PARTITION BY store_id, date ORDER BY cups DESC, time, revenue DESC) = 1
)
SELECT store_id, date, dayname(date) AS day_name, {holiday_name("d.date")} AS holiday, actual_rev, target_rev,
       actual_cups, target_cups, achieved_pct, time AS peak_time, cups AS peak_cups, revenue AS peak_rev
FROM ({DAILY_SUMMARY_SQL}) d JOIN peaks USING (store_id, date)
"""

LATEST_DAY_PROFILE_SQL = f"""
SELECT entry_id, store_id, date, row_number() OVER (PARTITION BY store_id ORDER BY time, entry_id) AS position,
       time, cups, revenue,
       row_number() OVER (PARTITION BY store_id ORDER BY cups DESC, time, revenue DESC, entry_id) = 1 AS is_peak
FROM (SELECT * FROM ({SALES_SQL}) QUALIFY date = max(date) OVER (PARTITION BY store_id))
"""

RECENT_DAYS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY store_id ORDER BY date DESC))::INT AS recency
FROM ({DAILY_SUMMARY_SQL}) QUALIFY recency <= 5
"""

REPORT_CHOICES_SQL = f"""
WITH sales AS ({SALES_SQL}),
choices AS (
    SELECT store_id, 'date' AS domain, strftime(date, '%Y/%m/%d') AS value FROM sales
    UNION SELECT store_id, 'week', strftime(week_start, '%Y/%m/%d') FROM sales
    UNION SELECT store_id, 'slot', time FROM sales
)
SELECT *, (row_number() OVER (list ORDER BY CASE WHEN domain = 'date' THEN value END DESC, value))::INT AS position,
       domain <> 'slot' AND value = max(value) OVER list AS is_default
FROM choices WINDOW list AS (PARTITION BY store_id, domain)
"""

ARCHIVED_FORECASTS_SQL = f"""
SELECT row_id, store_id, day AS date, {truncate_to_week("day")} AS week_start, coalesce(week_num, '') AS week_num,
       {parse_slot("time")} AS time, {parse_amount("actual")} AS actual, {parse_amount("baseline_pred")} AS baseline_pred,
       {parse_amount("lr_pred")} AS lr_pred, {parse_amount("rf_pred")} AS rf_pred,
       {parse_amount("is_holiday")} AS is_holiday, {parse_amount("train_weeks")} AS train_weeks
FROM (SELECT *, {parse_date("date")} AS day FROM forecast_archive) WHERE day IS NOT NULL
"""

SCORE_TREND_SQL = f"""
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY row_id))::INT AS position,
       coalesce(week_num, '') AS week_num, {parse_number("time")} AS baseline_mape, {parse_number("actual")} AS lr_mape,
       {parse_number("baseline_pred")} AS rf_mape
FROM forecast_archive WHERE date = '#MAPE_WEEK'
"""

MODEL_REPORT_SQL = f"""
WITH stores AS (
    SELECT store_id, count(*) FILTER (date = '#MAPE_WEEK') AS scored_weeks, count(day) AS detail_rows,
           max(day) AS latest_date
    FROM (SELECT *, {parse_date("date")} AS day FROM forecast_archive) GROUP BY store_id
),
first_scores AS (
    SELECT store_id, {parse_number("week_num")} AS baseline_mape, {parse_number("time")} AS lr_mape,
           {parse_number("actual")} AS rf_mape
    FROM forecast_archive WHERE date = '#MAPE_VALUE' QUALIFY row_id = min(row_id) OVER (PARTITION BY store_id)
),
scores AS (
    SELECT *, {round_to_one_decimal("baseline_mape - rf_mape")} AS rf_gain FROM first_scores
    WHERE baseline_mape + lr_mape + rf_mape IS NOT NULL
      AND store_id IN (SELECT store_id FROM forecast_archive WHERE date = '#MAPE_AVG')
)
SELECT store_id, baseline_mape, lr_mape, rf_mape, rf_gain, scored_weeks, detail_rows, latest_date
FROM stores LEFT JOIN scores USING (store_id)
"""

DAILY_FORECAST_COMPARISON_SQL = f"""
SELECT store_id, date, week_start, {day_label("d.date")} AS day_label, sum(actual)::BIGINT AS actual,
       sum(baseline_pred)::BIGINT AS baseline, sum(lr_pred)::BIGINT AS lr, sum(rf_pred)::BIGINT AS rf
FROM ({ARCHIVED_FORECASTS_SQL}) d GROUP BY store_id, date, week_start
"""

MODEL_ATTAINMENT_SQL = f"""
WITH weeks AS (
    SELECT store_id, week_start, model, sum(actual)::BIGINT AS actual, sum(prediction)::BIGINT AS forecast
    FROM (
        SELECT *, unnest(['baseline', 'lr', 'rf']) AS model, unnest([baseline_pred, lr_pred, rf_pred]) AS prediction
        FROM ({ARCHIVED_FORECASTS_SQL})
    )
    GROUP BY store_id, week_start, model
)
SELECT *, {attainment("actual", "forecast")} AS achieved_pct, {attainment_band("achieved_pct")} AS band,
       rank() OVER (PARTITION BY store_id, week_start ORDER BY abs(forecast - actual)) = 1 AS is_closest
FROM weeks
"""
