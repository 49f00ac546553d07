"""DuckDB SQL query for forecast model features."""

from slotwise.queries.expressions_sql import holiday_flag
from slotwise.queries.loading_sql import SALES_SQL

FORECAST_FEATURES_SQL = f"""
SELECT entry_id, store_id, date, week_start, time, (isodow(date) - 1)::INT AS weekday_num,
       split_part(time, ':', 1)::INT AS hour, (isodow(date) > 5)::INT AS is_weekend,
       {holiday_flag("date")} AS is_holiday, (day_rows < 5)::INT AS is_incomplete_day, revenue
FROM (SELECT *, count(*) OVER (PARTITION BY store_id, date) AS day_rows FROM ({SALES_SQL}))
WHERE revenue > 0 AND regexp_matches(time, '^[0-9][0-9]?:')
"""
