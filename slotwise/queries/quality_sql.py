"""DuckDB SQL queries for data quality checks on hourly sales."""

from slotwise.queries.expressions_sql import (
    SLOTS_SQL,
    parse_number,
    strip_whitespace,
    week_label,
)
from slotwise.queries.loading_sql import REJECTED_ENTRIES_SQL, SALES_SQL

COVERAGE_PROFILE_SQL = f"""
SELECT e.store_id, count(*) AS raw_rows, count(s.date) AS sales_rows, count(DISTINCT s.date) AS days,
       count(DISTINCT s.week_start) AS weeks, count(DISTINCT s.time) AS slots,
       min(s.date) AS first_date, max(s.date) AS last_date,
       {week_label("min(s.date)")} AS first_week, {week_label("max(s.date)")} AS last_week
FROM slot_entries e LEFT JOIN ({SALES_SQL}) s USING (entry_id) GROUP BY e.store_id
"""

SUFFICIENCY_CHECKS_SQL = f"""
WITH sales AS ({SALES_SQL}),
model_rows AS (
    SELECT store_id, week_start, week_start = max(week_start) OVER (PARTITION BY store_id) AS is_test
    FROM sales WHERE revenue > 0 AND regexp_matches(time, '^[0-9][0-9]?:')
),
stores AS (
    SELECT store_id,
           store_id IN (SELECT store_id FROM ({REJECTED_ENTRIES_SQL}) WHERE reason = 'bad_date') AS has_bad_dates,
           (SELECT count(DISTINCT date) FROM sales WHERE store_id = e.store_id) AS days,
           (SELECT count(DISTINCT week_start) FROM model_rows WHERE store_id = e.store_id) AS active_weeks,
           (SELECT count(*) FROM model_rows WHERE store_id = e.store_id AND is_test) AS test_rows
    FROM (SELECT DISTINCT store_id FROM slot_entries) e
)
SELECT store_id, days = 0 AS is_empty, has_bad_dates, days, days < 14 AS short_history, active_weeks,
       active_weeks < 3 AS skip_backtest, test_rows, test_rows < 10 AS small_test
FROM stores
"""

INCOMPLETE_DAYS_SQL = f"""
SELECT store_id, date, count(*) AS entries, count(*) FILTER (revenue > 0) AS active_entries,
       sum(revenue)::BIGINT AS revenue, min(time) AS first_time, max(time) AS last_time
FROM ({SALES_SQL}) GROUP BY store_id, date HAVING count(*) < 5
"""

MISSING_SLOTS_SQL = f"""
WITH sales AS ({SALES_SQL})
SELECT store_id, date, time, (count(*) OVER (PARTITION BY store_id, date))::INT AS missing_that_day
FROM (SELECT DISTINCT store_id, date FROM sales)
JOIN (SELECT DISTINCT store_id, time FROM sales WHERE time IN ({SLOTS_SQL})) USING (store_id)
ANTI JOIN sales USING (store_id, date, time)
"""

REPEATED_SLOT_ENTRIES_SQL = f"""
SELECT store_id, date, time, count(*) AS entries, count(DISTINCT (order_counts, cups, revenue)) AS versions,
       min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id, sum(revenue)::BIGINT AS total_rev,
       arg_max(revenue, entry_id) AS last_rev, total_rev - last_rev AS surplus_rev
FROM ({SALES_SQL}) GROUP BY store_id, date, time HAVING count(*) > 1
"""

COERCED_CELLS_SQL = f"""
WITH cells AS (
    SELECT store_id, entry_id, unnest(['order_counts', 'cups', 'revenues']) AS measure,
           unnest([order_counts, cups, revenues]) AS cell
    FROM slot_entries SEMI JOIN ({SALES_SQL}) USING (entry_id)
)
SELECT store_id, measure, count(*) AS cells, count(*) FILTER (is_blank) AS blank_cells,
       count(*) FILTER (NOT is_blank AND number IS NULL) AS unreadable_cells,
       count(*) FILTER (number <> trunc(number)) AS fractional_cells,
       count(*) FILTER (number < 0) AS negative_cells,
       arg_min(cell, entry_id) FILTER (NOT is_blank AND number IS NULL) AS first_unreadable
FROM (SELECT *, {strip_whitespace("cell")} = '' AS is_blank, {parse_number("cell")} AS number FROM cells)
GROUP BY store_id, measure
"""

LATE_ENTRY_IMPACT_SQL = f"""
SELECT store_id, date, count(*) FILTER (delay >= 2) AS late_rows, count(*) FILTER (delay < 2) AS on_time_rows,
       coalesce(sum(revenue) FILTER (delay >= 2), 0)::BIGINT AS late_rev,
       coalesce(sum(revenue) FILTER (delay < 2), 0)::BIGINT AS on_time_rev, max(delay)::INT AS max_delay_days
FROM (SELECT *, entered_at::DATE - date AS delay FROM ({SALES_SQL}))
GROUP BY store_id, date HAVING max(delay) >= 2
"""

EXACT_COVERAGE_SQL = f"""
SELECT coalesce(week_start::VARCHAR, 'all') AS period, count(*) AS entries, count(DISTINCT store_id) AS stores,
       count(DISTINCT (store_id, date)) AS store_days, count(DISTINCT (store_id, date, time)) AS store_slots
FROM ({SALES_SQL}) GROUP BY ROLLUP (week_start) HAVING count(*) > 0
"""
