"""DuckDB SQL queries for hourly targets, using the default dates."""

from functools import reduce

from slotwise.queries.expressions_sql import (
    SLOTS_SQL,
    truncate_to_week,
    week_label,
    round_to_integer,
)
from slotwise.queries.loading_sql import CLEAN_TARGETS_SQL, SALES_SQL

TARGET_DATE_SPINE_SQL = f"""
WITH observed AS (SELECT DISTINCT store_id, date FROM ({SALES_SQL})),
ages AS (SELECT store_id, (DATE '2026-01-25' - max(date))::INT AS age_days FROM observed GROUP BY store_id),
dates AS (
    SELECT * FROM observed
    UNION SELECT store_id, DATE '2026-01-26' + unnest(range(7))::INT FROM ages WHERE age_days <= 14
)
SELECT d.store_id, d.date, {week_label("d.date")} AS week_num, o.date IS NOT NULL AS is_observed,
       d.date BETWEEN '2026-01-26' AND '2026-02-01' AS is_next_week, age_days
FROM dates d JOIN ages USING (store_id) LEFT JOIN observed o USING (store_id, date)
"""

_TARGET_HISTORY_JOIN = f"""
({TARGET_DATE_SPINE_SQL}) d JOIN ({SALES_SQL}) s ON s.store_id = d.store_id AND d.date - s.date IN (7, 14)
"""

SLOT_TARGETS_SQL = f"""
SELECT d.store_id, d.date, {truncate_to_week("d.date")} AS week_start, d.week_num, s.time,
       {round_to_integer("avg(cups)")} AS target_cups, {round_to_integer("avg(revenue)")} AS target_rev
FROM {_TARGET_HISTORY_JOIN} GROUP BY d.store_id, d.date, d.week_num, s.time
"""

POINT_IN_TIME_TARGETS_SQL = f"""
SELECT d.store_id, d.date, s.time, count(*) AS history_rows,
       count(*) FILTER (entered_at < {truncate_to_week("d.date")}) AS known_rows,
       {round_to_integer(f"avg(revenue) FILTER (entered_at < {truncate_to_week('d.date')})")} AS known_rev,
       {round_to_integer("avg(revenue)")} AS final_rev, final_rev - known_rev AS drift
FROM {_TARGET_HISTORY_JOIN} GROUP BY d.store_id, d.date, s.time
"""

SLOT_TARGETS_FOR_DATE_SQL = f"""
WITH sales AS ({SALES_SQL}),
grid AS (
    SELECT store_id, unnest((SELECT list(time) FROM ({SLOTS_SQL}))) AS time
    FROM (SELECT DISTINCT store_id FROM sales)
)
SELECT store_id, DATE '2026-01-26' AS date, 'W05' AS week_num, time, {round_to_integer("avg(cups)")} AS target_cups,
       {round_to_integer("avg(revenue)")} AS target_rev, count(entry_id) AS history_rows
FROM grid LEFT JOIN (SELECT * FROM sales WHERE date IN ('2026-01-12', '2026-01-19')) USING (store_id, time)
GROUP BY store_id, time
"""

TARGET_UPSERT_CHANGES_SQL = f"""
WITH stored AS (
    SELECT *, count(*) OVER slot AS copies FROM ({CLEAN_TARGETS_SQL})
    WINDOW slot AS (PARTITION BY store_id, date, time) QUALIFY row_id = max(row_id) OVER slot
)
SELECT store_id, date, time,
       CASE WHEN o.row_id IS NULL THEN 'insert' WHEN n.target_rev IS NULL THEN 'keep'
            WHEN o.target_cups = n.target_cups AND o.target_rev = n.target_rev THEN 'same'
            ELSE 'update' END AS action,
       coalesce(copies, 0) AS old_rows, o.target_cups AS old_cups, o.target_rev AS old_rev,
       n.target_cups AS new_cups, n.target_rev AS new_rev
FROM stored o FULL JOIN ({SLOT_TARGETS_SQL}) n USING (store_id, date, time)
"""

CHAIN_SLOT_TARGETS_SQL = f"""
WITH chain AS (SELECT date, time, sum(cups) AS cups, sum(revenue) AS revenue FROM ({SALES_SQL}) GROUP BY date, time),
dates AS (
    SELECT date FROM chain
    UNION SELECT DATE '2026-01-26' + range::INT FROM range(7) WHERE (SELECT max(date) FROM chain) >= '2026-01-11'
)
SELECT d.date, {week_label("d.date")} AS week_num, time, {round_to_integer("avg(cups)")} AS target_cups,
       {round_to_integer("avg(revenue)")} AS target_rev, count(*)::INT AS history_weeks
FROM dates d JOIN chain c ON d.date - c.date IN (7, 14) GROUP BY d.date, time
"""


def _extend_horizon_sql(known: str, week: int) -> str:
    return f"""
    WITH known AS ({known})
    SELECT * FROM known UNION ALL
    SELECT store_id, DATE '2026-01-19' + (7 * {week} + isodow(date) - 1)::INT AS day, time, {week},
           {round_to_integer("avg(target_cups)")}, {round_to_integer("avg(target_rev)")}
    FROM known WHERE date >= DATE '2026-01-05' + 7 * {week} GROUP BY store_id, day, time
    """


_SALES_BEFORE_HORIZON = f"""
SELECT store_id, date, time, 0 AS weeks_ahead, cups AS target_cups, revenue AS target_rev
FROM ({SALES_SQL}) WHERE date < '2026-01-26'
"""

MULTI_WEEK_TARGETS_SQL = f"""
SELECT * FROM ({reduce(_extend_horizon_sql, (1, 2, 3, 4), _SALES_BEFORE_HORIZON)}) WHERE weeks_ahead > 0
"""

STAFFING_PLAN_SQL = f"""
SELECT store_id, date, sum(target_cups)::BIGINT AS target_cups, sum(staff)::BIGINT AS staff_hours,
       (count(*) FILTER (staff > 0))::INT AS staffed_slots, max(staff) AS peak_staff,
       first(time ORDER BY staff DESC, time) AS peak_time
FROM (SELECT *, (greatest(target_cups, 0) + 19) // 20 AS staff FROM ({SLOT_TARGETS_SQL}))
WHERE date BETWEEN '2026-01-26' AND '2026-02-01' AND regexp_full_match(time, '[0-9][0-9]:00')
GROUP BY store_id, date
"""
