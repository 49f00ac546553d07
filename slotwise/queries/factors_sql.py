"""DuckDB reference SQL for the external factors and their effects."""

from slotwise.queries.expressions_sql import (
    parse_date,
    holiday_flag,
    mape,
    strip_whitespace,
)
from slotwise.queries.loading_sql import SALES_SQL
from slotwise.queries.targets_sql import SLOT_TARGETS_SQL

_DAYS_OFF_AROUND = " || ".join(
    f"greatest((isodow(day + {offset}) > 5)::INT, {holiday_flag(f'day + {offset}')})"
    for offset in range(-2, 3)
)

FILLED_FACTORS_SQL = f"""
SELECT store_id, day AS date, (isodow(day) > 5)::INT AS is_weekend, {holiday_flag("day")} AS is_holiday,
       contains({_DAYS_OFF_AROUND}, '111')::INT AS is_long_weekend,
       translate(coalesce(nullif({strip_whitespace("weather")}, ''), 'unknown'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS weather,
       ({strip_whitespace("nearby_event")} <> '')::INT AS has_event,
       ({strip_whitespace("school_holiday")} IN ('1', 'Y', 'y'))::INT AS school_holiday,
       {strip_whitespace("special_day")} AS special_day, {strip_whitespace("note")} AS note
FROM (SELECT *, {parse_date("date")} AS day FROM external_factors) WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY row_id DESC) = 1
"""

_TARGETS_WITH_CONDITIONS = f"""
SELECT store_id, date, time, target_rev, {holiday_flag("date")} AS is_holiday,
       coalesce(weather, 'unknown') AS weather, coalesce(has_event, 0) AS has_event
FROM ({SLOT_TARGETS_SQL}) LEFT JOIN ({FILLED_FACTORS_SQL}) USING (store_id, date)
"""

ACTUAL_TARGET_PAIRS_SQL = f"""
SELECT week_start, revenue, target_rev, ['no', 'yes'][is_holiday + 1] AS holiday, weather,
       ['no', 'yes'][has_event + 1] AS event
FROM ({SALES_SQL}) JOIN ({_TARGETS_WITH_CONDITIONS}) USING (store_id, date, time)
WHERE revenue > 0 AND target_rev > 0
"""

FACTOR_COEFFICIENTS_SQL = f"""
SELECT factor, level, count(*) AS pairs, sum(revenue)::BIGINT AS actual_rev,
       sum(p.target_rev)::BIGINT AS target_rev, sum(revenue) / sum(p.target_rev) AS coefficient
FROM (SELECT *, unnest(['holiday', 'weather']) AS factor, unnest([holiday, weather]) AS level FROM ({ACTUAL_TARGET_PAIRS_SQL})) p
GROUP BY factor, level
"""

ADJUSTED_TARGETS_SQL = f"""
WITH coefficients AS ({FACTOR_COEFFICIENTS_SQL})
SELECT t.* EXCLUDE (has_event), coalesce(h.coefficient, 1) AS holiday_coef,
       coalesce(w.coefficient, 1) AS weather_coef, t.target_rev * holiday_coef * weather_coef AS adjusted_rev
FROM ({_TARGETS_WITH_CONDITIONS}) t
LEFT JOIN coefficients h ON h.factor = 'holiday' AND h.level = ['no', 'yes'][is_holiday + 1]
LEFT JOIN coefficients w ON w.factor = 'weather' AND w.level = weather
WHERE date BETWEEN '2026-01-26' AND '2026-02-01'
"""


def _prior_coefficient_sql(factor: str) -> str:
    prior_weeks_clause = (
        f"FROM pairs e WHERE e.{factor} = p.{factor} AND e.week_start < p.week_start"
    )
    return (
        f"coalesce((SELECT sum(e.revenue) / sum(e.target_rev) {prior_weeks_clause}), 1)"
    )


ADJUSTED_TARGET_ACCURACY_SQL = f"""
WITH pairs AS ({ACTUAL_TARGET_PAIRS_SQL})
SELECT week_start, count(*) AS pairs, {mape("revenue", "target_rev")} AS plain_mape,
       {mape("revenue", "adjusted")} AS adjusted_mape
FROM (
    SELECT *, target_rev * {_prior_coefficient_sql("holiday")} * {_prior_coefficient_sql("weather")} AS adjusted
    FROM pairs p
)
GROUP BY week_start
"""
