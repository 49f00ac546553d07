"""DuckDB reference SQL for the walk-forward folds and the baseline backtest."""

from slotwise.queries.expressions_sql import (
    mape,
    round_to_one_decimal,
    round_to_integer,
)
from slotwise.queries.forecasts_sql import FORECAST_FEATURES_SQL
from slotwise.queries.targets_sql import SLOT_TARGETS_SQL

WALK_FORWARD_FOLDS_SQL = f"""
WITH weeks AS (
    SELECT store_id, week_start, count(*) AS week_rows, max(week_start) OVER (PARTITION BY store_id) AS latest
    FROM ({FORECAST_FEATURES_SQL}) GROUP BY store_id, week_start
)
SELECT t.store_id, t.week_start AS test_week, count(*)::INT AS train_weeks, min(h.week_start) AS first_train_week,
       max(h.week_start) AS last_train_week, sum(h.week_rows)::BIGINT AS train_rows, t.week_rows AS test_rows,
       t.week_start = t.latest AS is_last
FROM weeks t JOIN weeks h ON h.store_id = t.store_id AND h.week_start < t.week_start
GROUP BY t.store_id, t.week_start, t.week_rows, t.latest HAVING count(*) >= 2
"""

SEASONAL_MEAN_BACKTEST_SQL = f"""
WITH features AS ({FORECAST_FEATURES_SQL}),
tested AS (
    SELECT *,
           (SELECT avg(revenue) FROM features h WHERE h.store_id = t.store_id AND h.week_start < t.week_start
               AND h.weekday_num = t.weekday_num AND h.hour = t.hour) AS hour_mean,
           (SELECT avg(revenue) FROM features h
               WHERE h.store_id = t.store_id AND h.week_start < t.week_start) AS store_mean,
           (SELECT count(DISTINCT week_start) FROM features h
               WHERE h.store_id = t.store_id AND h.week_start < t.week_start)::INT AS train_weeks
    FROM features t
)
SELECT entry_id, store_id, date, week_start, time, revenue AS actual,
       coalesce(hour_mean, store_mean) AS prediction, {round_to_integer("prediction")} AS baseline_pred,
       hour_mean IS NULL AS used_fallback, train_weeks
FROM tested WHERE train_weeks >= 2
"""

BASELINE_ACCURACY_SQL = f"""
WITH tested AS ({SEASONAL_MEAN_BACKTEST_SQL}),
weeks AS (
    SELECT store_id, week_start, {round_to_one_decimal(mape("actual", "prediction"))} AS score
    FROM tested GROUP BY store_id, week_start
),
pooled AS (
    SELECT store_id, count(*) AS test_rows, {mape("actual", "prediction")} AS pooled_mape
    FROM tested GROUP BY store_id
)
SELECT store_id, count(*)::INT AS folds, test_rows, {round_to_integer("avg(round(score * 10))")} / 10 AS mape, pooled_mape,
       first(week_start ORDER BY score, week_start) AS best_week,
       first(week_start ORDER BY score DESC, week_start) AS worst_week
FROM weeks JOIN pooled USING (store_id) GROUP BY store_id, test_rows, pooled_mape
"""

TARGET_ACCURACY_SQL = f"""
SELECT store_id, week_start, count(*) AS compared_rows, {mape("actual", "target_rev")} AS target_mape,
       {mape("actual", "prediction")} AS baseline_mape,
       count(*) FILTER (abs(actual - target_rev) < abs(actual - baseline_pred)) AS target_wins,
       count(*) FILTER (abs(actual - target_rev) > abs(actual - baseline_pred)) AS baseline_wins
FROM ({SEASONAL_MEAN_BACKTEST_SQL}) JOIN ({SLOT_TARGETS_SQL}) USING (store_id, date, week_start, time)
GROUP BY store_id, week_start
"""
