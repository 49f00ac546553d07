"""Fit holiday, weather and event multipliers jointly by iterative proportional fitting.

Estimating the factors independently would attribute a rainy holiday's effect to both. Instead, each iteration
rescales one factor at a time so that adjusted targets sum to each level's revenue (Deming and Stephan, 1940).

Holiday and event are binary, but weather is free text with unbounded cardinality. Each weather level is therefore
stored as one row of 2 x 2 grids (holiday by event). Given the other coefficients, its coefficient depends only
on that row, so each iteration needs to collect just one aggregated grid to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.sources.scratch import materialize

FIT_ITERATIONS = 20

_FLAG_COMBINATIONS = ((0, 0), (0, 1), (1, 0), (1, 1))
_HOLIDAY_AXIS, _EVENT_AXIS = 0, 1
_GRID_COLUMNS = ("pairs", "actual_rev", "target_rev")


def fit_joint_factors(totals: DataFrame, iterations: int = FIT_ITERATIONS) -> DataFrame:
    """Fit a coefficient for every holiday, weather and event level present in ``condition_totals``."""
    if iterations < 1:
        raise ValueError("the fit needs at least one pass")
    weather_grids = materialize(
        totals.groupBy("weather").agg(*map(_aggregate_grid, _GRID_COLUMNS)),
        "weather-totals",
    )
    pair_counts, revenue, expected = _sum_grids(weather_grids, *_GRID_COLUMNS)

    event_coefs = np.ones(2)
    for _ in range(iterations):
        holiday_coefs = _safe_ratio(revenue.sum(_EVENT_AXIS), expected @ event_coefs)
        flag_coefs = np.outer(holiday_coefs, event_coefs)
        (expected,) = _sum_grids(
            weather_grids, "target_rev", times=_weather_coefficient(flag_coefs)
        )
        event_coefs = _safe_ratio(revenue.sum(_HOLIDAY_AXIS), holiday_coefs @ expected)

    flag_levels = {
        "factor": ["holiday", "holiday", "event", "event"],
        "level": ["no", "yes", "no", "yes"],
        "pairs": np.concatenate(
            [pair_counts.sum(_EVENT_AXIS), pair_counts.sum(_HOLIDAY_AXIS)]
        ),
        "coefficient": np.concatenate([holiday_coefs, event_coefs]),
    }
    weather_levels = weather_grids.select(
        F.lit("weather"),
        "weather",
        sum(_cells("pairs")),
        _weather_coefficient(flag_coefs),
    )
    return (
        totals.sparkSession.createDataFrame(pa.table(flag_levels))
        .filter("pairs > 0")
        .union(weather_levels)
    )


def _weather_coefficient(flag_coefs: np.ndarray) -> Column:
    adjusted_targets = [
        target * float(coef)
        for target, coef in zip(_cells("target_rev"), flag_coefs.flat)
    ]
    return sum(_cells("actual_rev")) / sum(adjusted_targets)


def _aggregate_grid(measure: str) -> Column:
    """Aggregate a measure into an array of totals, one for each of the four holiday and event combinations."""
    conditions = [
        (F.col("is_holiday") == holiday) & (F.col("has_event") == event)
        for holiday, event in _FLAG_COMBINATIONS
    ]
    return F.array(
        *[
            F.sum(F.when(condition, F.col(measure)).otherwise(0))
            for condition in conditions
        ]
    ).alias(measure)


def _cells(grid: str) -> list[Column]:
    return [F.col(grid)[index] for index in range(len(_FLAG_COMBINATIONS))]


def _sum_grids(
    weather_grids: DataFrame, *grid_columns: str, times: Column | int = 1
) -> np.ndarray:
    """Sum each grid column element-wise over all weather levels, weighted by ``times``."""
    sums = weather_grids.agg(
        *[F.sum(cell * times) for grid in grid_columns for cell in _cells(grid)]
    ).first()
    return np.array([value or 0 for value in sums]).reshape(len(grid_columns), 2, 2)


def _safe_ratio(revenue: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Divide actual by expected revenue, defaulting to 1 where the latter is not positive (e.g. an absent level)."""
    return np.divide(revenue, expected, out=np.ones(2), where=expected > 0)
