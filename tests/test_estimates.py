"""Test approximate aggregates against exact results, and the joint factor fit against a row-level fit."""

import math

import pandas as pd
import pytest

from slotwise.operators.joint_factors import fit_joint_factors
from slotwise.queries import factors, quality
from slotwise.queries.factors_sql import ACTUAL_TARGET_PAIRS_SQL
from slotwise.queries.loading_sql import SALES_SQL
from slotwise.queries.quality_sql import EXACT_COVERAGE_SQL
from tests.brute_force import query_to_pandas
from tests.support import assert_same_rows, run_sql


def assert_quantiles(estimates, values):
    """Assert that the p50, p90 and p99 estimates each have a rank error of at most 0.5%."""
    values = sorted(values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        low, high = (
            math.ceil((quantile + rank_error) * len(values)) - 1
            for rank_error in (-0.005, 0.005)
        )
        assert values[low] - 1e-9 <= estimate <= values[high] + 1e-9


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    exact = {
        period: counts for period, *counts in run_sql(data_dir, EXACT_COVERAGE_SQL)[1]
    }
    estimated = {
        period: counts
        for period, *counts in quality.approx_coverage(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, counts in exact.items():
        assert estimated[period][0] == counts[0]
        assert estimated[period] == pytest.approx(counts, rel=0.05)


def test_approx_slot_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT isodow(date) - 1, split_part(time, ':', 1)::INT, list(cups) FROM ({SALES_SQL})
        WHERE cups > 0 AND regexp_matches(time, '^[0-9][0-9]?:') GROUP BY ALL
    """
    cups_by_slot = {
        (weekday, hour): cups for weekday, hour, cups in run_sql(data_dir, query)[1]
    }
    for (
        weekday,
        hour,
        entry_count,
        *quantiles,
        max_cups,
    ) in quality.approx_slot_quantiles(spark, data_dir).collect():
        cups = cups_by_slot.pop((weekday, hour))
        assert (entry_count, max_cups) == (len(cups), max(cups)) and set(
            quantiles
        ) <= set(cups)
        assert_quantiles(quantiles, cups)
    assert not cups_by_slot


def test_joint_factor_fit_matches_row_level_fit(spark, data_dir):
    pairs = query_to_pandas(data_dir, ACTUAL_TARGET_PAIRS_SQL)
    fitted = pd.DataFrame(
        1.0, index=pairs.index, columns=["holiday", "weather", "event"]
    )
    for factor in list(fitted) * 20:
        pairs["expected"] = pairs["target_rev"] * fitted.drop(columns=factor).prod(
            axis=1
        )
        sums = pairs.groupby(factor)[["revenue", "expected"]].transform("sum")
        fitted[factor] = sums["revenue"] / sums["expected"]
    expected = [
        (factor, level, len(coefficients), float(coefficients.iloc[0]))
        for factor in fitted
        for level, coefficients in fitted[factor].groupby(pairs[factor])
    ]
    assert_same_rows(factors.joint_factor_fit(spark, data_dir).collect(), expected)


def test_joint_factor_fit_separates_confounded_rain_and_holiday_effects(spark):
    non_holidays = [(0, "sunny", 0, 9, 900, 900), (0, "rain", 0, 1, 50, 100)]
    holidays = [(1, "sunny", 0, 1, 200, 100), (1, "rain", 0, 4, 400, 400)]
    schema = "is_holiday int, weather string, has_event int, pairs long, actual_rev long, target_rev long"
    totals = spark.createDataFrame(non_holidays + holidays, schema)
    levels = fit_joint_factors(totals).collect()
    coefficients = {(row.factor, row.level): row.coefficient for row in levels}
    assert coefficients["holiday", "yes"] / coefficients[
        "holiday", "no"
    ] == pytest.approx(2, rel=1e-4)
    assert coefficients["weather", "rain"] / coefficients[
        "weather", "sunny"
    ] == pytest.approx(0.5, rel=1e-4)
    assert ("event", "yes") not in coefficients
