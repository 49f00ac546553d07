"""Test operators on three weeks of sales from one store, with hand-calculated expected values."""

from datetime import date

import pytest
from slotwise.operators import planning, quality, summaries, targets
from slotwise.operators.cleaning import clean_sales
from tests.one_shop import AS_OF, SHEET
from tests.support import create_entries_df, collect_sorted_rows, create_sales_df


@pytest.fixture(scope="module")
def sales(spark):
    return create_sales_df(spark, SHEET)


@pytest.fixture(scope="module")
def days(sales):
    return summaries.daily_summary(sales, targets.slot_targets(sales, AS_OF))


def test_targets_cover_observed_dates_and_next_week_only(sales):
    assert collect_sorted_rows(
        targets.slot_targets(sales, AS_OF), "date", "time", "target_cups", "target_rev"
    ) == [
        ("2026-02-09", "11:00", 10, 500),
        ("2026-02-09", "12:00", 20, 1000),
        ("2026-02-09", "13:00", 0, 0),
        ("2026-02-16", "11:00", 10, 502),
        ("2026-02-16", "12:00", 22, 1052),
        ("2026-02-16", "13:00", 3, 150),
        ("2026-02-23", "11:00", 14, 702),
        ("2026-02-23", "12:00", 20, 976),
        ("2026-02-23", "13:00", 6, 300),
        ("2026-02-24", "13:00", 4, 200),
        ("2026-02-28", "12:00", 30, 1800),
    ]


def test_target_averages_over_rows_not_weeks(spark):
    sales = create_sales_df(
        spark,
        [("2026/02/16", "12:00", cups, 1) for cups in (10, 20)]
        + [("2026/02/09", "0.5", 60, 1)],
    )
    assert collect_sorted_rows(
        targets.slot_targets(sales, AS_OF), "date", "target_cups"
    )[-1] == ("2026-02-23", 30)


@pytest.mark.parametrize(("truncate", "target"), [(True, 12), (False, 13)])
def test_decimals_affect_targets_only_without_truncation(spark, truncate, target):
    sales = clean_sales(
        create_entries_df(spark, [("2026/02/16", "12:00", 1, 12.7)]), truncate
    )
    assert collect_sorted_rows(targets.slot_targets(sales, AS_OF), "target_rev") == [
        (target,)
    ]


@pytest.mark.parametrize(
    ("as_of", "dates"), [(date(2026, 3, 3), 12), (date(2026, 3, 4), 5)]
)
def test_date_spine_excludes_next_week_when_data_is_stale(sales, as_of, dates):
    assert targets.target_date_spine(sales, as_of).count() == dates
    assert targets.slot_targets(sales, as_of).count() == 6


def test_dense_grid_has_null_targets_where_history_is_missing(sales):
    grid = targets.dense_targets(sales, targets.dense_dates(sales))
    assert collect_sorted_rows(
        grid.selectExpr("min(date)", "max(date)", "count(*)", "count(target_rev)")
    ) == [("2026-02-09", "2026-02-23", 195, 10)]
    assert targets.dense_dates(sales.filter("date = '2026-02-02'")).count() == 0
    assert targets.dense_dates(sales, date(2026, 3, 1), date(2026, 3, 3)).count() == 3


def test_daily_target_includes_slots_without_sales(days):
    assert collect_sorted_rows(
        days,
        "date",
        "target_cups",
        "target_rev",
        "actual_cups",
        "actual_rev",
        "achieved_pct",
    ) == [
        ("2026-02-02", 0, 0, 30, 1500, None),
        ("2026-02-09", 30, 1500, 40, 1908, 127.2),
        ("2026-02-14", 0, 0, 30, 1800, None),
        ("2026-02-16", 35, 1704, 36, 1750, 102.7),
        ("2026-02-17", 0, 0, 4, 200, None),
    ]


def test_weekly_throughput_skips_zero_slots_and_breaks_peak_ties_by_earliest_slot(
    sales,
):
    assert collect_sorted_rows(
        summaries.weekly_summary(sales), "week_num", *summaries.WEEKLY_MEASURES
    ) == [
        ("W06", 30, 1500, 15.0, "12:00"),
        ("W07", 70, 3708, 17.5, "12:00"),
        ("W08", 40, 1950, 13.3, "11:00"),
    ]


def test_planning_with_custom_capacity_and_horizon(sales):
    plan = planning.staffing_plan(sales, AS_OF, capacity=7)
    assert collect_sorted_rows(plan, "date", "staff_hours", "peak_staff", "peak_time")[
        0
    ] == ("2026-02-23", 6, 3, "12:00")
    future_targets = planning.multi_week_targets(sales, AS_OF, weeks=12).filter(
        "time = '11:00'"
    )
    expected = [702, 801, 752, 776, 764, 770, 767, 768, 768, 768, 768, 768]
    assert collect_sorted_rows(future_targets, "weeks_ahead", "target_rev") == list(
        enumerate(expected, 1)
    )


def test_zero_value_rows_count_toward_daily_completeness(spark):
    rows = [("2026/02/02", "12:00", 1, 9)] * 4 + [
        ("2026/02/03", "12:00", 0, revenue) for revenue in (0, 0, 1, 2, 3)
    ]
    assert collect_sorted_rows(
        quality.incomplete_days(create_sales_df(spark, rows)), "date", "entries"
    ) == [("2026-02-02", 4)]
