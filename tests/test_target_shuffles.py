"""Tests that target table rewrites shuffle daily rows instead of slot-level rows where possible."""

import re
from datetime import date

from slotwise.operators.targets import dense_dates, dense_targets, merge_targets
from slotwise.plans import refresh
from slotwise.sources.scratch import materialize
from tests.support import create_df, collect_sorted_rows, create_sales_df


def test_dense_targets_join_key_excludes_time(spark, capsys):
    sales_df = create_sales_df(
        spark, [("2026/01/05", "11:00", 2, 90), ("2026/01/06", "10:00", 1, 50)]
    )
    grid_df = dense_targets(sales_df, dense_dates(sales_df), ["10:00", "11:00"])
    grid_df.explain()
    assert "time" not in re.search("SortMergeJoin.*", capsys.readouterr().out)[0]
    expected = [("2026-01-12", "10:00", None, None), ("2026-01-12", "11:00", 2, 90)]
    assert (
        collect_sorted_rows(grid_df, "date", "time", "target_cups", "target_rev")
        == expected
    )


def test_only_weeks_with_equal_daily_totals_are_compared_slot_by_slot(
    spark, warehouse, monkeypatch
):
    def run_refresh(*revenues):
        slots = [
            (day, time)
            for day in ("2026/01/05", "2026/01/20")
            for time in ("10:00", "11:00")
        ]
        rows = [(*slot, 1, revenue) for slot, revenue in zip(slots, revenues)] + [
            ("2026/01/12", "12:00", 1, 9)
        ]
        refresh.refresh_targets(
            create_sales_df(spark, rows), None, warehouse, date(2026, 1, 25)
        )

    def spy_weeks_to_merge(stored_df, new_df):
        compared_weeks.update(
            collect_sorted_rows(stored_df, "week_start")
            + collect_sorted_rows(new_df, "week_start")
        )
        return original_weeks_to_merge(stored_df, new_df)

    original_weeks_to_merge = refresh.weeks_to_merge
    compared_weeks = set()
    monkeypatch.setattr(refresh, "weeks_to_merge", spy_weeks_to_merge)
    run_refresh(1, 2, 3, 4)
    run_refresh(1, 7, 4, 3)
    assert compared_weeks == {("2026-01-26",)}
    assert collect_sorted_rows(
        warehouse.targets.read().filter("time < '12'"), "date", "time", "target_rev"
    ) == [
        ("2026-01-12", "10:00", 1),
        ("2026-01-12", "11:00", 7),
        ("2026-01-27", "10:00", 4),
        ("2026-01-27", "11:00", 3),
    ]


def test_merge_excludes_week_start_from_shuffle_and_preserves_nonstandard_labels(
    spark, capsys
):
    schema = "row_id long, store_id long, date date, week_start date, week_num string, time string, target_rev long"
    labels = ["W02", " W02", "", None]
    rows = [
        (i, 1, date(2026, 1, 7), date(2026, 1, 5), label, f"1{i}:00", i)
        for i, label in enumerate(labels)
    ]
    stored_df = materialize(create_df(spark, rows, schema), "targets")
    merged_df = merge_targets(stored_df, stored_df.limit(0))
    merged_df.explain()
    assert "week_start" not in capsys.readouterr().out.partition("Exchange")[2]
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(stored_df)
