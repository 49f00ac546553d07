"""Test batch job reruns, input validation and failure recovery."""

import csv
from datetime import date, timedelta

import pytest
from slotwise.operators.cleaning import (
    MissingColumnsError,
    clean_sales,
    clean_weekly_summaries,
)
from slotwise.operators.summaries import WEEKLY_MEASURES, weekly_summary
from slotwise.operators.targets import SLOT_KEY, slot_targets, target_table_profile
from slotwise.plans import refresh
from slotwise.plans.incremental import refresh_incremental
from slotwise.queries import defaults, targets
from slotwise.queries.loading import read_sales
from slotwise.sources.stored_table import KeyedTable
from tests.one_shop import AS_OF, SHEET
from tests.support import (
    create_entries_df,
    create_df,
    create_holidays_df,
    collect_sorted_rows,
    create_sales_df,
)


@pytest.fixture
def target_sheet(spark):
    rows = [
        (1, 1, "2026-01-05", "old", "11:00", "1", "100"),
        (2, 1, "2026/1/5", "newer", " 11:00", "2", "200"),
        (3, 1, "2026-02-09", "old", "0.5", "3", "300"),
        (4, 1, "2026/02/09", "old", "9:00", "4", "400"),
    ]
    string_fields = ", ".join(
        f"{name} string"
        for name in ("date", "week_num", "time", "target_cups", "target_rev")
    )
    return create_df(spark, rows, f"row_id long, store_id long, {string_fields}")


def fail(*_):
    raise OSError("failed on purpose")


def test_per_store_refresh_isolates_forecasts_between_stores(spark, warehouse):
    large_store_entries = create_entries_df(
        spark, [(*row[:3], 1_000_000) for row in SHEET], store_id=2, first_id=100
    )
    entries = create_entries_df(spark, SHEET).union(large_store_entries)
    refresh.refresh_all(
        entries, None, create_holidays_df(spark), warehouse, AS_OF, per_store=True
    )
    forecasts = collect_sorted_rows(
        warehouse.backtest_predictions.read(), "store_id", "rf"
    )
    assert all(500 <= forecast <= 1800 for _, forecast in forecasts[:3])
    assert forecasts[3:] == [(2, 1_000_000)] * 3


def test_upsert_preserves_history_and_overwrites_matching_targets(
    spark, warehouse, target_sheet
):
    refresh.refresh_targets(create_sales_df(spark, []), target_sheet, warehouse, AS_OF)
    assert collect_sorted_rows(warehouse.targets.read(), "target_rev") == [
        (200,),
        (300,),
        (400,),
    ]
    refresh.refresh_targets(
        create_sales_df(spark, SHEET[1:4]), None, warehouse, date(2026, 6, 1)
    )
    assert collect_sorted_rows(
        warehouse.targets.read(), "date", "time", "week_num", "target_rev"
    ) == [
        ("2026-01-05", "11:00", "newer", 200),
        ("2026-02-09", "12:00", "W07", 1000),
        ("2026-02-09", "13:00", "W07", 0),
        ("2026-02-09", "9:00", "old", 400),
    ]


def test_upsert_rewrites_only_changed_week_partitions(spark, warehouse):
    rows = [(date(2026, 1, 5) + timedelta(weeks=n), "12:00", 1, 100) for n in range(6)]

    def refresh_and_list_partitions(rows):
        refresh.refresh_targets(create_sales_df(spark, rows), None, warehouse, AS_OF)
        return set(warehouse.targets.data_folders())

    initial_partitions = refresh_and_list_partitions(rows)
    assert refresh_and_list_partitions(rows) == initial_partitions
    rows.append((date(2026, 1, 12), "12:00", 1, 700))
    rewritten_weeks = {
        path.rpartition("week=")[2]
        for path in refresh_and_list_partitions(rows) - initial_partitions
    }
    assert rewritten_weeks == {"2026-01-19", "2026-01-26"}
    expected = slot_targets(create_sales_df(spark, rows), AS_OF)
    assert collect_sorted_rows(
        warehouse.targets.read(), *expected.columns
    ) == collect_sorted_rows(expected)


def test_upsert_deduplicates_keys_in_weeks_without_new_targets(
    spark, warehouse, target_sheet
):
    refresh.import_target_sheet(target_sheet, warehouse)
    refresh.refresh_targets(create_sales_df(spark, []), None, warehouse, AS_OF)
    assert collect_sorted_rows(warehouse.targets.read(), "target_rev") == [
        (200,),
        (300,),
        (400,),
    ]


def test_dense_refresh_overwrites_dates_idempotently_and_warns_on_short_history(
    spark, warehouse, target_sheet, caplog
):
    for _ in range(2):
        refresh.refresh_dense_targets(
            create_sales_df(spark, SHEET), target_sheet, warehouse
        )
        profile = target_table_profile(warehouse.targets.read())
        assert collect_sorted_rows(
            profile, "target_rows", "target_keys", "first_date"
        ) == [(195 + 2, 195 + 1, "2026-01-05")]
        assert collect_sorted_rows(
            warehouse.targets.read().filter("row_id IS NOT NULL"), "row_id"
        ) == [(1,), (2,)]
    assert "under 14 days of sales" in caplog.text


def test_clean_sales_validates_only_required_columns(spark):
    entries = create_entries_df(spark, SHEET[:1])
    with pytest.raises(MissingColumnsError, match="time, revenue"):
        clean_sales(entries.drop("revenues", "time"))
    sales = clean_sales(
        entries.drop("weekday", "order_counts", "entered_at").withColumnRenamed(
            "date", "Date"
        )
    )
    assert collect_sorted_rows(sales, "date", "weekday", "order_counts") == [
        ("2026-02-02", "", 0)
    ]


def test_incremental_refresh_matches_full_upsert_despite_overlapping_and_failed_batches(
    spark, messy_dir, warehouse, monkeypatch
):
    sales, expected = read_sales(spark, messy_dir), {}
    columns = [*SLOT_KEY, "target_cups", "target_rev"]
    first_batch = sales.filter("pmod(entry_id, 50) > 1")
    failed_batch = sales.filter("pmod(entry_id, 50) = 1")
    runs = [
        (first_batch, first_batch, date(2026, 1, 4)),
        (sales.filter("pmod(entry_id, 50) IN (0, 2)"), sales, date(2026, 1, 21)),
        (sales, sales, date(2026, 1, 21)),
    ]
    for batch, cumulative_sales, as_of in runs:
        run_id = refresh_incremental(batch, warehouse, as_of)
        for row in collect_sorted_rows(slot_targets(cumulative_sales, as_of), *columns):
            if expected.get(row[:3], ())[:-1] != row:
                expected[row[:3]] = (*row, run_id)
        assert collect_sorted_rows(
            warehouse.targets.read(), *columns, "changed_in_run"
        ) == sorted(expected.values())
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(KeyedTable, "revise", fail)
            refresh_incremental(failed_batch, warehouse, as_of)
    assert warehouse.sales_history.read().count() == sales.count()


def test_date_defaults_derive_from_today_unless_overridden(monkeypatch):
    for name in ("AS_OF", "RUN_DAYS", "EXTRACT_WEEKS"):
        monkeypatch.delenv(f"SLOTWISE_{name}")
    assert (
        defaults.resolve_backfill_dates(())
        == [defaults.resolve_run_date()]
        == [date.today()]
    )
    monkeypatch.setenv("SLOTWISE_AS_OF", "2030-01-09")
    assert (defaults.resolve_extract_weeks(()), defaults.resolve_run_date(AS_OF)) == (
        [date(2029, 12, 31)],
        AS_OF,
    )
