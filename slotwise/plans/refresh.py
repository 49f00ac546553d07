"""Refresh targets, summaries and forecasts, as a single job or as individual steps."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.cleaning import clean_targets, filter_by_weeks
from slotwise.operators.merge import overwrite_matching_rows
from slotwise.operators.quality import MIN_HISTORY_DAYS
from slotwise.operators.summaries import daily_summary, weekly_summary
from slotwise.operators.targets import (
    DAY_KEY,
    TARGET_MEASURES,
    dense_dates,
    dense_targets,
    merge_targets,
    slot_targets,
    weeks_to_merge,
    find_weeks_with_changed_totals,
)
from slotwise.plans.forecasts import publish_forecast_report, run_backtest
from slotwise.plans.loading import load_sales, require_sales
from slotwise.plans.steps import Step, record_step, run_concurrently, step
from slotwise.sources.scratch import materialized
from slotwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MAX_STORES_IN_WARNING = 10


def refresh_all(
    entries: DataFrame,
    target_sheet: DataFrame | None,
    holidays: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    strict: bool = False,
    per_store: bool = False,
) -> list[Step]:
    """Refresh targets, daily and weekly summaries and the forecast report from hourly entries.

    Entries are cleaned once, and the daily summary uses the targets merged by this run. A failed step
    raises ``JobFailedError``, and its downstream steps are skipped so they never read stale tables.
    See ``load_sales`` for ``strict`` and ``run_backtest`` for ``per_store``.
    """
    steps: list[Step] = []
    with step(steps, "load sales", warehouse.sales, warehouse.rejected_entries):
        load_sales(entries, warehouse, strict)
    sales = warehouse.sales.read()

    def refresh_targets_and_summaries() -> None:
        with step(steps, "upsert targets", warehouse.targets):
            refresh_targets(sales, target_sheet, warehouse, as_of)
        run_concurrently(
            warehouse.spark,
            *_summary_steps(steps, sales, warehouse.targets.read(), warehouse)
        )

    def refresh_forecasts() -> None:
        with step(steps, "backtest", warehouse.backtest_predictions):
            run_backtest(sales, holidays, warehouse, per_store)
        with step(steps, "forecast report", warehouse.forecast_report):
            publish_forecast_report(warehouse)

    run_concurrently(warehouse.spark, refresh_targets_and_summaries, refresh_forecasts)
    return steps


def current_targets(target_sheet: DataFrame | None, warehouse: Warehouse) -> DataFrame:
    """Return the stored targets, falling back to the target sheet, if given, when the table does not exist."""
    if target_sheet is None or warehouse.targets.exists():
        return warehouse.targets.read()
    return clean_targets(target_sheet)


def import_target_sheet(target_sheet: DataFrame, warehouse: Warehouse) -> None:
    """Seed the target table from the sheet unless the table exists. Blank cells become null targets."""
    if not warehouse.targets.exists():
        warehouse.targets.replace(clean_targets(target_sheet, keep_blanks=True))


def refresh_targets(
    sales: DataFrame, target_sheet: DataFrame | None, warehouse: Warehouse, as_of: date
) -> None:
    """Recompute the hourly targets and upsert them. Existing keys are never deleted.

    Only changed weeks are merged and written, so a rerun with the same input writes nothing.
    """
    table = warehouse.targets
    new_targets = slot_targets(sales, as_of)
    if not table.exists():
        table.replace(
            merge_targets(current_targets(target_sheet, warehouse), new_targets)
        )
        return
    with materialized(new_targets, "new-targets") as new_targets:
        weeks = find_weeks_with_changed_totals(table.read(), new_targets)
        needs_slot_comparison = ~F.col("week_start").isin(sorted(weeks))
        weeks |= weeks_to_merge(
            table.read(table.weeks() - weeks), new_targets.filter(needs_slot_comparison)
        )
        if weeks:
            table.replace_weeks(
                merge_targets(
                    table.read(weeks), filter_by_weeks(new_targets, sorted(weeks))
                ),
                weeks,
            )


def refresh_dense_targets(
    sales: DataFrame, target_sheet: DataFrame | None, warehouse: Warehouse
) -> None:
    """Write a dense grid of dates and standard slots, overwriting only the store-dates it covers."""
    with materialized(sales.select(*DAY_KEY).distinct(), "sales-days") as sales_days:
        require_sales(sales_days)
        _warn_on_insufficient_history(sales_days)
        date_spine = dense_dates(sales_days)
        grid = dense_targets(sales, date_spine)
        warehouse.targets.replace(
            overwrite_matching_rows(
                current_targets(target_sheet, warehouse), grid, date_spine
            )
        )


def refresh_summaries(
    sales: DataFrame, targets: DataFrame, warehouse: Warehouse
) -> list[Step]:
    """Rebuild both summaries, materializing each input so it is parsed only once. ``targets`` may be empty."""
    steps: list[Step] = []
    sales = sales.drop("order_counts", "entered_at")
    daily_targets = targets.groupBy(*DAY_KEY).agg(
        F.count("*").alias("slots"), *[F.sum(c).alias(c) for c in TARGET_MEASURES]
    )
    with materialized(sales, "typed-sales") as sales, materialized(
        daily_targets, "day-targets"
    ) as daily_targets:
        require_sales(sales)
        row_counts = {
            "sales": sales.count(),
            "targets": daily_targets.agg(F.sum("slots")).first()[0] or 0,
        }
        record_step(steps, Step("read inputs", "ok", row_counts))
        run_concurrently(
            warehouse.spark, *_summary_steps(steps, sales, daily_targets, warehouse)
        )
    return steps


def _summary_steps(
    steps: list[Step], sales: DataFrame, targets: DataFrame, warehouse: Warehouse
) -> list[Callable[[], None]]:
    def write_daily_summary() -> None:
        with step(steps, "daily summary", warehouse.daily_summary):
            warehouse.daily_summary.replace(daily_summary(sales, targets))

    def write_weekly_summary() -> None:
        with step(steps, "weekly summary", warehouse.weekly_summary):
            warehouse.weekly_summary.replace(weekly_summary(sales))

    return [write_daily_summary, write_weekly_summary]


def _warn_on_insufficient_history(days: DataFrame) -> None:
    short_history_stores = (
        days.groupBy("store_id").count().filter(F.col("count") < MIN_HISTORY_DAYS)
    )
    sample_store_ids = [
        row.store_id
        for row in short_history_stores.orderBy("store_id").take(_MAX_STORES_IN_WARNING)
    ]
    if sample_store_ids:
        message = "%d stores have under %d days of sales, so many of their targets are blank; among them %s"
        logger.warning(
            message, short_history_stores.count(), MIN_HISTORY_DAYS, sample_store_ids
        )
