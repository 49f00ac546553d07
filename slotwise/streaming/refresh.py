"""Incrementally update sales, targets and both summaries in one stream, continuing from any batch refresh."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotwise.plans.steps import run_concurrently
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.sales import BatchChanges, start_updates
from slotwise.streaming.summaries import update_daily_summary, update_weekly_summary
from slotwise.streaming.targets import seed_targets, update_targets


def start_refresh(
    entries_df: DataFrame,
    target_sheet_df: DataFrame | None,
    warehouse: Warehouse,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the four tables after each micro-batch to match a full batch refresh.

    A new row updates its own day and week, plus the targets and attainment of days whose lookback includes it.
    """
    seed_targets(target_sheet_df, warehouse)

    def update_tables(changes: BatchChanges) -> None:
        def update_targets_and_daily() -> None:
            update_targets(changes, warehouse, as_of)
            update_daily_summary(changes, warehouse.targets, warehouse)

        run_concurrently(
            warehouse.spark,
            update_targets_and_daily,
            lambda: update_weekly_summary(changes, warehouse),
        )

    return start_updates(
        entries_df, warehouse, "refresh", update_tables, trigger_interval
    )
