"""Keep the daily and weekly summaries up to date as hourly rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators.summaries import WEEK_KEY, daily_summary, weekly_summary
from slotwise.operators.targets import DAY_KEY
from slotwise.plans.incremental import affected_days
from slotwise.sources.stored_table import WeeklyTable
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.sales import BatchChanges, start_updates
from slotwise.streaming.targets import get_or_create_day_targets


def start_daily_summary(
    entries: DataFrame,
    targets: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the changed days in ``daily_summary`` after each micro-batch.

    Sales are compared with the warehouse's targets table once it exists, and with ``targets`` until then.
    """

    def update(changes: BatchChanges) -> None:
        active_targets = (
            warehouse.targets
            if warehouse.targets.exists()
            else get_or_create_day_targets(targets, warehouse)
        )
        update_daily_summary(changes, active_targets, warehouse)

    return start_updates(entries, warehouse, "daily_summary", update, trigger_interval)


def start_weekly_summary(
    entries: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the changed weeks in ``weekly_summary`` after each micro-batch."""
    return start_updates(
        entries,
        warehouse,
        "weekly_summary",
        lambda changes: update_weekly_summary(changes, warehouse),
        trigger_interval,
    )


def update_daily_summary(
    changes: BatchChanges, targets: WeeklyTable, warehouse: Warehouse
) -> None:
    """Recompute the changed store-days and those whose targets depend on them. Targets may be hourly or daily."""
    changes = BatchChanges(*affected_days(*changes))
    matching_targets = targets.read(changes.weeks).join(
        changes.days, DAY_KEY, "left_semi"
    )
    warehouse.daily_summary.revise(
        daily_summary(changes.sales(warehouse), matching_targets)
    )


def update_weekly_summary(changes: BatchChanges, warehouse: Warehouse) -> None:
    """Recompute the changed store-weeks in full, since a refund can move the peak to an unchanged slot."""
    warehouse.weekly_summary.revise(weekly_summary(changes.sales(warehouse, WEEK_KEY)))
