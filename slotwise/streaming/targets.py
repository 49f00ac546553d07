"""Keep the hourly targets up to date as sales rows arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.calendar import week_start
from slotwise.operators.cleaning import clean_targets
from slotwise.operators.merge import deduplicate_keep_last
from slotwise.operators.skew import repartition_by_input_size
from slotwise.operators.summaries import daily_targets
from slotwise.operators.targets import DAY_KEY, SLOT_KEY
from slotwise.plans.incremental import affected_targets
from slotwise.sources.stored_table import WeeklyTable
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.sales import BatchChanges, start_updates


def start_target_upsert(
    entries: DataFrame,
    target_sheet: DataFrame | None,
    warehouse: Warehouse,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Seed ``targets`` from the target sheet, if given, and start upserting the rows each micro-batch affects."""
    seed_targets(target_sheet, warehouse)
    update = partial(update_targets, warehouse=warehouse, as_of=as_of)
    return start_updates(entries, warehouse, "targets", update, trigger_interval)


def seed_targets(target_sheet: DataFrame | None, warehouse: Warehouse) -> None:
    """Initialize the targets table with the sheet's last row per slot, unless the table already exists."""
    if target_sheet is not None and not warehouse.targets.exists():
        warehouse.targets.replace(
            deduplicate_keep_last(
                repartition_by_input_size(clean_targets(target_sheet), *DAY_KEY),
                SLOT_KEY,
                ["row_id"],
            )
        )


def update_targets(changes: BatchChanges, warehouse: Warehouse, as_of: date) -> None:
    """Recompute the affected targets from the stored sales, so that each mean is rounded only once."""
    warehouse.targets.revise(affected_targets(*changes, warehouse.sales, as_of))


def get_or_create_day_targets(targets: DataFrame, warehouse: Warehouse) -> WeeklyTable:
    """Return the daily targets table used by the streams, aggregating it from hourly targets on first use."""
    table = warehouse.day_targets
    if not table.exists():
        table.replace(
            daily_targets(targets).withColumn("week_start", week_start(F.col("date")))
        )
    return table
