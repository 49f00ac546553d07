"""Refresh targets incrementally, recomputing only the store-dates affected by new rows."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.calendar import get_next_week_range, week_start
from slotwise.operators.skew import join_lookup
from slotwise.operators.targets import (
    DAY_KEY,
    LOOKBACK_DAYS,
    SLOT_KEY,
    TARGET_COLUMNS,
    slot_targets,
)
from slotwise.sources.stored_table import WeeklyTable
from slotwise.sources.warehouse import Warehouse

# A sales row affects the targets whose lookback includes it, and may make its own date a target date.
_AFFECTED_DAY_OFFSETS = (0, *LOOKBACK_DAYS)
_REQUIRED_DAY_OFFSETS = sorted(
    {offset - lag for offset in _AFFECTED_DAY_OFFSETS for lag in _AFFECTED_DAY_OFFSETS}
)


def run_backfill(
    sales: DataFrame, warehouse: Warehouse, run_days: Sequence[date]
) -> None:
    """Run an incremental refresh for each date in order, using the rows entered by that date.

    Dates at or before the high-water mark are skipped, but the final run always executes because it is
    idempotent. It processes all remaining rows, including those with a null ``entered_at``.
    """
    watermark = warehouse.run_days.read().agg(F.max("as_of")).first()[0] or date.min
    *earlier_days, last_day = sorted(run_days)
    runs = [
        (day, sales.filter(F.col("entered_at").cast("date") <= day))
        for day in earlier_days
        if day > watermark
    ]
    for day, batch in [*runs, (max(last_day, watermark), sales)]:
        run_id = refresh_incremental(batch, warehouse, day)
        warehouse.run_days.append(
            warehouse.spark.range(1, numPartitions=1).select(F.lit(day).alias("as_of")),
            run_id,
        )


def refresh_incremental(sales: DataFrame, warehouse: Warehouse, as_of: date) -> int:
    """Append a batch of sales to the stored history, upsert the affected targets and return the run ID.

    Rows already stored are skipped by ``entry_id``, so batches may overlap or be replayed. Rows that an
    interrupted run stored but did not apply are processed by the next run.
    """
    history = warehouse.sales_history
    targets = warehouse.targets
    run_id = history.append_unseen(sales, "entry_id")

    # Advancing as_of shifts next week, so its lookback weeks are treated as changed in every run.
    first_pending_batch = targets.last_batch() + 1
    lookback_weeks = {
        get_next_week_range(as_of)[0] - timedelta(lag) for lag in LOOKBACK_DAYS
    }
    changed_sales = history.read(from_batch=first_pending_batch).union(
        history.read(lookback_weeks)
    )
    changed_weeks = history.weeks(from_batch=first_pending_batch) | lookback_weeks

    changed_days = changed_sales.select(*DAY_KEY).distinct()
    stored = targets.read(affected_days(changed_days, changed_weeks)[1])
    compare_cols = [*SLOT_KEY, "target_cups", "target_rev"]
    changes = affected_targets(changed_days, changed_weeks, history, as_of).join(
        stored, compare_cols, "left_anti"
    )
    targets.revise(changes.withColumn("changed_in_run", F.lit(run_id)), run_id)
    return run_id


def affected_days(
    days: DataFrame, weeks: Collection[date]
) -> tuple[DataFrame, set[date]]:
    """Return the store-dates whose targets depend on sales in ``days``, and the weeks that may contain them."""
    return _shift_dates(days, weeks, _AFFECTED_DAY_OFFSETS)


def affected_targets(
    days: DataFrame, weeks: Collection[date], sales: WeeklyTable, as_of: date
) -> DataFrame:
    """Recompute targets for the ``affected_days``, using only the stored sales they depend on."""
    required_days, required_weeks = _shift_dates(days, weeks, _REQUIRED_DAY_OFFSETS)
    targets = slot_targets(
        join_lookup(sales.read(required_weeks), required_days, DAY_KEY, "left_semi"),
        as_of,
    )
    # Targets are already partitioned by store, so joining to one date array per store avoids reshuffling them.
    days_by_store = affected_days(days, weeks)[0].groupBy(
        F.col("store_id").alias("store")
    )
    is_affected = (F.col("store_id") == F.col("store")) & F.array_contains(
        "dates", F.col("date")
    )
    affected = targets.join(
        days_by_store.agg(F.collect_list("date").alias("dates")),
        is_affected,
        "left_semi",
    )
    return affected.select(*TARGET_COLUMNS)


def _shift_dates(
    days: DataFrame, weeks: Collection[date], offsets: Iterable[int]
) -> tuple[DataFrame, set[date]]:
    shifted = F.explode(F.array(*[F.col("date") + offset for offset in offsets]))
    days = (
        days.select("store_id", shifted.alias("date"))
        .distinct()
        .withColumn("week_start", week_start(F.col("date")))
    )
    return days, {week + timedelta(offset) for offset in offsets for week in weeks}
