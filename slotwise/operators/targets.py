"""Hourly targets, computed as the mean of the same slot one and two weeks earlier.

The mean includes zeros and duplicate rows and ignores missing rows. To avoid a self-join on sales,
each slot's totals are exploded to the later dates whose lookback includes them.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import (
    STANDARD_SLOTS,
    get_next_week_range,
    week_label,
    week_start,
)
from slotwise.functions.rounding import rounded_mean
from slotwise.operators.cleaning import entry_date
from slotwise.operators.merge import upsert
from slotwise.operators.skew import repartition_by_input_size, aggregate_store_totals

# Lookback offsets, and the maximum age of a store's latest sale for it to get next week's targets.
LOOKBACK_DAYS = (7, 14)
MAX_AGE_DAYS = 14

STORE_KEY = ("store_id",)
DAY_KEY = ["store_id", "date"]
SLOT_KEY = ["store_id", "date", "time"]
TARGET_MEASURES = ("target_cups", "target_rev")
TARGET_COLUMNS = [
    "store_id",
    "date",
    "week_start",
    "week_num",
    "time",
    *TARGET_MEASURES,
]


def slot_totals(
    sales: DataFrame,
    *extra: Column,
    keys: Sequence[str] = STORE_KEY,
    in_parts: bool = False,
) -> DataFrame:
    """Aggregate row count (``entries``), cups, revenue and any ``extra`` sums or counts by date and slot.

    Returns one row per key, date and slot. With ``in_parts``, a slot may have several partial aggregates.
    """
    group_keys = [*keys, "date", "time"]
    aggs = [
        F.count("*").alias("entries"),
        F.sum("cups").alias("cups"),
        F.sum("revenue").alias("revenue"),
        *extra,
    ]
    if "store_id" in keys:
        return aggregate_store_totals(sales, group_keys, *aggs, in_parts=in_parts)
    return sales.groupBy(*group_keys).agg(*aggs)


def same_day_total(measure: str) -> Column:
    """Return a ``slot_history`` aggregate that sums a measure on the target date."""
    return F.sum(F.when(F.col("lag") == 0, F.col(measure)).otherwise(0))


def lookback_total(measure: str, condition: Column | None = None) -> Column:
    """Return a ``slot_history`` aggregate that sums a measure over the lookback dates."""
    is_included = (
        F.col("lag") > 0 if condition is None else (F.col("lag") > 0) & condition
    )
    return F.sum(F.when(is_included, F.col(measure)).otherwise(0))


def slot_history(
    totals: DataFrame,
    *extra: Column,
    keys: Sequence[str] = STORE_KEY,
    lags: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute actuals and targets for every date and slot that has sales, history or both.

    Targets are null without history. ``totals`` may contain partial aggregates. The result is
    partitioned by store, so downstream steps by store or store-date need no further shuffle.
    """
    history_rows = lookback_total("entries")
    return (
        repartition_by_input_size(totals, *(keys or ["time"]))
        .withColumn("lag", F.explode(F.lit([0, *lags])))
        .withColumn("date", F.col("date") + F.col("lag"))
        .groupBy(*keys, "date", "time")
        .agg(
            same_day_total("entries").alias("entries"),
            same_day_total("cups").alias("actual_cups"),
            same_day_total("revenue").alias("actual_rev"),
            history_rows.alias("history_rows"),
            rounded_mean(lookback_total("cups"), history_rows).alias("target_cups"),
            rounded_mean(lookback_total("revenue"), history_rows).alias("target_rev"),
            *extra,
        )
    )


def sold_slot_history(sales: DataFrame, **extra: Column) -> DataFrame:
    """Return ``slot_history`` for slots with positive-revenue rows, totalled in ``sold_rows`` and ``sold_rev``.

    ``extra`` maps output column names to additional sums over each slot's same-day rows.
    """
    aggs = {
        "sold_rows": F.count_if(F.col("revenue") > 0),
        "sold_rev": F.sum(F.greatest("revenue", F.lit(0))),
        **extra,
    }
    totals = slot_totals(
        sales, *[expr.alias(name) for name, expr in aggs.items()], in_parts=True
    )
    return slot_history(
        totals, *[same_day_total(name).alias(name) for name in aggs]
    ).filter(F.col("sold_rows") > 0)


def with_observed_flag(
    history: DataFrame, keys: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Add ``is_observed`` to ``slot_history`` rows, true if any slot on that date has sales."""
    return history.withColumn(
        "is_observed", F.max("entries").over(Window.partitionBy(*keys, "date")) > 0
    )


def filter_eligible_targets(
    history: DataFrame, as_of: date, keys: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Keep ``slot_history`` rows that have a target and fall on a date with sales or in the next week.

    Stale stores need no separate filter because their sales are outside next week's lookback window.
    """
    is_eligible = F.col("is_observed") | F.col("date").between(
        *get_next_week_range(as_of)
    )
    return _with_week(
        with_observed_flag(history, keys).filter(
            is_eligible & (F.col("history_rows") > 0)
        )
    )


def slot_targets(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute targets for each store's sales dates and for next week, omitting slots without history."""
    return filter_eligible_targets(
        slot_history(slot_totals(sales, in_parts=True)), as_of
    ).select(*TARGET_COLUMNS)


def targets_between(sales: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute targets and ``history_rows`` for a date range, using only sales in its lookback window."""
    lookback_range = (
        start_date - timedelta(max(LOOKBACK_DAYS)),
        end_date - timedelta(min(LOOKBACK_DAYS)),
    )
    history_rows = F.count("*")
    return (
        sales.filter(F.col("date").between(*lookback_range))
        .withColumn("lag", F.explode(F.lit(list(LOOKBACK_DAYS))))
        .withColumn("date", F.col("date") + F.col("lag"))
        .filter(F.col("date").between(start_date, end_date))
        .groupBy(*SLOT_KEY)
        .agg(
            rounded_mean(F.sum("cups"), history_rows).alias("target_cups"),
            rounded_mean(F.sum("revenue"), history_rows).alias("target_rev"),
            history_rows.alias("history_rows"),
        )
    )


def chain_slot_targets(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute chain-level targets, treating each slot's total across stores as a single observation."""
    chain_totals = slot_totals(sales, keys=()).withColumn("entries", F.lit(1))
    history_weeks = F.col("history_rows").cast("int").alias("history_weeks")
    targets = filter_eligible_targets(
        slot_history(chain_totals, keys=()), as_of, keys=()
    )
    return targets.select(
        "date", "week_num", "time", "target_cups", "target_rev", history_weeks
    )


def target_date_spine(
    sales: DataFrame, as_of: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Build the target date spine from each store's sales dates, plus next week unless the store is stale."""
    day, (monday, sunday) = F.col("date"), get_next_week_range(as_of)
    latest_date = F.max(day).over(Window.partitionBy("store_id"))
    include_next_week = (day == F.col("latest")) & (F.col("age_days") <= max_age_days)
    extended_dates = F.array_append(F.sequence(F.lit(monday), F.lit(sunday)), day)
    return (
        sales.select(*DAY_KEY)
        .distinct()
        .withColumn("latest", latest_date)
        .withColumn("age_days", F.datediff(F.lit(as_of), "latest"))
        .withColumn(
            "spine_date",
            F.explode(
                F.when(include_next_week, extended_dates).otherwise(F.array(day))
            ),
        )
        .groupBy("store_id", "spine_date", "age_days")
        .agg(F.bool_or(F.col("spine_date") == day).alias("is_observed"))
        .withColumnRenamed("spine_date", "date")
        .select(
            *DAY_KEY,
            week_label(day).alias("week_num"),
            "is_observed",
            day.between(monday, sunday).alias("is_next_week"),
            "age_days",
        )
    )


def slot_targets_for_date(
    sales: DataFrame, day: date, slots: Sequence[str] = STANDARD_SLOTS
) -> DataFrame:
    """Return one day's targets for every store and slot, with nulls where there is no history."""
    store_dates = sales.select("store_id").distinct().withColumn("date", F.lit(day))
    grid = _fill_grid(store_dates, slots, targets_between(sales, day, day)).fillna(
        {"history_rows": 0}
    )
    return grid.select(
        "store_id",
        "date",
        "week_num",
        "time",
        "target_cups",
        "target_rev",
        "history_rows",
    )


def dense_dates(
    sales: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Build a date spine per store, by default from 7 days after its first sale to 6 days after its last."""
    start = F.min("date") + 7 if start_date is None else F.lit(start_date)
    end = F.max("date") + 6 if end_date is None else F.lit(end_date)
    date_ranges = sales.groupBy("store_id").agg(
        F.when(start <= end, F.sequence(start, end)).alias("dates")
    )
    return date_ranges.select("store_id", F.explode("dates").alias("date"))


def dense_targets(
    sales: DataFrame, days: DataFrame, slots: Sequence[str] = STANDARD_SLOTS
) -> DataFrame:
    """Return a target row for every slot of the given store-dates, with nulls where there is no history."""
    history = slot_history(slot_totals(sales, in_parts=True)).filter(
        F.col("time").isin(list(slots))
    )
    # Pack slots into arrays so the join handles one row per store-date, then explode after the join.
    slot_arrays = [
        F.array(*[F.max(F.when(F.col("time") == slot, F.col(name))) for slot in slots])
        .cast("array<long>")
        .alias(name)
        for name in TARGET_MEASURES
    ]
    return (
        _with_week(
            days.join(
                history.groupBy(*DAY_KEY).agg(*slot_arrays).hint("merge"),
                DAY_KEY,
                "left",
            )
        )
        .select("*", F.posexplode(F.lit(list(slots))).alias("place", "time"))
        .withColumns({name: F.get(name, "place") for name in TARGET_MEASURES})
        .select(*TARGET_COLUMNS)
    )


def merge_targets(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new targets, preserving all keys and deduplicating stored rows by highest ``row_id``.

    Week columns are dropped before the shuffle and derived from the date afterwards. Custom week labels are kept.
    """
    label = F.col("week_num")
    custom_label = F.when(~label.eqNullSafe(week_label(F.col("date"))), F.struct(label))
    inputs = (
        side.withColumn("own_label", custom_label).drop("week_start", "week_num")
        for side in (stored, new)
    )
    merged = _with_week(upsert(*inputs, SLOT_KEY, order=["row_id"], spread_by=DAY_KEY))
    labelled = merged.withColumn(
        "week_num", F.nvl2("own_label", "own_label.week_num", label)
    )
    return labelled.select(*dict.fromkeys([*stored.columns, *new.columns]))


def find_weeks_with_changed_totals(stored: DataFrame, new: DataFrame) -> set[date]:
    """Return the subset of ``weeks_to_merge`` detectable from daily totals, avoiding a slot-level shuffle.

    A day has changed if ``new`` has more rows, or the same count with different sums. New keys must be unique.
    """

    def aggregate_by_day(targets: DataFrame) -> DataFrame:
        sums = [F.try_sum(name).alias(name) for name in TARGET_MEASURES]
        return targets.groupBy("week_start", *DAY_KEY).agg(
            F.count("*").alias("slots"), *sums
        )

    joined = (
        aggregate_by_day(new)
        .alias("new")
        .join(aggregate_by_day(stored).alias("old"), ["week_start", *DAY_KEY])
    )
    count_diff = F.col("new.slots") - F.col("old.slots")
    cups_changed, revenue_changed = (
        F.col(f"new.{name}") != F.col(f"old.{name}") for name in TARGET_MEASURES
    )
    changed_days = joined.filter(
        (count_diff > 0) | ((count_diff == 0) & (cups_changed | revenue_changed))
    )
    return {
        row.week_start for row in changed_days.select("week_start").distinct().collect()
    }


def weeks_to_merge(stored: DataFrame, new: DataFrame) -> set[date]:
    """Return the weeks ``merge_targets`` would change: those with new or updated targets, or duplicate keys.

    Valid dates span 200 years, which bounds the number of weeks collected to the driver.
    """
    combined = stored.select(*TARGET_COLUMNS, F.lit(1).alias("copies")).union(
        new.select(*TARGET_COLUMNS, F.lit(0))
    )
    versions = (
        repartition_by_input_size(combined, *DAY_KEY)
        .groupBy(*TARGET_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    needs_merge = (F.min("copies") == 0) | (F.sum("copies") > 1)
    slots = versions.groupBy("week_start", *SLOT_KEY).agg(needs_merge.alias("changes"))
    return {
        row.week_start
        for row in slots.filter("changes").select("week_start").distinct().collect()
    }


def target_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each key by its ``merge_targets`` action: ``insert``, ``update``, ``same`` or ``keep``."""
    old = stored.select(*SLOT_KEY, "row_id", *_prefixed_measures("old"))
    comparison = (
        repartition_by_input_size(
            old.unionByName(
                new.select(*SLOT_KEY, *_prefixed_measures("new")),
                allowMissingColumns=True,
            ),
            *DAY_KEY,
        )
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("row_id").alias("old_rows"),
            *[F.max_by(name, "row_id").alias(name) for name in ("old_cups", "old_rev")],
            *[F.max(name).alias(name) for name in ("new_cups", "new_rev")],
        )
    )
    action = (
        F.when(F.col("old_rows") == 0, "insert")
        .when(F.col("new_rev").isNull(), "keep")
        .when(
            (F.col("old_cups") == F.col("new_cups"))
            & (F.col("old_rev") == F.col("new_rev")),
            "same",
        )
        .otherwise("update")
    )
    return comparison.select(
        *SLOT_KEY,
        action.alias("action"),
        "old_rows",
        "old_cups",
        "old_rev",
        "new_cups",
        "new_rev",
    )


def target_table_profile(targets: DataFrame) -> DataFrame:
    """Return the row count, distinct key count, totals and date range for each store in a target table."""
    sums = [F.sum(name).alias(name) for name in TARGET_MEASURES]
    slot_count = F.size(F.collect_set(F.when(F.isnotnull("date"), F.col("time"))))
    daily_stats = targets.groupBy(*DAY_KEY).agg(
        F.count("*").alias("rows"), slot_count.alias("slots"), *sums
    )
    return daily_stats.groupBy("store_id").agg(
        F.sum("rows").alias("target_rows"),
        F.sum("slots").alias("target_keys"),
        *sums,
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def point_in_time_targets(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each revenue target as of the start of its week, and the drift caused by late-arriving rows.

    Entry weeks are clamped to the range that matters to a target, so a slot has at most three entry-week groups.
    """
    sale_week = week_start(F.col("date"))
    entered_week = F.least(
        F.greatest(week_start(entry_date()), sale_week), sale_week + max(LOOKBACK_DAYS)
    )
    sales_with_entry_week = sales.withColumn("entered_week", entered_week)
    was_known = F.col("entered_week") < week_start(F.col("date"))
    known_rows = lookback_total("entries", was_known)
    history = slot_history(
        slot_totals(
            sales_with_entry_week, keys=("store_id", "entered_week"), in_parts=True
        ),
        known_rows.alias("known_rows"),
        rounded_mean(lookback_total("revenue", was_known), known_rows).alias(
            "known_rev"
        ),
    )
    return filter_eligible_targets(history, as_of).select(
        *SLOT_KEY,
        "history_rows",
        "known_rows",
        "known_rev",
        F.col("target_rev").alias("final_rev"),
        (F.col("target_rev") - F.col("known_rev")).alias("drift"),
    )


def _prefixed_measures(side: str) -> list[Column]:
    return [
        F.col("target_cups").alias(f"{side}_cups"),
        F.col("target_rev").alias(f"{side}_rev"),
    ]


def _with_week(df: DataFrame) -> DataFrame:
    day = F.col("date")
    return df.withColumns({"week_start": week_start(day), "week_num": week_label(day)})


def _fill_grid(days: DataFrame, slots: Sequence[str], targets: DataFrame) -> DataFrame:
    grid = _with_week(days).withColumn("time", F.explode(F.lit(list(slots))))
    return grid.join(targets, SLOT_KEY, "left")
