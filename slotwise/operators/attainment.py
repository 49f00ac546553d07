"""Store attainment against targets recomputed from each store's sales history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.calendar import week_start
from slotwise.functions.metrics import TARGET_NEAR_PCT, achieved_pct, band
from slotwise.operators.skew import join_lookup
from slotwise.operators.summaries import DAILY_MEASURES
from slotwise.operators.targets import (
    DAY_KEY,
    SLOT_KEY,
    slot_history,
    slot_totals,
    with_observed_flag,
)
from slotwise.sources.scratch import materialize

MIN_STREAK_DAYS = 3


def compute_daily_attainment(sales_df: DataFrame) -> DataFrame:
    """Compute actuals, targets, attainment and attainment band for each store and date with sales."""
    measure_sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in DAILY_MEASURES
    ]
    return (
        slot_history(slot_totals(sales_df, in_parts=True))
        .groupBy(*DAY_KEY)
        .agg(F.sum("entries").alias("entries"), *measure_sums)
        .filter(F.col("entries") > 0)
        .select(
            *DAY_KEY, week_start(F.col("date")).alias("week_start"), *DAILY_MEASURES
        )
        .withColumn("achieved_pct", achieved_pct())
        .withColumn("band", band(F.col("achieved_pct")))
    )


def compute_slot_attainment(sales_df: DataFrame) -> DataFrame:
    """Compute the gap to target for each slot that has sales or a target, on dates with sales."""
    slots_df = with_observed_flag(
        slot_history(slot_totals(sales_df, in_parts=True))
    ).filter("is_observed")
    return slots_df.select(
        *SLOT_KEY,
        "entries",
        "actual_rev",
        "target_rev",
        (F.col("actual_rev") - F.coalesce("target_rev", F.lit(0))).alias("gap_rev"),
        achieved_pct().alias("achieved_pct"),
    )


def compute_chain_attainment(daily_df: DataFrame) -> DataFrame:
    """Roll up ``compute_daily_attainment`` rows to chain level by day, by week and overall.

    Each store is counted on its first day in a period. A distinct count would shuffle and hash every store-day.
    """
    grain = (
        F.when(F.grouping("date") == 0, "day")
        .when(F.grouping("week_start") == 0, "week")
        .otherwise("all")
    )
    day_conditions = {
        f"{name}_days": F.col("band") == name for name in ("met", "near", "missed")
    }
    day_conditions["untargeted_days"] = F.col("achieved_pct").isNull()
    lagged_date = F.lag("date").over(Window.partitionBy("store_id").orderBy("date"))
    prev_day = F.col("previous_day")
    day = F.col("day")
    daily_store_count, weekly_store_count, total_store_count = (
        F.count(F.when(prev_day.isNull() | is_new_period, F.col("store_id")))
        for is_new_period in (prev_day < day, prev_day < week_start(day), F.lit(False))
    )
    return (
        daily_df.withColumns({"day": F.col("date"), "previous_day": lagged_date})
        .rollup("week_start", "date")
        .agg(
            grain.alias("grain"),
            F.min("day").alias("first_day"),
            F.when(grain == "day", daily_store_count)
            .when(grain == "week", weekly_store_count)
            .otherwise(total_store_count)
            .alias("stores"),
            F.sum("actual_rev").alias("actual_rev"),
            F.sum("target_rev").alias("target_rev"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in day_conditions.items()
            ],
        )
        .select(
            "grain",
            F.coalesce("date", "week_start", "first_day").alias("period_start"),
            "stores",
            "actual_rev",
            "target_rev",
            achieved_pct().alias("achieved_pct"),
            *day_conditions,
        )
    )


def rank_stores(daily_df: DataFrame) -> DataFrame:
    """Rank stores by weekly attainment, and add each store's rank from its previous ranked week.

    Ranks are derived from store counts per attainment value (one decimal place), so no single task has to
    sort all of a week's stores.
    """
    rank_keys = ["week_start", "achieved_pct"]
    weekly_df = (
        daily_df.groupBy("week_start", "store_id")
        .agg(
            F.sum("actual_rev").alias("actual_rev"),
            F.sum("target_rev").alias("target_rev"),
        )
        .filter(F.col("target_rev") > 0)
        .withColumn("achieved_pct", achieved_pct())
    )
    weekly_df = materialize(weekly_df, "store-weeks")
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("achieved_pct"))
    cumulative_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    full_week_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = (
        weekly_df.groupBy(*rank_keys)
        .agg(F.count("*").alias("stores"))
        .select(
            *rank_keys,
            (F.sum("stores").over(cumulative_window) - F.col("stores") + 1).alias(
                "week_rank"
            ),
            F.sum("stores").over(full_week_window).alias("ranked_stores"),
        )
    )
    prev_rank = F.lag("week_rank").over(
        Window.partitionBy("store_id").orderBy("week_start")
    )
    return join_lookup(weekly_df, ranks_df, rank_keys).withColumn(
        "prev_rank", prev_rank
    )


def find_missed_target_streaks(
    daily_df: DataFrame, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Find streaks of trading days in the lowest band. Days without a target neither extend nor break a streak."""
    store_window = Window.partitionBy("store_id").orderBy("date")
    is_missed = F.col("achieved_pct") < TARGET_NEAR_PCT
    return (
        daily_df.filter(F.col("target_rev") > 0)
        .withColumns(
            {
                "good_days_before": F.count_if(~is_missed).over(store_window),
                "is_latest": F.lead("date").over(store_window).isNull(),
            }
        )
        .filter(is_missed)
        .groupBy("store_id", "good_days_before")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum(F.col("target_rev") - F.col("actual_rev")).alias("shortfall_rev"),
            F.bool_or("is_latest").alias("is_open"),
        )
        .filter(F.col("days") >= min_days)
        .drop("good_days_before")
    )
