"""Daily and weekly summaries of sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.calendar import week_label, week_start
from slotwise.functions.metrics import achieved_pct
from slotwise.functions.rounding import round_scaled_tenth
from slotwise.operators.targets import DAY_KEY

WEEK_KEY = ["store_id", "week_start"]
DAILY_MEASURES = ["target_cups", "target_rev", "actual_cups", "actual_rev"]
DAILY_COLUMNS = [
    *DAY_KEY,
    "week_start",
    "weekday",
    "week_num",
    *DAILY_MEASURES,
    "achieved_pct",
]
WEEKLY_MEASURES = ["actual_cups", "actual_rev", "avg_cups_per_hour", "peak_hour"]


def daily_actuals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum cups and revenue per store and date, taking the weekday and week labels from the day's first entry."""
    daily_totals = sales.groupBy(*DAY_KEY).agg(
        F.min_by(F.struct("weekday", "week_num"), "entry_id").alias("labels"),
        F.sum("cups").alias("actual_cups"),
        F.sum("revenue").alias("actual_rev"),
        *extra_aggs,
    )
    return daily_totals.select(
        "*", "labels.*", week_start(F.col("date")).alias("week_start")
    ).drop("labels")


def daily_targets(targets: DataFrame) -> DataFrame:
    """Sum targets per store and date, including slots with no sales."""
    return targets.groupBy(*DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in ("target_cups", "target_rev")]
    )


def join_daily_targets(actuals: DataFrame, day_targets: DataFrame) -> DataFrame:
    """Left join daily targets (0 if missing) to actuals and add attainment. Days with only targets are excluded."""
    measures = ["target_cups", "target_rev"]
    joined = actuals.join(
        day_targets.select(*DAY_KEY, *measures), DAY_KEY, "left"
    ).fillna(dict.fromkeys(measures, 0))
    return joined.withColumn("achieved_pct", achieved_pct())


def daily_actuals_vs_targets(
    sales: DataFrame, targets: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compare ``daily_actuals`` with the daily totals of the given hourly targets."""
    return join_daily_targets(daily_actuals(sales, *extra_aggs), daily_targets(targets))


def daily_summary(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Summarize actual cups and revenue against the given hourly targets, per store and date with sales.

    Selecting the first entry's labels requires a sort, so rows with the same labels are pre-aggregated.
    """
    pre_aggregated = sales.groupBy(*DAY_KEY, "weekday", "week_num").agg(
        F.min("entry_id").alias("entry_id"),
        F.sum("cups").alias("cups"),
        F.sum("revenue").alias("revenue"),
    )
    return daily_actuals_vs_targets(pre_aggregated, targets).select(*DAILY_COLUMNS)


def weekly_slot_totals(
    sales: DataFrame, *extra_aggs: Column, week: str = "week_start"
) -> DataFrame:
    """Sum cups and revenue and count rows with cups sold, per store, week and slot."""
    return sales.groupBy("store_id", week, "time").agg(
        F.sum("cups").alias("cups"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("cups") > 0).alias("active_rows"),
        *extra_aggs,
    )


def weekly_summary(sales: DataFrame) -> DataFrame:
    """Compute totals, cups per active hour and the peak hour, per store and calendar week."""
    weekly_totals = (
        weekly_slot_totals(sales).groupBy(*WEEK_KEY).agg(*_weekly_measures())
    )
    return weekly_totals.select(
        *WEEK_KEY, week_label(F.col("week_start")).alias("week_num"), *WEEKLY_MEASURES
    )


def weekly_summary_by_label(sales: DataFrame) -> DataFrame:
    """Summarize sales by the sheet's week labels and count rows whose label differs from the calendar week."""
    slot_totals = weekly_slot_totals(
        sales,
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("entries"),
        F.count_if(F.col("week_num") != week_label(F.col("date"))).alias(
            "off_calendar_rows"
        ),
        week="week_num",
    )
    return slot_totals.groupBy("store_id", "week_num").agg(
        *_weekly_measures(),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("entries").alias("entries"),
        F.sum("off_calendar_rows").alias("off_calendar_rows"),
    )


def union_summaries(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Union the daily and weekly summaries, tagged by ``grain``. Columns missing from a grain are null."""
    daily_rows = daily.withColumns(
        {"grain": F.lit("day"), "period_start": F.col("date")}
    )
    weekly_rows = weekly.withColumns(
        {"grain": F.lit("week"), "period_start": F.col("week_start")}
    )
    return daily_rows.unionByName(weekly_rows, allowMissingColumns=True).select(
        "store_id",
        "grain",
        "period_start",
        "week_num",
        *DAILY_MEASURES,
        "achieved_pct",
        "avg_cups_per_hour",
        "peak_hour",
    )


def _weekly_measures() -> list[Column]:
    throughput = round_scaled_tenth(F.try_divide(F.sum("cups"), F.sum("active_rows")))
    return [
        F.sum("cups").alias("actual_cups"),
        F.sum("revenue").alias("actual_rev"),
        F.coalesce(throughput, F.lit(0.0)).alias("avg_cups_per_hour"),
        F.min_by("time", F.struct(-F.col("cups"), "time")).alias("peak_hour"),
    ]
