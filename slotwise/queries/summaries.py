"""Daily and weekly summaries, and attainment by slot, day, store and chain."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import attainment, summaries
from slotwise.queries.loading import clean_targets, read_sales


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily cups and revenue with its stored targets."""
    return summaries.daily_summary(
        read_sales(spark, data_dir), clean_targets(spark, data_dir)
    )


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly cups and revenue, with cups per active hour and the peak hour."""
    return summaries.weekly_summary(read_sales(spark, data_dir))


def weekly_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the sheet's week labels and count rows whose label differs from the calendar week."""
    return summaries.weekly_summary_by_label(read_sales(spark, data_dir))


def daily_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily attainment and band against targets derived from its sales history."""
    return attainment.compute_daily_attainment(read_sales(spark, data_dir))


def slot_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between actual and target revenue per store, date and slot."""
    return attainment.compute_slot_attainment(read_sales(spark, data_dir))


def chain_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide attainment by day, by week and overall, with store-day counts per band."""
    return attainment.compute_chain_attainment(daily_attainment(spark, data_dir))


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by weekly attainment and include each store's previous rank."""
    return attainment.rank_stores(daily_attainment(spark, data_dir))


def missed_target_streaks(
    spark: SparkSession, data_dir: str, min_days: int = attainment.MIN_STREAK_DAYS
) -> DataFrame:
    """Find each store's streaks of at least ``min_days`` trading days in the lowest attainment band."""
    return attainment.find_missed_target_streaks(
        daily_attainment(spark, data_dir), min_days
    )
