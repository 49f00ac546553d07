"""Data quality checks and chain-wide approximate aggregates for hourly sales."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import quality, sketches
from slotwise.queries.loading import read_sales
from slotwise.sources.inputs import Inputs


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage of each store's valid sales history."""
    return quality.coverage_profile(Inputs(spark, data_dir).slot_entries)


def sufficiency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each store's data is valid and sufficient for targets, backtests and model comparison."""
    return quality.sufficiency_checks(Inputs(spark, data_dir).slot_entries)


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days with too few hourly rows to be considered complete."""
    return quality.incomplete_days(read_sales(spark, data_dir))


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with no entry. Closed slots must be entered as zero rather than omitted."""
    return quality.missing_slots(read_sales(spark, data_dir))


def repeated_slot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with duplicate entries, which are double-counted in summaries."""
    return quality.find_duplicate_slot_entries(read_sales(spark, data_dir))


def coerced_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric cells silently coerced to zero or truncated during loading, per store and column."""
    return quality.profile_coerced_cells(Inputs(spark, data_dir).slot_entries)


def late_entry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of late-arriving rows on previously reported days."""
    return quality.late_entry_impact(read_sales(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting stores, store-days and slots, per week and overall."""
    return sketches.approx_coverage(read_sales(spark, data_dir))


def approx_slot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of cup demand per weekday and hour for capacity planning."""
    return sketches.approx_slot_quantiles(read_sales(spark, data_dir))
