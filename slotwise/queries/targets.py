"""Hourly targets, multi-week projections and staffing plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotwise.functions.calendar import get_next_week_range
from slotwise.operators import planning, targets
from slotwise.queries.defaults import resolve_run_date
from slotwise.queries.loading import clean_targets, read_sales


def slot_targets(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each store's hourly targets for past dates and next week by averaging sales 7 and 14 days earlier."""
    return targets.slot_targets(read_sales(spark, data_dir), resolve_run_date(as_of))


def target_date_spine(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build the target date spine: each store's observed dates, plus next week unless its data is stale."""
    return targets.target_date_spine(
        read_sales(spark, data_dir), resolve_run_date(as_of)
    )


def slot_targets_for_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute each store's targets for all standard slots on ``day`` (default: next Monday), null without history."""
    return targets.slot_targets_for_date(
        read_sales(spark, data_dir),
        day or get_next_week_range(resolve_run_date(as_of))[0],
    )


def target_upsert_changes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Preview a target upsert, classifying each slot as ``insert``, ``update``, ``same`` or ``keep``."""
    return targets.target_changes(
        clean_targets(spark, data_dir),
        slot_targets(spark, data_dir, resolve_run_date(as_of)),
    )


def chain_slot_targets(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute chain-wide hourly targets from sales summed across all stores."""
    return targets.chain_slot_targets(
        read_sales(spark, data_dir), resolve_run_date(as_of)
    )


def point_in_time_targets(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each revenue target as of the start of its week and the drift caused by late-arriving rows."""
    return targets.point_in_time_targets(
        read_sales(spark, data_dir), resolve_run_date(as_of)
    )


def multi_week_targets(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    weeks: int = planning.HORIZON_WEEKS,
) -> DataFrame:
    """Project targets recursively over a multi-week horizon, using each week's targets as input to later weeks."""
    return planning.multi_week_targets(
        read_sales(spark, data_dir), resolve_run_date(as_of), weeks
    )


def staffing_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    capacity: int = planning.CUPS_PER_STAFF_HOUR,
) -> DataFrame:
    """Compute each store's daily staffing requirements to meet next week's cup targets."""
    return planning.staffing_plan(
        read_sales(spark, data_dir), resolve_run_date(as_of), capacity
    )
