"""Record when each store reached its daily revenue target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators.skew import join_lookup, with_running_totals
from slotwise.operators.targets import DAY_KEY
from slotwise.sources.scratch import materialized
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.sales import BatchChanges, start_updates
from slotwise.streaming.targets import get_or_create_day_targets


def target_notices(sales_df: DataFrame) -> DataFrame:
    """Return the first row per store and date, by entry time, at which cumulative revenue reaches ``target_rev``."""
    running_totals_df = with_running_totals(
        sales_df,
        DAY_KEY,
        ["entered_at", "entry_id"],
        running_rev=F.col("revenue"),
        entries=F.lit(1),
    )
    running_rev = F.col("running_rev")
    target_rev = F.col("target_rev")
    reached_df = running_totals_df.filter(
        (running_rev >= target_rev) & (running_rev - F.col("revenue") < target_rev)
    )
    notice = F.struct(
        "entry_id",
        "time",
        F.col("entered_at").alias("reached_at"),
        "running_rev",
        "entries",
    )
    key_cols = [*DAY_KEY, "week_start", "target_rev"]
    return (
        reached_df.groupBy(*key_cols)
        .agg(F.min_by(notice, "entries").alias("notice"))
        .select(*key_cols, "notice.*")
    )


def start_target_notices(
    entries_df: DataFrame,
    targets_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain at most one row per store and date in ``target_notices``, using the static hourly ``targets_df``.

    An out-of-order row can change or retract a notice, so the days affected by each micro-batch are
    recomputed from the stored sales.
    """
    day_targets = get_or_create_day_targets(targets_df, warehouse)

    def update_notices(changes: BatchChanges) -> None:
        positive_df = (
            day_targets.read(changes.weeks)
            .select(*DAY_KEY, "target_rev")
            .filter(F.col("target_rev") > 0)
        )
        sales_df = changes.sales(warehouse).select(
            "entry_id", *DAY_KEY, "week_start", "time", "revenue", "entered_at"
        )
        with materialized(
            join_lookup(sales_df, positive_df, DAY_KEY), "changed-takings"
        ) as joined_df:
            warehouse.target_notices.revise(
                target_notices(joined_df), withdrawn=changes.days
            )

    return start_updates(
        entries_df, warehouse, "target_notices", update_notices, trigger_interval
    )
