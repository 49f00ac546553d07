"""Load hourly entries into the typed sales table with exactly-once semantics.

Streams compute all aggregates from that table, which batch jobs also write to. Aggregates therefore cover all
rows regardless of how they were ingested, and recomputing them after a restart is idempotent.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators.cleaning import clean_sales, rejected_entries
from slotwise.operators.skew import join_lookup
from slotwise.operators.targets import DAY_KEY
from slotwise.plans.steps import run_concurrently
from slotwise.sources.scratch import materialized
from slotwise.sources.stored_table import StoredTable
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.runner import start_foreach_batch


class BatchChanges(NamedTuple):
    """The distinct store-days (with their ``week_start``) and the weeks affected by a micro-batch."""

    days: DataFrame
    weeks: set[date]

    def sales(self, warehouse: Warehouse, keys: Sequence[str] = DAY_KEY) -> DataFrame:
        """Return the stored sales in the affected weeks that match the affected store-days on ``keys``."""
        return join_lookup(
            warehouse.sales.read(self.weeks),
            self.days.select(*keys).distinct(),
            keys,
            "left_semi",
        )


def start_sales_load(
    entries_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each incoming row to ``sales`` or ``rejected_entries``, unless that table already has its ``entry_id``."""
    return start_foreach_batch(
        entries_df,
        lambda batch_df, _: _write_batch(batch_df, warehouse),
        warehouse.progress_folder("sales"),
        trigger_interval,
    )


def start_updates(
    entries_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    update_fn: Callable[[BatchChanges], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like ``start_sales_load``, but also call ``update_fn`` after each micro-batch that contains valid sales."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days_context = materialized(
            clean_sales(batch_df).select(*DAY_KEY, "week_start").distinct(),
            "changed-days",
        )
        with ExitStack() as stack:
            changed_days_df, _ = run_concurrently(
                batch_df.sparkSession,
                lambda: stack.enter_context(days_context),
                lambda: _write_batch(batch_df, warehouse),
            )
            if weeks := changed_days_df.agg(F.collect_set("week_start")).first()[0]:
                update_fn(BatchChanges(changed_days_df, set(weeks)))

    return start_foreach_batch(
        entries_df,
        process_batch,
        warehouse.progress_folder(stream_name),
        trigger_interval,
    )


def _write_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
    min_id, num_ids, num_rows = batch_df.agg(
        F.min("entry_id"), F.count_distinct("entry_id"), F.count("*")
    ).first()

    def append_entries(table: StoredTable, df: DataFrame) -> None:
        table.append_unseen(
            df.withColumn("is_streamed", F.lit(True)),
            "entry_id",
            min_id,
            may_repeat=num_ids < num_rows,
        )

    run_concurrently(
        batch_df.sparkSession,
        lambda: append_entries(warehouse.sales, clean_sales(batch_df)),
        lambda: append_entries(warehouse.rejected_entries, rejected_entries(batch_df)),
    )
