"""Ingest CSV files as they arrive. A re-uploaded file replaces its previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators.merge import deduplicate_keep_last
from slotwise.operators.sheet_files import (
    bad_records,
    file_sales,
    parse_typed_records,
    unusable_files,
)
from slotwise.operators.skew import join_lookup
from slotwise.plans.steps import run_concurrently
from slotwise.sources.scratch import materialized
from slotwise.sources.warehouse import Warehouse
from slotwise.streaming.runner import start_foreach_batch

_FILE_NAME_KEY = ["store_id", "file_name"]


def start_file_load(
    files_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``file_sales`` with the rows of the latest valid upload for each store and file name.

    Invalid files are quarantined and do not replace existing data. Late-arriving older versions are ignored.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(parse_typed_records(batch_df), "file-records") as records_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: _write_file_sales(
                    batch_df, file_sales(records_df), warehouse, batch_id
                ),
                lambda: warehouse.rejected_files.append(
                    unusable_files(batch_df, records_df), batch_id
                ),
                lambda: warehouse.rejected_records.append(
                    bad_records(records_df), batch_id
                ),
            )

    return start_foreach_batch(
        files_df,
        process_batch,
        warehouse.progress_folder("file_sales"),
        trigger_interval,
    )


def daily_file_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate ``file_sales`` into file count, row count, cups and revenue per store and date."""
    return sales_df.groupBy("store_id", "date").agg(
        F.count_distinct("file_id").alias("files"),
        F.count("*").alias("entries"),
        F.sum("cups").alias("actual_cups"),
        F.sum("revenue").alias("actual_rev"),
    )


def _write_file_sales(
    files_df: DataFrame, sales_df: DataFrame, warehouse: Warehouse, batch_id: int
) -> None:
    """Register valid files, upsert the rows of their latest versions, and delete the rows of superseded versions."""
    file_weeks_df = sales_df.groupBy("file_id").agg(
        F.collect_set("week_start").alias("weeks")
    )
    warehouse.file_versions.append(files_df.join(file_weeks_df, "file_id"), batch_id)
    new_versions_df = warehouse.file_versions.read(from_batch=batch_id)
    file_keys_df = new_versions_df.select(*_FILE_NAME_KEY).distinct()
    versions_df = join_lookup(
        warehouse.file_versions.read(), file_keys_df, _FILE_NAME_KEY, "left_semi"
    )
    if batch_id > warehouse.file_sales.last_batch():
        latest_df = deduplicate_keep_last(
            versions_df, _FILE_NAME_KEY, ["uploaded_at", "file_id"]
        )
        superseded_df = versions_df.join(latest_df, "file_id", "left_anti")
        upserts_df = join_lookup(
            sales_df, superseded_df.select("file_id"), ["file_id"], "left_anti"
        )
        delete_keys_df = superseded_df.select(
            "file_id", F.explode("weeks").alias("week_start")
        )
        warehouse.file_sales.revise(upserts_df, batch_id, delete_keys_df)
