"""Read a landing folder as a stream and process its micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotwise import schemas


def arriving_entries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream hourly entries from the Parquet files in a landing folder."""
    return _read_stream(spark, folder, schemas.ENTRIES, files_per_batch)


def arriving_sheet_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV uploads, one row per upload, from the Parquet files in a landing folder."""
    return _read_stream(spark, folder, schemas.SHEET_FILES, files_per_batch)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query. Without a trigger interval (e.g. ``"10 minutes"``), process available data and stop."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(batch_fn).start()


def _read_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))
