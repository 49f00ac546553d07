"""Partition tuning that keeps write tasks small regardless of input size."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame

from slotwise.sources.filesystem import input_bytes

# Sheets are highly compressible: this much Parquet can expand to 200 MB in a task's hash tables and sort buffers.
INPUT_BYTES_PER_TASK = 3 << 20

# Each write task sorts its rows by week, which takes 16 times their shuffle size.
_SHUFFLED_BYTES_PER_WRITER = 16 << 20

# Writing a summary hashes or sorts an entire input split, which takes up to ten times the split size.
_SCANNED_BYTES_PER_TASK = 16 << 20

_PARTITION_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_WRITER,
    "spark.sql.files.maxPartitionBytes": _SCANNED_BYTES_PER_TASK,
}
_PARTITION_COUNT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maps each session to its number of active writes and its config before the first one started.
_active_writes: dict[int, tuple[int, dict[str, str | None]]] = {}
_active_writes_lock = Lock()


@contextmanager
def small_partitions(rows: DataFrame) -> Iterator[None]:
    """Tune input splits and shuffle partitions for writing ``rows``, until the session's last active write ends.

    AQE coalesces small partitions but does not split uniformly large ones, so the initial partition count
    scales with the input size. Unlike ``repartition``, this still allows skew join optimization.
    """
    spark = rows.sparkSession
    num_partitions = input_bytes(rows) // INPUT_BYTES_PER_TASK + 1
    session_id = spark._jsparkSession.hashCode()
    to_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    with _active_writes_lock:
        current_conf = {
            key: spark.conf.get(key, None)
            for key in (*_PARTITION_SIZES, _PARTITION_COUNT)
        }
        write_count, original_conf = _active_writes.get(session_id, (0, current_conf))
        for key, size in _PARTITION_SIZES.items():
            spark.conf.set(key, min(to_bytes(spark.conf.get(key)), size))
        if num_partitions > int(
            current_conf[_PARTITION_COUNT]
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_PARTITION_COUNT, num_partitions)
        _active_writes[session_id] = write_count + 1, original_conf
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, original_conf = _active_writes.pop(session_id)
            if write_count > 1:
                _active_writes[session_id] = write_count - 1, original_conf
            else:
                for key, value in original_conf.items():
                    (
                        spark.conf.unset(key)
                        if value is None
                        else spark.conf.set(key, value)
                    )
