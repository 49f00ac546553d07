"""Limit executor memory overhead from Arrow batches, Parquet buffers and unused Python worker memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

# Spark's defaults assume small rows. With full documents, a task would buffer 64 MB on each side of the Python worker.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}

# Snappy and vectored reads retain native buffers sized to the largest page or column seen, per codec and thread.
_SMALL_BUFFER_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 << 10),
    "parquet.page.size.row.check.min": "1",
}

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to read rows and send them to Python in small batches. Rows are never truncated."""
    overrides = _SMALL_BATCH_CONF | _SMALL_BUFFER_CONF
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to release unused memory to the OS before and after it runs.

    Otherwise a reused worker retains the peak memory of its largest task, which may be from another operator.
    """

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from transform(batches)
        _release_memory()

    return wrapper


def with_group_memory_release(
    transform: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Like ``with_memory_release``, but for a grouped map transform."""

    def wrapper(group: pa.Table) -> pa.Table:
        _release_memory()
        result = transform(group)
        _release_memory()
        return result

    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
