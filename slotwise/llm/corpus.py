"""Shared Spark helpers for corpus operators: text columns, sharding and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.scratch import materialize, materialized

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with intermediate ones."""
    return docs_df.select(F.col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def count_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shard_count(total_size: int, shard_size: int) -> int:
    """Return the number of shards needed for a target ``shard_size``, with a minimum of one."""
    return max(1, -(-total_size // shard_size))


def shard_of(column: str, num_shards: int) -> Column:
    """Assign rows evenly to shards by hashing their id, regardless of content or source."""
    return F.pmod(F.xxhash64(column), F.lit(num_shards))


def save(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to shared storage, where they survive executor loss, and clean up upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def saved(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize rows like ``save``, but delete the files when the context exits."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized_df = stack.enter_context(materialized(rows, purpose))
        yield materialized_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. By default, files accumulate across steps until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
