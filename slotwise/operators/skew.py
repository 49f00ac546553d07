"""Skew-resistant joins, aggregations and running totals for data dominated by one store, day or slot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from slotwise.sources.filesystem import input_bytes
from slotwise.sources.partitions import INPUT_BYTES_PER_TASK as _INPUT_BYTES_PER_TASK

# Number of salt buckets per key. Each bucket uses one bit of a long bitmask, so the maximum is 63.
_SALT_BUCKETS = 32

# Multiple chunks per shuffle partition balance out uneven chunk sizes. The split point cap bounds both broadcasts.
_CHUNKS_PER_PARTITION = 16
_MAX_SPLIT_POINTS = 100_000

# Minimum chunks per task for large inputs, so that chunk size does not grow with input size.
_CHUNKS_PER_TASK = 4


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup with one row per key, allowing Spark's skew join optimization to apply.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from
    a shuffle, which is not true of a lookup just aggregated by the join keys. Null-safe equality hashes the
    keys differently, forcing a separate shuffle of the lookup.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_large_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``join_lookup`` to a lookup with a row count similar to that of ``rows``.

    Hints a sort-merge join because sheet data compresses so well that Spark can underestimate either side's size.
    """
    return join_lookup(rows, lookup.hint("merge"), keys)


def repartition_by_input_size(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    Spark sizes partitions by compressed bytes, which can put millions of rows in one task. If the input
    fits in a single wave of tasks, Spark chooses the partition count.
    """
    num_tasks = _estimate_task_count(rows)
    return (
        rows.repartition(*keys)
        if num_tasks <= _max_concurrent_tasks(rows)
        else rows.repartition(num_tasks, *keys)
    )


def aggregate_store_totals(
    rows: DataFrame, keys: Sequence[str], *aggs: Column, in_parts: bool = False
) -> DataFrame:
    """Compute sums and counts for high-cardinality keys that include ``store_id``.

    A plain aggregate would build a hash table over a whole input split. Large inputs are instead salted and aggregated
    in small tasks, and the totals are partitioned by store as in ``repartition_by_input_size``. Callers that
    re-aggregate can set ``in_parts`` to get partial totals, one row per key and salt, saving two hash tables per task.
    """
    num_tasks = _estimate_task_count(rows)
    if num_tasks <= _max_concurrent_tasks(rows):
        return rows.groupBy(*keys).agg(*aggs)
    partial_totals = (
        rows.withColumn("_salt", _salt(rows))
        .repartition(num_tasks, *keys, "_salt")
        .groupBy(*keys, "_salt")
        .agg(*aggs)
    )
    if in_parts:
        return partial_totals.drop("_salt")
    final_aggs = [
        F.sum(name).alias(name) for name in partial_totals.columns[len(keys) + 1 :]
    ]
    return (
        partial_totals.repartition(num_tasks, "store_id")
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def salt_bitmask(rows: DataFrame) -> Column:
    """Aggregate the salt buckets that a key's rows occupy into a bitmask, for use in ``aggregate_store_totals``."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _salt(rows)))


def salted_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join like ``join_large_lookup``, but salt large inputs and scale the partition count with their size.

    The lookup must hold the rows' ``salt_bitmask`` in ``shares``. Spark does not split skewed partitions when the
    partition count is explicit, so each lookup row is replicated to every salt bucket that its key occupies.
    """
    num_tasks = _estimate_task_count(rows)
    if num_tasks <= _max_concurrent_tasks(rows):
        return join_large_lookup(rows, lookup.drop("shares"), keys)
    rows, salted_keys = rows.withColumn("_salt", _salt(rows)), [*keys, "_salt"]
    lookup = lookup.withColumn("_salt", F.explode(F.lit(list(range(_SALT_BUCKETS)))))
    lookup = lookup.filter(F.getbit("shares", "_salt") == 1).drop("shares")
    # Struct equality treats null fields as equal, matching the null-safe join in ``join_lookup``.
    join_key = F.struct(*salted_keys).cast(
        rows.select(*salted_keys).schema.simpleString()
    )
    rows, lookup = (
        side.withColumn("_key", join_key)
        .drop(*salted_keys)
        .repartition(num_tasks, "_key")
        for side in (rows, lookup)
    )
    return (
        rows.join(lookup.hint("shuffle_hash"), "_key")
        .select("_key.*", "*")
        .drop("_key", "_salt")
    )


def repartition_if_large(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a large input before a step that would sort whole input splits. Small inputs are not shuffled."""
    return (
        rows
        if _estimate_task_count(rows) <= _max_concurrent_tasks(rows)
        else repartition_by_input_size(rows, *keys)
    )


def repartition_and_group(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group a small but compute-heavy input, fixing the partition count so that Spark does not coalesce it."""
    return (
        rows.repartition(_shuffle_partitions(rows), *keys) if keys else rows
    ).groupBy(*keys)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Add inclusive running totals of ``measures`` per group, without forcing each group into a single task.

    Large groups are split into contiguous chunks. Each chunk is summed in its own window and then offset
    by the total of the preceding chunks. ``order`` must be unique within a group. The input is
    scanned several times, so it should come from a table.
    """
    target_chunks = max(
        _CHUNKS_PER_PARTITION * _shuffle_partitions(rows),
        _CHUNKS_PER_TASK * _estimate_task_count(rows),
    )
    max_cuts = min(target_chunks, _MAX_SPLIT_POINTS)
    split_points = F.broadcast(_cut_points(rows, keys, order, max_cuts))
    chunk_keys = [*keys, "_piece"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        _with_chunk_id(rows.join(split_points, list(keys)), order, max_cuts)
        .groupBy(*chunk_keys)
        .agg(
            *[
                F.sum(F.sum(measure)).over(preceding_window).alias(f"_before_{name}")
                for name, measure in measures.items()
            ]
        )
    )
    chunked_rows = _with_chunk_id(
        rows.join(split_points, list(keys), "left"), order, max_cuts
    )
    return (
        _with_cumulative_sums(chunked_rows, chunk_keys, order, measures)
        .join(F.broadcast(chunk_offsets), chunk_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))
                for name in measures
            }
        )
        .select(*rows.columns, *measures)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size. See ``with_running_totals``."""
    return with_running_totals(rows, keys, order, **{output_column: F.lit(1)})


def _estimate_task_count(rows: DataFrame) -> int:
    return input_bytes(rows) // _INPUT_BYTES_PER_TASK + 1


def _max_concurrent_tasks(rows: DataFrame) -> int:
    return min(
        rows.sparkSession.sparkContext.defaultParallelism, _shuffle_partitions(rows)
    )


def _salt(rows: DataFrame) -> Column:
    hash_columns = ["entry_id"] if "entry_id" in rows.columns else rows.columns
    return F.pmod(F.xxhash64(*hash_columns), F.lit(_SALT_BUCKETS)).cast("int")


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_cumulative_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: F.sum(measure).over(cumulative_window)
            for name, measure in measures.items()
        }
    )


def _cut_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], max_cuts: int
) -> DataFrame:
    """Sample the sorted split points where each group's chunks begin, at most ``max_cuts`` across all groups.

    Taking the rows with the lowest hashes makes the sample proportional to group size and deterministic across
    task retries. The choice of split points affects only load balancing, never the result.
    """
    hash_range = 2**62
    row_hash = F.pmod(F.xxhash64(*keys, *order), F.lit(hash_range))
    sample_fraction = min(1.0, 2 * max_cuts / max(rows.count(), 1))
    return (
        rows.filter(row_hash <= int(sample_fraction * hash_range))
        .select(*keys, F.struct(*order).alias("_cut"), row_hash.alias("_lot"))
        .orderBy("_lot", *keys, "_cut")
        .limit(max_cuts)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )


def _with_chunk_id(rows: DataFrame, order: Sequence[str], max_cuts: int) -> DataFrame:
    """Assign chunk IDs by counting split points at or before each row (binary search, one projection per step)."""
    chunk_id = F.col("_piece")
    sort_key = F.struct(*order)
    rows = rows.withColumn("_piece", F.lit(0))
    for power in reversed(range(max_cuts.bit_length())):
        candidate_id = chunk_id + 2**power
        rows = rows.withColumn(
            "_piece",
            F.when(
                F.get("_cuts", candidate_id - 1) <= sort_key, candidate_id
            ).otherwise(chunk_id),
        )
    return rows.drop("_cuts")
