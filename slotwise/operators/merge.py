"""Deduplicate rows and merge updates into existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.skew import repartition_by_input_size


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that sorts last by ``order``.

    Uses an aggregate rather than a window so that duplicates of a hot key are combined before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order))
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, preferring updates over existing rows and then the last row by ``order``.

    Columns missing from one side are filled with nulls. Each side is read once. If keys are mostly unique, pass a
    subset as ``spread_by`` to repartition first: rows are then sorted once, in small partitions, not also per input split.
    """
    combined = existing.withColumn("_is_new", F.lit(False)).unionByName(
        updates.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    return deduplicate_keep_last(
        repartition_by_input_size(combined, *spread_by) if spread_by else combined,
        keys,
        ["_is_new", *order],
    ).drop("_is_new")


def overwrite_matching_rows(
    existing: DataFrame, updates: DataFrame, overwrite_keys: DataFrame
) -> DataFrame:
    """Drop existing rows that match ``overwrite_keys`` on all of its columns, then append the updates."""
    return existing.join(
        overwrite_keys, overwrite_keys.columns, "left_anti"
    ).unionByName(updates, allowMissingColumns=True)
