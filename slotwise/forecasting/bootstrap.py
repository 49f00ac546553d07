"""Per-tree bootstrap samples for random forests, aggregated in Spark.

Each row is drawn a Poisson(1) number of times per tree (Oza and Russell, 2001), based on a hash of its ``entry_id``,
the tree and the seed. Sampling is therefore independent per row and deterministic under any partitioning. Rows with
equal features take the same path through a tree, so a tree needs only their total sampled count and revenue.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("rows", "revenue", "entry_id", "draws")

# The Poisson(1) CDF, scaled to the range of a 16-bit random value.
_POISSON_CDF_THRESHOLDS = np.rint(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(9)])
).astype(int)
_POISSON_LOOKUP = np.repeat(
    np.arange(len(_POISSON_CDF_THRESHOLDS), dtype=np.int8),
    np.diff(_POISSON_CDF_THRESHOLDS, prepend=0),
)

# Break-even point: the draws array for 100 trees takes as much space as this many unmerged rows.
_MIN_ROWS_TO_MERGE = 24

_BATCHES_PER_MERGE = 10
_SAMPLING_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings. Each tree is grown to full depth on its own bootstrap sample, using all features."""

    trees: int = 100
    seed: int = 42


def compute_bootstrap_totals(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Aggregate ``rows``, ``revenue`` and ``draws`` per key and feature combination, possibly as partial totals.

    ``draws`` interleaves each tree's sampled row count and revenue. It is empty for an unmerged row, whose draws
    can be recomputed from the much smaller ``entry_id``. Rows are merged both before and after the shuffle.
    Grouping by store yields many combinations with only a few rows each, and those rows stay unmerged.
    """
    group_cols = [*keys, *features]
    min_rows = _MIN_ROWS_TO_MERGE if "store_id" in keys else 2
    unmerged = df.select(
        *group_cols,
        F.lit(1).cast("long").alias("rows"),
        "revenue",
        "entry_id",
        empty_draws().alias("draws"),
    )

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            yield from _merge_totals(
                pa.Table.from_batches(chunk).combine_chunks(),
                group_cols,
                settings,
                min_rows,
            ).to_batches()

    partial_totals = unmerged.mapInArrow(merge_batches, unmerged.schema)
    return (
        partial_totals.repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInArrow(merge_batches, unmerged.schema)
    )


def empty_draws() -> Column:
    """Return an empty ``draws`` array. Spark takes quadratic time to pass consecutive null arrays to Python."""
    return F.array().cast("array<long>")


def sum_draws_by_group(
    totals: pa.Table, group_ids: np.ndarray, num_groups: int, trees: range, seed: int
) -> np.ndarray:
    """Sum the bootstrap draws per group into an array of shape group x tree x (rows, revenue)."""
    sums = np.zeros((num_groups, len(trees), 2), np.int64)
    is_unmerged = pc.list_value_length(totals["draws"]).to_numpy() == 0
    entry_ids = totals["entry_id"].to_numpy()
    revenue = totals["revenue"].to_numpy()
    for indices, chunk_groups, offsets in _iter_group_chunks(group_ids, is_unmerged):
        draws = _compute_bootstrap_counts(entry_ids[indices], trees, seed)
        sums[chunk_groups, :, 0] += np.add.reduceat(draws, offsets, axis=1).T
        draws *= revenue[indices]
        sums[chunk_groups, :, 1] += np.add.reduceat(draws, offsets, axis=1).T
    for indices, chunk_groups, offsets in _iter_group_chunks(group_ids, ~is_unmerged):
        stored_draws = pc.list_flatten(totals["draws"].take(indices)).to_numpy()
        sums[chunk_groups] += np.add.reduceat(
            stored_draws.reshape(-1, len(trees), 2), offsets
        )
    return sums


def _iter_group_chunks(
    group_ids: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, distinct group IDs, group start offsets) per chunk of the selected rows, in group order."""
    order = np.flatnonzero(mask)[np.argsort(group_ids[mask], kind="stable")]
    for start in range(0, len(order), _SAMPLING_CHUNK_ROWS):
        indices = order[start : start + _SAMPLING_CHUNK_ROWS]
        yield indices, *np.unique(group_ids[indices], return_index=True)


def _merge_totals(
    totals: pa.Table, group_cols: list[str], settings: ForestSettings, min_rows: int
) -> pa.Table:
    group_ids = (
        totals.select(group_cols)
        .to_pandas(date_as_object=False)
        .groupby(group_cols, sort=False)
        .ngroup()
        .to_numpy()
    )
    should_merge = (np.bincount(group_ids, totals["rows"].to_numpy()) >= min_rows)[
        group_ids
    ]
    if not should_merge.any():
        return totals
    unmerged = totals.filter(~should_merge)
    totals = totals.filter(should_merge)
    _, first_indices, group_ids = np.unique(
        group_ids[should_merge], return_index=True, return_inverse=True
    )
    merged = totals.take(first_indices)
    row_counts, revenue = np.zeros((2, len(merged)), np.int64)
    np.add.at(row_counts, group_ids, totals["rows"].to_numpy())
    np.add.at(revenue, group_ids, totals["revenue"].to_numpy())

    sums = sum_draws_by_group(
        totals, group_ids, len(merged), range(settings.trees), settings.seed
    )
    offsets = pa.array(np.arange(len(merged) + 1) * 2 * settings.trees, pa.int32())
    draws = pa.ListArray.from_arrays(offsets, sums.ravel())
    merged = pa.table(
        [
            *merged.select(group_cols).columns,
            row_counts,
            revenue,
            merged["entry_id"],
            draws,
        ],
        schema=totals.schema,
    )
    return pa.concat_tables([merged, unmerged]).combine_chunks()


def _compute_bootstrap_counts(
    entry_ids: np.ndarray, trees: range, seed: int
) -> np.ndarray:
    """Return a tree x row array of draw counts, contiguous per tree for fast sums. One hash covers four trees."""
    salts = np.random.default_rng(seed).integers(
        2**64, size=(trees.stop + 3) // 4, dtype=np.uint64
    )
    hashes = _splitmix64(
        _splitmix64(entry_ids.view(np.uint64))[:, None] ^ salts[trees.start // 4 :]
    )
    counts = _POISSON_LOOKUP.take(
        hashes.view("<u2")[:, trees.start % 4 :][:, : len(trees)]
    )
    return counts.T.astype(np.int64, order="C")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
