"""Build each document's shingle set and its prefixes under several global orderings, for prefix filtering.

Shingles are 64-bit fingerprints. Every ordering starts with the shingles unique to one document. These can never
match, so they are counted but not stored, and a document whose prefix contains only unique shingles is pruned.
The first ordering sorts the remaining shingles by ascending document frequency, the others by independent hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData

from slotwise.llm.arrays import (
    first_occurrence,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    iter_text_slices,
)
from slotwise.llm.blocks import (
    BLOCK_SCHEMA,
    RadixPartitioner,
    build_records,
    unpack_blocks,
)
from slotwise.llm.words import EncodedWords

_COUNT_DTYPE = np.dtype([("shingle", "<u8"), ("shard", "<u4"), ("documents", "<i8")])

# Deduplicating a text's shingles takes about 40 times its size in memory, so shards are processed in slices of this size.
_SLICE_BYTES = 1 << 20


def shared_shingles(shards: GroupedData, num_shards: int, width: int) -> DataFrame:
    """For each shard, return the corpus-wide document frequencies of its shingles that occur in multiple documents.

    Counts are pre-aggregated, so a shard emits each shingle once, however many of its documents contain it.
    """
    shingle_partitioner = RadixPartitioner(
        _COUNT_DTYPE, lambda counts: counts["shingle"] % num_shards, num_shards
    )
    shard_partitioner = _build_shard_partitioner(num_shards)

    def count_shard_shingles(docs: pa.Table) -> pa.Table:
        shingles, doc_counts = np.unique(
            _build_shingle_sets(docs, width)[1], return_counts=True
        )
        return shingle_partitioner.post(
            build_records(_COUNT_DTYPE, shingles, docs["shard"][0].as_py(), doc_counts)
        )

    buckets = shingle_partitioner.gather(
        shards.applyInArrow(count_shard_shingles, BLOCK_SCHEMA)
    )
    return buckets.applyInArrow(
        lambda blocks: shard_partitioner.post(
            _merge_counts(unpack_blocks(blocks, _COUNT_DTYPE))
        ),
        BLOCK_SCHEMA,
    )


def signatures(
    shards: GroupedData,
    num_shards: int,
    shared: DataFrame,
    width: int,
    threshold: Fraction,
    orders: int,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``n_shared``, ``digest``, ``shared`` and the ``prefix_<n>`` columns for each document.

    The ``shared`` column holds the shingles that also occur in another document, and equal sets have the same ``digest``.
    If a document shares too few shingles to reach the threshold, its digest is null and its arrays are empty.
    """
    prefix_schema = ", ".join(f"prefix_{order} array<long>" for order in range(orders))
    return shards.cogroup(
        _build_shard_partitioner(num_shards).gather(shared)
    ).applyInArrow(
        lambda docs, blocks: _compute_signatures(
            docs, unpack_blocks(blocks, _COUNT_DTYPE), width, threshold, orders
        ),
        f"doc_id long, size long, n_shared long, digest binary, shared array<long>, {prefix_schema}",
    )


def _build_shingle_sets(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, shingle) pairs, ordered by row."""
    row_chunks = [np.empty(0, np.int32)]
    shingle_chunks = [np.empty(0, np.uint64)]
    for row_slice in iter_text_slices(docs["text"], _SLICE_BYTES):
        words = EncodedWords(pc.ascii_lower(docs["text"][row_slice]))
        rows, starts = words.windows(width, keep_short=True)
        shingles = words.fingerprints(rows, starts, width)
        is_first = first_occurrence(shingles + rows.astype(np.uint64)) == np.arange(
            len(rows)
        )
        row_chunks.append(rows[is_first].astype(np.int32) + row_slice.start)
        shingle_chunks.append(shingles[is_first])
    return np.concatenate(row_chunks), np.concatenate(shingle_chunks)


def _build_shard_partitioner(num_shards: int) -> RadixPartitioner:
    return RadixPartitioner(_COUNT_DTYPE, lambda counts: counts["shard"], num_shards)


def _merge_counts(counts: np.ndarray) -> np.ndarray:
    """Replace per-shard counts with corpus-wide totals and keep the shingles that occur in multiple documents.

    Each shard's counts are already sorted, so a stable sort only merges runs, using far less memory than a hash table.
    """
    counts = counts.take(np.argsort(counts["shingle"], kind="stable"))
    run_offsets = find_run_offsets(counts["shingle"])
    counts["documents"] = np.repeat(
        np.diff(lengths_to_offsets(counts["documents"])[run_offsets]),
        np.diff(run_offsets),
    )
    return counts[counts["documents"] > 1]


def _lookup_document_frequencies(
    shingles: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each shingle, or 0 if it is missing from ``counts``."""
    frequencies = np.zeros(len(shingles), np.int64)
    if len(counts):
        counts = counts.take(np.argsort(counts["shingle"], kind="stable"))
        sort_indices = np.argsort(shingles)
        positions = np.searchsorted(counts["shingle"][:-1], shingles[sort_indices])
        frequencies[sort_indices] = counts["documents"][positions] * (
            counts["shingle"][positions] == shingles[sort_indices]
        )
    return frequencies


def _compute_signatures(
    docs: pa.Table, counts: np.ndarray, width: int, threshold: Fraction, orders: int
) -> pa.Table:
    rows, shingles = _build_shingle_sets(docs, width)
    frequencies = _lookup_document_frequencies(shingles, counts)
    sizes = np.bincount(rows, minlength=len(docs))
    n_shared = np.bincount(rows[frequencies > 0], minlength=len(docs))

    # A match needs ceil(threshold * size) common shingles, so at least one must precede the last min_overlap - 1.
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (
        (n_shared >= min_overlap) & (sizes > 0) & docs["doc_id"].is_valid().to_numpy()
    )
    stored_lengths = n_shared * is_candidate
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate

    keep_mask = (frequencies > 0) & is_candidate[rows]
    shingles = shingles[keep_mask]
    frequencies = frequencies[keep_mask]
    offsets = lengths_to_offsets(stored_lengths)
    sorted_shingles = np.empty((orders, len(shingles)), np.uint64)
    digests: list[bytes | None] = [None] * len(docs)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        sorted_shingles[0, doc_slice] = shingles[doc_slice][
            np.lexsort((shingles[doc_slice], frequencies[doc_slice]))
        ]
        for order in range(1, orders):
            sorted_shingles[order, doc_slice] = shingles[doc_slice][
                np.argsort(splitmix64(shingles[doc_slice], order))
            ]
        # A document with a unique shingle has a unique set and unique text, so hashing the text is safe.
        all_shared = stored_lengths[row] == sizes[row]
        digests[row] = xxhash.xxh3_128_digest(
            sorted_shingles[0, doc_slice]
            if all_shared
            else docs["text"][row].as_buffer()
        )

    sorted_shingles, prefix_indices = sorted_shingles.view(np.int64), concat_ranges(
        offsets[:-1], prefix_lengths
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(sorted_shingles[0], stored_lengths),
            **{
                f"prefix_{order}": to_list_array(
                    sorted_shingles[order, prefix_indices], prefix_lengths
                )
                for order in range(orders)
            },
        }
    )
