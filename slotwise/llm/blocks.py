"""Group small records by key, shuffling them as compressed blocks.

One Spark row per word of the corpus would be too expensive. Blocks store records as byte planes, which
compresses each record to little more than its entropy.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from slotwise.llm.arrays import find_run_offsets

BLOCK_SCHEMA = "key long, block binary"

# A text slice yields a few hundred thousand records. A higher fan-out would leave its blocks nearly empty.
FAN_OUT = 16_384


@dataclass(frozen=True)
class RadixPartitioner:
    """Partition records of type ``dtype`` by ``key_of``, which returns keys in the range ``[0, keys)``.

    As in a radix sort, records are partitioned by the most significant digit first, with one more shuffle per
    remaining digit. This keeps blocks well filled regardless of how many keys a large corpus needs.
    """

    dtype: np.dtype
    key_of: Callable[[np.ndarray], np.ndarray]
    keys: int
    fan_out: int = FAN_OUT

    def post(self, records: np.ndarray) -> pa.Table:
        """Pack records into ``BLOCK_SCHEMA`` rows for the first shuffle. Runs inside a task."""
        return pack_blocks(records, self.key_of(records) // self._strides()[0])

    def gather(self, blocks_df: DataFrame) -> GroupedData:
        """Shuffle the blocks produced by ``post`` so that each group contains all records for one key."""
        for stride in self._strides()[1:]:
            rebalanced_df = blocks_df.hint("rebalance", "key").sortWithinPartitions(
                "key"
            )
            blocks_df = rebalanced_df.mapInArrow(
                partial(self._split, stride), BLOCK_SCHEMA
            )
        return blocks_df.groupBy("key")

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.keys:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _split(
        self, stride: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = unpack_blocks(batch, self.dtype)
            yield from pack_blocks(records, self.key_of(records) // stride).to_batches()


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. Any column except the first may be a scalar."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack_blocks(records: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Compress records into one block per key, returned as ``BLOCK_SCHEMA`` rows."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order]
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    offsets = find_run_offsets(keys)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(record_bytes[start:end].T.copy())
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "key": keys[offsets[:-1]].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress blocks into a single array of records."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(b), np.uint8).reshape(dtype.itemsize, -1)
        for b in blocks["block"].to_pylist()
    ]
    return (
        np.concatenate(planes, axis=1).T.ravel().view(dtype)
        if planes
        else np.empty(0, dtype)
    )
