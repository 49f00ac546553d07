"""Approximate nearest neighbour search by inner product, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Vectors are partitioned into fixed-size shards, and queries into blocks. Each block searches every shard's forest,
and the per-shard top-k results are merged. Memory use and recall are therefore independent of table size,
and large groups of identical vectors are spread across all shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import concat_ranges
from slotwise.llm.corpus import get_shard_count, shard_of
from slotwise.operators.skew import repartition_and_group

# A key is 64 bits: the tree index followed by a hash of this many bits.
_HASH_BITS = 48

_HASH_BATCH_ROWS = 512


@dataclass(frozen=True)
class LshForestSettings:
    """Index and search settings.

    ``recall`` is the minimum probability of finding each true neighbour. With more ``trees``, fewer candidates
    are needed to reach it.
    """

    recall: float = 0.95
    trees: int = 96
    shard_rows: int = 32_768
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall <= 1 or not 0 < self.trees < 2 ** (64 - _HASH_BITS):
            raise ValueError(
                "need a recall above 0 and up to 1, and from 1 to 65,535 trees"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: LshForestSettings = LshForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id,
    and returns all candidates if there are fewer than ``k``. Ties are broken by the smaller id. Rows with a null
    id are dropped, as are vectors that are null, all zero, or contain a null or non-finite component. Only vectors
    of the same dimension are compared, and duplicate rows count once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = get_shard_count(vectors.count(), settings.shard_rows)
    n_blocks = get_shard_count(queries.count(), settings.block_rows)
    key_cols = ["shard", "block", "dimensions"]
    vector_groups = repartition_and_group(
        _partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks),
        key_cols,
    )
    query_groups = repartition_and_group(
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards),
        key_cols,
    )
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, settings),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class LshForest:
    """LSH index that stores each tree as sorted hashes. A tree node is the range of hashes sharing a prefix.

    Hash bits are signs of random projections, so smaller angles give more matching bits. An extra coordinate
    gives all indexed vectors the same norm, which reduces maximum inner product search to angular search.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._vectors, self._trees = vectors, trees
        shape = (vectors.shape[1] + 1, trees * _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        norms = _lengths(vectors)
        self._radius = norms.max()
        keys = self._hash(
            vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)
        ).T
        rows = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, rows, axis=1).ravel()
        self._rows = rows.astype(np.int32).ravel()

    def query_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash key for every tree."""
        return self._hash(queries / _lengths(queries)[:, None], np.zeros(len(queries)))

    def search(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        is_excluded: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` matches.

        Binary search finds the longest prefix match in each tree. Starting from the deepest match, all trees are
        ascended in sync until a vector scoring above the k-th would have been found with probability ``recall``.
        """
        low = high = np.searchsorted(self._keys, keys)
        is_seen = is_excluded
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        max_score = self._radius * _lengths(query)
        while True:
            depth = self._next_depth(keys, low, high)
            suffix_mask = np.uint64(2 ** (_HASH_BITS - depth) - 1)
            new_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            new_high = np.searchsorted(self._keys, keys | suffix_mask, side="right")
            new_positions = concat_ranges(
                np.concatenate((new_low, high)),
                np.concatenate((low - new_low, new_high - high)),
            )
            low = new_low
            high = new_high
            was_seen = is_seen
            is_seen = is_seen.copy()
            is_seen[self._rows[new_positions]] = True

            new_rows = np.flatnonzero(is_seen > was_seen)
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), query
            )
            rows, scores = _select_top_k(
                np.concatenate((rows, new_rows)),
                np.concatenate((scores, new_scores)),
                k,
            )
            if depth == 0 or (
                len(rows) == k
                and self._chance_found(scores[-1] / max_score, depth) > recall
            ):
                return rows, scores

    def _next_depth(self, keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
        """Return the longest common prefix length, in any tree, between the query and an unvisited hash."""
        left_xor = (keys ^ self._keys[low - 1])[low > 0]
        right_xor = (keys ^ self._keys.take(high, mode="clip"))[high < len(self._keys)]
        min_xor = int(
            np.concatenate((left_xor, right_xor)).min(initial=2**_HASH_BITS - 1)
        )
        return _HASH_BITS - min_xor.bit_length()

    def _chance_found(self, cosine: float, depth: int) -> float:
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._trees

    def _hash(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        augmented = np.column_stack((vectors, extra_coordinate)).astype(np.float32)
        hash_bytes = np.zeros((len(augmented), self._trees, 8), np.uint8)
        for start in range(0, len(augmented), _HASH_BATCH_ROWS):
            batch_slice = slice(start, start + _HASH_BATCH_ROWS)
            packed = np.packbits(augmented[batch_slice] @ self._planes > 0, axis=1)
            hash_bytes[batch_slice, :, : _HASH_BITS // 8] = packed.reshape(
                len(packed), self._trees, -1
            )
        return (
            hash_bytes.view("<u8")[:, :, 0]
            | np.arange(self._trees, dtype=np.uint64) << _HASH_BITS
        )


def _partition_and_replicate(
    df: DataFrame, group_col: str, n_groups: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Assign each valid vector to one ``group_col`` group and replicate it across all ``replica_col`` groups."""
    df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    ).select(
        "vec_id",
        "vector",
        F.size("vector").alias("dimensions"),
        shard_of("vec_id", n_groups).alias(group_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))).alias(
            replica_col
        ),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: LshForestSettings
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _deduplicate_by_id(
            shard
        ), _deduplicate_by_id(block)
        forest = LshForest(vectors, settings.trees, settings.seed)
        for query_id, query, keys in zip(
            query_ids, queries, forest.query_keys(queries)
        ):
            rows, scores = forest.search(
                query, keys, ids == query_id, k, settings.recall
            )
            results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the first vector for each."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_indices],
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, avoiding the overflow and underflow caused by squaring."""
    return np.hypot.reduce(np.abs(vectors), axis=-1)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_threshold = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
