"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.corpus import save
from slotwise.operators.skew import join_lookup

# About a million edges at Spark's default of 10,000 rows per Arrow batch.
_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list. A root is its component's smallest id.

    Iterations alternate the star steps of Kiveris et al. (2014), so their number is logarithmic in the
    component size: each task contracts its edges into stars, then every edge is redirected to its root's
    smallest root. High-degree nodes only appear in aggregations and lookup joins, both of which Spark can split.
    """
    edges_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    while True:
        rebalanced_df = edges_df.hint("rebalance", "node").sortWithinPartitions("node")
        stars_df = save(
            rebalanced_df.mapInArrow(_compute_local_stars, "node long, root long"),
            "stars",
        )
        if _has_converged(stars_df):
            return stars_df
        next_roots_df = (
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        )
        edges_df = join_lookup(stars_df, next_roots_df, ["root"], "left").select(
            "node", F.coalesce("next_root", "root").alias("root")
        )


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another root."""
    endpoints_df = stars_df.selectExpr("stack(2, node, 1, root, 0) AS (id, roots)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("roots") > 0) & (F.col("edges") > 1)).isEmpty()


def _compute_local_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            np.concatenate((table["node"].to_numpy(), table["root"].to_numpy())),
            return_inverse=True,
        )
        roots = _find_roots(endpoints.reshape(2, -1), len(ids))
        has_root = roots != np.arange(len(ids))
        yield pa.record_batch({"node": ids[has_root], "root": ids[roots[has_root]]})


def _find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorized union-find: link larger roots to smaller ones, then apply path compression."""
    roots = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return roots
