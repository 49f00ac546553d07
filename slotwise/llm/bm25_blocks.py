"""Exact BM25 search over a block of similar documents, pruning queries that cannot reach their score threshold.

A score is bounded by the document's total weight, and by the sum of the block's maximum weights for the query's terms.
A tighter bound counts each term on the side where it is rarer: the block, or a cluster of similar queries. The more
similar a block's documents are, the more queries these bounds prune. Pruning never drops a qualifying hit.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from slotwise.llm.arrays import lengths_to_offsets, find_run_offsets
from slotwise.llm.bm25 import (
    Bags,
    CorpusStats,
    accumulate_posting_scores,
    compute_term_weights,
)

_BLOCK_DOCUMENTS = 1536
_QUERIES_AT_ONCE = 256
_TERMS_AT_ONCE = 256

# Queries for which at most one in this many documents is a candidate are scored against only those candidates.
_PRUNING_THRESHOLD = 8

# Accumulating one posting costs about as much as this many multiply-adds in a matrix product.
_POSTING_COST = 400

# Number of buckets that terms are hashed into when clustering documents into blocks.
_SKETCH_WIDTH = 251

# Upper bounds are summed in float32, so they are inflated by a margin that exceeds the rounding error.
_SLACK_FACTOR = 1.01

# Block fields: document ids, term ids, document frequencies, and postings (local document index, weight) by term.
BLOCK_DTYPES = {
    "docs": np.uint32,
    "terms": np.uint32,
    "holders": np.int32,
    "posted": np.uint16,
    "weights": np.float32,
}


class Block(NamedTuple):
    """An inverted index over at most 65,536 documents, with array types given by ``BLOCK_DTYPES``."""

    docs: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    posted: np.ndarray
    weights: np.ndarray

    def only(self, corpus_mask: np.ndarray) -> "Block":
        """Filter the block with a boolean mask over all documents in the corpus."""
        return self.part(corpus_mask[self.docs])

    def part(self, mask: np.ndarray) -> "Block":
        """Filter the block with a boolean mask over its own documents."""
        if mask.all():
            return self
        postings = np.flatnonzero(mask.take(self.posted))
        doc_freqs = np.diff(np.searchsorted(postings, lengths_to_offsets(self.holders)))
        doc_indices = (np.cumsum(mask) - 1).take(self.posted.take(postings))
        has_docs = doc_freqs > 0
        return self._make(
            (
                self.docs[mask],
                self.terms[has_docs],
                doc_freqs[has_docs],
                doc_indices,
                self.weights.take(postings),
            )
        )


class QueryBatch:
    """A batch of queries, where ``term_counts`` gives each query's number of distinct terms (at least one).

    ``groups`` holds each query's cluster id and is computed if omitted. The clustering does not affect the hits.
    """

    def __init__(
        self,
        term_counts: np.ndarray,
        terms: np.ndarray,
        vocab_size: int,
        groups: np.ndarray | None = None,
    ):
        self.groups = _assign_clusters(term_counts, terms) if groups is None else groups
        self._starts = lengths_to_offsets(term_counts)[:-1]
        self._askers = np.bincount(terms, minlength=vocab_size)
        self._column = np.cumsum(self._askers > 0) - 1
        row = np.zeros(self._column[-1] + 1, bool)
        columns = self._column.take(terms)
        self._cells, group_sizes = np.repeat(
            self.groups * len(row), term_counts
        ) + columns, np.bincount(self.groups)
        query_freqs = np.bincount(
            self._cells, minlength=len(group_sizes) * len(row)
        ).reshape(len(group_sizes), -1)
        self._shares = (query_freqs / group_sizes[:, None]).astype(np.float32)
        self._bits = np.empty((len(term_counts), -(-len(row) // 8)), np.uint8)
        for query, (start, end) in enumerate(
            pairwise(lengths_to_offsets(term_counts).tolist())
        ):
            row.fill(False)
            row[columns[start:end]] = True
            self._bits[query] = np.packbits(row)

    def floors(self, block: Block, ranks: np.ndarray) -> np.ndarray:
        """Return each query's threshold: its encoded hit at the given 1-based rank, or 0 if no document ranks lower."""
        thresholds = np.zeros(len(ranks), np.uint64)
        for batch, scores in self._scores(
            block, np.flatnonzero(ranks < len(block.docs))
        ):
            max_rank = ranks[batch].max()
            top_hits = np.partition(encode_hits(scores, block.docs), -max_rank)[
                :, -max_rank:
            ]
            thresholds[batch] = np.sort(top_hits)[np.arange(len(batch)), -ranks[batch]]
        return thresholds

    def hits(
        self, block: Block, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices and encoded hits for all documents that meet a query's threshold, sorted by query."""
        min_scores = (thresholds >> 32).astype(np.uint32).view(np.float32)
        results = [(np.empty(0, np.int32), np.empty(0, np.uint64))]
        for sub_block, candidate_queries in self._within_reach(block, min_scores):
            for batch, scores in self._scores(sub_block, candidate_queries):
                flat_indices = np.flatnonzero(scores >= min_scores[batch, None])
                rows, doc_indices = np.divmod(flat_indices, len(sub_block.docs))
                queries = batch.take(rows)
                hits = encode_hits(
                    scores.take(flat_indices), sub_block.docs.take(doc_indices)
                )
                meets_threshold = hits >= thresholds.take(queries)
                results.append(
                    (queries[meets_threshold].astype(np.int32), hits[meets_threshold])
                )
        queries, hits = map(np.concatenate, zip(*results))
        results.clear()
        order = np.argsort(queries, kind="stable")
        return queries.take(order), hits.take(order)

    def _within_reach(
        self, block: Block, min_scores: np.ndarray
    ) -> Iterator[tuple[Block, np.ndarray]]:
        """Yield (sub-block, queries) pairs, pruning documents that cannot reach those queries' ``min_scores``."""
        doc_totals = np.bincount(block.posted, block.weights).astype(np.float32)
        queries = np.flatnonzero(min_scores <= doc_totals.max())
        if not len(queries):
            return
        query_bounds, doc_bounds = self._bounds(block)
        is_candidate = (
            doc_bounds.take(self.groups[queries], axis=0)
            >= (min_scores - query_bounds)[queries, None]
        )
        is_candidate &= doc_totals >= min_scores[queries, None]
        candidate_counts = np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(
            axis=1
        )
        is_broad = candidate_counts * _PRUNING_THRESHOLD > len(block.docs)
        for rows in map(np.flatnonzero, (is_broad, ~is_broad & (candidate_counts > 0))):
            if len(rows):
                yield block.part(is_candidate[rows].any(axis=0)), queries[rows]

    def _bounds(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return per-query and per-(group, document) components whose sum is an upper bound on the score.

        The first sums query terms at their maximum weights, and the second sums the document's weights for the
        remaining terms. Each group assigns a term to the component where it contributes less on average.
        """
        num_docs = len(block.docs)
        starts = lengths_to_offsets(block.holders)
        is_queried = self._askers[block.terms] > 0
        max_weights = np.maximum.reduceat(block.weights, starts[:-1]) * is_queried
        columns = self._column[block.terms]
        use_doc_bound = (
            self._shares[:, columns] * max_weights
            > np.add.reduceat(block.weights, starts[:-1]) / num_docs
        )
        group_weights = np.zeros_like(self._shares)
        group_weights[:, columns[is_queried]] = (max_weights * ~use_doc_bound)[
            :, is_queried
        ]
        query_bounds = np.add.reduceat(group_weights.take(self._cells), self._starts)

        doc_bounds = np.zeros((len(group_weights), num_docs), np.float32)
        flat_indices = (
            np.repeat(
                np.arange(len(columns)) % _TERMS_AT_ONCE * num_docs, block.holders
            )
            + block.posted
        )
        for first, end in pairwise(
            [*range(0, len(columns), _TERMS_AT_ONCE), len(columns)]
        ):
            weights = np.zeros((end - first, num_docs), np.float32)
            postings = slice(starts[first], starts[end])
            weights.reshape(-1)[flat_indices[postings]] = block.weights[postings]
            doc_bounds += use_doc_bound[:, first:end].astype(np.float32) @ weights
        return query_bounds * _SLACK_FACTOR, doc_bounds * _SLACK_FACTOR

    def _scores(
        self, block: Block, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query batches and their scores. Terms frequent in both queries and documents use a matrix product."""
        if not len(queries):
            return
        num_docs = len(block.docs)
        starts = lengths_to_offsets(block.holders)
        query_freqs = self._askers[block.terms]
        is_dense = (
            np.minimum(query_freqs, len(queries)) * block.holders * _POSTING_COST
            >= len(queries) * num_docs
        )
        num_dense = np.count_nonzero(is_dense)
        sparse_terms = np.flatnonzero(~is_dense & (query_freqs > 0))
        columns = self._column[
            np.concatenate((block.terms[is_dense], block.terms[sparse_terms]))
        ]

        # Write the postings of non-dense terms to an unused last row, which is cheaper than filtering them out.
        dense = np.zeros((num_dense + 1, num_docs), np.float32)
        rows = np.where(is_dense, np.cumsum(is_dense) - 1, num_dense)
        dense.reshape(-1)[
            np.repeat(rows * num_docs, block.holders) + block.posted
        ] = block.weights

        for batch in np.array_split(queries, -(-len(queries) // _QUERIES_AT_ONCE)):
            query_matrix = np.unpackbits(self._bits[batch], axis=1).take(
                columns, axis=1
            )
            scores = query_matrix[:, :num_dense].astype(np.float32) @ dense[:num_dense]
            query_rows, terms = np.divmod(
                np.flatnonzero(query_matrix[:, num_dense:].view(bool)),
                max(1, len(sparse_terms)),
            )
            terms = sparse_terms.take(terms)
            accumulate_posting_scores(
                scores,
                query_rows,
                starts.take(terms),
                block.holders.take(terms),
                block.posted,
                block.weights,
            )
            yield batch, scores


def build_index_block(bags: Bags, docs: np.ndarray, stats: CorpusStats) -> Block:
    """Build an inverted index block for a subset of a corpus.

    A document's weights are rounded to the float32 spacing (ULP) of their total. Any sum of them is then exact, so
    scores do not depend on the block or the summation order, and identical texts tie across blocks.
    """
    weights = compute_term_weights(bags, stats)
    doc_indices = np.repeat(np.arange(len(docs)), bags.distinct)
    ulps = np.repeat(
        np.spacing(
            (np.bincount(doc_indices, weights) * _SLACK_FACTOR).astype(np.float32)
        ),
        bags.distinct,
    )
    order = np.argsort(bags.terms, kind="stable")
    doc_freqs = np.bincount(bags.terms)
    rounded = np.rint(weights / ulps) * ulps
    arrays = (
        docs,
        np.flatnonzero(doc_freqs),
        doc_freqs[doc_freqs > 0],
        doc_indices[order],
        rounded[order],
    )
    return Block(
        *(values.astype(dtype) for values, dtype in zip(arrays, BLOCK_DTYPES.values()))
    )


def cluster_documents(bags: Bags) -> Iterator[np.ndarray]:
    """Yield the row indices of clusters of similar documents, each small enough for one block."""
    return _bisect_clusters(bags.distinct, bags.terms, _BLOCK_DOCUMENTS)


def encode_hits(scores: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Pack score and document id into a uint64 sort key (higher is better). Non-negative floats sort by bit pattern."""
    hits = np.empty((*scores.shape, 2), "<u4")
    hits[..., 0], hits[..., 1] = ~docs.astype(np.uint32), scores.view(np.uint32)
    return hits.view("<u8")[..., 0]


def _assign_clusters(term_counts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    cluster_ids = np.empty(len(term_counts), np.intp)
    for cluster_id, rows in enumerate(
        _bisect_clusters(term_counts, terms, _QUERIES_AT_ONCE)
    ):
        cluster_ids[rows] = cluster_id
    return cluster_ids


def _bisect_clusters(
    term_counts: np.ndarray, terms: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Cluster term lists with bisecting k-means until no cluster has more than ``size`` members."""
    sketches = np.zeros((len(term_counts), _SKETCH_WIDTH), np.float32)
    np.add.at(
        sketches,
        (np.repeat(np.arange(len(sketches)), term_counts), terms % _SKETCH_WIDTH),
        np.float32(1),
    )
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
    pending = [np.arange(len(sketches))]
    while pending:
        rows = pending.pop()
        if len(rows) <= size:
            yield rows
        else:
            mask = _two_means(sketches[rows])
            pending += [rows[mask], rows[~mask]]


def _two_means(points: np.ndarray) -> np.ndarray:
    """Return the first cluster's mask, seeding 2-means from the principal axis. Split in half if too unbalanced."""
    points = points - points.mean(axis=0)
    axis = points[0]
    for _ in range(6):
        axis = (points @ axis) @ points
        axis /= np.abs(axis).max() or 1
    mask = points @ axis > 0
    for _ in range(4):
        if mask.any() and not mask.all():
            centroid_a = points[mask].mean(axis=0)
            centroid_b = points[~mask].mean(axis=0)
            mask = (
                points @ (centroid_a - centroid_b)
                > (centroid_a @ centroid_a - centroid_b @ centroid_b) / 2
            )
    return (
        mask if 0.05 < mask.mean() < 0.95 else np.arange(len(points)) < len(points) // 2
    )
