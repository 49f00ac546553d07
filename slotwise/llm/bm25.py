"""BM25 over token ids. An index over one shard of a corpus can produce the same scores as a full index."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from slotwise.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Terms that occur in at least one in this many documents are stored as dense rows, which are faster to sum.
_DENSE_THRESHOLD = 16

# Sparse postings are accumulated in batches of about this size, so intermediate arrays fit in the CPU cache.
_POSTINGS_PER_BATCH = 12_000


class Bags(NamedTuple):
    """Bags of words: per-document lengths and ``distinct`` term counts, plus flat term and frequency arrays."""

    lengths: np.ndarray
    distinct: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    def take(self, rows: np.ndarray | list[int]) -> "Bags":
        postings = concat_ranges(
            lengths_to_offsets(self.distinct)[rows], self.distinct[rows]
        )
        return self._make(
            (
                self.lengths[rows],
                self.distinct[rows],
                self.terms[postings],
                self.frequencies[postings],
            )
        )


class CorpusStats(NamedTuple):
    """Corpus statistics: document count, mean document length and document frequency per term (``holders``)."""

    documents: int
    mean_length: float
    holders: np.ndarray


def build_bags_of_words(documents: list[np.ndarray]) -> Bags:
    """Compute term frequencies for documents given as non-empty arrays of term ids."""
    terms, frequencies = zip(
        *(np.unique(document, return_counts=True) for document in documents)
    )
    lengths, term_counts = (
        np.array([len(ids) for ids in arrays], np.int32)
        for arrays in (documents, terms)
    )
    return Bags(
        lengths,
        term_counts,
        np.concatenate(terms),
        np.concatenate(frequencies, dtype=np.int32),
    )


def compute_term_weights(bags: Bags, stats: CorpusStats) -> np.ndarray:
    """Return the BM25 weight of each term in each document."""
    frequencies = bags.frequencies.astype(np.float32)
    idf = np.log1p(
        (stats.documents - stats.holders + 0.5) / (stats.holders + 0.5)
    ).astype(np.float32)
    length_norm = np.repeat(
        (_K1 * (1 - _B + _B * bags.lengths / stats.mean_length)).astype(np.float32),
        bags.distinct,
    )
    return idf[bags.terms] * frequencies * (_K1 + 1) / (frequencies + length_norm)


def accumulate_posting_scores(
    scores: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    doc_freqs: np.ndarray,
    docs: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add one posting list, a range of ``docs`` and ``weights``, to each given row of ``scores`` in place."""
    for first, end in pairwise(
        find_run_offsets(
            lengths_to_offsets(doc_freqs)[:-1] // _POSTINGS_PER_BATCH
        ).tolist()
    ):
        postings = concat_ranges(starts[first:end], doc_freqs[first:end])
        flat_indices = np.repeat(
            rows[first:end] * scores.shape[1], doc_freqs[first:end]
        )
        flat_indices += docs.take(postings)
        np.add.at(scores.reshape(-1), flat_indices, weights.take(postings))


class Bm25Index:
    """An inverted index over a subset of a corpus. Corpus ``stats`` default to those of the indexed documents."""

    def __init__(
        self, documents: Bags | list[np.ndarray], stats: CorpusStats | None = None
    ):
        self._bags = (
            documents if isinstance(documents, Bags) else build_bags_of_words(documents)
        )
        lengths, term_counts, terms, _ = self._bags
        stats = stats or CorpusStats(len(lengths), lengths.mean(), np.bincount(terms))
        self._holders = np.bincount(terms, minlength=len(stats.holders))

        weights = compute_term_weights(self._bags, stats)
        docs = np.repeat(np.arange(len(lengths), dtype=np.int32), term_counts)

        self._is_dense = self._holders * _DENSE_THRESHOLD >= len(lengths)
        self._dense_row, in_dense = np.cumsum(self._is_dense) - 1, self._is_dense[terms]
        self._dense = np.zeros((self._is_dense.sum(), len(lengths)), np.float32)
        self._dense[self._dense_row[terms[in_dense]], docs[in_dense]] = weights[
            in_dense
        ]

        term_order = np.flatnonzero(~in_dense)[
            np.argsort(terms[~in_dense], kind="stable")
        ]
        self._posted_docs = docs[term_order]
        self._posted_weights = weights[term_order]
        self._posting_offsets = lengths_to_offsets(self._holders * ~self._is_dense)

    def scores(self, query_doc: int) -> np.ndarray:
        """Score all indexed documents, using the document at index ``query_doc`` as the query."""
        return self.search(self._bags.take([query_doc]))[0]

    def search(self, queries: Bags) -> np.ndarray:
        """Return a query-by-document score matrix. Any document in the corpus can be used as a query."""
        num_queries = len(queries.distinct)
        num_dense = len(self._dense)
        query_rows = np.repeat(np.arange(num_queries), queries.distinct)
        is_dense = self._is_dense[queries.terms]
        query_matrix = np.zeros((num_queries, num_dense), np.float32)
        query_matrix[query_rows[is_dense], self._dense_row[queries.terms[is_dense]]] = 1
        scores = query_matrix @ self._dense

        sparse_terms = queries.terms[~is_dense]
        starts = self._posting_offsets.take(sparse_terms)
        doc_freqs = self._holders.take(sparse_terms)
        accumulate_posting_scores(
            scores,
            query_rows[~is_dense],
            starts,
            doc_freqs,
            self._posted_docs,
            self._posted_weights,
        )
        return scores
