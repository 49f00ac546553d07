"""Test that block-based BM25 search matches exhaustive search while scoring fewer documents."""

import numpy as np
import pytest

from slotwise.llm import bm25_blocks, packing, queries
from slotwise.llm.bm25 import Bm25Index, CorpusStats, build_bags_of_words
from slotwise.llm.bm25_blocks import QueryBatch, build_index_block, cluster_documents
from tests.llm.corpora import create_docs_df, generate_text, row_multiset

COUNT, SEEDS = 1200, 40


@pytest.fixture
def corpus(monkeypatch):
    """Build a corpus of four topics that share a few terms. The last 200 documents are duplicates of the first."""
    monkeypatch.setattr(bm25_blocks, "_BLOCK_DOCUMENTS", 150)
    monkeypatch.setattr(bm25_blocks, "_QUERIES_AT_ONCE", 16)
    rng = np.random.default_rng(0)
    documents = [
        np.append(
            rng.geometric(0.02, rng.integers(5, 300)) + 1100 * (doc_id % 4) + 5,
            rng.integers(5, size=3),
        )
        for doc_id in range(COUNT - 200)
    ]
    bags = build_bags_of_words(documents + documents[:1] * 200)
    stats = CorpusStats(COUNT, bags.lengths.mean(), np.bincount(bags.terms))
    seeds = bags.take(np.arange(SEEDS))
    blocks = [
        build_index_block(bags.take(rows), rows, stats)
        for rows in cluster_documents(bags)
    ]
    full_block = build_index_block(bags, np.arange(COUNT), stats)
    return (
        QueryBatch(seeds.distinct, seeds.terms, len(stats.holders)),
        blocks,
        full_block,
        Bm25Index(bags).search(seeds),
    )


def test_block_scores_match_reference_index(corpus):
    query_batch, _, full_block, expected = corpus
    _, hits = query_batch.hits(full_block, np.zeros(SEEDS, np.uint64))
    assert (hits >> 32).astype(np.uint32).view(np.float32) == pytest.approx(
        expected.ravel(), rel=1e-4
    )


@pytest.mark.parametrize("rank", [1, 30, 500])
def test_block_search_returns_exact_top_k_available_documents_with_ties(corpus, rank):
    query_batch, blocks, full_block, _ = corpus
    is_available = np.arange(COUNT) % 3 > 0
    all_hits = query_batch.hits(full_block, np.zeros(SEEDS, np.uint64))[1].reshape(
        SEEDS, COUNT
    )[:, is_available]
    thresholds = query_batch.floors(full_block.only(is_available), np.full(SEEDS, rank))
    query_indices, hits = map(
        np.concatenate,
        zip(
            *(
                query_batch.hits(block.only(is_available), thresholds)
                for block in blocks
            )
        ),
    )
    assert [sorted(hits[query_indices == seed]) for seed in range(SEEDS)] == np.sort(
        all_hits
    )[:, -rank:].tolist()


def test_pruning_skips_scoring_most_documents(corpus, monkeypatch):
    query_batch, blocks, full_block, _ = corpus
    thresholds = query_batch.floors(full_block, np.full(SEEDS, 10))
    original_scores = QueryBatch._scores
    scored_counts = []

    def count_and_score(self, block, query_indices):
        scored_counts.append(len(block.docs) * len(query_indices))
        return original_scores(self, block, query_indices)

    monkeypatch.setattr(QueryBatch, "_scores", count_and_score)
    for block in blocks:
        query_batch.hits(block, thresholds)
    assert 0 < sum(scored_counts) < COUNT * SEEDS / 3


def test_packed_windows_are_independent_of_index_band_size(spark, monkeypatch):
    docs = create_docs_df(
        spark,
        [
            (doc_id, generate_text(doc_id % 25, 10 + doc_id % 25))
            for doc_id in range(40)
        ],
    )
    args = docs, queries.get_tokenizer_path("word_bpe_49k.json"), 2, 128, 3000
    expected = row_multiset(packing.pack_documents(*args))
    monkeypatch.setattr(packing, "_BAND_TERMS", 500)
    assert row_multiset(packing.pack_documents(*args)) == expected
