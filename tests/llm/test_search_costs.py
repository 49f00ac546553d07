"""Tests that exact search prunes candidates that cannot be hits and balances the remaining work."""

import numpy as np

from slotwise.llm import bm25_blocks, packing, queries
from slotwise.llm.bm25 import CorpusStats, build_bags_of_words
from slotwise.llm.bm25_blocks import QueryBatch, build_index_block
from tests.llm.corpora import create_docs_df, generate_text


def test_prunes_off_topic_blocks_despite_occasional_matching_terms(monkeypatch):
    monkeypatch.setattr(bm25_blocks, "_QUERIES_AT_ONCE", 20)
    rng = np.random.default_rng(0)
    doc_ids = np.arange(1200)
    bags = build_bags_of_words(
        [
            np.append(
                rng.integers(200, size=80) + doc_id % 2 * 200, rng.integers(400, size=5)
            )
            for doc_id in doc_ids
        ]
    )
    stats = CorpusStats(1200, 85, np.bincount(bags.terms))
    seeds = bags.take(doc_ids[:40])
    query_batch = QueryBatch(seeds.distinct, seeds.terms, 400)
    full_block = build_index_block(bags, doc_ids, stats)
    top_hits = np.sort(
        query_batch.hits(full_block, np.zeros(40, np.uint64))[1].reshape(40, -1)
    )[:, -10:]
    # Each block contains a single topic, except for ten documents from the other topic.
    block_ids = (doc_ids + (doc_ids < 20)) % 2
    blocks = [
        build_index_block(bags.take(rows), rows, stats)
        for rows in (doc_ids[block_ids == 0], doc_ids[block_ids == 1])
    ]
    original_scores = QueryBatch._scores
    scored_pair_counts = []

    def spy_scores(self, block, query_indices):
        scored_pair_counts.append(len(block.docs) * len(query_indices))
        return original_scores(self, block, query_indices)

    monkeypatch.setattr(QueryBatch, "_scores", spy_scores)
    query_ids, hits = map(
        np.concatenate,
        zip(*(query_batch.hits(block, top_hits[:, 0]) for block in blocks)),
    )
    assert [sorted(hits[query_ids == seed]) for seed in range(40)] == top_hits.tolist()
    assert sum(scored_pair_counts) < 0.55 * 1200 * 40


def test_pruning_preserves_top_hits_for_any_query_grouping():
    rng = np.random.default_rng(1)
    for vocab_size in (1, 7, 300, 3000):
        bags = build_bags_of_words(
            [rng.zipf(1.2, rng.integers(1, 200)) % vocab_size for _ in range(300)]
        )
        stats = CorpusStats(300, bags.lengths.mean(), np.bincount(bags.terms))
        seeds = bags.take(np.arange(30))
        block = build_index_block(
            bags.take(np.arange(20, 300)), np.arange(20, 300), stats
        )
        for num_groups in (1, 4, 30):
            query_batch = QueryBatch(
                seeds.distinct,
                seeds.terms,
                len(stats.holders),
                np.arange(30) % num_groups,
            )
            top_hits = np.sort(
                query_batch.hits(block, np.zeros(30, np.uint64))[1].reshape(30, -1)
            )[:, -5:]
            query_ids, hits = query_batch.hits(
                block, query_batch.floors(block, np.full(30, 5))
            )
            assert query_ids.tolist() == np.repeat(np.arange(30), 5).tolist()
            assert np.sort(hits.reshape(30, 5)).tolist() == top_hits.tolist()


def test_index_blocks_are_balanced_across_partitions(spark, monkeypatch):
    original_index = packing._ShardedCorpus._index
    partition_sizes = []

    def spy_index(corpus):
        blocks_df = original_index(corpus)
        if not partition_sizes:
            counts_df = (
                blocks_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
            partition_sizes.extend(row["count"] for row in counts_df.collect())
        return blocks_df

    monkeypatch.setattr(packing._ShardedCorpus, "_index", spy_index)
    monkeypatch.setattr(packing, "_BAND_TERMS", 1000)
    monkeypatch.setattr(bm25_blocks, "_BLOCK_DOCUMENTS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    docs_df = create_docs_df(
        spark, [(seed, generate_text(seed, 20)) for seed in range(40)]
    )
    packing.pack_documents(
        docs_df, queries.get_tokenizer_path("word_bpe_49k.json"), 2, 128, 3000
    )
    assert (
        len(partition_sizes) == 2
        and sum(partition_sizes) == 40
        and max(partition_sizes) <= 24
    )
