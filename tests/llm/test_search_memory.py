"""Tests that peak search memory does not grow with the number of matching postings."""

import tracemalloc

import numpy as np

from slotwise.llm.bm25 import Bm25Index, build_bags_of_words


def test_scores_rare_term_queries_without_materializing_all_postings():
    bags = build_bags_of_words(
        list(np.random.default_rng(0).integers(8000, size=(2000, 300)))
    )
    index = Bm25Index(bags)
    queries = bags.take(np.arange(128))
    tracemalloc.start()
    try:
        scores = index.search(queries)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * scores.nbytes
    assert np.array_equal(scores, [index.scores(seed) for seed in range(128)])
