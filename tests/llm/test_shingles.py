"""Tests that a shard's shingles are extracted and counted with low memory usage."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa

from slotwise.llm import shingles
from slotwise.llm.blocks import build_records
from tests.llm.corpora import generate_text


def test_computes_large_shard_signatures_without_full_shingle_hash_table(monkeypatch):
    texts = [generate_text(seed, 500) for seed in range(20)] * 70
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    original_first_occurrence = shingles.first_occurrence
    input_sizes = []

    def spy_first_occurrence(values):
        input_sizes.append(len(values))
        return original_first_occurrence(values)

    monkeypatch.setattr(shingles, "first_occurrence", spy_first_occurrence)
    shard_shingles = shingles._build_shingle_sets(docs, 5)[1]
    counts = shingles._merge_counts(
        build_records(shingles._COUNT_DTYPE, shard_shingles, 0, 1)
    )
    signatures = shingles._compute_signatures(docs, counts, 5, Fraction(4, 5), 3)

    tokenized_docs = [text.lower().split() for text in texts[:20]]
    expected_sizes = [
        len({tuple(words[start : start + 5]) for start in range(len(words) - 4)})
        for words in tokenized_docs
    ]
    assert (
        signatures["size"].to_pylist()
        == signatures["n_shared"].to_pylist()
        == expected_sizes * 70
    )
    assert sorted(Counter(signatures["digest"].to_pylist()).values()) == [70] * 20
    assert max(input_sizes) < len(shard_shingles) / 3
