"""Test that packing sends small text batches to its workers and that the workers release unused memory."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from slotwise.llm import memory, packing, queries
from slotwise.llm.blocks import build_records
from slotwise.llm.windows import PIECE_DTYPE
from slotwise.sources.scratch import materialize
from tests.llm.corpora import create_docs_df, generate_text


def get_anon_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_tokenizer_receives_small_batches_and_session_conf_is_restored(
    spark, monkeypatch
):
    text = generate_text(0, 20_000)
    original_encode = packing._encode
    n_docs = (6 << 20) // len(text)
    max_batch_bytes = (4 << 20) + 2 * len(text)

    def encode_with_size_check(definition, dtype, end_id, batches):
        for batch in batches:
            if batch.nbytes > max_batch_bytes:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from original_encode(definition, dtype, end_id, [batch])

    monkeypatch.setattr(packing, "_encode", encode_with_size_check)
    docs = create_docs_df(spark, [(doc_id, text) for doc_id in range(n_docs)]).coalesce(
        1
    )
    original_conf = list(map(spark.conf.get, memory._SMALL_BATCH_CONF))
    pieces = packing.pack_documents(
        docs, queries.get_tokenizer_path("word_bpe_49k.json"), 2
    )
    assert list(map(spark.conf.get, memory._SMALL_BATCH_CONF)) == original_conf
    assert pieces.filter("start = 0").count() == n_docs


def test_fragmented_memory_is_released_after_step():
    live_values, peaks_mb = [], []

    def fragment_heap(batches):
        values = [b"x" * 50_000 for _ in range(2000)]
        live_values.extend(values[49::50])
        peaks_mb.append(get_anon_rss_mb())
        yield from batches

    assert list(memory.with_memory_release(fragment_heap)([1, 2])) == [1, 2]
    assert get_anon_rss_mb() < peaks_mb[0] - 70


def test_memory_freed_by_earlier_tasks_is_released_before_step():
    values = [b"x" * 50_000 for _ in range(2000)]
    peak_mb = get_anon_rss_mb()
    values[:] = values[49::50]
    assert (
        next(memory.with_memory_release(lambda batches: [get_anon_rss_mb()])([]))
        < peak_mb - 70
    )


def test_splitting_shard_holds_only_one_extra_copy_of_token_ids():
    token_ids = np.random.default_rng(0).integers(
        2**16, size=(200, 5000), dtype=np.uint16
    )
    docs = pa.table(
        {
            "shard": [0] * 200,
            "doc_id": range(200),
            "ids": [doc_tokens.tobytes() for doc_tokens in token_ids],
        }
    )
    shard = packing._build_shard_row(docs, token_ids.dtype)
    pieces = build_records(PIECE_DTYPE, np.arange(200)[::-1], 0, 5000, 0, 0)
    tracemalloc.start()
    try:
        result = packing._split_shard_into_pieces(shard, pieces, token_ids.dtype)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * 4 * token_ids.size
    assert result["ids"].to_pylist() == [
        doc_tokens.astype("<u4").tobytes() for doc_tokens in token_ids[::-1]
    ]


def test_seeds_with_long_rankings_are_merged_in_smaller_groups():
    expected_hits = np.arange(1, 1001) * 32
    group_starts = packing._find_group_starts(expected_hits)
    assert (
        np.bincount(group_starts, expected_hits).max()
        <= packing._HITS_PER_GROUP + expected_hits.max()
    )
    assert set(np.arange(1000) - group_starts) <= set(range(packing._SEEDS_PER_GROUP))


def test_small_batches_avoids_large_native_parquet_buffers_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    with memory.small_batches(spark):
        assert spark.conf.get("parquet.hadoop.vectored.io.enabled") == "false"
        assert all(
            ".zstd." in path
            for path in materialize(spark.range(1), "numbers").inputFiles()
        )
    assert spark.conf.getAll == original_conf
