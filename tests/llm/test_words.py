"""Tests for the batch helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm.arrays import first_occurrence, iter_text_slices
from slotwise.llm.blocks import (
    RadixPartitioner,
    pack_blocks,
    build_records,
    unpack_blocks,
)
from slotwise.llm.words import EncodedWords, count_words
from tests.llm import brute_force

TEXTS = st.lists(st.text("ab é\n\t\u00a0\x1c", max_size=25), max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_window_fingerprints_match_iff_words_match(texts, width):
    words = EncodedWords(pa.array(["sliced away", *texts])[1:])
    fingerprints = words.fingerprints(
        *words.windows(width, keep_short=True), width
    ).tolist()
    tokenized_docs = [
        doc_words for doc_words in map(brute_force.words, texts) if doc_words
    ]
    windows = [
        window
        for doc_words in tokenized_docs
        for window in brute_force.windows(doc_words, min(width, len(doc_words)))
    ]
    assert (
        len(set(zip(fingerprints, windows, strict=True)))
        == len(set(windows))
        == len(set(fingerprints))
    )


@given(TEXTS)
@settings(deadline=None)
def test_slices_cover_all_texts_and_word_counts_match_brute_force(texts):
    column = pa.array(texts, pa.string())
    assert [
        text for rows in iter_text_slices(column, 10) for text in texts[rows]
    ] == texts
    assert count_words(column).to_pylist() == [
        len(brute_force.words(text)) for text in texts
    ]


@given(st.lists(st.integers(0, 300)))
@settings(deadline=None)
def test_blocks_round_trip_records_by_key(values):
    dtype = np.dtype([("value", "<i8"), ("is_odd", "?")])
    column = np.array(values, np.int64)
    blocks = pack_blocks(build_records(dtype, column, column % 2), column // 7)
    actual = {
        key: unpack_blocks(blocks.slice(row, 1), dtype).tolist()
        for row, key in enumerate(blocks["key"].to_pylist())
    }
    assert actual == {
        v // 7: [(other, other % 2) for other in values if other // 7 == v // 7]
        for v in values
    }
    assert first_occurrence(column).tolist() == [
        values.index(value) for value in values
    ]


def test_radix_partitioner_groups_records_by_key_across_multiple_shuffles(spark):
    dtype = np.dtype([("value", "<u8")])
    partitioner = RadixPartitioner(
        dtype, lambda records: records["value"] % 50, keys=50, fan_out=4
    )
    shuffle_blocks = partitioner.post(build_records(dtype, np.arange(1000)))
    assert len(shuffle_blocks) == 4
    groups_df = partitioner.gather(spark.createDataFrame(shuffle_blocks)).applyInArrow(
        lambda blocks: pa.table(
            {"values": [sorted(unpack_blocks(blocks, dtype)["value"].tolist())]}
        ),
        "values array<long>",
    )
    assert sorted(row[0] for row in groups_df.collect()) == [
        list(range(key, 1000, 50)) for key in range(50)
    ]
