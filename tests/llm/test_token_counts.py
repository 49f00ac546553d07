"""Tests for unigram token counts against exhaustive segmentation and the tokenizers library's Viterbi search."""

from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from slotwise.llm import queries, token_counts
from slotwise.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    row_multiset,
)

SCORES = {
    "▁": -2.0,
    "a": -3.0,
    "b": -3.5,
    "ab": -4.25,
    "ba": -6.5,
    "▁a": -4.0,
    "abab": -8.5,
    "bé": -7.0,
}
MODEL = UnigramModel(SCORES, byte_fallback=True)


def enumerate_segmentations(text):
    """Yield (score, piece lengths in reverse order, token count) for every segmentation of the text."""
    if not text:
        yield 0.0, (), 0
    for length in range(1, len(text) + 1):
        piece = text[-length:]
        if piece in SCORES or length == 1:
            score, n_tokens = (
                (SCORES[piece], 1) if piece in SCORES else (-18.5, len(piece.encode()))
            )
            for prefix_score, prefix_lengths, prefix_count in enumerate_segmentations(
                text[:-length]
            ):
                yield prefix_score + score, (
                    length,
                    *prefix_lengths,
                ), prefix_count + n_tokens


@given(st.lists(st.text("abé▁", max_size=8)), st.sampled_from([3, 1000]))
@settings(deadline=None)
def test_trie_finds_best_segmentation_regardless_of_cached_prefixes(
    pretokens, max_nodes
):
    trie = PrefixTrie(MODEL, max_nodes)
    for pretoken in pretokens:
        score, _, count = max(enumerate_segmentations(pretoken))
        assert trie.insert(pretoken) == (count, score)


@given(
    st.lists(st.text("ab😀\0", max_size=6)),
    st.sampled_from([3, 1000]),
    st.sampled_from([list, sorted]),
)
@settings(deadline=None)
def test_insert_all_finds_best_segmentations_in_any_order(
    pretokens, max_nodes, order_fn
):
    pretokens = order_fn(pretokens)
    expected = [
        (count, score)
        for score, _, count in (
            max(enumerate_segmentations(pretoken)) for pretoken in pretokens
        )
    ]
    assert list(PrefixTrie(MODEL, max_nodes).insert_all(pretokens)) == expected


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(MODEL, 1000)
    for pretoken in ("abab", "abba", "ab", "abab"):
        trie.insert(pretoken)
    assert len(trie) == len({"", "a", "ab", "aba", "abab", "abb", "abba"})


def test_large_batch_is_processed_in_multiple_slices():
    batch = pa.record_batch({"doc_id": range(8), "text": ["abab " * 400_000, ""] * 4})
    output_batches = list(token_counts._count([batch], PrefixTrie(MODEL, 1000)))
    assert len(output_batches) > 1
    assert (
        pa.Table.from_batches(output_batches)["n_tokens"].to_pylist()
        == [800_001, 0] * 4
    )


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " a  b "),
        (9, generate_text(1, 50)),
        (9, generate_text(1, 50)),
    ]
    expected = Counter(
        (
            (
                doc_id,
                text.count(" ") + 1,
                *PrefixTrie(MODEL, 0).insert(f" {text}".replace(" ", "▁")),
            )
            if text
            else (doc_id, 0, 0, 0.0)
        )
        for doc_id, text in rows
    )
    assert (
        row_multiset(count_tokens(create_docs_df(spark, rows), MODEL, max_nodes=20))
        == expected
    )
    assert count_tokens(create_docs_df(spark, []), MODEL).collect() == []


def test_query_matches_reference_unigram_tokenizer_and_approximates_bpe(
    spark, small_dir
):
    path = queries.get_tokenizer_path("piece_bpe_32k.model")
    scores = UnigramModel.from_sentencepiece(path).scores
    fallback_pieces = [
        (piece, min(scores.values()))
        for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    reference_model = Unigram(fallback_pieces + list(scores.items()), 0, True)
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = dict(
        queries.unigram_token_counts(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == {
        i: sum(len(reference_model.tokenize(f"▁{word}")) for word in text.split(" "))
        for i, text in texts.items()
    }
    bpe_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        list(texts.values())
    )
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_ids)), rel=0.1)
