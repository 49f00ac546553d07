"""Tests for sequence packing, using an exact round trip from packed pieces to each document's token IDs."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from slotwise.llm import packing, queries
from slotwise.llm.encoding import Encoder
from slotwise.llm.packing import Bm25Index, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    row_multiset,
)

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def word_bpe():
    return queries.get_tokenizer_path("word_bpe_49k.json")


def encode_texts(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    path = queries.get_tokenizer_path(name)
    parts = [
        *"aB sT.,!?'\"-<|7\n\u00a0\u0301\u030cJÉßÿİΣ×😀\x1c",
        " ",
        "'s",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [f"a{chr(code)} {chr(code)}B! {chr(code)}" for code in range(1, 300)]
    encoder = Encoder(Path(path).read_text(encoding="utf-8"), np.dtype(np.uint16))
    for batch in (texts, texts[:50], ["", " "]):
        encoded = encoder.encode(pa.array(batch)).to_pylist()
        assert [
            np.frombuffer(ids, np.uint16).tolist() for ids in encoded
        ] == encode_texts(path, batch)


@pytest.mark.parametrize(
    "count, terms, longest", [(25, 40, 30), (60, 2000, 300), (60, 40_000, 5), (4, 1, 1)]
)
def test_index_scores_match_bm25_formula(count, terms, longest):
    rng = random.Random(1)
    documents = [
        rng.choices(range(terms), k=rng.randint(1, longest)) for _ in range(count)
    ]
    mean_length = sum(map(len, documents)) / len(documents)

    def bm25_weight(term, document):
        doc_freq = sum(term in other for other in documents)
        term_freq = document.count(term)
        idf = math.log(1 + (len(documents) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(document) / mean_length))
        )

    expected = [
        sum(bm25_weight(term, document) for term in set(documents[3]))
        for document in documents
    ]
    assert Bm25Index(list(map(np.array, documents))).scores(3) == pytest.approx(
        expected, rel=1e-5
    )


def test_edge_case_rows_round_trip_and_only_final_windows_are_partial(spark, word_bpe):
    rows = [(10 + seed, generate_text(seed, seed * 3)) for seed in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    rows += [
        rows[9],
        rows[9],
        (19, "same id"),
        (None, "no id"),
        (None, "none either"),
        (99, generate_text(99, 20_000)),
    ]
    docs_df = create_docs_df(spark, rows)
    options = {"window": 256, "shard_bytes": 90_000}
    packed_df = pack_documents(docs_df, word_bpe, EOS_TOKEN_ID, **options)
    pieces = packed_df.collect()

    documents = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = documents[piece.doc_id, piece.doc_tokens, piece["copy"]]
        assert (piece.start, 4 * piece.length) == (len(ids), len(piece.ids))
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    expected = zip(rows, encode_texts(word_bpe, [text for _, text in rows]))
    assert Counter((*key[:2], *ids) for key, ids in documents.items()) == Counter(
        (doc_id, len(ids) + 1, *ids, EOS_TOKEN_ID) for (doc_id, _), ids in expected
    )
    lengths = sequence_lengths(pieces)
    assert (
        max(lengths.values()) == 256
        and sum(length < 256 for length in lengths.values()) <= 3
    )
    assert {
        row.sequence_id: len(row.ids) // 4
        for row in assemble_sequences(packed_df).collect()
    } == lengths
    assert row_multiset(
        pack_documents(docs_df.repartition(5), word_bpe, EOS_TOKEN_ID, **options)
    ) == Counter(map(tuple, pieces))


def test_windows_group_documents_by_topic_and_separate_duplicates(spark, word_bpe):
    topics = [
        "cat dog horse sheep goat",
        "red green blue pink brown",
        "piano flute drum harp horn",
    ]
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3].split(), k=15)))
        for doc_id in range(48)
    ]
    sequences = assemble_sequences(
        pack_documents(
            create_docs_df(spark, rows * 2), word_bpe, EOS_TOKEN_ID, window=64
        )
    ).collect()
    assert len(sequences) == 24
    assert (
        sum(len({doc_id % 3 for doc_id in row.doc_ids}) == 1 for row in sequences) >= 20
    )
    assert sum(len(set(row.doc_ids)) == 4 for row in sequences) >= 23


def test_packs_related_documents_together_across_shards(spark, word_bpe):
    words = "cat dog horse sheep goat red green blue pink brown piano flute drum harp horn rain".split()
    rows = [(doc_id, " ".join([words[doc_id % 16]] * 15)) for doc_id in range(32)]
    packed_df = pack_documents(
        create_docs_df(spark, rows), word_bpe, EOS_TOKEN_ID, window=32, shard_bytes=600
    )
    pairs = sorted(
        sorted(row.doc_ids) for row in assemble_sequences(packed_df).collect()
    )
    assert pairs == [[doc_id, doc_id + 16] for doc_id in range(16)]


def test_selects_top_scoring_unplaced_documents_despite_truncated_rankings(
    spark, word_bpe, monkeypatch
):
    texts = [generate_text(seed, 10 + seed % 17) for seed in range(40)]
    index = Bm25Index(
        [np.array([*ids, EOS_TOKEN_ID]) for ids in encode_texts(word_bpe, texts)]
    )
    original_place = packing.PackingLayout._place
    placed = set()

    def check_and_place(layout, members, is_last):
        scores = index.scores(members[0])
        unplaced = np.setdiff1d(np.flatnonzero(layout._is_free), members[:1])
        assert scores[members[1:]] == pytest.approx(
            np.sort(scores[unplaced])[::-1][: len(members) - 1], rel=1e-5
        )
        placed.update(members)
        original_place(layout, members, is_last)

    monkeypatch.setattr(packing.PackingLayout, "_place", check_and_place)
    monkeypatch.setattr(packing, "_HITS_PER_SEED", 3)
    pack_documents(
        create_docs_df(spark, enumerate(texts)),
        word_bpe,
        EOS_TOKEN_ID,
        window=256,
        shard_bytes=2000,
    )
    assert placed == set(range(40))


def test_fills_windows_when_duplicates_exceed_hit_limit(spark, word_bpe, monkeypatch):
    monkeypatch.setattr(packing, "_HITS_PER_SEED", 8)
    pieces = pack_documents(
        create_docs_df(spark, [(None, "cat dog")] * 20),
        word_bpe,
        EOS_TOKEN_ID,
        window=8,
        shard_bytes=70,
    ).collect()
    assert sorted(sequence_lengths(pieces).values()) == [4] + [8] * 7
    assert {piece["copy"] for piece in pieces} == set(range(20))


def test_empty_table(spark, word_bpe):
    assert (
        pack_documents(create_docs_df(spark, []), word_bpe, EOS_TOKEN_ID).collect()
        == []
    )


def test_query_checksums_match_reference_token_ids(spark, small_dir, word_bpe):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*ids, EOS_TOKEN_ID], "<u4")
        for doc_id, ids in zip(texts, encode_texts(word_bpe, texts.values()))
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sorted(sequence_lengths(pieces).values()) == [total_tokens % 4096] + [
        4096
    ] * (total_tokens // 4096)
