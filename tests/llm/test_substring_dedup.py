"""Tests for substring deduplication against a brute-force dictionary of all windows."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from slotwise.llm import queries, substring_dedup
from slotwise.llm.queries_sql import REPEATED_PASSAGES_SQL
from slotwise.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(
        create_docs_df(spark, rows), window, **options
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, *brute_force.words(r.text)) for r in result
    )
    expected = brute_force.remove_duplicate_spans(rows, window)
    assert actual == Counter(
        (doc_id, n_words, n_words - len(retained), *retained)
        for doc_id, n_words, retained in expected
    )


def test_removes_duplicate_passages_and_keeps_them_in_first_document(spark):
    passage = generate_text(1, 150)
    original = generate_text(2, 400)
    rows = [
        (
            10 + seed,
            f"{generate_text(100 + seed, seed * 7)}\n{passage}  {generate_text(200 + seed, 30)}",
        )
        for seed in range(12)
    ]
    rows += [
        (5, original),
        (3, original),
        (7, replace_random_words(original, 1, 9)),
        (8, " ".join(passage.split()[70:83])),
    ]
    rows += [
        (30, f"{passage} {passage}"),
        (31, " ".join(passage.split()[:12])),
        (32, passage.upper()),
    ]
    assert_matches_brute_force(spark, rows, 13, bucket_bytes=4000, shard_bytes=3000)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_small_vocabulary_with_overlapping_repeated_windows(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(["a", "aa", "é"], [6, 2, 1], k=rng.randrange(150))))
        for i in range(-20, 40)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_bytes=2000, shard_bytes=1000)


def test_edge_case_rows_and_duplicate_exceeding_automaton_size_limit(spark):
    shared_text = generate_text(1, 40)
    long_text = generate_text(2, 140_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, shared_text),
        (20, shared_text),
        (20, shared_text),
        (21, shared_text),
        (21, generate_text(3, 20)),
    ]
    assert_matches_brute_force(
        spark, [*rows, (22, generate_text(3, 20)), (30, long_text), (31, long_text)], 13
    )


def test_preserves_whitespace_and_reports_removed_word_spans(spark):
    rows = remove_repeated_passages(
        create_docs_df(spark, [(1, " a b\tc "), (2, "x\n\ny a\nb c z\n")]), 3
    ).collect()
    assert {row.doc_id: (row.text, row.removed) for row in rows} == {
        1: (" a b\tc ", []),
        2: ("x\n\ny z\n", [(2, 5)]),
    }


def test_passage_shared_by_all_documents_does_not_cause_bucket_skew():
    batches = [
        pa.record_batch({"doc_id": range(start, start + 50), "text": ["a b c"] * 50})
        for start in range(0, 2000, 50)
    ]
    posting_counts = Counter(
        fingerprint
        for batch in batches
        for fingerprint in substring_dedup._build_window_postings(batch, 3)[
            "fingerprint"
        ]
    )
    assert max(posting_counts.values()) == 50


def test_empty_table(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, small_dir), small_dir, REPEATED_PASSAGES_SQL
    )
