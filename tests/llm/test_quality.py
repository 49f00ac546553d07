"""Tests for quality filtering: base counts against brute force, and verdicts against synthetic junk and labels."""

import random
from collections import Counter

import numpy as np
import pytest

from slotwise.llm import queries
from slotwise.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    row_multiset,
)

SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_DOCS = [
    (seed, generate_text(seed, 50 + seed * 9, lang), lang)
    for seed, lang in enumerate(["en", "de"] * 30)
]


def test_base_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b#", "<é>", " ", " ", "\n", "\r\n", "\t"], k=n * 9))
        for n in range(60)
    ]
    half_repeated = " ".join(["a b c d e"] * 5 + [f"w{n}" for n in range(25)])
    texts += [
        *EDGE_CASE_TEXTS,
        half_repeated,
        f"e {half_repeated}",
        generate_text(1, 49),
        generate_text(1, 200_000),
    ]
    rows = [
        (doc_id, text, rng.choice(["en", None])) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, generate_text(2, 60), "en")]
    expected = Counter(
        (doc_id, *brute_force.base_counts(text)) for doc_id, text, _ in rows
    )
    assert (
        row_multiset(
            evaluate_quality(create_docs_df(spark, rows, SCHEMA)),
            "doc_id",
            *BASE_COLUMNS,
        )
        == expected
    )


def test_filter_drops_low_quality_documents_and_preserves_schema(spark):
    words = generate_text(99, 300).split()
    # Synthetic texts, deliberately corrupted for this test.
    junk_texts = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(
            word for word in words if word.lower().strip(".") not in COMMON_WORDS["en"]
        ),
        " ".join(str(n * 7919) for n in range(300)),
        generate_text(98, 300, "de"),
        "again and " * 100,
    ]
    clean_rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (None, generate_text(97, 80), "en"),
        (70, generate_text(96, 80), None),
        (71, generate_text(95, 80), "rare"),
    ]
    junk_rows = [(100 + n, text, "en") for n, text in enumerate(junk_texts)] + [
        (200, junk_texts[1], None),
        (201, None, None),
    ]
    docs_df = create_docs_df(spark, clean_rows + junk_rows, SCHEMA)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert row_multiset(filtered_df, "doc_id", "text", "lang") == Counter(clean_rows)


def test_references_tolerate_one_third_junk_and_generalize_to_unseen_documents(spark):
    # Synthetic texts, deliberately corrupted for this test.
    uppercase_rows = [
        (100 + seed, generate_text(seed, 300).upper(), "en") for seed in range(15)
    ]
    references = fit_references(
        create_docs_df(spark, CLEAN_DOCS + uppercase_rows, SCHEMA)
    )
    assert {row.lang: row.words[0] for row in references.languages.collect()} == {
        "en": "the",
        "de": "der",
    }
    unseen_df = create_docs_df(
        spark,
        [(1, generate_text(500, 90), "en"), (2, generate_text(501, 90).upper(), "en")],
        SCHEMA,
    )
    assert row_multiset(
        evaluate_quality(unseen_df, references=references), "doc_id", "kept"
    ) == Counter([(1, True), (2, False)])


def test_dominant_duplicate_cluster_does_not_become_language_reference(spark):
    # Synthetic text, deliberately corrupted for this test.
    spam = " ".join(f"OFFER{n % 40} CODE{n}" for n in range(100))
    duplicates = [
        (100 + seed, replace_random_words(spam, seed, seed % 2), "de")
        for seed in range(200)
    ]
    filtered_df = filter_by_quality(
        create_docs_df(spark, CLEAN_DOCS + duplicates, SCHEMA)
    )
    assert row_multiset(filtered_df, "doc_id", "text", "lang") == Counter(CLEAN_DOCS)


def test_falls_back_to_base_rules_when_corpus_is_too_small_for_references(spark):
    verdicts_df = evaluate_quality(
        create_docs_df(spark, [CLEAN_DOCS[0], (1, "short", "en")], SCHEMA)
    )
    assert row_multiset(verdicts_df, "doc_id", "kept", "class_distance") == Counter(
        [(0, True, None), (1, False, None)]
    )


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_empty_table(spark):
    assert evaluate_quality(create_docs_df(spark, [], SCHEMA)).collect() == []


def test_query_agrees_with_held_out_labels(spark, season_dir):
    labels_df = queries.read_table(spark, season_dir, "labels")
    labelled_df = queries.quality_verdicts(spark, season_dir).join(labels_df, "doc_id")
    confusion_matrix = row_multiset(
        labelled_df.filter("n_words >= 50"), "quality", "kept"
    )
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
