"""Test the Jaccard similarity join and connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from slotwise.llm import jaccard_join, queries
from slotwise.llm.components import connected_components
from slotwise.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from slotwise.llm.queries_sql import NEAR_DUPLICATES_SQL
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    row_multiset,
)
from tests.support import assert_matches_sql, create_df, settings


def generate_near_duplicate_docs():
    """Generate near-duplicates on both sides of the threshold, plus a chain of edits with dissimilar endpoints."""
    texts = [
        replace_random_words(generate_text(base_seed, 120), seed, seed % 5)
        for base_seed in range(4)
        for seed in range(15)
    ]
    texts.append(generate_text(9, 120))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], 100 + seed, 2))
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One  TWO",
        "É",
        "é",
        generate_text(0, 120).upper(),
        generate_text(7, 30_000),
    ]
    texts.append(replace_random_words(texts[-1], 1, 50))
    return list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))


def generate_high_overlap_docs():
    """Generate small-vocabulary documents, so nearly all pairs are candidates and many are exactly at the threshold."""
    rng = random.Random(1)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 9))))
        for doc_id in range(250)
    ]


CASES = [
    (generate_near_duplicate_docs(), SimilarityConfig(shard_bytes=100_000)),
    (
        generate_high_overlap_docs(),
        SimilarityConfig(
            width=1, threshold=0.75, orders=4, shard_bytes=1000, holders_per_key=10
        ),
    ),
]


@pytest.mark.parametrize("rows, similarity", CASES)
def test_groups_match_brute_force_connected_components(spark, rows, similarity):
    shingle_sets = {
        doc_id: brute_force.shingle_set(text, similarity.width) for doc_id, text in rows
    }
    roots = brute_force.components(
        shingle_sets, brute_force.links(shingle_sets, similarity.threshold)
    )
    assert 5 < len(set(roots.values())) < len(rows) - 20
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    )
    assert (
        row_multiset(
            find_near_duplicate_groups(create_docs_df(spark, rows), similarity)
        )
        == expected
    )


@pytest.mark.parametrize("rows, similarity", CASES)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows, similarity):
    shingle_sets = {
        doc_id: brute_force.shingle_set(text, similarity.width) for doc_id, text in rows
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    expected = brute_force.links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()},
        similarity.threshold,
    )
    similar_pairs, duplicates = find_similar_pairs(
        create_docs_df(spark, rows), similarity
    )
    assert row_multiset(similar_pairs) == Counter(
        (*pair, float(value)) for pair, value in expected.items()
    )
    assert row_multiset(duplicates) == Counter(
        (i, canonical_ids[shingles])
        for i, shingles in shingle_sets.items()
        if shingles and canonical_ids[shingles] != i
    )


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark):
    rows = [
        (doc_id, replace_random_words(generate_text(1, 300), doc_id, 2))
        for doc_id in range(600)
    ]
    with jaccard_join._build_prefix_index(
        create_docs_df(spark, rows), SimilarityConfig()
    ) as index:
        candidates = index.leader_candidates()
        roots = connected_components(
            index.verify(candidates).select("left_id", "right_id")
        )
        assert candidates.count() < 5 * len(rows)
        assert row_multiset(roots, "root") == {(0,): len(rows) - 1}
        assert index.candidates(roots).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = create_docs_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(rows[2:])


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (5000, 5000),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = row_multiset(
            connected_components(create_df(spark, edges, "a long, b long"))
        )
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, small_dir), small_dir, NEAR_DUPLICATES_SQL
    )
