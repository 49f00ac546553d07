"""Test LSH forest recall against brute-force nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from slotwise.llm import queries
from slotwise.llm.neighbours import (
    LshForestSettings,
    LshForest,
    find_nearest_neighbours,
)
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df

SCHEMA = "vec_id long, embedding array<double>"


def collect_ranked_neighbours(df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def assert_good_recall(actual, ids, vectors, query_ids, k):
    expected = brute_force.exact_top_k_neighbours(ids, vectors, query_ids, k)
    vectors_by_id = dict(zip(ids, vectors))
    assert actual.keys() == expected.keys()
    for query_id, neighbours in actual.items():
        assert len(neighbours) == k and neighbours == sorted(
            neighbours, key=lambda pair: (-pair[1], pair[0])
        )
        assert dict(neighbours) == pytest.approx(
            {
                i: np.dot(vectors_by_id[i], vectors_by_id[query_id])
                for i, _ in neighbours
            }
        )
    assert sum(
        len(dict(actual[i]).keys() & dict(expected[i]).keys()) for i in expected
    ) >= 0.93 * k * len(expected)


@pytest.mark.parametrize("shard_rows, spread", [(10_000, 0), (700, 0), (10_000, 1)])
def test_recall_with_equal_and_varying_vector_norms(spark, shard_rows, spread):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2000, 32))
    vectors *= np.exp(spread * rng.standard_normal((2000, 1))) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    df = create_docs_df(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = LshForestSettings(shard_rows=shard_rows, block_rows=40)
    actual = collect_ranked_neighbours(
        find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, settings)
    )
    assert_good_recall(actual, range(2000), vectors, range(0, 2000, 20), 10)


def test_search_scores_few_candidates_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 30, axis=0
    ) + 0.2 * rng.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = LshForest(vectors, trees=32, seed=0)
    scored_candidates = []
    monkeypatch.setattr(
        np,
        "einsum",
        lambda _, candidates, query: scored_candidates.extend(candidates)
        or candidates @ query,
    )
    rows, _ = forest.search(
        vectors[0], forest.query_keys(vectors[:1])[0], np.arange(3000) == 0, 10, 0.95
    )
    assert set(rows) < set(range(1, 30))
    assert len(scored_candidates) < 150


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    df = create_docs_df(
        spark, [*rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])], SCHEMA
    )
    assert collect_ranked_neighbours(
        find_nearest_neighbours(df, df, 5, LshForestSettings(shard_rows=5))
    ) == {
        1: [(3, 2.0), (4, 2.0), (2, -1.0)],
        2: [(1, -1.0), (3, -2.0), (4, -2.0)],
        3: [(4, 29.0), (1, 2.0), (2, -2.0)],
        4: [(3, 29.0), (1, 2.0), (2, -2.0)],
    }


def test_identical_vectors_break_ties_by_smallest_id(spark):
    df = create_docs_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)], SCHEMA
    )
    actual = collect_ranked_neighbours(
        find_nearest_neighbours(
            df, df.filter("vec_id in (1, 500)"), 3, LshForestSettings(shard_rows=200)
        )
    )
    assert {
        query_id: list(dict(neighbours)) for query_id, neighbours in actual.items()
    } == {1: [0, 2, 3], 500: [0, 1, 2]}


def test_empty_tables(spark):
    empty_df = create_docs_df(spark, [], SCHEMA)
    single_row_df = create_docs_df(spark, [(1, [1.0])], SCHEMA)
    assert not any(
        find_nearest_neighbours(*inputs).collect()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_embedding_neighbours_query_recall(spark, season_dir):
    ids, vectors = zip(
        *queries.read_table(spark, season_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = collect_ranked_neighbours(queries.embedding_neighbours(spark, season_dir))
    assert_good_recall(
        actual, ids, vectors, [vec_id for vec_id in ids if vec_id % 20 == 0], 20
    )
