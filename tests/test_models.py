"""Test the model fitting helpers against brute-force references and expected sampling statistics."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.forecasting.bootstrap import (
    ForestSettings,
    compute_bootstrap_totals,
    sum_draws_by_group,
)
from slotwise.forecasting.features import CALENDAR_FEATURES
from slotwise.forecasting.linear import solve_least_squares
from slotwise.forecasting.trees import TrainingSamples, predict, compute_error_reduction
from tests.brute_force import predict_least_squares, predict_regression_tree

FEATURES = list(CALENDAR_FEATURES)
property_test_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(st.integers(0, 10**6), st.integers(1, 40))
def test_trees_fit_on_aggregates_match_row_level_fit(seed, size):
    rng = np.random.default_rng(seed)
    feature_grid = np.array(
        [(a, b, c) for a in (0, 1, 2, 6) for b in (9, 10, 13, 14, 99) for c in (0, 1)]
    )
    samples = [
        (rng.integers(len(feature_grid), size=size), rng.normal(size=size))
        for _ in range(2)
    ]
    weights = np.array(
        [np.bincount(indices, minlength=len(feature_grid)) for indices, _ in samples],
        dtype=float,
    )
    label_sums = np.array(
        [np.bincount(indices, labels, len(feature_grid)) for indices, labels in samples]
    )
    training_samples = TrainingSamples(
        feature_grid, weights, label_sums, preference=np.array([[3, 2, 1]] * 2)
    )
    predictions = predict(training_samples, np.arange(len(feature_grid)))
    error_reduction = compute_error_reduction(training_samples)
    assert (predict(training_samples, np.array([7, 3])) == predictions[:, [7, 3]]).all()
    for tree, (indices, labels) in enumerate(samples):
        assert predictions[tree] == pytest.approx(
            [
                predict_regression_tree(feature_grid[indices], labels, point)
                for point in feature_grid
            ]
        )
        assert error_reduction[tree].sum() == pytest.approx(
            ((predictions[tree, indices] - labels.mean()) ** 2).sum()
        )


@property_test_settings
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([1, 10**11]))
def test_least_squares_on_aggregates_matches_row_level_fit_even_if_singular(
    seed, size, copies
):
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame(
        {
            "a": rng.choice([0, 5, 6], size + 5),
            "b": rng.choice([11, 99], size + 5),
            "c": 1,
        }
    )
    rows = rows.assign(
        d=(rows["a"] >= 5).astype(int), revenue=rng.integers(1, 5000, size + 5)
    )
    train = rows[:size]
    x = np.column_stack([np.ones(size, dtype=int), train[list("abcd")]])
    sufficient_stats = (x.T @ x)[np.triu_indices(5)] * copies, x.T @ train[
        "revenue"
    ].to_numpy(float) * copies
    intercept, *slopes = solve_least_squares(
        *[stat[None] for stat in sufficient_stats]
    )[0]
    expected = predict_least_squares(train, rows, "abcd").to_numpy()
    assert (rows[list("abcd")] @ slopes + intercept).to_numpy() == pytest.approx(
        expected, abs=1e-5
    )


def test_bootstrap_samples_rows_with_equal_features_independently_regardless_of_grouping(
    spark,
):
    df = spark.range(5000, numPartitions=4).selectExpr(
        "id AS entry_id", "id", "12 AS hour", "id % 2 AS revenue"
    )

    def compute_draw_sums(*keys):
        totals = compute_bootstrap_totals(
            df, ["hour"], keys, ForestSettings(trees=402, seed=7)
        ).toArrow()
        return sum_draws_by_group(
            totals, np.arange(len(totals)), len(totals), range(402), 7
        )

    (pooled,), per_row = compute_draw_sums(), compute_draw_sums("id")
    assert (per_row.sum(axis=0) == pooled).all()
    draw_counts = per_row[:, :, 0]
    assert len(np.unique(draw_counts, axis=0)) == 5000
    assert np.bincount(draw_counts.ravel())[:4] / draw_counts.size == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6], abs=0.002
    )
    assert pooled[:, 0].var() == pytest.approx(5000, rel=0.25)
