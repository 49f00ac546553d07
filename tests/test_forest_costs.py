"""Test per-store forest optimizations. There are many such forests, so shuffle and training costs must stay low."""

import numpy as np

from slotwise.forecasting.bootstrap import compute_bootstrap_totals, sum_draws_by_group
from slotwise.forecasting.trees import TrainingSamples, predict, predict_forests


def test_per_store_bootstrap_leaves_rare_combinations_unaggregated_and_matches_pooled_draws(
    spark,
):
    df = spark.range(200, numPartitions=3).selectExpr(
        "id AS entry_id",
        "1L AS store_id",
        "int(least(id DIV 5, 10)) AS hour",
        "id * 3 AS revenue",
    )
    per_store, pooled = (
        compute_bootstrap_totals(df, ["hour"], keys).toArrow()
        for keys in (["store_id"], [])
    )
    assert sorted(per_store["rows"].to_pylist()) == [1] * 50 + [150]
    assert per_store["draws"].null_count == 0
    draw_sums = [
        sum_draws_by_group(totals, totals["hour"].to_numpy(), 11, range(100), 42)
        for totals in (per_store, pooled)
    ]
    assert np.array_equal(*draw_sums)


def test_batched_forest_predictions_match_individual_predictions():
    rng = np.random.default_rng(0)
    feature_grid = np.array(
        [(day, hour, day > 4, 0) for day in range(7) for hour in (9, 10, 12, 17, 18)]
    )
    forests = []
    for weeks in range(1, 5):
        weights = rng.poisson(weeks, (20, len(feature_grid))).astype(float)
        samples = TrainingSamples(
            feature_grid,
            weights,
            weights * rng.integers(1, 9, weights.shape),
            rng.random((20, 4)),
        )
        forests.append((samples, rng.permutation(len(feature_grid))[: 7 * weeks]))
    for forest, batched_predictions in zip(
        forests, predict_forests(forests), strict=True
    ):
        assert np.array_equal(batched_predictions, predict(*forest))
