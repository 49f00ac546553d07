"""Random forests (Breiman, 2001) for any number of weeks, segments or stores at once.

Trees are fitted on ``compute_bootstrap_totals`` output: at most 2,800 feature combinations per forest and week,
regardless of data size. Per-store forests are numerous, so each runs in one task. Other forests span several tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.forecasting.bootstrap import (
    TOTAL_COLUMNS,
    ForestSettings,
    empty_draws,
    sum_draws_by_group,
)
from slotwise.forecasting.trees import (
    TrainingSamples,
    predict_forests,
    compute_error_reduction,
)
from slotwise.operators.skew import repartition_and_group

_TREES_PER_TASK = 20

# A key's forests are fitted in batches of up to this many trees x feature combinations, to bound task memory.
_MAX_TREE_CELLS_PER_BATCH = 100_000


def fit_predict_forest(
    totals: DataFrame,
    to_predict: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit one forest per key on its bootstrap totals and score the feature combinations in ``to_predict``.

    Each combination gets a ``prediction`` and the forest's ``train_rows``. Keys without totals produce no rows.
    """
    group_cols = [*keys, *features]
    placeholders = {
        **dict.fromkeys(TOTAL_COLUMNS, F.lit(0)),
        "draws": empty_draws(),
        "stage": F.lit(1),
    }
    train_totals = totals.select(*group_cols, *TOTAL_COLUMNS, F.lit(0).alias("stage"))
    combined = train_totals.unionByName(
        to_predict.select(*group_cols).distinct().withColumns(placeholders)
    )
    return predict_walk_forward(combined, features, keys, "stage", 1, settings).drop(
        "stage"
    )


def predict_walk_forward(
    totals: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    period_col: str,
    min_train_periods: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score the feature combinations of each period (e.g. week) with a forest fitted on the key's earlier periods.

    A key's first ``min_train_periods`` are used only for training. Its totals are shuffled once and accumulated
    within its task, so neither the number of folds nor the periods of other keys add to the shuffle.
    """
    group_cols = [*keys, period_col, *features]

    def fit_predict(group: pa.Table) -> pa.Table:
        tree_batch = _TreeBatch(group, features, settings)
        results = [(np.empty(0, int), np.empty(0), np.empty(0, int))]
        folds = tree_batch.folds(
            _group_indices_by_value(group[period_col].to_numpy()), min_train_periods
        )
        while fold_batch := list(islice(folds, tree_batch.forests_at_once)):
            test_indices, train_rows, forests = zip(*fold_batch)
            results += zip(
                test_indices,
                [
                    tree_preds.cumsum(axis=0)[-1].copy()
                    for tree_preds in predict_forests(forests)
                ],
                train_rows,
            )
        test_indices, sums, train_rows = map(np.concatenate, zip(*results))
        return (
            group.select(group_cols)
            .take(test_indices)
            .append_column("sum", [sums])
            .append_column("train_rows", [train_rows])
        )

    schema = (
        StructType([totals.schema[name] for name in group_cols])
        .add("sum", "double")
        .add("train_rows", "long")
    )
    sums = _group_by_tree_batch(
        totals.select(*group_cols, *TOTAL_COLUMNS), keys, settings
    ).applyInArrow(fit_predict, schema)
    if _get_tree_batch_size(keys, settings) >= settings.trees:
        return sums.select(
            *group_cols,
            "train_rows",
            (F.col("sum") / settings.trees).alias("prediction"),
        )
    return sums.groupBy(*group_cols, "train_rows").agg(
        (_deterministic_sum("sum") / settings.trees).alias("prediction")
    )


def compute_feature_importances(
    totals: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank a single forest's features by their mean share of each tree's squared error reduction."""

    def sum_importances(group: pa.Table) -> pa.Table:
        tree_batch = _TreeBatch(group, features, settings)
        tree_batch.learn(np.arange(len(group)))
        gains = compute_error_reduction(tree_batch.samples())
        gains = gains[gains.any(axis=1)]
        shares = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0)
        return pa.table(
            {
                "feature": list(features),
                "shares": shares,
                "trees": [len(gains)] * len(features),
            }
        )

    importance = _deterministic_sum("shares") / F.greatest(F.sum("trees"), F.lit(1))
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("importance"), "feature", "importance"))
    )
    return (
        _group_by_tree_batch(totals.select(*features, *TOTAL_COLUMNS), (), settings)
        .applyInArrow(sum_importances, "feature string, shares double, trees long")
        .groupBy("feature")
        .agg(importance.alias("importance"))
        .select(F.posexplode(ranked))
        .selectExpr("col.feature", "col.importance", "pos + 1 AS importance_rank")
    )


def _group_by_tree_batch(
    totals: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> GroupedData:
    """Group totals by key and tree batch, slicing ``draws`` to the trees in each batch."""
    batch_size = _get_tree_batch_size(keys, settings)
    first_tree = F.col("first_tree")
    batched = totals.withColumn(
        "first_tree", F.explode(F.lit(list(range(0, settings.trees, batch_size))))
    ).withColumns(
        {
            "end_tree": F.least(first_tree + batch_size, F.lit(settings.trees)),
            "draws": F.slice("draws", 2 * first_tree + 1, 2 * batch_size),
        }
    )
    return repartition_and_group(batched, [*keys, "first_tree"])


def _get_tree_batch_size(keys: Sequence[str], settings: ForestSettings) -> int:
    return settings.trees if "store_id" in keys else _TREES_PER_TASK


def _deterministic_sum(col_name: str) -> Column:
    """Sum a small number of doubles in sorted order, so that the result does not depend on row order."""
    return F.aggregate(
        F.sort_array(F.collect_list(col_name)), F.lit(0.0), lambda acc, x: acc + x
    )


def _group_indices_by_value(values: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(values, kind="stable")
    yield from np.split(order, np.unique(values[order], return_index=True)[1][1:])


class _TreeBatch:
    """Incrementally accumulates training samples for one task's trees. A cell is a distinct feature combination."""

    def __init__(
        self, totals: pa.Table, features: Sequence[str], settings: ForestSettings
    ):
        self._totals = totals.select(TOTAL_COLUMNS).combine_chunks()
        self._seed = settings.seed
        self._trees = range(
            totals["first_tree"][0].as_py(), totals["end_tree"][0].as_py()
        )
        self._preference = np.random.default_rng(settings.seed).random(
            (settings.trees, len(features))
        )[self._trees]
        feature_matrix = np.column_stack([totals[name].to_numpy() for name in features])
        self._cells, self.cell_of_row = np.unique(
            feature_matrix, axis=0, return_inverse=True
        )
        self._measures = np.column_stack(
            [totals[name].to_numpy() for name in ("rows", "revenue")]
        )
        self._drawn = np.zeros((len(self._cells), len(self._trees), 2), np.int64)
        self._whole = np.zeros((len(self._cells), 2), np.int64)
        self.forests_at_once = max(
            1, _MAX_TREE_CELLS_PER_BATCH // (len(self._cells) * len(self._trees))
        )

    @property
    def rows(self) -> int:
        return self._whole[:, 0].sum()

    def folds(
        self, periods: Iterable[np.ndarray], min_train_periods: int
    ) -> Iterator[tuple]:
        """Yield (one row index per cell, training row counts, (samples, cells to predict)) for each test period."""
        for period_index, row_indices in enumerate(periods):
            if period_index >= min_train_periods:
                cell_ids, first_indices = np.unique(
                    self.cell_of_row[row_indices], return_index=True
                )
                yield row_indices[first_indices], np.full(len(cell_ids), self.rows), (
                    self.samples(),
                    cell_ids,
                )
            self.learn(row_indices)

    def learn(self, row_indices: np.ndarray) -> None:
        cell_ids = self.cell_of_row[row_indices]
        self._drawn += sum_draws_by_group(
            self._totals.take(row_indices),
            cell_ids,
            len(self._cells),
            self._trees,
            self._seed,
        )
        np.add.at(self._whole, cell_ids, self._measures[row_indices])

    def samples(self) -> TrainingSamples:
        """Return the accumulated samples. A tree that drew no rows (possible on tiny inputs) uses every row once."""
        draws = np.where(
            self._drawn[:, :, :1].any(axis=0), self._drawn, self._whole[:, None]
        )
        return TrainingSamples(
            self._cells, *draws.T.astype(float, order="C"), self._preference
        )
