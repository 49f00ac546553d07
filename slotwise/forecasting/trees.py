"""Full-depth regression trees over a small table of feature combinations, trained inside a Spark task."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Gains within this factor of the best gain differ only by rounding error and are treated as ties.
_GAIN_TIE_FACTOR = 1 - 1e-9


class TrainingSamples(NamedTuple):
    """Aggregated training samples for multiple trees.

    ``cells`` has one distinct feature combination per row. ``weight`` and ``total`` give, per tree and cell,
    the number of training rows and the sum of their labels. Each tree breaks ties between splits by choosing
    the feature with the highest ``preference``.
    """

    cells: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    preference: np.ndarray


def predict(samples: TrainingSamples, query_indices: np.ndarray) -> np.ndarray:
    """Return each tree's predictions for the cells at ``query_indices``.

    At full depth, every cell with training rows has its own leaf, so only the branches that lead to
    queried cells without training rows need to be grown.
    """
    return predict_forests([(samples, query_indices)])[0]


def predict_forests(
    forests: Sequence[tuple[TrainingSamples, np.ndarray]],
) -> list[np.ndarray]:
    """Run ``predict`` in a single pass for several equally sized forests that share the same cells."""
    samples, query_indices = zip(*forests)
    cells, *per_tree = zip(*samples)
    weight, total, preference = map(np.concatenate, per_tree)
    is_trained = weight > 0
    is_queried = np.zeros((len(forests), len(cells[0])), bool)
    for row, indices in zip(is_queried, query_indices):
        row[indices] = True
    query_mask = (
        np.repeat(is_queried, len(weight) // len(forests), axis=0) & ~is_trained
    )
    means, _ = _grow_trees(
        TrainingSamples(cells[0], weight, total, preference), query_mask
    )
    np.divide(total, weight, out=means, where=is_trained)
    return [
        forest_means[:, indices]
        for forest_means, indices in zip(np.split(means, len(forests)), query_indices)
    ]


def compute_error_reduction(samples: TrainingSamples) -> np.ndarray:
    """Return the total reduction in squared error per tree and feature."""
    return _grow_trees(samples, samples.weight > 0)[1]


def _grow_trees(
    samples: TrainingSamples, query_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Grow all trees together, level by level, splitting only nodes that contain a cell in ``query_mask``."""
    splits = _CandidateSplits(samples.cells)
    means = np.zeros(query_mask.shape)
    reduction = np.zeros(samples.preference.shape)
    trained = np.flatnonzero(
        (samples.weight > 0) & query_mask.any(axis=1, keepdims=True)
    )
    node, cell = np.divmod(trained, len(samples.cells))
    weight = samples.weight.take(trained)
    total = samples.total.take(trained)
    node_tree, (query_node, query_cell) = np.arange(len(means)), np.nonzero(query_mask)

    while True:
        is_leaf = np.bincount(node, minlength=len(node_tree)) < 2
        leaf_rows = np.flatnonzero(is_leaf.take(node))
        leaf_means = np.full(len(node_tree), np.nan)
        leaf_means[node[leaf_rows]] = total[leaf_rows] / weight[leaf_rows]
        at_leaf = is_leaf[query_node]
        means[node_tree[query_node[at_leaf]], query_cell[at_leaf]] = leaf_means[
            query_node[at_leaf]
        ]
        query_node = query_node[~at_leaf]
        query_cell = query_cell[~at_leaf]
        if not len(query_node):
            return means, reduction

        is_active = np.bincount(query_node, minlength=len(node_tree)) > 0
        active_rows = np.flatnonzero(is_active.take(node))
        new_ids = is_active.cumsum() - 1
        cell = cell[active_rows]
        weight = weight[active_rows]
        total = total[active_rows]
        node = new_ids[node[active_rows]]
        query_node = new_ids[query_node]
        node_tree = node_tree[is_active]

        feature, gain, threshold = splits.best(
            node, cell, weight, total, samples.preference.T.take(node_tree, axis=1)
        )
        reduction += np.bincount(
            node_tree * reduction.shape[1] + feature, gain, reduction.size
        ).reshape(reduction.shape)
        node = splits.children(node, cell, feature, threshold)
        query_node = splits.children(query_node, query_cell, feature, threshold)
        node_tree = np.repeat(node_tree, 2)


class _CandidateSplits:
    """Candidate splits for a table of cells. Each distinct feature value is a level, indexed across all features."""

    def __init__(self, cells: np.ndarray):
        values, self._codes = zip(
            *(np.unique(column, return_inverse=True) for column in cells.T)
        )
        counts = [len(feature_values) for feature_values in values]
        self._levels = [
            slice(start, end) for start, end in pairwise(accumulate(counts, initial=0))
        ]
        self._values = np.concatenate(values)
        self._columns = cells.T.astype(float, order="C")
        self._feature = np.repeat(np.arange(len(counts), dtype=np.int16), counts)[
            :, None
        ]
        self._countdown = np.arange(
            sum(counts), 0, -1, dtype=np.min_scalar_type(sum(counts))
        )[:, None]

    def best(
        self,
        node: np.ndarray,
        cell: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
        preference: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split as (feature, gain, threshold). Nodes must have at least two trained cells.

        The threshold is the midpoint of the two adjacent values that have training rows in the node.
        """
        num_nodes = preference.shape[1]
        feature_gains = np.full(preference.shape, -1.0)
        gains = np.full((len(self._values), num_nodes), -1.0)
        has_samples = np.zeros((len(self._values), num_nodes), bool)
        for best_gains, code, levels in zip(feature_gains, self._codes, self._levels):
            if (num_levels := levels.stop - levels.start) > 1:
                bins = (code * num_nodes)[cell] + node
                weights, totals = (
                    np.bincount(bins, stat, num_levels * num_nodes).reshape(
                        -1, num_nodes
                    )
                    for stat in (weight, total)
                )
                has_samples[levels] = weights > 0
                node_weight = _score_splits(weights, totals, gains[levels][:-1])
                np.fmax.reduce(gains[levels], out=best_gains)

        reduction = feature_gains / node_weight
        gain = reduction.max(axis=0)
        feature = np.where(reduction >= _GAIN_TIE_FACTOR * gain, preference, -1).argmax(
            axis=0
        )
        is_best = (gains == feature_gains[feature, np.arange(num_nodes)]) & (
            self._feature == feature.astype(np.int16)
        )
        last_left = self._first(is_best)
        first_right = self._first(
            has_samples & (self._countdown < self._countdown[last_left, 0])
        )
        return feature, gain, (self._values[last_left] + self._values[first_right]) / 2

    def children(
        self,
        node: np.ndarray,
        cell: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """Return the child node that each cell is routed to."""
        values = self._columns.take((feature * self._columns.shape[1])[node] + cell)
        return 2 * node + (values > threshold[node])

    def _first(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's first level set in ``mask``. Along axis 0, ``max`` is much faster than ``argmax``."""
        return len(self._values) - (mask * self._countdown).max(axis=0)


def _score_splits(
    weights: np.ndarray, totals: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Fill ``gains`` with the gain of splitting after each level, scaled by node weight, and return the node weights.

    ``weights`` and ``totals`` are overwritten in place. A split with an empty side gets NaN.
    """
    for sums in (weights, totals):
        for prev_row, row in pairwise(sums):
            row += prev_row
    left_weight = weights[:-1]
    left_total = totals[:-1]
    right_weight = weights[-1] - left_weight
    right_total = totals[-1] - left_total
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = np.divide(left_total, left_weight, out=left_total)
        mean_diff -= np.divide(right_total, right_weight, out=right_total)
        right_weight *= left_weight
        np.multiply(right_weight, np.square(mean_diff, out=mean_diff), out=gains)
    return weights[-1]
