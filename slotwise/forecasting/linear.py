"""Least-squares regression for any number of stores and folds at once.

A fit needs only the cross-product sums of its features and label. Spark aggregates these, a running sum turns
weekly sums into per-fold sums, and the small systems of normal equations are solved in batches.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-13


def fit_linear(
    totals: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Fit ``coefficients`` (intercept first) for each key that has training data.

    ``totals`` holds integer features with the row count (``rows``) and total ``revenue`` of each combination.
    """
    return _solve_coefficients(
        totals.groupBy(*keys).agg(*_cross_product_sums(features))
    )


def fit_linear_by_week(
    totals: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Fit ``coefficients`` per key and week on the earlier weeks, and report ``train_weeks`` and ``train_rows``."""
    by_week = (
        f"PARTITION BY {', '.join(keys)} ORDER BY week_start"
        if keys
        else "ORDER BY week_start"
    )
    sums = totals.groupBy(*keys, "week_start").agg(
        F.expr(f"row_number() OVER ({by_week}) - 1 AS train_weeks"),
        *_cross_product_sums(
            features,
            f"sum(sum({{}})) OVER ({by_week} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        ),
    )
    return _solve_coefficients(sums)


def linear_prediction(features: Sequence[str]) -> Column:
    """Build the prediction expression from the feature columns and ``coefficients``. The result may be negative."""
    coefficients = F.col("coefficients")
    return sum(
        (coefficients[index] * F.col(name) for index, name in enumerate(features, 1)),
        coefficients[0],
    )


def with_linear_prediction(
    df: DataFrame, model: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add the prediction of a single model fitted without keys. Return no rows if it had no training data."""
    df = df.withColumn("coefficients", model.select("coefficients").scalar())
    return (
        df.where(F.isnotnull("coefficients"))
        .withColumn(output_col, linear_prediction(features))
        .drop("coefficients")
    )


def solve_least_squares(feature_sums: np.ndarray, label_sums: np.ndarray) -> np.ndarray:
    """Solve a batch of fits for their intercepts and slopes. Rank-deficient fits get minimum-norm slopes.

    Each row of ``feature_sums`` is the upper triangle of X'X, in integers, and each row of ``label_sums``
    is X'y, for an X whose first column is all ones.
    """
    num_terms = label_sums.shape[1]
    row_indices, col_indices = np.triu_indices(num_terms)
    gram = np.zeros((len(label_sums), num_terms, num_terms), dtype=np.int64)
    gram[:, row_indices, col_indices] = gram[:, col_indices, row_indices] = feature_sums
    count = gram[:, :1, 0]
    feature_means = gram[:, 0, 1:] / count
    label_means = label_sums[:, :1] / count

    # Shifting by the rounded means is exact in integers, so a constant feature gets a variance of exactly 0.
    shift = np.tile(np.eye(num_terms, dtype=np.int64), (len(gram), 1, 1))
    shift[:, 0, 1:] = -np.rint(feature_means)
    gram = shift.transpose(0, 2, 1) @ gram @ shift
    scatter = gram[:, 1:, 1:] - gram[:, 1:, :1] / count[:, None] * gram[:, :1, 1:]

    centered_xty = label_sums[:, 1:] - feature_means * label_sums[:, :1]
    slopes = np.einsum(
        "fij,fj->fi",
        np.linalg.pinv(scatter, _RANK_TOLERANCE, hermitian=True),
        centered_xty,
    )
    return np.hstack(
        [label_means - (slopes * feature_means).sum(axis=1, keepdims=True), slopes]
    )


def _cross_product_sums(
    features: Sequence[str], sum_template: str = "sum({})"
) -> list[Column]:
    """Build the aggregates for ``solve_least_squares``. ``sum_template`` is the SQL that sums one product."""
    terms = ["1L", *features]
    feature_sums = [
        sum_template.format(f"bigint(`rows`) * {a} * {b}")
        for a, b in combinations_with_replacement(terms, 2)
    ]
    label_sums = [sum_template.format(f"double(revenue) * {term}") for term in terms]
    return [
        F.expr(f"{feature_sums[0]} AS train_rows"),
        F.expr(f"array({', '.join(feature_sums)}) AS feature_sums"),
        F.expr(f"array({', '.join(label_sums)}) AS label_sums"),
    ]


def _solve_coefficients(sums: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def solve(feature_sums: pd.Series, label_sums: pd.Series) -> pd.Series:
        return pd.Series(
            list(solve_least_squares(np.stack(feature_sums), np.stack(label_sums)))
        )

    trainable = sums.where(F.col("train_rows") > 0)
    return trainable.withColumn(
        "coefficients", solve("feature_sums", "label_sums")
    ).drop("feature_sums", "label_sums")
