"""Holdout evaluation: train each model on all earlier weeks and compare forecasts for the chain's latest week."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.forecasting.bootstrap import ForestSettings, compute_bootstrap_totals
from slotwise.forecasting.features import (
    HOLDOUT_FEATURES,
    holdout_split,
    get_latest_week,
    aggregate_revenue,
    backtest_columns,
)
from slotwise.forecasting.forest import compute_feature_importances, fit_predict_forest
from slotwise.forecasting.linear import fit_linear, with_linear_prediction
from slotwise.forecasting.seasonal_mean import HOUR_KEY, seasonal_means_for_week
from slotwise.functions.metrics import mape
from slotwise.functions.rounding import round_tenth
from slotwise.operators.quality import MIN_TEST_ROWS
from slotwise.operators.skew import join_lookup
from slotwise.sources.scratch import materialize

# Segments with fewer training rows than this fall back to the overall forest.
MIN_SEGMENT_ROWS = 5

_FEATURE_COLUMNS = list(HOLDOUT_FEATURES)
_ALL_DAYS = -1


class HoldoutEvaluator:
    """Evaluates models trained across all stores on the ``forecast_features`` rows before the latest week.

    The input is scanned several times, so build it from ``materialize_typed_sales`` output. Forest predictions form
    a lookup table by feature combination, which has at most 2,800 rows and is broadcast-joined to the test rows.
    """

    def __init__(
        self, features: DataFrame, settings: ForestSettings = ForestSettings()
    ):
        self._features = features
        self._settings = settings
        self.test_week = get_latest_week(features)
        self._train_rows, self._test_rows = holdout_split(features, self.test_week)

    def linear_forecast(self) -> DataFrame:
        """Return the least-squares ``prediction`` for every test row."""
        return self._with_linear(self._test_rows).select(
            *backtest_columns(), F.col("lr").alias("prediction")
        )

    def forest_forecast(self) -> DataFrame:
        """Return the random forest ``prediction`` for every test row."""
        predictions = fit_predict_forest(
            *self._totals, _FEATURE_COLUMNS, settings=self._settings
        )
        return self._score(predictions).select(*backtest_columns(), "prediction")

    def segmented_forest_forecast(self) -> DataFrame:
        """Predict with separate weekday and weekend forests, falling back to the overall forest for small segments."""
        segment = (
            F.when(F.col("is_weekend") == 1, "weekend")
            .otherwise("weekday")
            .alias("segment")
        )
        return self._score(self._segmented_forest()).select(
            *backtest_columns(),
            segment,
            "segment_train_rows",
            "used_fallback",
            F.col("rf_split").alias("prediction"),
        )

    def feature_importance(self) -> DataFrame:
        """Return the overall forest's feature importances in descending order."""
        return compute_feature_importances(
            self._totals[0], _FEATURE_COLUMNS, self._settings
        )

    def comparison(self) -> DataFrame:
        """Compare the MAPE of all four models for each store that has both training and test rows."""
        models = ("baseline", "lr", "rf", "rf_split")
        scored = self._with_linear(self._score(self._segmented_forest()))
        store_errors = (
            join_lookup(
                scored,
                seasonal_means_for_week(self._features, self.test_week),
                HOUR_KEY,
            )
            .groupBy("store_id", F.col("week_start").alias("test_week"))
            .agg(
                F.count("*").alias("test_rows"),
                *[
                    mape(F.col("revenue"), F.col(model)).alias(model)
                    for model in models
                ],
            )
        )
        metrics: dict[str, Column] = {
            **{f"{model}_mape": F.col(model) for model in models},
            "improvement_rf": F.col("baseline") - F.col("rf"),
            "improvement_split": F.col("baseline") - F.col("rf_split"),
            "best_mape": F.least(*models),
        }
        return store_errors.select(
            "store_id",
            "test_week",
            "test_rows",
            (F.col("test_rows") < MIN_TEST_ROWS).alias("small_test"),
            *[round_tenth(metric).alias(name) for name, metric in metrics.items()],
        )

    @cached_property
    def _totals(self) -> tuple[DataFrame, DataFrame]:
        """The training and test bootstrap totals, shared by all forests."""
        merged = self._features.withColumn(
            "week_start", F.greatest("week_start", F.date_sub(F.lit(self.test_week), 7))
        )
        totals = compute_bootstrap_totals(
            merged, _FEATURE_COLUMNS, ["week_start"], self._settings
        )
        return holdout_split(materialize(totals, "bootstrap-totals"), self.test_week)

    def _score(self, predictions: DataFrame) -> DataFrame:
        return self._test_rows.join(F.broadcast(predictions), _FEATURE_COLUMNS)

    def _with_linear(self, df: DataFrame) -> DataFrame:
        model = fit_linear(
            aggregate_revenue(self._train_rows, *_FEATURE_COLUMNS), _FEATURE_COLUMNS
        )
        return with_linear_prediction(df, model, _FEATURE_COLUMNS, "lr")

    def _segmented_forest(self) -> DataFrame:
        """Return overall (``rf``) and per-segment (``rf_split``) predictions, fitting all three forests in one stage."""
        segment = F.explode(F.array(F.lit(_ALL_DAYS), F.col("is_weekend")))
        train_totals, test_totals = (
            totals.withColumn("segment", segment) for totals in self._totals
        )
        is_segment = F.col("segment") != _ALL_DAYS
        overall_pred, segment_pred = (
            F.max(F.when(condition, F.col("prediction")))
            for condition in (~is_segment, is_segment)
        )
        train_rows = F.max(F.when(is_segment, F.col("train_rows")).otherwise(0))
        use_fallback = train_rows < MIN_SEGMENT_ROWS
        predictions = fit_predict_forest(
            train_totals, test_totals, _FEATURE_COLUMNS, ["segment"], self._settings
        )
        return predictions.groupBy(*_FEATURE_COLUMNS).agg(
            overall_pred.alias("rf"),
            F.when(use_fallback, overall_pred)
            .otherwise(segment_pred)
            .alias("rf_split"),
            train_rows.alias("segment_train_rows"),
            use_fallback.alias("used_fallback"),
        )
