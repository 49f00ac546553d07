"""Holdout forecasts of the latest week for model comparison, and forecasts for next week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotwise.forecasting import boosted, features, store_models, trend_season
from slotwise.forecasting.holdout import HoldoutEvaluator
from slotwise.plans import forecasts
from slotwise.queries.backtests import read_calendar_features
from slotwise.queries.defaults import resolve_run_date
from slotwise.queries.loading import read_sales
from slotwise.sources.inputs import Inputs
from slotwise.sources.warehouse import Warehouse


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar features and revenue label used to train every forecast model."""
    return features.forecast_features(
        read_sales(spark, data_dir), Inputs(spark, data_dir).holidays
    )


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week with a single linear model trained on all earlier weeks."""
    return _build_holdout(spark, data_dir).linear_forecast()


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week with a single random forest trained on all earlier weeks."""
    return _build_holdout(spark, data_dir).forest_forecast()


def segmented_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week with separate random forests for weekdays and weekends."""
    return _build_holdout(spark, data_dir).segmented_forest_forecast()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each calendar feature in the random forest."""
    return _build_holdout(spark, data_dir).feature_importance()


def holdout_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate four forecasts of the latest week per store, and save the random forest's feature importances."""
    warehouse = Warehouse(spark, out_dir)
    forecasts.compare_models(
        read_sales(spark, data_dir), Inputs(spark, data_dir).holidays, warehouse
    )
    return warehouse.holdout_scores.read()


def store_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's latest week with a separate random forest per store."""
    sales = features.materialize_typed_sales(read_sales(spark, data_dir))
    return store_models.forecast_store_forest(
        features.forecast_features(sales, Inputs(spark, data_dir).holidays)
    )


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week with boosted trees using calendar, store history, weather and event features."""
    return boosted.boosted_forecast(
        read_calendar_features(spark, data_dir),
        Inputs(spark, data_dir).external_factors,
    )


def next_week_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Train and save all three models, then use the saved models to forecast every hour of next week."""
    warehouse = Warehouse(spark, out_dir)
    holidays = Inputs(spark, data_dir).holidays
    forecasts.train_models(read_sales(spark, data_dir), holidays, warehouse)
    forecasts.publish_next_week_forecast(holidays, warehouse, resolve_run_date(as_of))
    return warehouse.next_week_forecast.read()


def trend_season_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast next week's hourly revenue from per-store trend, seasonality and holiday effects, with 80% intervals."""
    calendar_features = read_calendar_features(spark, data_dir)
    holidays = Inputs(spark, data_dir).holidays
    return trend_season.trend_season_forecast(
        calendar_features, holidays, resolve_run_date(as_of)
    )


def _build_holdout(spark: SparkSession, data_dir: str) -> HoldoutEvaluator:
    sales = features.materialize_typed_sales(read_sales(spark, data_dir))
    return HoldoutEvaluator(
        features.forecast_features(sales, Inputs(spark, data_dir).holidays)
    )
