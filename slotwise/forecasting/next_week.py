"""Train the three models on the full history and forecast every hour of next week."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.forecasting.bootstrap import ForestSettings, compute_bootstrap_totals
from slotwise.forecasting.features import CALENDAR_FEATURES, HOURS, weekday_features
from slotwise.forecasting.forest import fit_predict_forest
from slotwise.forecasting.linear import fit_linear, with_linear_prediction
from slotwise.forecasting.seasonal_mean import fit_seasonal_means
from slotwise.functions.calendar import FIRST_DAY, get_next_week_range
from slotwise.operators.holidays import with_holiday_flag
from slotwise.operators.targets import DAY_KEY, MAX_AGE_DAYS
from slotwise.sources.scratch import materialize


class FittedModels(NamedTuple):
    """Fitted models as plain tables, which can be stored, inspected and joined from any tool.

    The forest is stored as a lookup table of predictions for all 1,400 possible feature combinations.
    """

    seasonal_means: DataFrame
    linear: DataFrame
    forest: DataFrame


def fit_models(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> FittedModels:
    """Fit seasonal means per store, plus one linear model and one forest across all stores."""
    totals = materialize(
        compute_bootstrap_totals(features, CALENDAR_FEATURES, settings=settings),
        "bootstrap-totals",
    )
    return FittedModels(
        fit_seasonal_means(features),
        fit_linear(totals, CALENDAR_FEATURES),
        fit_predict_forest(
            totals,
            _build_feature_grid(features.sparkSession),
            CALENDAR_FEATURES,
            settings=settings,
        ),
    )


def forecast_next_week(
    models: FittedModels, holidays: DataFrame, as_of: date
) -> DataFrame:
    """Forecast next week by store, day and hour with all three models, skipping stores with stale data."""
    slots = (
        models.seasonal_means.filter(
            F.col("last_date") >= as_of - timedelta(MAX_AGE_DAYS)
        )
        .withColumn("date", F.lit(get_next_week_range(as_of)[0]) + F.col("weekday_num"))
        .withColumns(weekday_features(F.col("date")))
    )
    slots = with_linear_prediction(
        with_holiday_flag(slots, holidays), models.linear, CALENDAR_FEATURES, "lr_pred"
    )
    return slots.join(F.broadcast(models.forest), list(CALENDAR_FEATURES)).select(
        *DAY_KEY,
        "hour",
        "is_holiday",
        F.col("baseline").alias("baseline_pred"),
        "lr_pred",
        F.col("prediction").alias("rf_pred"),
    )


def _build_feature_grid(spark: SparkSession) -> DataFrame:
    return (
        spark.range(7, numPartitions=1)
        .withColumns(weekday_features(F.lit(FIRST_DAY) + F.col("id").cast("int")))
        .withColumn("hour", F.explode(F.sequence(F.lit(HOURS[0]), F.lit(HOURS[-1]))))
        .withColumn("is_holiday", F.explode(F.lit([0, 1])))
    )
