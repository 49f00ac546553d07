"""Per-store models, each fitted only on that store's history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.forecasting.bootstrap import ForestSettings, compute_bootstrap_totals
from slotwise.forecasting.features import (
    CALENDAR_FEATURES,
    HOLDOUT_FEATURES,
    MIN_TRAIN_WEEKS,
    backtest_columns,
)
from slotwise.forecasting.forest import fit_predict_forest
from slotwise.forecasting.linear import fit_linear_by_week, linear_prediction
from slotwise.operators.skew import join_lookup
from slotwise.operators.summaries import WEEK_KEY
from slotwise.sources.scratch import materialize


def backtest_store_linear(features: DataFrame) -> DataFrame:
    """Forecast each row from its store's third week on, using a linear model fitted on that store's earlier weeks."""
    models = fit_linear_by_week(
        features.withColumn("rows", F.lit(1)), CALENDAR_FEATURES, ["store_id"]
    )
    test_rows = join_lookup(
        features, models.filter(F.col("train_weeks") >= MIN_TRAIN_WEEKS), WEEK_KEY
    )
    prediction = linear_prediction(CALENDAR_FEATURES).alias("prediction")
    return test_rows.select(
        *backtest_columns(), "week_start", "train_weeks", "train_rows", prediction
    )


def forecast_store_forest(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Forecast each store's latest week using a random forest fitted on its earlier weeks."""
    join_keys = [*WEEK_KEY, "weekday_num"]
    latest_week = F.max("week_start").over(Window.partitionBy("store_id"))
    test_flags = (
        features.select(*join_keys)
        .distinct()
        .withColumn("is_test", F.col("week_start") == latest_week)
    )
    flagged = materialize(
        join_lookup(features, test_flags, join_keys), "store-features"
    )
    is_test = F.col("is_test")
    totals = compute_bootstrap_totals(
        flagged.filter(~is_test), HOLDOUT_FEATURES, ["store_id"], settings
    )
    predictions = fit_predict_forest(
        totals, flagged.filter(is_test), HOLDOUT_FEATURES, ["store_id"], settings
    )
    scored = join_lookup(
        flagged.filter(is_test), predictions, ["store_id", *HOLDOUT_FEATURES]
    )
    return scored.select(*backtest_columns(), "week_start", "train_rows", "prediction")
