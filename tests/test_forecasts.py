"""Test the forecast entry points: exact models against brute-force references, the rest on accuracy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from slotwise.forecasting.features import (
    CALENDAR_FEATURES,
    HOLDOUT_FEATURES,
    forecast_features,
)
from slotwise.forecasting.holdout import HoldoutEvaluator
from slotwise.forecasting.store_models import forecast_store_forest
from slotwise.queries import forecasts
from slotwise.sources.scratch import materialize
from tests.brute_force import (
    load_features,
    predict_least_squares,
    predict_seasonal_mean,
    query_to_pandas,
)
from tests.support import create_holidays_df, collect_sorted_rows, create_sales_df

MODELS = ["baseline", "lr", "rf"]


def to_pandas_by_entry_id(df):
    return df.toPandas().set_index("entry_id").sort_index()


def assert_close(actual, expected, tolerance=1e-6):
    pd.testing.assert_series_equal(
        actual, expected, check_names=False, check_dtype=False, rtol=0, atol=tolerance
    )


def assert_plausible_forest_predictions(
    train, test, prediction, feature_cols, min_rows=30, share=0.95
):
    """Assert that predictions are in range, equal for equal features, and near the mean of large training groups."""
    feature_cols = list(feature_cols)
    assert prediction.between(train["revenue"].min(), train["revenue"].max()).all()
    train_stats = train.groupby(feature_cols)["revenue"].agg(["size", "mean", "std"])
    rows = test.assign(prediction=prediction).join(train_stats, on=feature_cols)
    assert (rows.groupby(feature_cols)["prediction"].nunique() == 1).all()
    rows = rows[rows["size"] >= min_rows]
    is_near_mean = (rows["prediction"] - rows["mean"]).abs() <= rows[
        ["mean", "std"]
    ].max(axis=1) / 10
    assert is_near_mean.sum() >= share * len(rows)


def percentage_errors(actual, predictions):
    return predictions.sub(actual, axis=0).abs().div(actual, axis=0) * 100


@pytest.fixture(scope="module")
def rows(data_dir):
    return load_features(data_dir)


@pytest.fixture(scope="module")
def split(rows):
    is_test = rows["week_start"] == rows["week_start"].max()
    return rows[~is_test], rows[is_test]


def test_linear_forecast(spark, data_dir, split):
    train, test = split
    result = to_pandas_by_entry_id(forecasts.linear_forecast(spark, data_dir))
    assert_close(result["actual"], test["revenue"])
    assert_close(
        result["prediction"], predict_least_squares(train, test, HOLDOUT_FEATURES)
    )


def test_forest_forecasts_and_holdout_comparison(spark, data_dir, split, warehouse):
    train, test = split
    forest = to_pandas_by_entry_id(forecasts.forest_forecast(spark, data_dir))
    segmented = to_pandas_by_entry_id(
        forecasts.segmented_forest_forecast(spark, data_dir)
    )
    assert list(forest.index) == list(segmented.index) == list(test.index)
    assert_plausible_forest_predictions(
        train, test, forest["prediction"], HOLDOUT_FEATURES
    )
    for is_weekend, segment_test in test.groupby("is_weekend"):
        segment_train = train[train["is_weekend"] == is_weekend]
        result = segmented.loc[segment_test.index]
        segment_metadata = result[
            ["segment", "segment_train_rows", "used_fallback"]
        ].drop_duplicates()
        assert segment_metadata.values.tolist() == [
            [("weekday", "weekend")[is_weekend], len(segment_train), False]
        ]
        assert_plausible_forest_predictions(
            segment_train, segment_test, result["prediction"], HOLDOUT_FEATURES
        )

    predictions = {
        "baseline_mape": predict_seasonal_mean(train, test),
        "lr_mape": predict_least_squares(train, test, HOLDOUT_FEATURES),
        "rf_mape": forest["prediction"],
        "rf_split_mape": segmented["prediction"],
    }
    scores = (
        percentage_errors(test["revenue"], pd.DataFrame(predictions))
        .dropna()
        .groupby(test["store_id"])
        .mean()
    )
    scores = scores.assign(
        best_mape=scores.min(axis=1),
        improvement_rf=scores["baseline_mape"] - scores["rf_mape"],
        improvement_split=scores["baseline_mape"] - scores["rf_split_mape"],
        test_rows=test.groupby("store_id").size(),
    )
    result = (
        forecasts.holdout_comparison(spark, data_dir, warehouse.path)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    for name in scores:
        assert_close(result[name], scores[name].round(1))
    assert (result["small_test"] == (result["test_rows"] < 10)).all()
    assert warehouse.feature_importance.read().count() == 5


def test_feature_importance(spark, season_dir):
    rows = load_features(season_dir)
    train = rows[rows["week_start"] < rows["week_start"].max()]
    hour_var, all_features_var = (
        train.groupby(key)["revenue"].transform("mean").var()
        for key in ("hour", [*HOLDOUT_FEATURES])
    )
    result = (
        forecasts.feature_importance(spark, season_dir).toPandas().set_index("feature")
    )
    assert result.sort_values("importance", ascending=False)[
        "importance_rank"
    ].tolist() == [1, 2, 3, 4, 5]
    assert result["importance"].sum() == pytest.approx(1)
    assert result["importance"]["hour"] >= hour_var / all_features_var - 0.1


def test_store_forest_forecast(spark, data_dir, rows):
    is_test = rows["week_start"] == rows.groupby("store_id")["week_start"].transform(
        "max"
    )
    train = rows[~is_test]
    test = (
        rows[is_test]
        .join(
            train.groupby("store_id")["revenue"].agg(["count", "min", "max"]),
            on="store_id",
        )
        .dropna()
    )
    result = to_pandas_by_entry_id(forecasts.store_forest_forecast(spark, data_dir))
    assert_close(result["train_rows"], test["count"])
    assert result["prediction"].between(test["min"], test["max"]).all()
    assert_plausible_forest_predictions(
        train,
        test,
        result["prediction"],
        ["store_id", *HOLDOUT_FEATURES],
        min_rows=5,
        share=0.9,
    )


def test_next_week_forecast(spark, data_dir, rows):
    holidays = set(query_to_pandas(data_dir, "SELECT date FROM holidays")["date"])
    expected = pd.DataFrame(
        [
            (
                store_id,
                day,
                day.weekday(),
                hour,
                int(day.weekday() >= 5),
                int(day in holidays),
            )
            for store_id, store_rows in rows.groupby("store_id")
            if store_rows["date"].max() >= date(2026, 1, 11)
            for day in (date(2026, 1, 26) + timedelta(offset) for offset in range(7))
            for hour in sorted(set(store_rows["hour"]))
        ],
        columns=["store_id", "date", *CALENDAR_FEATURES],
    )
    key_cols = ["store_id", "date", "hour", "is_holiday"]
    result = (
        forecasts.next_week_forecast(spark, data_dir)
        .toPandas()
        .sort_values(key_cols, ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        result[key_cols], expected[key_cols], check_dtype=False
    )
    assert_close(result["baseline_pred"], predict_seasonal_mean(rows, expected))
    assert_close(
        result["lr_pred"], predict_least_squares(rows, expected, CALENDAR_FEATURES)
    )
    assert_plausible_forest_predictions(
        rows, expected, result["rf_pred"], CALENDAR_FEATURES
    )


def test_boosted_forecast_covers_stores_with_history(spark, data_dir, split):
    result = to_pandas_by_entry_id(forecasts.boosted_forecast(spark, data_dir))
    assert_close(result["baseline"], predict_seasonal_mean(*split).dropna())
    assert np.isfinite(result["prediction"]).all()


@pytest.mark.parametrize("folder", ["small_dir", "season_dir"])
def test_boosted_forecast_outperforms_baseline_on_holdout_week(spark, folder, request):
    result = to_pandas_by_entry_id(
        forecasts.boosted_forecast(spark, request.getfixturevalue(folder))
    )
    mae = result[["baseline", "prediction"]].sub(result["actual"], axis=0).abs().mean()
    assert mae["prediction"] < mae["baseline"]


def test_trend_season_forecast_on_holdout_week(spark, season_dir):
    as_of = date(2026, 1, 18)
    rows = load_features(season_dir)
    forecast = forecasts.trend_season_forecast(spark, season_dir, as_of).toPandas()
    test = rows.merge(
        forecast, on=["store_id", "date", "hour", "is_holiday"], validate="many_to_one"
    )
    assert len(test) > 0.95 * (rows["date"] > as_of).sum()
    baseline = predict_seasonal_mean(rows[rows["date"] <= as_of], test)
    assert (test["prediction"] - test["revenue"]).abs().mean() < (
        baseline - test["revenue"]
    ).abs().mean()
    assert 0.72 < test["revenue"].between(test["lower"], test["upper"]).mean() < 0.88
    components = forecast[["trend", "daily_factor", "weekly_factor", "holiday_factor"]]
    assert_close(components.prod(axis=1), forecast["prediction"])


def test_trend_season_forecast_handles_sparse_and_irregular_history(spark, messy_dir):
    forecast = forecasts.trend_season_forecast(spark, messy_dir).toPandas()
    is_stale = load_features(messy_dir).groupby("store_id")["date"].max() < date(
        2026, 1, 11
    )
    assert set(zip(forecast["store_id"], forecast["is_stale"])) == set(is_stale.items())
    assert forecast.eval("0 < lower < prediction < upper < 1e9").all()


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return materialize(forecasts.forecast_features(spark, small_dir), "features")


def test_forest_is_independent_of_other_stores_and_segments(features):
    full_data_forecast = forecast_store_forest(features).where("store_id = 1001")
    assert (
        collect_sorted_rows(full_data_forecast)
        == collect_sorted_rows(forecast_store_forest(features.where("store_id = 1001")))
        != []
    )
    full_data_forecast = (
        HoldoutEvaluator(features)
        .segmented_forest_forecast()
        .where("segment = 'weekend'")
    )
    assert (
        collect_sorted_rows(full_data_forecast)
        == collect_sorted_rows(
            HoldoutEvaluator(
                features.where("is_weekend = 1")
            ).segmented_forest_forecast()
        )
        != []
    )


@pytest.mark.parametrize(
    ("weekend_rows", "falls_back"), [(0, True), (4, True), (5, False)]
)
def test_sparse_segment_falls_back_to_global_forest(spark, weekend_rows, falls_back):
    history = [("2026/01/05", "12:00", 1, 100)] * 9 + [
        ("2026/01/10", "12:00", 1, 700)
    ] * weekend_rows
    evaluator = HoldoutEvaluator(
        forecast_features(
            create_sales_df(spark, [*history, ("2026/01/17", "12:00", 1, 5)]),
            create_holidays_df(spark),
        )
    )
    (row,) = evaluator.segmented_forest_forecast().collect()
    assert (row.segment, row.segment_train_rows, row.used_fallback) == (
        "weekend",
        weekend_rows,
        falls_back,
    )
    assert row.prediction == (
        evaluator.forest_forecast().first().prediction if falls_back else 700
    )


def test_forest_without_splits_has_zero_feature_importances(spark):
    sales = create_sales_df(
        spark, [("2026/01/05", "12:00", 1, 100), ("2026/01/13", "15:00", 1, 5)]
    )
    evaluator = HoldoutEvaluator(forecast_features(sales, create_holidays_df(spark)))
    assert collect_sorted_rows(evaluator.feature_importance()) == [
        (name, 0, rank) for rank, name in enumerate(sorted(HOLDOUT_FEATURES), 1)
    ]
    assert (
        evaluator.forest_forecast().first().prediction
        == evaluator.linear_forecast().first().prediction
        == 100
    )


def test_forest_learns_feature_interaction_missed_by_linear_model(spark):
    days = [date(2026, 1, 5) + timedelta(offset) for offset in range(56)]
    holidays = days[3::5]
    sales = [
        (
            day,
            f"{hour}:00",
            1,
            (3000 if day in holidays else 1000) if hour in (12, 13) else 200,
        )
        for day in days
        for hour in range(10, 18)
    ]
    features = forecast_features(
        create_sales_df(spark, sales),
        create_holidays_df(spark, *[(str(day), "x") for day in holidays]),
    )
    scores = HoldoutEvaluator(features).comparison().first()
    assert scores.rf_mape < 5 < min(scores.lr_mape, scores.baseline_mape)
