"""The baseline forecast: a store's mean revenue for the same weekday and hour over all earlier weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotwise.forecasting.features import MIN_TRAIN_WEEKS, aggregate_revenue
from slotwise.functions.rounding import round_whole
from slotwise.operators.skew import join_large_lookup, repartition_by_input_size
from slotwise.operators.targets import DAY_KEY

HOUR_KEY = ["store_id", "week_start", "weekday_num", "hour"]


def mean_revenue(window: WindowSpec) -> Column:
    """Compute the mean revenue per sales row over a window of ``aggregate_revenue`` output."""
    return F.sum("revenue").over(window) / F.sum("rows").over(window)


def prior_weeks_window(*partition_cols: str) -> WindowSpec:
    """Return a window over earlier weeks, partitioned by store and ``partition_cols``.

    Requires the ``week_day`` column added by ``with_seasonal_mean``.
    """
    return (
        Window.partitionBy("store_id", *partition_cols)
        .orderBy("week_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def with_seasonal_mean(hourly_totals: DataFrame) -> DataFrame:
    """Add ``baseline``, ``used_fallback`` and ``train_weeks`` to store-hour totals from ``aggregate_revenue``.

    An hour without history falls back to the store's mean over all earlier weeks. All folds come from
    running sums over these totals, of which a store has at most 100 per day regardless of its row count.
    Input that is already partitioned by store needs no further shuffle.
    """
    return (
        hourly_totals.withColumn("week_day", F.unix_date("week_start"))
        .withColumn(
            "hour_mean", mean_revenue(prior_weeks_window("weekday_num", "hour"))
        )
        .withColumns(
            {
                "baseline": F.coalesce("hour_mean", mean_revenue(prior_weeks_window())),
                "used_fallback": F.col("hour_mean").isNull(),
                "train_weeks": F.dense_rank().over(
                    Window.partitionBy("store_id").orderBy("week_day")
                )
                - 1,
            }
        )
    )


def seasonal_means(df: DataFrame) -> DataFrame:
    """Compute the ``baseline`` from earlier weeks for every store, week, weekday and hour in the input."""
    baselines = with_seasonal_mean(
        repartition_by_input_size(aggregate_revenue(df, *HOUR_KEY), "store_id")
    )
    return baselines.select(*HOUR_KEY, "baseline", "used_fallback", "train_weeks")


def seasonal_means_for_week(df: DataFrame, test_week: date | None) -> DataFrame:
    """Compute ``seasonal_means`` for one week, for the stores that have earlier data.

    The earlier weeks are collapsed into one before any shuffle.
    """
    week_start = F.col("week_start")
    test_start = F.lit(test_week).cast("date")
    merged = df.filter(week_start <= test_start).withColumn(
        "week_start", F.greatest(week_start, test_start - 7)
    )
    return seasonal_means(merged).filter(F.col("train_weeks") > 0).drop("train_weeks")


def with_baseline(df: DataFrame, min_train_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """Join the ``seasonal_means`` columns, keeping rows whose store has at least ``min_train_weeks`` earlier weeks."""
    return join_large_lookup(
        df, seasonal_means(df).filter(F.col("train_weeks") >= min_train_weeks), HOUR_KEY
    )


def backtest_seasonal_mean(df: DataFrame) -> DataFrame:
    """Backtest the baseline forecast for each row, starting from its store's third week."""
    return with_baseline(df).select(
        "entry_id",
        *DAY_KEY,
        "week_start",
        "time",
        F.col("revenue").alias("actual"),
        F.col("baseline").alias("prediction"),
        round_whole(F.col("baseline")).alias("baseline_pred"),
        "used_fallback",
        "train_weeks",
    )


def fit_seasonal_means(df: DataFrame) -> DataFrame:
    """Fit the baseline on the full history, covering all seven weekdays for each hour observed at a store.

    ``last_date`` is the store's latest date.
    """
    by_store = Window.partitionBy("store_id")
    weekday_means = [
        F.avg(F.when(F.col("weekday_num") == weekday, F.col("revenue")))
        for weekday in range(7)
    ]
    return (
        df.groupBy("store_id", "hour")
        .agg(
            F.count("*").alias("rows"),
            F.sum("revenue").alias("revenue"),
            F.max("date").alias("last_date"),
            F.array(*weekday_means).alias("means"),
        )
        .withColumns(
            {
                "store_mean": mean_revenue(by_store),
                "last_date": F.max("last_date").over(by_store),
            }
        )
        .select("*", F.posexplode("means").alias("weekday_num", "mean"))
        .select(
            "store_id",
            "weekday_num",
            "hour",
            F.coalesce("mean", "store_mean").alias("baseline"),
            "last_date",
        )
    )
