"""Approximate chain-wide statistics using mergeable sketches. Each task shuffles only a few kilobytes per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.cells import has_hour, slot_hour
from slotwise.functions.metrics import relative_error

PERCENTILES = (50, 90, 99)

# 2^14 HyperLogLog buckets give a standard error of 0.8%. The relative rank error of a quantile is at most 1/2000.
_LOG2_BUCKETS = 14
_QUANTILE_ACCURACY = 2000

_DISTINCT_COUNT_KEYS = {
    "stores": ["store_id"],
    "store_days": ["store_id", "date"],
    "store_slots": ["store_id", "date", "time"],
}


def approx_coverage(sales: DataFrame) -> DataFrame:
    """Estimate distinct counts of stores, store-days and store-slots per week and over ``all`` weeks."""
    weekly_sketches = sales.groupBy("week_start").agg(
        F.count("*").alias("entries"),
        *[
            F.hll_sketch_agg(F.xxhash64(*key), _LOG2_BUCKETS).alias(name)
            for name, key in _DISTINCT_COUNT_KEYS.items()
        ],
    )
    period_sketches = weekly_sketches.withColumn(
        "period", F.explode(F.array(F.col("week_start").cast("string"), F.lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("entries").alias("entries"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        ],
    )


def approx_slot_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of cups per weekday and hour, for rows with cups sold."""
    slot = F.col("time")
    hourly_stats = (
        sales.filter((F.col("cups") > 0) & has_hour(slot))
        .groupBy(F.weekday("date").alias("weekday_num"), slot_hour(slot).alias("hour"))
        .agg(
            F.count("*").alias("entries"),
            _quantiles(F.col("cups")),
            F.max("cups").alias("cups_max"),
        )
    )
    return hourly_stats.select(
        "weekday_num", "hour", "entries", *_quantile_columns("cups"), "cups_max"
    )


def approx_error_quantiles(backtest: DataFrame) -> DataFrame:
    """Compute weekly MAPE and approximate percentage error percentiles of ``prediction`` against ``actual``."""
    error_pct = relative_error(F.col("actual"), F.col("prediction")) * 100
    weekly_stats = backtest.groupBy("week_start").agg(
        F.count("*").alias("test_rows"),
        F.avg(error_pct).alias("mape"),
        _quantiles(error_pct),
    )
    return weekly_stats.select(
        "week_start", "test_rows", "mape", *_quantile_columns("ape")
    )


def _quantiles(value: Column) -> Column:
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(
        "quantiles"
    )


def _quantile_columns(prefix: str) -> list[Column]:
    return [
        F.col("quantiles")[index].alias(f"{prefix}_p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]
