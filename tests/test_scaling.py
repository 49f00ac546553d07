"""Test that skewed keys are distributed across tasks and query plans avoid unnecessary scans and shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwise.forecasting import forest
from slotwise.forecasting.features import forecast_features, prepare_model_rows
from slotwise.forecasting.seasonal_mean import backtest_seasonal_mean
from slotwise.operators.cleaning import clean_sales
from slotwise.operators.skew import join_large_lookup, join_lookup, with_running_totals
from slotwise.queries import forecasts, quality, reports, summaries, targets
from slotwise.sources.inputs import Inputs
from tests.support import (
    create_entries_df,
    create_holidays_df,
    collect_sorted_rows,
    settings,
)

FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 90% of rows share one key and the sort column is mostly one value, with some nulls."""
    return spark.range(40_000, numPartitions=8).select(
        F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.when(F.col("id") % 7 > 0, "12:00")
        .when(F.col("id") % 3 > 0, F.hex("id"))
        .alias("time"),
        F.xxhash64("id").alias("entry_id"),
        (F.col("id") % 11 - 3).alias("amount"),
    )


def test_running_totals_match_window_sum_and_distribute_skewed_key(spark, skewed):
    running_window = Window.partitionBy("key").orderBy("time", "entry_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_running_totals(
            skewed, ["key"], ["time", "entry_id"], total=F.col("amount")
        )
        assert collect_sorted_rows(totals) == collect_sorted_rows(
            skewed.withColumn("total", F.sum("amount").over(running_window))
        )
        partition_sizes = (
            totals.groupBy(F.spark_partition_id()).agg(F.count("total")).collect()
        )
    assert max(row_count for _, row_count in partition_sizes) < 40_000 / 4


@pytest.mark.parametrize("join", [join_lookup, join_large_lookup])
def test_join_to_own_aggregate_uses_skew_join(spark, skewed, capsys, join):
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            join(skewed, skewed.groupBy("key").count(), ["key"]), capsys
        )


@pytest.mark.parametrize(
    "operator",
    [
        forecast_features,
        lambda sales, _: backtest_seasonal_mean(prepare_model_rows(sales)),
    ],
)
def test_row_level_operators_use_skew_join_for_skewed_slot(
    spark, skewed, capsys, operator
):
    day = F.lit(date(2026, 1, 19)) - F.when(F.col("key") < 0, 0).otherwise(
        F.col("amount") + 10
    ).cast("int")
    entries = skewed.select(
        "entry_id",
        F.lit(1).cast("long").alias("store_id"),
        day.cast("string").alias("date"),
        *[
            F.lit(value).alias(name)
            for name, value in {"time": "12:00", "cups": "2", "revenues": "90"}.items()
        ],
    )
    incomplete_day = create_entries_df(
        spark, [("2026/01/05", "10:00", 1, 50)], store_id=2
    )
    sales = clean_sales(entries.unionByName(incomplete_day, allowMissingColumns=True))
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            operator(sales, create_holidays_df(spark)), capsys
        )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (targets.slot_targets, 1, 2),
        (targets.point_in_time_targets, 1, 2),
        (targets.multi_week_targets, 1, 1),
        (summaries.daily_summary, 2, 3),
        (summaries.weekly_summary, 1, 2),
        (summaries.missed_target_streaks, 1, 2),
        (quality.missing_slots, 1, 2),
        (reports.latest_week_heatmap, 1, 2),
    ],
)
def test_plans_avoid_python_udfs_and_extra_scans_and_shuffles(
    spark, small_dir, capsys, query, scans, shuffles
):
    plan = get_final_plan(query(spark, small_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|remark", plan
    )


def test_store_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, small_dir, capsys
):
    reports.weekly_trend(spark, small_dir).where("store_id = 1001").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(store_id,1001)" in plan
    assert "ReadSchema: struct<store_id:bigint,date:string,revenues:string>" in plan
    assert plan.count("regexp_extract(date_cell") == 1


@pytest.mark.parametrize(
    "query",
    [
        forecasts.holdout_comparison,
        forecasts.forest_forecast,
        forecasts.store_forest_forecast,
    ],
)
def test_multi_pass_jobs_scan_slot_entries_once(spark, small_dir, monkeypatch, query):
    entries = Inputs(spark, small_dir).slot_entries
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Inputs, "slot_entries", entries.mapInArrow(count_rows, entries.schema)
    )
    query(spark, small_dir).collect()
    assert rows_read.value == entries.count()
