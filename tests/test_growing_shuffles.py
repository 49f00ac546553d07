"""Test that joins, sorts and aggregations size shuffle partitions by input instead of using the session default."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from slotwise.operators import skew, targets
from slotwise.queries import factors, summaries
from slotwise.sources import partitions
from tests.support import collect_sorted_rows, create_sales_df, settings

PARTITION_COUNT_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def grow_input(monkeypatch):
    """Return a function that patches every input size estimate to require the given number of tasks."""

    def patch_input_size(num_tasks=23):
        for module in (skew, partitions):
            monkeypatch.setattr(
                module,
                "input_bytes",
                lambda _: (num_tasks - 1) * partitions.INPUT_BYTES_PER_TASK,
            )

    return patch_input_size


@pytest.fixture
def shuffles(spark, capsys):
    """Disable auto-broadcast joins and yield a function listing a DataFrame's shuffle keys and partition counts."""

    def list_shuffles(df):
        df.explain()
        matches = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", capsys.readouterr().out
        )
        return [(re.sub(r"#\d+L?", "", keys), int(count)) for keys, count in matches]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield list_shuffles


@pytest.fixture
def written(monkeypatch, shuffles):
    """Record the shuffles in the plan of each Parquet write."""
    original_write = DataFrameWriter.parquet
    recorded_shuffles = []

    def record_and_write(writer, path):
        recorded_shuffles.append(shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_shuffles


def get_store_shuffle_partition_counts(shuffles):
    return {count for keys, count in shuffles if "store_id" in keys}


def test_table_write_scales_shuffle_partitions_with_input_size(
    spark, messy_dir, warehouse, grow_input, written
):
    daily_summary = summaries.daily_summary(spark, messy_dir)
    grow_input()
    warehouse.daily_summary.replace(daily_summary)
    assert get_store_shuffle_partition_counts(*written) == {23}
    assert spark.conf.get(PARTITION_COUNT_KEY, None) is None
    assert collect_sorted_rows(
        warehouse.daily_summary.read(), *daily_summary.columns
    ) == collect_sorted_rows(daily_summary)


def test_overlapping_writes_keep_max_partition_count_until_all_finish(
    spark, grow_input
):
    with settings(spark, {PARTITION_COUNT_KEY: "10"}):
        grow_input(40)
        with partitions.small_partitions(spark.range(1)):
            grow_input(20)
            with partitions.small_partitions(spark.range(1)):
                assert spark.conf.get(PARTITION_COUNT_KEY) == "40"
            assert spark.conf.get(PARTITION_COUNT_KEY) == "40"
        assert spark.conf.get(PARTITION_COUNT_KEY) == "10"


def test_row_numbering_scales_range_buckets_with_input_size(
    spark, grow_input, monkeypatch
):
    original_cut_points = skew._cut_points
    boundaries = []
    monkeypatch.setattr(
        skew,
        "_cut_points",
        lambda *args: boundaries.append(original_cut_points(*args)) or boundaries[-1],
    )
    grow_input(200)
    numbered = skew.with_row_number(
        spark.range(3000).withColumn("store_id", F.lit(1)), ["store_id"], ["id"], "line"
    )
    assert len(boundaries[0].first()["_cuts"]) == 800
    assert collect_sorted_rows(numbered, "id", "line") == [
        (number, number + 1) for number in range(3000)
    ]


def test_slot_attainment_has_single_aggregation_in_final_stage(
    spark, messy_dir, grow_input, capsys
):
    grow_input()
    summaries.slot_attainment(spark, messy_dir).explain()
    assert capsys.readouterr().out.partition("Exchange")[0].count("HashAggregate") == 2


def test_slot_reentered_over_many_weeks_is_preaggregated_to_three_rows(
    spark, monkeypatch
):
    sales = create_sales_df(
        spark,
        [("2026/01/07", "10:00", 1, 10 * number) for number in range(30)],
        first_id=0,
    )
    sales = sales.withColumn(
        "entered_at", F.lit(date(2025, 12, 22)) + 7 * F.col("entry_id").cast("int")
    )
    original_slot_history = targets.slot_history
    row_counts = []
    monkeypatch.setattr(
        targets,
        "slot_history",
        lambda df, *args: row_counts.append(df.count())
        or original_slot_history(df, *args),
    )
    for as_of, expected in (
        (date(2026, 1, 11), (30, 3, 10, 145)),
        (date(2026, 1, 18), (30, 4, 15, 145)),
    ):
        as_of_targets = targets.point_in_time_targets(sales, as_of)
        assert collect_sorted_rows(
            as_of_targets, "history_rows", "known_rows", "known_rev", "final_rev"
        ) == [expected]
    assert row_counts == [3, 3]


def test_target_and_weather_joins_scale_shuffle_partitions_with_input_size(
    spark, messy_dir, grow_input, written
):
    grow_input()
    factors.adjusted_target_accuracy(spark, messy_dir)
    assert get_store_shuffle_partition_counts(written[0]) == {23}


def test_salted_join_keeps_each_row_once_and_distributes_skewed_null_key(
    spark, grow_input
):
    df = spark.range(9000).selectExpr(
        "id AS entry_id", "IF(id % 10 = 0, id % 700, NULL) AS store_id"
    )
    expected = collect_sorted_rows(
        skew.join_lookup(df, df.groupBy("store_id").count(), ["store_id"])
    )
    grow_input()
    totals = skew.aggregate_store_totals(
        df,
        ["store_id"],
        F.count("*").alias("rows"),
        skew.salt_bitmask(df).alias("shares"),
    )
    joined = skew.salted_join(df, totals, ["store_id"])
    assert collect_sorted_rows(joined, "entry_id", "store_id", "rows") == expected
    assert (
        max(
            count
            for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9000 / 4
    )


def test_chain_attainment_counts_stores_without_reshuffling_daily_rows(
    spark, messy_dir, grow_input, shuffles
):
    grow_input()
    assert get_store_shuffle_partition_counts(
        shuffles(summaries.chain_attainment(spark, messy_dir))
    ) == {23}
