"""Tests that task count scales with input size while task size stays bounded."""

import re
from datetime import date

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from slotwise.operators import skew
from slotwise.operators.targets import (
    merge_targets,
    target_table_profile,
    weeks_to_merge,
)
from slotwise.plans.incremental import affected_targets
from slotwise.queries import summaries, targets
from slotwise.queries.loading import clean_targets, read_sales
from slotwise.sources.filesystem import input_bytes
from slotwise.sources.inputs import Inputs
from slotwise.streaming.targets import seed_targets
from tests.support import assert_same_rows, create_df, settings

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def grow_input(monkeypatch):
    """Return a function that patches every input's reported size to require 23 tasks."""
    return lambda: monkeypatch.setattr(
        skew, "input_bytes", lambda _: 22 * skew._INPUT_BYTES_PER_TASK
    )


def get_shuffle_partitioning(df, capsys):
    """Return the partition keys and partition count of each hash shuffle in the physical plan."""
    df.explain()
    return re.findall(
        r"Exchange hashpartitioning\((.*)\), [A-Z]",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )


def test_input_bytes_sums_file_sizes_with_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "週 1+2%20"
    spark.range(100, numPartitions=3).write.parquet(str(folder))
    expected_bytes = sum(file.stat().st_size for file in folder.glob("part-*"))
    assert input_bytes(spark.read.parquet(str(folder)).distinct()) == expected_bytes > 0
    assert input_bytes(spark.range(3)) == 0


@pytest.mark.parametrize(
    "query",
    [
        targets.target_upsert_changes,
        targets.point_in_time_targets,
        summaries.slot_attainment,
        summaries.chain_attainment,
    ],
)
def test_slot_history_partitions_scale_with_input_without_changing_results(
    spark, small_dir, capsys, grow_input, query
):
    expected = query(spark, small_dir).collect()
    grow_input()
    result_df = query(spark, small_dir)
    assert "store_id, 23" in get_shuffle_partitioning(result_df, capsys)
    assert_same_rows(result_df.collect(), expected)


def test_weeks_to_merge_scans_stored_targets_once(spark):
    weeks = [date(2026, 3, day) for day in (2, 9, 16, 23, 30)]
    schema = "store_id long, date date, week_start date, week_num string, time string, target_cups int, target_rev int"
    rows_read = spark.sparkContext.accumulator(0)

    def create_targets_df(*revenues):
        return create_df(
            spark,
            [
                (1, weeks[i], weeks[i], "W", "10:00", 1, revenue)
                for i, revenue in revenues
            ],
            schema,
        )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stored_df = create_targets_df((0, 5), (1, 5), (2, None), (3, 5), (3, 6)).mapInArrow(
        count_rows, schema
    )
    assert weeks_to_merge(stored_df, create_targets_df((0, 5), (2, 0), (4, 5))) == set(
        weeks[2:]
    )
    assert rows_read.value == 5


def test_table_profile_shuffle_keys_exclude_time(spark, small_dir, capsys):
    assert not any(
        "time" in keys
        for keys in get_shuffle_partitioning(
            target_table_profile(clean_targets(spark, small_dir)), capsys
        )
    )


def test_seed_targets_partitions_scale_with_input(
    spark, small_dir, warehouse, capsys, grow_input, monkeypatch
):
    grow_input()
    written_dfs = []
    monkeypatch.setattr(
        type(warehouse.targets), "replace", lambda _, df: written_dfs.append(df)
    )
    seed_targets(Inputs(spark, small_dir).stored_targets, warehouse)
    assert get_shuffle_partitioning(*written_dfs, capsys) == ["store_id, date, 23"]


def test_weekly_write_caps_partition_size_and_restores_config(
    spark, small_dir, warehouse, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    observed_sizes = []

    def spy_parquet(writer, path):
        observed_sizes.append(spark.conf.get(PARTITION_SIZE_KEY))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    warehouse.targets.replace(clean_targets(spark, small_dir))
    assert spark.conf.get(PARTITION_SIZE_KEY, None) is None
    with settings(spark, {PARTITION_SIZE_KEY: "1m"}):
        warehouse.targets.compact()
        assert spark.conf.get(PARTITION_SIZE_KEY) == "1m"
    assert observed_sizes == [str(16 << 20), str(1 << 20)]


def test_merge_targets_partitions_scale_with_input_without_changing_results(
    spark, small_dir, capsys, grow_input
):
    stored_df = clean_targets(spark, small_dir)
    new_df = targets.slot_targets(spark, small_dir)
    expected = merge_targets(stored_df, new_df).collect()
    grow_input()
    merged_df = merge_targets(stored_df, new_df)
    assert get_shuffle_partitioning(merged_df, capsys)[0] == "store_id, date, 23"
    assert_same_rows(merged_df.collect(), expected)


def test_affected_targets_reuses_store_partitioning(
    spark, small_dir, warehouse, capsys
):
    warehouse.sales_history.replace(read_sales(spark, small_dir))
    monday = date(2026, 1, 5)
    days_df = create_df(spark, [(1001, monday)], "store_id long, date date")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_shuffle_partitioning(
                affected_targets(days_df, {monday}, warehouse.sales_history, monday),
                capsys,
            )[0]
            == "store_id, 8"
        )


@pytest.mark.parametrize("name", ["targets", "run_days"])
def test_table_write_caps_input_split_size_and_restores_config(
    spark, warehouse, monkeypatch, name
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    original_parquet = DataFrameWriter.parquet
    observed_sizes = []

    def spy_parquet(writer, path):
        observed_sizes.extend(
            [spark.conf.get(split_size_key), spark.conf.get(PARTITION_SIZE_KEY)]
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    table = getattr(warehouse, name)
    with settings(spark, {split_size_key: "128m"}):
        table.replace(table.read())
        assert spark.conf.get(split_size_key) == "128m"
    assert observed_sizes == [str(16 << 20)] * 2
