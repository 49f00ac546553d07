"""Tests for stored tables, CSV I/O and scratch storage."""

from datetime import date
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slotwise.sources import stored_table
from slotwise.sources.csv_export import CsvExport
from slotwise.sources.csv_files import read_text_sheet, read_typed_csv
from slotwise.sources.scratch import materialized, get_shared_folder
from slotwise.sources.stored_table import KeyedTable, StoredTable, WeeklyTable
from tests.support import create_df, collect_sorted_rows, settings

SCHEMA = "week_start date, amount bigint"
WEEKS = [date(2026, 1, 5), date(2026, 1, 12), date(2026, 1, 19)]


def create_amounts_df(spark, *amounts):
    return create_df(spark, zip(WEEKS, amounts), SCHEMA)


def collect_amounts(df):
    return [amount for _, amount in collect_sorted_rows(df)]


TABLE_KINDS = [StoredTable, WeeklyTable, partial(KeyedTable, keys=[])]
parametrize_tables_and_exports = pytest.mark.parametrize(
    "table", [*TABLE_KINDS, CsvExport], indirect=True
)


@pytest.fixture(params=TABLE_KINDS)
def table(request, spark, tmp_path):
    return request.param(spark, str(tmp_path / "a table"), SCHEMA)


@parametrize_tables_and_exports
def test_missing_or_truncated_table_reads_as_empty(spark, table):
    assert not table.exists() and table.read().dtypes == [
        ("week_start", "date"),
        ("amount", "bigint"),
    ]
    table.replace(create_amounts_df(spark, 1, 2))
    table.replace(create_amounts_df(spark))
    assert table.exists() and collect_amounts(table.read()) == []


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    table.replace(create_amounts_df(spark, 1, 2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") * 10))
    assert (collect_amounts(snapshot_df), collect_amounts(table.read())) == (
        [1, 2],
        [10, 20],
    )
    assert len(table.unused_folders()) == 1


def test_append_limits_folder_count_and_keeps_latest_batch_separate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PARTS", 3)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(6):
        table.append(create_amounts_df(spark, batch_id), batch_id)
        assert len(table.data_folders()) <= 3
    assert collect_amounts(table.read()) == list(range(6))
    assert (table.last_batch(), collect_amounts(table.read(from_batch=5))) == (5, [5])


@parametrize_tables_and_exports
def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(create_amounts_df(spark, 1, 2))
    failing_col = F.when(
        F.col("id") == 99, F.raise_error("failed on purpose")
    ).otherwise(F.col("id"))
    with pytest.raises(Exception, match="failed on purpose"):
        table.replace(
            spark.range(100).select(
                F.lit(WEEKS[0]).alias("week_start"), failing_col.alias("amount")
            )
        )
    assert collect_amounts(table.read()) == [1, 2]
    table.replace(create_amounts_df(spark, 3))
    assert collect_amounts(table.read()) == [3]


def test_append_ignores_replayed_batches(spark, table):
    for batch_id, amount in [(0, 1), (1, 2), (1, 2), (0, 1)]:
        table.append(create_amounts_df(spark, amount), batch_id)
    assert (
        collect_amounts(table.read()),
        collect_amounts(table.read(from_batch=1)),
    ) == ([1, 2], [2])


def test_revise_upserts_and_deletes_keys_and_compacts_only_weeks_over_part_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PARTS_PER_WEEK", 3)
    table = KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, keys=[])
    table.replace(create_amounts_df(spark, 1, 2, 3))
    original_files = table.read().inputFiles()
    table.revise(create_amounts_df(spark, 7, 8))
    table.revise(create_amounts_df(spark, 9), withdrawn=create_amounts_df(spark, 0, 0))
    assert collect_amounts(table.read()) == [9, 3] and collect_amounts(
        table.read(WEEKS[1:])
    ) == [3]
    assert set(original_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="compact"):
        table.data_folders()

    table.revise(create_amounts_df(spark, 5).union(create_amounts_df(spark, 6)))
    assert collect_amounts(table.read()) == [5, 6, 3]
    assert (
        len(table.read(WEEKS[:1]).inputFiles()) == 1
        and table.read(WEEKS[2:]).inputFiles()[0] in original_files
    )
    table.compact()
    assert collect_amounts(spark.read.parquet(*table.data_folders())) == [5, 6, 3]


def test_latest_revisions_are_queryable_from_raw_parquet_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=[])
    table.revise(create_amounts_df(spark, 1, 2, 3))
    table.revise(create_amounts_df(spark, 7), withdrawn=create_amounts_df(spark, 0, 0))
    raw_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "data")
    )
    latest_batch_df = raw_df.groupBy("week_start").agg(
        F.max("write_batch").alias("write_batch")
    )
    current_df = (
        raw_df.join(latest_batch_df, latest_batch_df.columns)
        .filter("NOT is_withdrawn")
        .select("week_start", "amount")
    )
    assert collect_amounts(current_df) == collect_amounts(table.read()) == [7, 3]
    assert "revision" not in table.folder.read_text("manifests/00000002.json")


def test_writes_one_file_per_week_from_many_input_partitions(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), SCHEMA)
    df = (
        spark.range(320, numPartitions=32)
        .select(F.explode(F.lit(WEEKS)), "id")
        .toDF("week_start", "amount")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(df)
    assert len(table.read().inputFiles()) == len(WEEKS)


def test_append_unseen_deduplicates_by_id(spark, table):
    table.replace(create_amounts_df(spark, 1))
    for _ in range(2):
        table.append_unseen(
            create_amounts_df(spark, 1, 2).union(create_amounts_df(spark, 1, 2)),
            "amount",
        )
    assert collect_amounts(table.read()) == [1, 2]


def test_manifest_cannot_be_overwritten(spark, table):
    table.replace(create_amounts_df(spark, 1))
    with pytest.raises(FileExistsError):
        table.folder.create_text("manifests/00000001.json", "{}")
    assert collect_amounts(table.read()) == [1]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random cells from tokens that CSV readers and writers often mishandle.
    tokens = [
        *'a ,"\\#\t\n\r\0',
        "\r\n",
        '""',
        "null",
        "週",
        "🧋",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]
    rng = Random(2)
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(4000)] + [
        "long" * 50_000
    ]
    rows = [(text, index, texts[-index]) for index, text in enumerate(texts)]
    table = CsvExport(
        spark, str(tmp_path / "export"), "first string, number int, last string"
    )
    table.replace(create_df(spark, rows, "first string, number int, last string"))
    assert collect_sorted_rows(table.read()) == sorted(rows)


def test_csv_export_is_spreadsheet_compatible(spark, tmp_path):
    schema = "day date, label string, pct double"
    table = CsvExport(spark, str(tmp_path / "export"), schema)
    table.replace(create_df(spark, [(WEEKS[0], '週一, "late"', None)], schema))
    (csv_file,) = Path(table.path).glob("*.csv")
    assert (
        csv_file.read_text(encoding="utf-8")
        == 'day,label,pct\n2026/01/05,"週一, ""late""",\n'
    )


@pytest.mark.parametrize(
    "text",
    [
        "week,amount\n2026/01/05,1\n",
        "week_start,amount\n2026/01/05,x\n",
        "week_start,amount\n2026/02/30,1\n",
    ],
)
def test_read_typed_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(
        Exception,
        match="header does not conform|MALFORMED_RECORD|CANNOT_PARSE|Fail to parse",
    ):
        read_typed_csv(spark, str(tmp_path), SCHEMA).collect()


def test_read_text_sheet_drops_unnamed_columns_and_spacer_rows(spark, tmp_path):
    wide_space = "\N{IDEOGRAPHIC SPACE}"
    lines = [
        f",Date, ,No. of cups,{wide_space},, ",
        "x,2026/01/05,x,007,x,x,x",
        f"x,{wide_space},x,1,,,",
        ",,,2",
        ",\t,,3",
        ",1/6",
    ]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    sheet_df = read_text_sheet(spark, str(tmp_path))
    assert sheet_df.columns == ["Date", "No. of cups"]
    assert sorted(map(tuple, sheet_df.collect())) == [
        ("1/6", None),
        ("2026/01/05", "007"),
    ]


def test_read_text_sheet_rejects_inconsistent_column_order(spark, tmp_path):
    for store_id in (7, 8):
        (tmp_path / f"store_id={store_id}").mkdir()
        (tmp_path / f"store_id={store_id}" / "sheet.csv").write_text(
            "Date,cups,revenues\n2026/01/05,1,100\n"
        )
    assert collect_sorted_rows(
        read_text_sheet(spark, str(tmp_path)), "store_id", "cups"
    ) == [(7, "1"), (8, "1")]
    (tmp_path / "store_id=8" / "sheet.csv").write_text(
        "Date,revenues,cups\n2026/01/05,100,1\n"
    )
    with pytest.raises(ValueError, match="different headers"):
        read_text_sheet(spark, str(tmp_path))


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3, numPartitions=1), "numbers") as numbers_df:
        data_file = Path(numbers_df.inputFiles()[0].removeprefix("file://"))
        assert (
            data_file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
            and numbers_df.count() == 3
        )
    assert not data_file.exists() and data_file.parents[2].exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session)
