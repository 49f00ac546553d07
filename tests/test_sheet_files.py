"""Test ingestion of CSV files with varying headers, using Python's CSV reader as the reference."""

from slotwise.operators.sheet_files import bad_records, file_sales, parse_typed_records
from slotwise.queries import loading
from slotwise.sources.csv_files import read_uploads
from tests.brute_force import load_files
from tests.support import assert_same_rows, collect_sorted_rows


def get_expected_status(file):
    if not file["named"]:
        return "empty"
    return (
        "missing_columns" if file["missing"] else "ok" if file["sales"] else "no_rows"
    )


def parse_sheet_content(spark, content):
    return parse_typed_records(
        spark.createDataFrame(
            [(1, 2, content)], "file_id long, store_id long, content string"
        )
    )


def test_ingest_loads_valid_rows_and_quarantines_invalid_data(
    spark, data_dir, warehouse
):
    files = load_files(data_dir)
    sales = loading.ingest_sheet_files(spark, data_dir, warehouse.path)
    assert_same_rows(sales.collect(), [row for file in files for row in file["sales"]])
    expected_rejected = [
        (file["file_id"], get_expected_status(file), file["content"])
        for file in files
        if not file["sales"]
    ]
    assert collect_sorted_rows(
        warehouse.rejected_files.read(), "file_id", "status", "content"
    ) == sorted(expected_rejected)
    assert (
        warehouse.rejected_records.read().count()
        == sum(file["bad_dates"] for file in files)
        > 0
    )


def test_audit_reports_every_file(spark, data_dir):
    expected = [
        (
            f["file_id"],
            f["store_id"],
            get_expected_status(f),
            f["named"],
            ",".join(f["missing"]),
            len(f["sales"]),
            f["bad_dates"],
        )
        for f in load_files(data_dir)
    ]
    assert_same_rows(loading.sheet_file_audit(spark, data_dir).collect(), expected)


def test_parses_long_fields_and_wide_records(spark):
    memo = 'say ""hi"",\n' * 100_000
    padding = "," * 20_000
    content = f'Date,memo{padding},Time,cups,revenues\r\n2026/01/05,"{memo}"{padding},0.5,3,40\r\n'
    assert collect_sorted_rows(
        file_sales(parse_sheet_content(spark, content)), "time", "cups", "revenue"
    ) == [("12:00", 3, 40)]


def test_unescaped_quote_does_not_affect_subsequent_records(spark):
    content = 'Date,memo,Time,cups,revenues\n2026/01/05,5" cups,10:00,1,10\nsoon,,11:00,2,20\n2026/01/05,7",12:00,3,30'
    records = parse_sheet_content(spark, content)
    assert collect_sorted_rows(file_sales(records), "revenue") == [(10,), (30,)]
    assert collect_sorted_rows(bad_records(records), "record_no", "record") == [
        (2, "soon,,11:00,2,20")
    ]


def test_reads_uploads_from_store_partition_directories(spark, tmp_path):
    contents = {
        7: "Date,Time,cups,revenues\n2026/1/5,10:00,1,10\n",
        8: "time,revenue,cups,date\n11:00,20,2,2026-01-06",
    }
    for store_id, content in contents.items():
        (tmp_path / f"store_id={store_id}").mkdir()
        (tmp_path / f"store_id={store_id}" / "week 2.csv").write_text(
            content, encoding="utf-8-sig"
        )
    files = read_uploads(spark, str(tmp_path))
    assert collect_sorted_rows(files, "store_id", "file_name") == [
        (7, "week 2.csv"),
        (8, "week 2.csv"),
    ]
    sales = file_sales(parse_typed_records(files))
    assert collect_sorted_rows(sales, "store_id", "date", "revenue") == [
        (7, "2026-01-05", 10),
        (8, "2026-01-06", 20),
    ]
