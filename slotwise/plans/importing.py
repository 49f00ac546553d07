"""Build an input folder from spreadsheet tabs exported as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise import schemas
from slotwise.operators.cleaning import (
    filter_valid_dates,
    require_columns,
    standardize_entries,
)
from slotwise.sources.csv_files import read_text_sheet, read_uploads
from slotwise.sources.filesystem import Folder

DEFAULT_STORE_ID = 1


def import_csv_sheets(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Convert each ``<table>.csv`` file or folder to a Parquet table in a new input folder.

    Multi-store exports use ``store_id=<id>`` partition directories; otherwise all rows default to
    store 1. Row IDs follow file order. A table without an export is created empty. All files of a
    table must share the same header; files with different headers belong under ``sheet_files.csv``.
    """
    export_dir = Folder(spark, csv_dir)
    export_names = export_dir.names("")
    tables = {
        **schemas.TEXT_SHEETS,
        "holidays": schemas.HOLIDAYS,
        "sheet_files": schemas.SHEET_FILES,
    }
    if not any(f"{name}.csv" in export_names for name in tables):
        raise FileNotFoundError(
            f"{export_dir.path} holds no export of any of: {', '.join(tables)}"
        )
    for name, ddl in tables.items():
        schema = StructType.fromDDL(ddl)
        if f"{name}.csv" in export_names:
            df = _read_export(spark, f"{export_dir.path}/{name}.csv", name, schema)
        else:
            df = spark.range(0).select()
        df.to(schema).write.parquet(f"{data_dir}/{name}.parquet")


def _read_export(
    spark: SparkSession, path: str, table_name: str, schema: StructType
) -> DataFrame:
    if table_name == "sheet_files":
        return read_uploads(spark, path)
    sheet = read_text_sheet(spark, path)
    if table_name in schemas.TEXT_SHEETS:
        store_id = (
            F.col("store_id")
            if "store_id" in sheet.columns
            else F.lit(DEFAULT_STORE_ID)
        )
        sheet = sheet.withColumns(
            {
                schema.names[0]: F.monotonically_increasing_id(),
                "store_id": store_id.cast("long"),
            }
        )
    if table_name == "slot_entries":
        entered_at = (
            F.col("entered_at") if "entered_at" in sheet.columns else F.lit(None)
        )
        sheet = standardize_entries(sheet).withColumnRenamed("revenue", "revenues")
        return sheet.withColumn("entered_at", entered_at.cast("timestamp_ntz"))
    require_columns(sheet, ["date"], f"export {table_name}.csv")
    return filter_valid_dates(sheet) if table_name == "holidays" else sheet
