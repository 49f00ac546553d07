"""Load manually entered sheets and CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import cleaning, sheet_files
from slotwise.operators.holidays import with_holiday_name
from slotwise.plans import loading
from slotwise.sources.inputs import Inputs
from slotwise.sources.warehouse import Warehouse


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales from an input directory, including ``entered_at``. Nothing is written."""
    return cleaning.clean_sales(Inputs(spark, data_dir).slot_entries)


def clean_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Return cleaned sales and write rows with blank or unparseable dates to the quarantine table."""
    entries = Inputs(spark, data_dir).slot_entries
    loading.quarantine_entries(entries, Warehouse(spark, out_dir), strict)
    return cleaning.clean_sales(entries).drop("entered_at")


def rejected_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine hourly rows rejected during loading and return each row's rejection reason and revenue."""
    warehouse = Warehouse(spark, out_dir)
    loading.quarantine_entries(Inputs(spark, data_dir).slot_entries, warehouse, strict)
    return cleaning.summarize_rejected_entries(warehouse.rejected_entries.read())


def clean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored target sheet into typed columns."""
    return cleaning.clean_targets(Inputs(spark, data_dir).stored_targets)


def clean_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived daily summary sheets and add holiday names."""
    inputs = Inputs(spark, data_dir)
    return with_holiday_name(
        cleaning.clean_daily_summaries(inputs.daily_archive), inputs.holidays
    )


def clean_weekly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived weekly summary sheets. Blank or unparseable measures default to 0."""
    return cleaning.clean_weekly_summaries(Inputs(spark, data_dir).weekly_archive)


def ingest_sheet_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest franchise store CSV files into one typed sales table, mapping columns by each file's header."""
    warehouse = Warehouse(spark, out_dir)
    loading.ingest_sheet_files(Inputs(spark, data_dir).sheet_files, warehouse)
    return warehouse.file_sales.read()


def sheet_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file can be loaded, its missing header columns and its dropped record count."""
    files = Inputs(spark, data_dir).sheet_files.select(*sheet_files.FILE_KEY, "content")
    return sheet_files.audit_files(files, sheet_files.parse_typed_records(files)).drop(
        "content"
    )
