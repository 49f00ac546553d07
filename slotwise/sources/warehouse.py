"""Catalog of the tables that jobs maintain under one output folder."""

from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from slotwise import schemas
from slotwise.sources.csv_export import CsvExport
from slotwise.sources.scratch import create_scratch_folder
from slotwise.sources.stored_table import KeyedTable, StoredTable, WeeklyTable

Table = TypeVar("Table", bound=StoredTable | CsvExport)


class _TableDescriptor(Generic[Table]):
    """Descriptor for a table stored in the subfolder named after the attribute."""

    def __init__(self, kind: type[Table], schema: str, **options: object):
        self._kind = kind
        self._schema = schema
        self._options = options

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, warehouse: "Warehouse", owner: type | None = None) -> Table:
        if warehouse is None:
            return self
        return self._kind(
            warehouse.spark,
            f"{warehouse.path}/{self._name}",
            self._schema,
            **self._options,
        )


class Warehouse:
    """The output tables under ``path``, which defaults to a new scratch folder deleted on application exit."""

    sales = _TableDescriptor(WeeklyTable, schemas.STORED_SALES)
    rejected_entries = _TableDescriptor(StoredTable, schemas.REJECTED_ENTRIES)
    sales_history = _TableDescriptor(WeeklyTable, schemas.SALES)
    run_days = _TableDescriptor(StoredTable, schemas.RUN_DAYS)

    file_sales = _TableDescriptor(KeyedTable, schemas.FILE_SALES, keys=["file_id"])
    file_versions = _TableDescriptor(StoredTable, schemas.FILE_VERSIONS)
    rejected_files = _TableDescriptor(StoredTable, schemas.REJECTED_FILES)
    rejected_records = _TableDescriptor(StoredTable, schemas.REJECTED_RECORDS)

    targets = _TableDescriptor(
        KeyedTable, schemas.TARGETS, keys=["store_id", "date", "time"]
    )
    daily_summary = _TableDescriptor(
        KeyedTable, schemas.DAILY_SUMMARY, keys=["store_id", "date"]
    )
    weekly_summary = _TableDescriptor(
        KeyedTable, schemas.WEEKLY_SUMMARY, keys=["store_id"]
    )
    target_notices = _TableDescriptor(
        KeyedTable, schemas.TARGET_NOTICES, keys=["store_id", "date"]
    )
    day_targets = _TableDescriptor(WeeklyTable, schemas.DAY_TARGETS)

    backtest_predictions = _TableDescriptor(StoredTable, schemas.BACKTEST_PREDICTIONS)
    weekly_scores = _TableDescriptor(StoredTable, schemas.WEEKLY_SCORES)
    overall_scores = _TableDescriptor(StoredTable, schemas.OVERALL_SCORES)
    forecast_report = _TableDescriptor(StoredTable, schemas.FORECAST_REPORT)
    holdout_scores = _TableDescriptor(StoredTable, schemas.HOLDOUT_SCORES)
    feature_importance = _TableDescriptor(StoredTable, schemas.FEATURE_IMPORTANCE)
    candidate_predictions = _TableDescriptor(StoredTable, schemas.CANDIDATE_PREDICTIONS)
    candidate_scores = _TableDescriptor(StoredTable, schemas.CANDIDATE_SCORES)
    candidate_ranking = _TableDescriptor(StoredTable, schemas.MODEL_RANKING)

    seasonal_mean_model = _TableDescriptor(StoredTable, schemas.SEASONAL_MEAN_MODEL)
    linear_model = _TableDescriptor(StoredTable, schemas.LINEAR_MODEL)
    forest_model = _TableDescriptor(StoredTable, schemas.FOREST_MODEL)
    next_week_forecast = _TableDescriptor(StoredTable, schemas.NEXT_WEEK_FORECAST)

    daily_sheet = _TableDescriptor(CsvExport, schemas.DAILY_SHEET)
    weekly_sheet = _TableDescriptor(CsvExport, schemas.WEEKLY_SHEET)
    target_sheet = _TableDescriptor(CsvExport, schemas.TARGET_SHEET)
    sales_extract = _TableDescriptor(CsvExport, schemas.SALES_EXTRACT)

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else create_scratch_folder(spark, "output")
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because they share batch IDs."""
        return f"{self.path}/progress/{stream_name}"
