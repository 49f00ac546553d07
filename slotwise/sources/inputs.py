"""Readers for the input folder, which holds one Parquet table (a file or folder) per source sheet."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Inputs:
    """The raw input sheets in a folder, each stored as ``<name>.parquet``. Cells are unparsed strings."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    @cached_property
    def slot_entries(self) -> DataFrame:
        """Hourly sales rows entered by staff."""
        return self._read("slot_entries")

    @cached_property
    def stored_targets(self) -> DataFrame:
        """Existing target sheets, before a refresh."""
        return self._read("stored_targets")

    @cached_property
    def sheet_files(self) -> DataFrame:
        """CSV files uploaded by franchise stores, one row per file."""
        return self._read("sheet_files")

    @cached_property
    def daily_archive(self) -> DataFrame:
        """Daily summary sheets from previous seasons."""
        return self._read("daily_archive")

    @cached_property
    def weekly_archive(self) -> DataFrame:
        """Weekly summary sheets from previous seasons."""
        return self._read("weekly_archive")

    @cached_property
    def forecast_archive(self) -> DataFrame:
        """Tagged forecast reports from previous seasons."""
        return self._read("forecast_archive")

    @cached_property
    def external_factors(self) -> DataFrame:
        """The stores' daily notes on weather, events and school holidays."""
        return self._read("external_factors")

    @cached_property
    def holidays(self) -> DataFrame:
        """Holiday dates and names."""
        return self._read("holidays")
