"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotwise import schemas
from slotwise.operators.cleaning import clean_sales


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows as plain tuples, casting dates to strings and selecting only ``columns`` if given."""
    date_casts = {
        name: df[name].cast("string") for name, dtype in df.dtypes if dtype == "date"
    }
    return sorted(
        map(
            tuple, df.withColumns(date_casts).select(*(columns or df.columns)).collect()
        ),
        key=_sort_key,
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that scanning it does not require Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def create_entries_df(
    spark: SparkSession, rows: Iterable[tuple], store_id: int = 1, first_id: int = 1
) -> DataFrame:
    """Create one store's raw hourly entries from (date, time, cups, revenue) tuples."""
    string_rows = [
        [None if cell is None else str(cell) for cell in row] for row in rows
    ]
    entries = [
        (
            entry_id,
            store_id,
            day,
            "Mon",
            "W00",
            time,
            "1",
            cups,
            revenue,
            None,
            datetime(2026, 1, 1),
        )
        for entry_id, (day, time, cups, revenue) in enumerate(string_rows, first_id)
    ]
    return create_df(spark, entries, schemas.ENTRIES)


def create_sales_df(
    spark: SparkSession, rows: Iterable[tuple], store_id: int = 1, first_id: int = 1
) -> DataFrame:
    """Create entries with ``create_entries_df`` and clean them with ``clean_sales``."""
    return clean_sales(create_entries_df(spark, rows, store_id, first_id))


def create_holidays_df(spark: SparkSession, *rows: tuple[str, str | None]) -> DataFrame:
    """Create a holidays DataFrame from (date, name) pairs."""
    return create_df(spark, rows, "date string, holiday string").selectExpr(
        "date(date) AS date", "holiday"
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
