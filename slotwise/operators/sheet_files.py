"""Load CSV exports of the hourly sheet whose headers differ from file to file.

Spark's CSV reader applies one header to all files. Instead, each file is loaded as one row with its text in
``content``, then split into records with a regex and parsed using its own header.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.cells import raw_text, evaluate_once, is_blank
from slotwise.operators.cleaning import (
    HEADER_ALIASES,
    REQUIRED_SALES_CELLS,
    SALES_CELLS,
    has_invalid_date,
    sales_columns,
    with_parsed_date,
)

FILE_KEY = ["file_id", "store_id"]

# A quote is special only at the start of a cell. Possessive quantifiers keep matching linear in the input length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?:\A\ufeff)?+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def with_header_metadata(files: DataFrame) -> DataFrame:
    """Parse each file's header and add ``named_columns``, ``missing_columns`` and ``layout``.

    ``layout`` holds the 1-based position of every known column and of the ``first`` named column.
    """
    return files.withColumn("header", _header_names()).select(
        *files.columns, *_header_metadata_columns()
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse files that have the required columns into records with string cells and a parsed date.

    ``record_no`` starts at 1 after the header. Records whose first named column is blank are dropped.
    """
    records = F.posexplode(_split_records(F.col("content"))).alias(
        "record_no", "record"
    )
    return with_parsed_date(
        with_header_metadata(files)
        .filter(F.col("missing_columns") == "")
        .select(*FILE_KEY, "layout", records)
        .filter(F.col("record_no") > 0)
        .withColumn("cells", evaluate_once(_split_cells(F.col("record"))))
        .filter(~is_blank(_get_cell("first")))
        .select(
            *FILE_KEY,
            "record_no",
            "record",
            *[_get_cell(name).alias(name) for name in SALES_CELLS],
        )
    )


def parse_typed_records(files: DataFrame) -> DataFrame:
    """Return the valid sales and the records with invalid dates from ``parse_file_records``.

    Valid sales have a ``date`` and typed columns. A record with an unparseable date has a null ``date`` and
    keeps its raw text in ``bad_record``.
    """
    bad_record = F.when(F.col("date").isNull(), F.col("record")).alias("bad_record")
    records = parse_file_records(files).filter(
        F.col("date").isNotNull() | has_invalid_date()
    )
    return records.select(*FILE_KEY, *sales_columns(), "record_no", bad_record)


def file_sales(records: DataFrame) -> DataFrame:
    """Select the valid sales from the output of ``parse_typed_records``."""
    return records.filter(F.col("date").isNotNull()).drop("record_no", "bad_record")


def bad_records(records: DataFrame) -> DataFrame:
    """Select the raw records with unparseable dates from the output of ``parse_typed_records``."""
    return records.filter(F.col("date").isNull()).select(
        *FILE_KEY, "record_no", F.col("bad_record").alias("record")
    )


def audit_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add each file's ``status``, missing columns, and counts of loaded and rejected records."""
    counts = records.groupBy("file_id").agg(
        F.count("date").alias("loaded_rows"),
        F.count_if(F.col("date").isNull()).alias("bad_date_rows"),
    )
    status = (
        F.when(F.col("named_columns") == 0, "empty")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("loaded_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    audited = (
        with_header_metadata(files)
        .join(counts, "file_id", "left")
        .fillna({"loaded_rows": 0, "bad_date_rows": 0})
    )
    return audited.select(
        *files.columns,
        status.alias("status"),
        "named_columns",
        "missing_columns",
        "loaded_rows",
        "bad_date_rows",
    )


def unusable_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``audit_files`` rows for files with no valid sales."""
    return audit_files(files, records).filter(F.col("status") != "ok")


@cache
def _header_names() -> Column:
    first_record = F.regexp_extract(raw_text(F.col("content")), _RECORD_PATTERN, 1)
    aliases = F.create_map(
        *[F.lit(name) for pair in HEADER_ALIASES.items() for name in pair]
    )
    headers = F.transform(_split_cells(first_record), _unquote)
    return evaluate_once(
        F.transform(
            headers, lambda name: F.coalesce(F.try_element_at(aliases, name), name)
        )
    )


@cache
def _header_metadata_columns() -> tuple[Column, ...]:
    is_named = F.transform("header", lambda name: ~is_blank(name))
    missing = [
        F.when(~F.array_contains("header", name), name) for name in REQUIRED_SALES_CELLS
    ]
    positions = [
        F.array_position("header", name).cast("int").alias(name) for name in SALES_CELLS
    ]
    return (
        F.size(F.array_remove(is_named, False)).alias("named_columns"),
        F.concat_ws(",", *missing).alias("missing_columns"),
        F.struct(
            F.array_position(is_named, True).cast("int").alias("first"), *positions
        ).alias("layout"),
    )


def _split_records(text: Column) -> Column:
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)
    ).otherwise(F.split(text, r"\r?\n"))


def _split_cells(record: Column) -> Column:
    quoted_cells = F.regexp_extract_all(record, F.lit(rf"({_CELL_PATTERN})(?:,|\z)"), 1)
    return F.when(record.contains('"'), quoted_cells).otherwise(F.split(record, ","))


@cache
def _get_cell(column: str) -> Column:
    """Look up a cell using its file's layout. Returns null if the column is missing or the record is too short."""
    return _unquote(F.get("cells", F.col("layout")[column] - 1))


def _unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape doubled quotes."""
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, r'\A"|"("|\z)', "$1")
    ).otherwise(cell)
