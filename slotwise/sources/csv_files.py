"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, doubled quotes and multiline cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.calendar import SHEET_DATE_FORMAT
from slotwise.functions.cells import is_blank

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": SHEET_DATE_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new folder. Strings are preserved exactly; nulls become empty cells."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def read_typed_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that does not match it.

    Empty cells are read as empty strings in string columns and as null in all other columns.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(paths).fillna("")


def read_text_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports with every cell as a string. Raises ``ValueError`` if their headers differ.

    Drops columns with a blank header, then rows whose first remaining cell is blank.
    Partition folders such as ``store_id=7`` become columns.
    """
    sheet_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    _validate_headers_match(spark, path)
    named_cols = [
        F.col("`{}`".format(header.replace("`", "``")))
        for position, header in enumerate(sheet_df.columns)
        if not _is_blank_header(header, position)
    ]
    return (
        sheet_df.select(*named_cols).filter(~is_blank(named_cols[0]))
        if named_cols
        else sheet_df.select().limit(0)
    )


def _validate_headers_match(spark: SparkSession, path: str) -> None:
    """Raise if headers differ. Spark applies one header to all files, which would silently swap reordered columns."""
    records_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        path, header=False
    )
    numbered_df = records_df.select(
        "_metadata.file_path",
        F.array(*[name for name in records_df.columns if name.startswith("_c")]).alias(
            "cells"
        ),
        F.monotonically_increasing_id().alias("number"),
    )
    headers_df = numbered_df.groupBy("file_path").agg(
        F.min_by("cells", "number").alias("header")
    )
    examples = (
        headers_df.groupBy("header").agg(F.min("file_path").alias("file")).take(2)
    )
    if len(examples) > 1:
        raise ValueError(
            f"{examples[0].file} and {examples[1].file} have different headers"
        )


def _is_blank_header(header: str, position: int) -> bool:
    """Detect a blank header. Spark names empty headers ``_c<position>`` and appends the position to duplicates."""
    return header == f"_c{position}" or header.removesuffix(str(position)).isspace()


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path/store_id=<id>/`` as a single row, for CSV files whose headers differ."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "modificationTime").alias("file_id"),
            F.col("store_id").cast("long"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
            F.col("content").cast("string"),
        )
    )
