"""CSV exports at a fixed path, for consumers that do not read table manifests."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotwise.sources.csv_files import read_typed_csv, write_csv
from slotwise.sources.filesystem import Folder

# Sibling of the export folders. Spark and most other readers skip folders whose name starts with an underscore.
HISTORY_FOLDER = "_export_history"


class CsvExport:
    """A folder containing only the spreadsheet-compatible CSV files of the latest export."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        parent_path, _, self.name = self.path.rpartition("/")
        self._parent = Folder(spark, parent_path)

    def exists(self) -> bool:
        """Return whether a completed export exists."""
        return self.name in self._parent.names("")

    def read(self) -> DataFrame:
        """Read the latest export, or return an empty DataFrame if there is none."""
        return read_typed_csv(
            self.spark, [self.path] if self.exists() else [], self.schema
        )

    def replace(self, df: DataFrame) -> None:
        """Write to a staging folder and rename it into place, so a failed write leaves the previous export intact.

        The previous export is archived in the history folder.
        """
        staging_dir = f"{HISTORY_FOLDER}/{self.name}-{uuid4().hex}"
        write_csv(df.to(self.schema), f"{self._parent.path}/{staging_dir}")
        if self.exists():
            self._parent.rename(self.name, f"{staging_dir}-previous")
        self._parent.rename(staging_dir, self.name)
