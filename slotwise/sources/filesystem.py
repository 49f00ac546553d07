"""File utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_FILE_SAMPLE_SIZE = 64


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, estimated from an evenly spaced sample if there are many."""
    files = sorted(df.inputFiles())
    sample = [
        unquote(uri).rpartition("/")
        for uri in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    folders = {
        path: Folder(df.sparkSession, path) for path in {path for path, _, _ in sample}
    }
    return (
        sum(folders[path].size(name) for path, _, name in sample)
        * len(files)
        // max(len(sample), 1)
    )


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self._fs.exists(self._child(subfolder)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or ``None`` if nothing matches."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        matches = self._fs.globStatus(self._path_class(f"{escaped_path}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._child(name)).getLen()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if the destination already exists."""
        if self._fs.exists(self._child(new_name)):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


class TemporaryFolder(Folder):
    """A uniquely named temporary folder, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._created = self._path_class(self.path)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)
