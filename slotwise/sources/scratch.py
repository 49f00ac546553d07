"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder and return its path. It is deleted on application exit."""
    return _create_temp_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet, and return a DataFrame that reads them back.

    This truncates the lineage and gives Spark accurate size statistics, so the result is broadcast only if
    it is actually small.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so that long-running jobs do not accumulate them."""
    folder = _create_temp_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.remove()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_folder(spark), f"slotwise-{purpose}")


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
