"""Parquet tables with atomic, manifest-based commits.

Spark's overwrite mode deletes existing data before writing, and cannot overwrite a path that it is reading.
Instead, each write goes to a new folder under ``data/`` and then commits a small manifest under
``manifests/`` that lists the active data folders. Readers use the latest manifest, so they never see a
partial or failed write. Files are never deleted. Each table supports one writer at a time; if two writes
overlap, the second to commit fails.
"""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.sources.filesystem import Folder
from slotwise.sources.partitions import small_partitions

NO_BATCH = -1

# A week partition with more folders than this is compacted into one, which bounds manifest size and read cost.
MAX_PARTS_PER_WEEK = 24

# The equivalent compaction threshold for unpartitioned tables.
MAX_PARTS = 24


class _Part(NamedTuple):
    """A folder of data files, with its week partition (if any) and the batch that wrote it."""

    path: str
    week: str | None
    batch: int

    def holds_any(self, weeks: Collection[date] | None) -> bool:
        return weeks is None or date.fromisoformat(self.week) in weeks


class _Manifest(NamedTuple):
    version: int
    last_batch: int
    parts: list[_Part]


class StoredTable:
    """A Parquet table with an explicit schema. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.folder = Folder(spark, path)
        self.name = self.folder.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or ``NO_BATCH``."""
        return self._manifest().last_batch

    def data_folders(self) -> list[str]:
        """Return the paths of the active data folders, for external readers."""
        return self._paths(self._manifest().parts)

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded or failed writes, which a retention job may delete."""
        active_names = {part.path.split("/")[1] for part in self._manifest().parts}
        return [
            f"{self.folder.path}/data/{name}"
            for name in self.folder.names("data")
            if name not in active_names
        ]

    def read(self, *, from_batch: int = NO_BATCH) -> DataFrame:
        """Read a snapshot of the table, optionally only the rows written or compacted in ``from_batch`` or later."""
        return self._read(
            [part for part in self._manifest().parts if part.batch >= from_batch]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(self._manifest(), df.to(self.schema), kept=[], batch=NO_BATCH)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch idempotently. Batch IDs must increase; a replayed batch is ignored."""
        manifest = self._manifest()
        if batch > manifest.last_batch:
            self._commit(manifest, df.to(self.schema), manifest.parts, batch)

    def append_unseen(
        self,
        df: DataFrame,
        id_column: str,
        min_id: int | None = None,
        may_repeat: bool = True,
    ) -> int:
        """Append rows whose ID is not yet in the table, deduplicated by ID, as the next batch. Returns the batch ID.

        IDs mostly increase, so file statistics let the lookup skip nearly all of the table. Passing a known lower
        bound as ``min_id`` saves a pass over ``df``; passing ``may_repeat=False`` for unique IDs saves a shuffle.
        """
        manifest = self._manifest()
        if min_id is None:
            min_id = df.agg(F.min(id_column)).first()[0]
        existing_df = self._read(manifest.parts).filter(
            F.col(id_column) >= F.lit(min_id)
        )
        new_df = (
            df
            if existing_df.isEmpty()
            else df.join(existing_df.select(id_column), id_column, "left_anti")
        )
        if may_repeat:
            new_df = new_df.dropDuplicates([id_column])
        batch = max(manifest.last_batch, 0) + 1
        self._commit(manifest, new_df.to(self.schema), manifest.parts, batch)
        return batch

    def _manifest(self) -> _Manifest:
        latest_file = self.folder.last_match("manifests/*.json")
        if latest_file is None:
            return _Manifest(0, NO_BATCH, [])
        payload = json.loads(self.folder.read_text(f"manifests/{latest_file}"))
        if any(part.pop("is_revision", False) for part in payload["parts"]):
            raise ValueError(
                f"{self.name} has unnumbered revisions; compact() it with the release that wrote them"
            )
        return _Manifest(
            payload["version"],
            payload["last_batch"],
            [_Part(**part) for part in payload["parts"]],
        )

    def _commit(
        self, base_manifest: _Manifest, df: DataFrame, kept: list[_Part], batch: int
    ) -> None:
        version = base_manifest.version + 1
        parts = kept + self._write(df, f"data/{version:08d}-{uuid4().hex[:8]}", batch)
        manifest = {
            "version": version,
            "last_batch": max(batch, base_manifest.last_batch),
            "parts": [part._asdict() for part in parts],
        }
        self.folder.create_text(f"manifests/{version:08d}.json", json.dumps(manifest))
        self._tidy(parts)

    def _tidy(self, parts: list[_Part]) -> None:
        """Compact the active folders if there are too many. Exclude the latest batch so it can be read separately."""
        if len(parts) > MAX_PARTS:
            *older_parts, latest_part = sorted(parts, key=lambda part: part.batch)
            self._commit(
                self._manifest(),
                self._read(older_parts),
                [latest_part],
                older_parts[-1].batch,
            )

    def _paths(self, parts: list[_Part]) -> list[str]:
        return [f"{self.folder.path}/{part.path}" for part in parts]

    def _read(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._paths(parts))

    def _write(self, df: DataFrame, data_dir: str, batch: int) -> list[_Part]:
        with small_partitions(df):
            df.write.parquet(f"{self.folder.path}/{data_dir}")
        return [_Part(data_dir, None, batch)]


class WeeklyTable(StoredTable):
    """A stored table partitioned by ``week_start``, so that individual weeks can be read and overwritten."""

    def weeks(self, *, from_batch: int = NO_BATCH) -> set[date]:
        """Return the weeks that contain rows, optionally only those written in ``from_batch`` or later."""
        return {
            date.fromisoformat(part.week)
            for part in self._manifest().parts
            if part.batch >= from_batch
        }

    def read(
        self, weeks: Collection[date] | None = None, *, from_batch: int = NO_BATCH
    ) -> DataFrame:
        """Read a snapshot, optionally limited to ``weeks`` and to rows written or compacted from ``from_batch`` on."""
        parts = self._manifest().parts
        return self._read(
            [
                part
                for part in parts
                if part.holds_any(weeks) and part.batch >= from_batch
            ]
        )

    def replace_weeks(self, df: DataFrame, weeks: Collection[date]) -> None:
        """Overwrite only the given week partitions. Rows in ``df`` for other weeks are ignored."""
        manifest = self._manifest()
        retained = [part for part in manifest.parts if not part.holds_any(weeks)]
        self._commit(
            manifest,
            df.filter(F.col("week_start").isin(list(weeks))).to(self.schema),
            retained,
            NO_BATCH,
        )

    def compact(self, weeks: Collection[date] | None = None) -> None:
        """Compact the given weeks (default: all) into one folder each. Other weeks are neither read nor written."""
        manifest = self._manifest()
        df = self._read([part for part in manifest.parts if part.holds_any(weeks)])
        retained = [part for part in manifest.parts if not part.holds_any(weeks)]
        self._commit(manifest, df, retained, manifest.last_batch)

    def _tidy(self, parts: list[_Part]) -> None:
        counts = Counter(part.week for part in parts)
        if to_compact := {
            date.fromisoformat(week)
            for week, count in counts.items()
            if count > MAX_PARTS_PER_WEEK
        }:
            self.compact(to_compact)

    def _write(self, df: DataFrame, data_dir: str, batch: int) -> list[_Part]:
        """Write partitioned by week, rebalancing so each week's file count depends on its size, not the task count."""
        writer = (
            df.hint("rebalance", "week_start")
            .withColumn("week", F.col("week_start"))
            .write.partitionBy("week")
        )
        with small_partitions(df):
            writer.parquet(f"{self.folder.path}/{data_dir}")
        folders = [
            folder
            for folder in self.folder.names(data_dir)
            if folder.startswith("week=")
        ]
        return [
            _Part(f"{data_dir}/{folder}", folder.removeprefix("week="), batch)
            for folder in folders
        ]


class KeyedTable(WeeklyTable):
    """A merge-on-read weekly table that supports upserts and deletes by key, writing only the changed rows.

    Changed rows are appended with an increasing ``write_batch`` column; reads return each key's latest batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = ["week_start", *keys]

    def data_folders(self) -> list[str]:
        parts = self._manifest().parts
        if (
            _has_duplicate_weeks(parts)
            or not self._scan(parts).filter("is_withdrawn").isEmpty()
        ):
            raise ValueError(
                f"the files of {self.name} may hold superseded rows; compact() the table first"
            )
        return self._paths(parts)

    def revise(
        self, df: DataFrame, batch: int = NO_BATCH, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys. Delete existing rows for ``withdrawn`` keys."""
        changes_df = df.to(self.schema).withColumn("is_withdrawn", F.lit(False))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(
                *self.keys, F.lit(True).alias("is_withdrawn")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        manifest = self._manifest()
        self._commit(
            manifest,
            changes_df.withColumn("write_batch", F.lit(manifest.version + 1)),
            manifest.parts,
            batch,
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        """Read all row versions. ``is_withdrawn`` and ``write_batch`` are null for rows not written by ``revise``."""
        schema = (
            StructType(list(self.schema))
            .add("is_withdrawn", "boolean")
            .add("write_batch", "integer")
        )
        return self.spark.read.schema(schema).parquet(*self._paths(parts))

    def _read(self, parts: list[_Part]) -> DataFrame:
        df = self._scan(parts)
        if _has_duplicate_weeks(parts):
            changes_df = self._scan(parts).filter("write_batch IS NOT NULL")
            latest_batches_df = changes_df.groupBy(*self.keys).agg(
                F.max("write_batch").alias("latest_batch")
            )
            df = df.join(latest_batches_df, self.keys, "left").filter(
                "write_batch <=> latest_batch"
            )
        return df.filter("is_withdrawn IS NOT TRUE").select(self.schema.names)


def _has_duplicate_weeks(parts: list[_Part]) -> bool:
    return len({part.week for part in parts}) < len(parts)
