"""Versioned output folders with atomic multi-table commits.

A job writes its tables to new paths and then publishes a small versioned manifest that lists them.
Readers use the latest manifest, so they never see a partial write, and a job that fails midway leaves
the previous version current. Nothing is overwritten, and a process can only delete parts that it wrote.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfkin.sources import files

MANIFESTS_DIR = "_manifests"

# Maps each part written by this process to a callback that deletes it.
_part_cleanup_callbacks: dict[str, Callable[[], None]] = {}


@dataclass
class Snapshot:
    """One version of an output folder. Each table is a list of part folders; `notes` holds job-specific metadata.

    `written` lists the parts that were created for this version.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Open a published version, the latest by default. If there is none, return an empty snapshot at version 0."""
        version = _find_latest_version(spark, folder) if version is None else version
        manifest = (
            json.loads(files.read_text(spark, _manifest_path(folder, version)))
            if version
            else {}
        )
        return cls(spark, str(folder), **manifest)

    def __contains__(self, name: str) -> bool:
        return name in self.parts

    def paths(self, name: str) -> list[str]:
        if name not in self:
            raise FileNotFoundError(f"No table '{name}' is published in {self.folder}.")
        return [files.join(self.folder, part) for part in self.parts[name]]

    def read(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read a Parquet table, or a slice of its parts in append order."""
        paths = self.paths(name)[parts]
        schema = StructType.fromJson(self.schemas[name])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def is_intact(self, *names: str) -> bool:
        """Return whether the given tables are published and all of their parts still exist."""
        return all(
            name in self
            and all(files.exists(self.spark, path) for path in self.paths(name))
            for name in names
        )


@dataclass
class PendingSnapshot(Snapshot):
    """The uncommitted next version of a folder. Starts as a copy of the latest; readers see it only after `publish`."""

    def __post_init__(self):
        self.written = []

    def create(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema."""
        self.drop(name)
        self._add(name, [], create_empty_df(self.spark, schema))

    def reserve(self, name: str) -> str:
        """Replace table `name` with a new, empty folder and return its path for the caller to write to."""
        self.parts[name] = [self._new_part(name)]
        return self.paths(name)[0]

    def write(self, name: str, df: DataFrame, compact: bool = False) -> DataFrame:
        """Replace a table and return a scan of the written data."""
        self.drop(name)
        return self.append(name, df, compact)

    def append(self, name: str, df: DataFrame, compact: bool = False) -> DataFrame:
        """Append a part to a table and return a scan of that part. `compact` enables stronger (zstd) compression."""
        part = self._new_part(name)
        df.write.mode("append").parquet(
            files.join(self.folder, part), compression="zstd" if compact else None
        )
        self._add(name, [part], df)
        return self.read(name, slice(-1, None))

    def append_routed(
        self, df: DataFrame, route_column: str, columns_by_table: dict[str, list[str]]
    ) -> None:
        """Append each row to the table named in `route_column` in one pass. Each table exposes only its own columns."""
        managed_folder = files.ManagedFolder(
            self.spark, files.join(self.folder, route_column)
        )
        df.write.mode("append").partitionBy(route_column).parquet(managed_folder.path)
        entries = files.list_names(self.spark, managed_folder.path)
        for name, columns in columns_by_table.items():
            parts = [
                self._note_own(route_column, managed_folder, entry)
                for entry in entries
                if entry == f"{route_column}={name}"
            ]
            self._add(name, parts, df.select(*columns))

    def drop(self, name: str) -> None:
        """Remove a table from this version without deleting its files."""
        self.parts.pop(name, None)
        self.schemas.pop(name, None)

    def publish(self) -> Snapshot:
        """Commit this version as the latest. Fails if another job has published since this snapshot was opened."""
        content = {
            "version": self.version + 1,
            "parts": self.parts,
            "schemas": self.schemas,
            "notes": self.notes,
        }
        manifest = json.dumps(content | {"written": self.written}, indent=1)
        files.create_text_atomically(
            self.spark, _manifest_path(self.folder, self.version + 1), manifest
        )
        return Snapshot(self.spark, self.folder, **json.loads(manifest))

    def _new_part(self, name: str) -> str:
        return self._note_own(
            name, files.ManagedFolder(self.spark, files.join(self.folder, name))
        )

    def _note_own(
        self, parent: str, managed_folder: files.ManagedFolder, *subdirs: str
    ) -> str:
        part = files.join(parent, managed_folder.name, *subdirs)
        _part_cleanup_callbacks[part] = partial(managed_folder.remove, *subdirs)
        self.written.append(part)
        return part

    def _add(self, name: str, parts: list[str], df: DataFrame) -> None:
        self.parts.setdefault(name, []).extend(parts)
        self.schemas[name] = df.schema.toNullable().jsonValue()


def publish_table(
    df: DataFrame, folder: str, name: str, compact: bool = False
) -> DataFrame:
    """Replace a single table in a folder, publish the new version and return a scan of the table."""
    pending = PendingSnapshot.open(df.sparkSession, folder)
    pending.write(name, df, compact)
    return pending.publish().read(name)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(column.dataType).alias(column.name) for column in fields]
        )
        .limit(0)
    )


def remove_part_if_owned(part: str) -> bool:
    """Delete a part if this process wrote it, and return whether it was deleted."""
    cleanup = _part_cleanup_callbacks.pop(part, None)
    if cleanup:
        cleanup()
    return cleanup is not None


def _manifest_path(folder: str, version: int) -> str:
    return files.join(folder, MANIFESTS_DIR, f"{version:012d}.json")


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
