"""Versioned tables with atomic commits and snapshot isolation for readers.

Spark's overwrite mode deletes existing data before writing, so a failed job leaves nothing to read.
Here every write goes to a new folder and is committed by a numbered manifest under ``_versions`` that
lists the current folders. Published files are immutable, so a DataFrame keeps reading the version it
was opened on.

A process deletes its own files once they have been superseded for a grace period. It never deletes
files from earlier runs; ``superseded_paths`` lists those for external cleanup.
"""

import datetime as dt
import json
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanebook.operators.keyed import join_null_safe
from lanebook.sources.claims import check_lease
from lanebook.sources.inputs import create_empty_df
from lanebook.sources.parallelism import rebalance_for_write
from lanebook.sources.storage import StoragePath

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# How long superseded files are retained for readers that still have them open.
READER_GRACE_SECONDS = 3600

# Number of recent manifests to retain. Even a reader that is just opening the table needs no older ones.
RETAINED_VERSION_FILES = 4

# Compaction fan-in: this many appended folders at one level are merged into one folder at the next level.
MERGE_WIDTH = 8

Dates = Collection[dt.date | None]

# Output root URI -> {folder written by this process: monotonic time at which it was superseded}.
_superseded_at: dict[str, dict[str, float]] = {}


def parse_partition_date(folder: str) -> str | None:
    """Return the ISO date of a ``DatePartitionedTable`` partition folder, or ``None`` for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


@dataclass(frozen=True)
class Version:
    """The manifest of a published version: its data folders and commit metadata. Version 0 is empty."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedOutput:
    """An output folder in any file format, replaced atomically one version at a time.

    A zero grace period suits exports: readers that list the folder directly see no earlier version from this run.
    """

    def __init__(self, spark: SparkSession, path: str, grace_seconds: float = 0):
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.grace_seconds = grace_seconds

    def version(self) -> Version:
        """Return the current version."""
        name = (self.root / "_versions").last_name("*.json")
        return (
            Version(**json.loads((self.root / "_versions" / name).read_text()))
            if name
            else Version()
        )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value stored with the current version, such as a job's progress marker."""
        return self.version().notes.get(name, default)

    def paths(self) -> list[str]:
        """Return the data folder paths of the current version."""
        return [(self.root / folder).uri for folder in self.version().folders]

    def superseded_paths(self) -> list[str]:
        """List the folders and manifests that are no longer current, for a retention job to delete between runs."""
        current_folders = self.version().folders
        writes_in_use = {folder.split("/")[0] for folder in current_folders}
        unreferenced = [
            name for name in self.root.names("write=*") if name not in writes_in_use
        ]
        for write_folder in sorted(writes_in_use - set(current_folders)):
            partitions = (
                f"{write_folder}/{name}"
                for name in (self.root / write_folder).names("*=*")
            )
            unreferenced += [
                folder for folder in partitions if folder not in current_folders
            ]
        unreferenced += [
            f"_versions/{name}"
            for name in (self.root / "_versions").names("*.json")[:-1]
        ]
        return [(self.root / name).uri for name in unreferenced]

    @contextmanager
    def draft(self) -> Iterator[tuple[str, str]]:
        """Yield the name and path of a new staging folder to write and then publish. It is deleted on failure."""
        folder = self.root.unique_child("write=w")
        try:
            yield folder.uri.rpartition("/")[2], folder.uri
        except BaseException:
            folder.remove()
            raise

    def publish(
        self, base_version: Version, folders: list[str], **metadata: Any
    ) -> None:
        """Commit ``folders`` as the next version. Raises ``FileExistsError`` if ``base_version`` is stale."""
        check_lease()
        if base_version.number != self.version().number:
            raise FileExistsError(
                f"{self.root.uri} has changed since version {base_version.number}"
            )
        version = Version(
            base_version.number + 1, folders, base_version.notes | metadata
        )
        self._version_file(version.number).create_text(json.dumps(vars(version)))
        if (
            expired_manifest := self._version_file(
                version.number - RETAINED_VERSION_FILES
            )
        ).is_made_here():
            expired_manifest.remove()
        for folder in set(base_version.folders) - set(folders):
            if (self.root / folder).is_made_here():
                _superseded_at.setdefault(self.root.uri, {})[folder] = time.monotonic()
        self.retire(self.grace_seconds)

    def retire(self, grace_seconds: float = 0) -> None:
        """Delete folders written by this process that were superseded at least ``grace_seconds`` ago."""
        pending = _superseded_at.get(self.root.uri, {})
        expired = [
            folder
            for folder, timestamp in pending.items()
            if time.monotonic() - timestamp >= grace_seconds
        ]
        for folder in expired:
            if (self.root / folder).is_made_here():
                (self.root / folder).remove()
            del pending[folder]
        for write_folder in {self.root / folder.split("/")[0] for folder in expired}:
            if write_folder.is_made_here() and not write_folder.names("*=*"):
                write_folder.remove()

    def _version_file(self, version_number: int) -> StoragePath:
        return self.root / "_versions" / f"{version_number:012d}.json"


class Table(VersionedOutput):
    """A versioned Parquet table with a declared schema. A table that was never written reads as empty.

    Writes are aligned to the schema by column name: extra columns are dropped and missing ones are set to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        super().__init__(spark, path, grace_seconds)
        self.schema = schema.toNullable()

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.scan(self.version().folders)

    def scan(self, folders: list[str]) -> DataFrame:
        """Read the given data folders of a version."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.uri)
        return reader.parquet(*[(self.root / folder).uri for folder in folders]).select(
            *self.schema.names
        )

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``."""
        self.publish(self.version(), self.write(df), **metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows. Tiered compaction keeps the folder count logarithmic in the number of appends."""
        current = self.version()
        retained_count = len(current.folders)
        append_count = current.notes.get("appends", 0) + 1
        carry = append_count
        while carry % MERGE_WIDTH == 0:
            retained_count = max(0, retained_count - MERGE_WIDTH + 1)
            carry = carry // MERGE_WIDTH
        if folders_to_compact := current.folders[retained_count:]:
            df = self.scan(folders_to_compact).union(df.to(self.schema))
        self.publish(
            current,
            current.folders[:retained_count] + self.write(df),
            appends=append_count,
            **metadata,
        )

    def compact(self) -> None:
        """Compact all appended folders into one."""
        current = self.version()
        self.publish(current, self.write(self.scan(current.folders)), appends=0)

    def write(self, df: DataFrame) -> list[str]:
        """Write ``df`` without publishing it, and return the staged folders."""
        with self.draft() as (name, path):
            df.to(self.schema).write.parquet(path)
        return [name]


class DatePartitionedTable(Table):
    """A table partitioned by date, so that partitions can be read or overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date: str,
        sort_by: list[str],
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        super().__init__(spark, path, schema, grace_seconds)
        self.date = date
        self.sort_by = sort_by

    def dates_in(self, df: DataFrame) -> Dates:
        """Return the distinct dates in ``df``. Dates have low cardinality, so they are safe to collect."""
        return [row[0] for row in df.select(self.date).distinct().collect()]

    def read_dates(self, dates: Dates) -> DataFrame:
        """Read the current partitions for ``dates`` without listing the others. ``None`` selects the null partition."""
        return self.scan(self._folders_of(self.version(), dates))

    def replace_dates(self, dates: Dates, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the partitions for ``dates``, dropping any that have no rows in ``df``."""
        current = self.version()
        retained_folders = sorted(
            set(current.folders) - set(self._folders_of(current, dates))
        )
        self.publish(
            current,
            sorted(retained_folders + self.write(df)) if dates else current.folders,
            **metadata,
        )

    def swap_rows(
        self, key: str, deletes_df: DataFrame, inserts_df: DataFrame, **metadata: Any
    ) -> None:
        """Delete the keys in ``deletes_df`` and insert ``inserts_df``, rewriting only their date partitions."""
        dates = self.dates_in(
            deletes_df.select(self.date).union(inserts_df.select(self.date))
        )
        retained_df = join_null_safe(
            self.read_dates(dates), deletes_df.select(key), [key], "left_anti"
        )
        self.replace_dates(
            dates, retained_df.unionByName(inserts_df.to(self.schema)), **metadata
        )

    def _folders_of(self, version: Version, dates: Dates) -> list[str]:
        partition_names = {f"{self.date}={date or _NULL_PARTITION}" for date in dates}
        return [
            folder
            for folder in version.folders
            if folder.split("/")[1] in partition_names
        ]

    def write(self, df: DataFrame) -> list[str]:
        rebalanced_df = rebalance_for_write(df.to(self.schema), self.date)
        with self.draft() as (name, path):
            rebalanced_df.sortWithinPartitions(
                self.date, *self.sort_by
            ).write.partitionBy(self.date).parquet(path)
        return [
            f"{name}/{partition}"
            for partition in (self.root / name).names(f"{self.date}=*")
        ]
