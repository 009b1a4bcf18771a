"""A merge-on-read table with one row per key that supports upserts without a full rewrite or shuffle.

It consists of a base, bucketed by key, and one small delta directory per ``revision``. An upsert writes only its own
rows, and a lookup shuffles the requested keys to match the base's buckets, so the base is never shuffled.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanebook.operators.keyed import last_per_key, shuffle_partitions
from lanebook.schemas import LONG, build_schema
from lanebook.sources.buckets import read_bucketed, write_bucketed
from lanebook.sources.tables import READER_GRACE_SECONDS, Table, Version

# ``tidy`` compacts above this many delta directories, and rewrites the base if they exceed this fraction of its size.
MAX_REVISION_FOLDERS = 16
REWRITE_SHARE = 0.25

# Computes the metadata to publish with a write from the rows that were written.
MetadataBuilder = Callable[[DataFrame], dict[str, Any]]


def _empty_metadata(written: DataFrame) -> dict[str, Any]:
    return {}


class KeyedTable:
    """A table at ``path`` with a non-null primary ``key``. Reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        sort_by: Sequence[str] = (),
        grace_seconds: float = READER_GRACE_SECONDS,
    ):
        self.files = Table(
            spark, path, build_schema(schema, revision=LONG), grace_seconds
        )
        self.key = key
        self.sort_by = [*sort_by, key]
        self._opened: tuple[str, DataFrame] | None = None

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the current table version."""
        return self.files.note(name, default)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self.files.version()
        if len(version.folders) < 2:
            return self.base(version)
        updates_df = self._latest_in(version.folders[1:])
        return (
            self.base(version)
            .join(updates_df.select(self.key), self.key, "left_anti")
            .unionByName(updates_df)
        )

    def base(self, version: Version) -> DataFrame:
        """Return the base snapshot from the table's last full write."""
        if not version.notes.get("buckets"):
            return self.files.scan(version.folders[:1])
        if self._opened is None or self._opened[0] != version.folders[0]:
            base_path = self.files.root / version.folders[0]
            base_df = read_bucketed(
                base_path, self.files.schema, self.key, version.notes["buckets"]
            )
            self._opened = version.folders[0], base_df
        return self._opened[1]

    def lookup(
        self, keys_df: DataFrame, base_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows for the given keys. ``base_filter`` optionally prunes the base scan."""
        version = self.files.version()
        base_df = (
            self.base(version)
            if base_filter is None
            else self.base(version).filter(base_filter)
        )
        history_df = base_df.unionByName(self.files.scan(version.folders[1:]))
        matched_df = history_df.join(keys_df.select(self.key), self.key, "left_semi")
        return (
            last_per_key(matched_df, [self.key], ["revision"])
            if len(version.folders) > 1
            else matched_df
        )

    def saved_since(self, revision: int | None) -> DataFrame | None:
        """Return all rows written after ``revision``, or ``None`` if that history is no longer available."""
        version = self.files.version()
        latest_revision = version.notes.get("revision", 0)
        if revision is None or revision < version.notes.get(
            "merged_through", latest_revision
        ):
            return None
        return self.files.scan(
            version.folders[len(version.folders) - (latest_revision - revision) :]
        )

    def replace(
        self,
        df: DataFrame,
        describe: MetadataBuilder = _empty_metadata,
        **metadata: Any
    ) -> None:
        """Overwrite the table with ``df``."""
        version = self.files.version()
        revision = version.notes.get("revision", 0) + 1
        buckets = version.notes.get("buckets") or shuffle_partitions(df)
        base_dir = self._write_base(df.withColumn("revision", F.lit(revision)), buckets)
        metadata |= describe(self.files.scan([base_dir]))
        self.files.publish(
            version,
            [base_dir],
            revision=revision,
            merged_through=revision,
            buckets=buckets,
            **metadata
        )

    def upsert(
        self,
        df: DataFrame,
        describe: MetadataBuilder = _empty_metadata,
        **metadata: Any
    ) -> None:
        """Upsert ``df``, which must have one row per key. If it is empty, only the metadata can change."""
        version = self.files.version()
        if not version.folders:
            self.replace(df, describe, **metadata)
            return
        revision = version.notes["revision"] + 1
        (delta_dir,) = self.files.write(df.withColumn("revision", F.lit(revision)))
        written = self.files.scan([delta_dir])
        if not written.isEmpty():
            self.files.publish(
                version,
                [*version.folders, delta_dir],
                revision=revision,
                **metadata,
                **describe(written)
            )
            return
        (self.files.root / delta_dir).remove()
        if not metadata.items() <= version.notes.items():
            self.files.publish(version, version.folders, **metadata)

    def compact(self, buckets: int | None = None) -> None:
        """Merge the deltas into the base, optionally changing the bucket count. Aim for about 1 GB per bucket."""
        version = self.files.version()
        if version.folders:
            buckets = (
                buckets
                or version.notes.get("buckets")
                or shuffle_partitions(self.read())
            )
            base_dir = self._write_base(self.read(), buckets)
            self.files.publish(
                version,
                [base_dir],
                merged_through=version.notes["revision"],
                buckets=buckets,
            )

    def tidy(self) -> None:
        """Compact excess deltas at a cost proportional to the changes. Call after all consumers have caught up."""
        version = self.files.version()
        if len(version.folders) <= MAX_REVISION_FOLDERS:
            return
        base_bytes, *delta_bytes = (
            (self.files.root / folder).size() for folder in version.folders
        )
        if sum(delta_bytes) > REWRITE_SHARE * base_bytes:
            self.compact()
        else:
            merged_dirs = self.files.write(self._latest_in(version.folders[1:]))
            self.files.publish(
                version,
                version.folders[:1] + merged_dirs,
                merged_through=version.notes["revision"],
            )

    def _write_base(self, df: DataFrame, buckets: int) -> str:
        with self.files.draft() as (base_dir, _):
            write_bucketed(
                df.to(self.files.schema),
                self.files.root / base_dir,
                self.key,
                buckets,
                self.sort_by,
            )
        return base_dir

    def _latest_in(self, folders: list[str]) -> DataFrame:
        df = self.files.scan(folders)
        return last_per_key(df, [self.key], ["revision"]) if len(folders) > 1 else df
