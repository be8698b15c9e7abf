"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory and becomes visible only when a small numbered commit file references it::

    <table>/write=5f0c.../part-*.parquet
    <table>/_commits/0000000007.json

An interrupted job leaves an uncommitted directory that readers never see. Files are immutable, so a query
that started on one version can finish on it. A writer deletes only superseded directories that it wrote itself;
`Table.unused_paths` lists those orphaned by earlier runs. Each table expects a single writer at a time.

A keyed table is written in key order, and the commit records the min and max of the first key column per directory.
Changes are merge-on-read: new entries supersede older ones with the same key; see `chainmart.operators.merge`.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from chainmart.functions.calendar import month_start
from chainmart.operators.lookup import lookup_join
from chainmart.operators.sieve import (
    BloomFilter,
    estimate_largest_source_bytes,
    should_use_bloom_filter,
)
from chainmart.sources.files import Folder

# Entry flags in a keyed table: HIDES supersedes older entries with the same key, and GONE marks a tombstone.
HIDES, GONE = "_hides", "_gone"

# Number of tasks whose output (a few gigabytes) shares one directory, and therefore one path in the commit.
TASKS_PER_FOLDER = 64

# Inputs up to this many bytes are rebalanced by month before writing. For larger inputs, each task writes one file per
# month in its partition, which produces more files but avoids a full shuffle.
MAX_GATHERED_BYTES = 16 << 20

# How long superseded directories are retained, so that in-flight queries can finish reading them.
RETENTION_SECONDS = 24 * 3600

_WRITE = "write"
_RANGE = "range"
_MONTH = "stored_month"
_WRITTEN_IN = "_written_in"


class FolderStats(NamedTuple):
    """Directory statistics for a keyed table. `low` and `high` bound `key_to_string` of the first key column."""

    entries: int
    hiding: int
    low: str
    high: str


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data directories (relative to the table, oldest first) and its commit metadata."""

    number: int
    paths: Sequence[str]
    schema: Mapping[str, Any]
    partition_by: Sequence[str]
    notes: Mapping[str, Any] = field(default_factory=dict)
    keys: Sequence[str] = ()
    extents: Mapping[str, FolderStats] = field(default_factory=dict)

    def only(self, paths: Sequence[str]) -> Version:
        return replace(self, paths=paths)

    def writes(self) -> dict[str, list[str]]:
        """Group the data directories by the write that created them, oldest first."""
        paths_by_write = {}
        for path in self.paths:
            paths_by_write.setdefault(path.partition("/")[0], []).append(path)
        return paths_by_write


def key_to_string(column: str) -> Column:
    """Cast a key column to string. This also handles nulls and dates that can't round-trip through Python."""
    return expr(f"coalesce(string({column}), '')")


class Table:
    """A table stored at `path`. New writes are partitioned by `partition_by`, or by the month of `dated_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = [_MONTH] if dated_by else list(partition_by)
        self._dated_by = dated_by
        self._folder = Folder(spark, self.path)
        self._commits = self._folder.child("_commits")
        self._latest: Version | None = None
        self._own_writes: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been committed yet."""
        if self._latest is None:
            commit_files = [name for name in self._commits.names() if name[0].isdigit()]
            self._latest = (
                self.version(int(commit_files[-1].partition(".")[0]))
                if commit_files
                else None
            )
        while self._latest and self._commits.contains(
            _commit_filename(self._latest.number + 1)
        ):
            self._latest = self.version(self._latest.number + 1)
        return self._latest

    def version(self, number: int) -> Version:
        version = Version(
            **json.loads(self._commits.read_text(_commit_filename(number)))
        )
        return replace(
            version,
            extents={
                path: FolderStats(*stats) for path, stats in version.extents.items()
            },
        )

    def notes(self) -> Mapping[str, Any]:
        """Return the current version's commit metadata, or an empty mapping if there is no version."""
        version = self.latest()
        return version.notes if version else {}

    def read(
        self, version: Version | None = None, *, since: date | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. If it is partitioned by month, `since` prunes earlier months."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        entries_df = self.entries(version)
        if since and _MONTH in version.partition_by:
            entries_df = entries_df.filter(col(_MONTH) >= since.replace(day=1))
        return resolve_current_rows(entries_df, version)

    def entries(self, version: Version) -> DataFrame:
        """Read all entries in a version's files, including superseded rows and tombstones."""
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read
        if version.keys:
            schema = (
                schema.add(_WRITTEN_IN, "integer")
                .add(HIDES, "boolean")
                .add(GONE, "boolean")
            )
        if version.partition_by and version.paths:
            reader = reader.option("basePath", self.path)
            schema = schema.add(_WRITE, "string")
        if _MONTH in version.partition_by:
            schema = schema.add(_MONTH, "date")
        return reader.schema(schema).parquet(
            *[f"{self.path}/{path}" for path in version.paths]
        )

    def draft(
        self,
        df: DataFrame,
        *,
        after: Version | None,
        keep: Sequence[str] = (),
        keys: Sequence[str] = (),
        in_ranges: bool = True,
    ) -> Version:
        """Write `df` and return the uncommitted version following `after`, made of the `keep` paths and the new data.

        If `keys` is given, `df` may include the `HIDES` and `GONE` flags. Each file is then sorted by key, and if
        `in_ranges` is set, the files are range-partitioned by key.
        """
        write_dir = f"{_WRITE}={uuid.uuid4().hex}"
        version_number = after.number + 1 if after else 1
        self._own_writes.add(write_dir)
        schema = df.drop(_MONTH, _WRITTEN_IN, HIDES, GONE).schema.jsonValue()
        version = Version(
            version_number, [write_dir], schema, self.partition_by, keys=list(keys)
        )
        if not keys:
            self._write_plainly(df, write_dir)
            return version.only([*keep, write_dir])
        new_stats = self._write_in_key_order(
            df.withColumn(_WRITTEN_IN, lit(version_number)), version, in_ranges
        )
        retained_stats = {
            path: after.extents[path] for path in keep if path in after.extents
        }
        return replace(
            version, paths=[*keep, *new_stats], extents=retained_stats | new_stats
        )

    def publish(self, draft: Version, **notes: Any) -> Version:
        """Commit a draft as the current version. Fails if another writer has already committed that version number."""
        version = replace(draft, notes=notes)
        self._commits.create_text(
            _commit_filename(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        return version

    def overwrite(
        self, df: DataFrame, keys: Sequence[str] = (), **notes: Any
    ) -> Version:
        return self.publish(self.draft(df, after=self.latest(), keys=keys), **notes)

    def append(self, df: DataFrame, **notes: Any) -> Version:
        """Append rows to an unkeyed table. An empty DataFrame produces a metadata-only commit."""
        base = self.latest() or Version(0, [], df.schema.jsonValue(), self.partition_by)
        if df.isEmpty():
            return self.publish(replace(base, number=base.number + 1), **notes)
        return self.publish(self.draft(df, after=base, keep=base.paths), **notes)

    def compact(self, keep: Sequence[str] = ()) -> Version:
        """Compact all directories except the oldest (`keep`) into one write, dropping rows superseded within it."""
        base = self.latest()
        self.partition_by = list(base.partition_by)
        to_compact = base.only(base.paths[len(keep) :])
        if keep and base.keys:
            df = _drop_superseded_entries(self.entries(to_compact), to_compact).drop(
                _WRITE
            )
        else:
            df = (
                self.read(to_compact)
                if base.keys
                else self.entries(to_compact).drop(_WRITE)
            )
        version = self.publish(
            self.draft(df, after=base, keep=keep, keys=base.keys), **base.notes
        )
        self._retire(to_compact.writes().keys() - version.writes().keys())
        return version

    def unused_paths(self) -> list[str]:
        """List directories the current version doesn't reference. Safe to delete once no job reads or writes them."""
        active_writes = self.latest().writes() if self.latest() else {}
        unused = [
            name
            for name in self._folder.names()
            if name.startswith(f"{_WRITE}=") and name not in active_writes
        ]
        return [f"{self.path}/{name}" for name in unused]

    def _write_plainly(self, df: DataFrame, write_dir: str) -> None:
        skip_shuffle = (
            self._dated_by and estimate_largest_source_bytes(df) > MAX_GATHERED_BYTES
        )
        if self._dated_by:
            df = df.withColumn(_MONTH, month_start(self._dated_by))
        if self.partition_by and not skip_shuffle:
            # Rebalance to coalesce each small partition into one file and split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self._dated_by:
            df = df.sortWithinPartitions(_MONTH, self._dated_by)
        df.write.partitionBy(self.partition_by).parquet(f"{self.path}/{write_dir}")

    def _write_in_key_order(
        self, df: DataFrame, version: Version, in_ranges: bool
    ) -> dict[str, FolderStats]:
        """Write entries sorted by key and return per-directory statistics. An empty write's directory is deleted."""
        [write_dir], partition_cols = version.paths, self.partition_by or [_RANGE]
        if in_ranges or self.partition_by:
            df = df.repartitionByRange(*self.partition_by, *version.keys)
        if not self.partition_by:
            df = df.withColumn(_RANGE, floor(spark_partition_id() / TASKS_PER_FOLDER))
        df.sortWithinPartitions(*partition_cols, *version.keys).write.partitionBy(
            partition_cols
        ).parquet(f"{self.path}/{write_dir}")

        written_df = self.entries(replace(version, partition_by=partition_cols))
        key = key_to_string(version.keys[0])
        dir_col = regexp_extract("_metadata.file_path", f"({write_dir}/.*)/", 1)
        stats_rows = (
            written_df.groupBy(dir_col)
            .agg(count("*"), count_if(HIDES), F.min(key), F.max(key))
            .collect()
        )
        if not stats_rows:
            self._folder.child(write_dir).remove()
        return {path: FolderStats(*stats) for path, *stats in sorted(stats_rows)}

    def _retire(self, write_dirs: set[str]) -> None:
        """Mark writes as superseded. Those created by this writer are deleted after `RETENTION_SECONDS`."""
        now = time.monotonic()
        self._superseded_at |= dict.fromkeys(write_dirs & self._own_writes, now)
        for write_dir in [
            name
            for name, ts in self._superseded_at.items()
            if now - ts >= RETENTION_SECONDS
        ]:
            self._folder.child(write_dir).remove()
            del self._superseded_at[write_dir]


def resolve_current_rows(entries_df: DataFrame, version: Version) -> DataFrame:
    """Return the current rows in a subset of a version's entries, which must have all or none of each key's entries."""
    if version.keys:
        entries_df = _drop_superseded_entries(entries_df, version).filter(
            f"{GONE} IS NOT TRUE"
        )
    return entries_df.select(*StructType.fromJson(version.schema).fieldNames())


def _drop_superseded_entries(entries_df: DataFrame, version: Version) -> DataFrame:
    if not any(
        version.extents[path].hiding
        for path in version.paths
        if path in version.extents
    ):
        return entries_df
    latest_versions_df = (
        entries_df.filter(HIDES)
        .groupBy(*version.keys)
        .agg(F.max(_WRITTEN_IN).alias("_newest"))
    )

    def filter_current(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, latest_versions_df, version.keys, match_nulls=True)
        return joined_df.filter(f"_newest IS NULL OR {_WRITTEN_IN} >= _newest").drop(
            "_newest"
        )

    if not should_use_bloom_filter(entries_df):
        return filter_current(entries_df)
    key_hash = xxhash64(*version.keys)
    bloom = BloomFilter(entries_df.filter(HIDES).select(key_hash.alias("key")))
    return bloom.missed(entries_df, key_hash).unionByName(
        filter_current(bloom.caught(entries_df, key_hash))
    )


def _commit_filename(number: int) -> str:
    return f"{number:010d}.json"
