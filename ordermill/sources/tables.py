"""Versioned Parquet tables with atomic commits and time travel.

Spark writes each change to a new folder, then a small JSON manifest lists the folders in the new
version. Data is never modified or deleted in place, so a job that fails mid-write leaves the table
unchanged. Each version has a commit id, which lets a restarted job skip work it has already
committed. A table supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.sources import catalog
from ordermill.sources.files import Folder, literal_path, parquet_writer

# Commit operation types. A compaction rewrites the same rows into fewer folders.
WRITE = "write"
MERGE = "merge"
COMPACTION = "compaction"
RESTORE = "restore"

_PART = "part"

# Manifests are named <version number, zero-padded to this width>-<commit id>.json.
_VERSION_DIGITS = 10

MetricExpressions = Mapping[str, Column]


class NotCommittedError(LookupError):
    """Raised when a requested table, version or model has not been committed."""


class Fold(NamedTuple):
    """Grouping keys and SQL aggregates that combine rows across commits into one row per key."""

    keys: Sequence[str]
    aggregates: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*map(F.expr, self.aggregates))


class PendingWrite(NamedTuple):
    """Data that has been written but not yet committed to a version."""

    paths: list[str]
    schema: StructType
    counts: dict[str, Any]
    kind: str = WRITE
    fold: Sequence | None = None


@dataclass(frozen=True)
class Version:
    """A committed snapshot, made up of carried-over folders and newly written folders."""

    number: int
    commit_id: str
    committed_at: str
    schema: dict
    carried: list[str]
    written: list[str]
    counts: dict[str, Any]
    kind: str = WRITE
    fold: Sequence | None = None

    @property
    def paths(self) -> list[str]:
        return self.carried + self.written

    @property
    def noted_columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def columns(self) -> StructType:
        return StructType(
            [field for field in self.noted_columns if not field.name.startswith("_")]
        )

    @property
    def needs_folding(self) -> bool:
        return self.fold is not None and len(self.paths) > 1


class Table:
    """A versioned table. Columns prefixed with "_" hold metadata and are hidden from readers.

    If `sql_name` is set, each commit also points that catalog view at the new version.
    """

    def __init__(self, spark: SparkSession, location: str, sql_name: str | None = None):
        self.spark = spark
        self.sql_name = sql_name
        self._versions = Folder(spark, f"{location}/versions")
        self.location = self._versions.location.removesuffix("/versions")

    def history(self, after: int = 0) -> list[Version]:
        """Return the versions numbered above `after` (all by default), oldest first."""
        return [self._load(name) for name in self._versions.names(skip=after)]

    def latest(self) -> Version | None:
        """Return the current version, or None if the table does not exist yet."""
        manifest_name = self._versions.last_name()
        return self._load(manifest_name) if manifest_name else None

    def current(self) -> Version:
        """Return the current version, or raise `NotCommittedError` if there is none."""
        if version := self.latest():
            return version
        raise NotCommittedError(f"No table has been committed at {self.location}")

    def version(self, version_number: int) -> Version:
        """Return the version with the given 1-based number."""
        if manifest_names := self._versions.names(
            f"{version_number:0{_VERSION_DIGITS}d}-*"
        ):
            return self._load(manifest_names[0])
        raise NotCommittedError(f"{self.location} has no version {version_number}")

    def find(self, commit_id: str) -> Version | None:
        """Return the version with the given commit id, if any."""
        manifest_names = self._versions.names(
            f"{'?' * _VERSION_DIGITS}-{_version_suffix(commit_id)}"
        )
        return self._load(manifest_names[0]) if manifest_names else None

    def read(
        self,
        version: Version | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a version (the current one by default), applying `key_filter` before aggregation."""
        version = version or self.current()
        schema = version.noted_columns if version.needs_folding else version.columns
        df = self.scan(version.paths, schema)
        if key_filter:
            df = key_filter(df)
        if version.needs_folding:
            df = Fold(*version.fold).apply(df).select(*version.columns.names)
        return df

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the current version, or return an empty DataFrame with `schema` if there is none."""
        version = self.latest()
        return (
            self.read(version) if version else self.scan([], StructType.fromDDL(schema))
        )

    def read_written(self, version: Version) -> DataFrame:
        """Read only the rows written by a version's commit, including metadata columns."""
        return self.scan(version.written, version.noted_columns)

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, plus any unpartitioned data."""
        version = self.current()
        selected = {None, *partitions}
        return self.scan(
            [p for p in version.paths if parse_partition_value(p) in selected],
            version.columns,
        )

    def scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the raw rows stored in the given folders."""
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))

    def count(self, version: Version) -> int:
        """Return a version's row count, avoiding a scan if its commit wrote all the rows."""
        if version.carried or "written_rows" not in version.counts:
            return self.read(version).count()
        return version.counts["written_rows"]

    def difference(
        self, before: Version, after: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to remove from and add to `before` to produce `after`."""
        if before.fold or after.fold:
            return self.read(before), self.read(after)
        old, new = set(before.paths), set(after.paths)
        return tuple(
            self.scan(sorted(paths), after.columns) for paths in (old - new, new - old)
        )

    def adopt(
        self, path: str, schema: StructType, commit_id: str = "adopted"
    ) -> Version:
        """Initialize the table from existing unpartitioned Parquet data without copying it."""
        pending_write = PendingWrite([Folder(self.spark, path).location], schema, {})
        return self.find(commit_id) or self.publish(pending_write, commit_id, base=None)

    def overwrite(
        self, df: DataFrame, commit_id: str, metrics: MetricExpressions | None = None
    ) -> Version:
        """Overwrite the data and schema, unless this commit id has already been applied."""
        base = self.latest()
        return self.find(commit_id) or self.publish(
            self.write(df, metrics), commit_id, base
        )

    def append(
        self,
        df: DataFrame,
        commit_id: str,
        metrics: MetricExpressions | None = None,
        split_by: Column | None = None,
        replacing: Iterable = (),
    ) -> Version:
        """Append rows, unless this commit id has already been applied.

        `split_by` partitions the new rows. Existing partitions listed in `replacing` are dropped.
        """
        base = self.latest()
        replaced = set(map(str, replacing))
        carried = (
            [path for path in base.paths if parse_partition_value(path) not in replaced]
            if base
            else []
        )
        return self.find(commit_id) or self.publish(
            self.write(df, metrics, split_by), commit_id, base, carried
        )

    def restore(self, version_number: int, commit_id: str) -> Version:
        """Restore the table to an earlier version. Version 0 is the empty table."""
        base = self.current()
        target = (
            self.version(version_number)
            if version_number
            else Version(0, "", "", base.schema, [], [], {})
        )
        pending_write = PendingWrite(
            [], target.noted_columns, target.counts, RESTORE, target.fold
        )
        return self.find(commit_id) or self.publish(
            pending_write, commit_id, base, target.paths
        )

    def compact(self, commit_id: str, max_folders: int = 1) -> Version:
        """Compact each partition, and any unpartitioned data, that exceeds `max_folders`."""
        base = self.current()
        paths_by_partition = defaultdict(list)
        for path in base.paths:
            paths_by_partition[parse_partition_value(path)].append(path)
        to_compact = [
            partition
            for partition, paths in paths_by_partition.items()
            if len(paths) > max_folders
        ]
        if not to_compact:
            return base
        for partition in to_compact:
            df = self.scan(paths_by_partition[partition], base.noted_columns)
            df = Fold(*base.fold).apply(df) if base.fold else df
            paths_by_partition[partition] = self.write(
                df, split_by=F.lit(partition) if partition else None
            ).paths
        pending_write = PendingWrite(
            [], base.noted_columns, base.counts, COMPACTION, base.fold
        )
        return self.publish(
            pending_write,
            commit_id,
            base,
            [p for paths in paths_by_partition.values() for p in paths],
        )

    def write(
        self,
        df: DataFrame,
        metrics: MetricExpressions | None = None,
        split_by: Column | None = None,
    ) -> PendingWrite:
        """Write rows to a new folder, collecting `written_rows` and `metrics` during the write."""
        folder = f"{self.location}/data/{uuid4().hex}"
        observation = Observation()
        metrics = {"written_rows": F.count("*"), **(metrics or {})}
        observed = df.observe(
            observation, *(m.alias(name) for name, m in metrics.items())
        )
        if split_by is None:
            parquet_writer(observed).save(folder)
            return PendingWrite([folder], df.schema, observation.get)
        parquet_writer(observed.withColumn(_PART, split_by)).partitionBy(_PART).save(
            folder
        )
        partition_paths = [
            f"{folder}/{name}" for name in Folder(self.spark, folder).names()
        ]
        return PendingWrite(partition_paths, df.schema, observation.get)

    def publish(
        self,
        pending_write: PendingWrite,
        commit_id: str,
        base: Version | None,
        carried: Sequence[str] = (),
    ) -> Version:
        """Commit a pending write and the `carried` folders as the next version after `base`."""
        if self.latest() != base:
            raise RuntimeError(f"Another writer has changed {self.location}")
        version = Version(
            number=base.number + 1 if base else 1,
            commit_id=commit_id,
            committed_at=datetime.now(UTC).isoformat(),
            schema=pending_write.schema.jsonValue(),
            carried=list(carried),
            written=pending_write.paths,
            counts=pending_write.counts,
            kind=pending_write.kind,
            fold=pending_write.fold and list(map(list, pending_write.fold)),
        )
        manifest_name = (
            f"{version.number:0{_VERSION_DIGITS}d}-{_version_suffix(commit_id)}"
        )
        self._versions.publish_text(manifest_name, json.dumps(asdict(version)))
        self.update_catalog()
        return version

    def update_catalog(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if self.sql_name and (version := self.latest()):
            catalog.point_view(self.spark, self.sql_name, self._as_sql(version))

    def _as_sql(self, version: Version) -> str:
        return catalog.select_from_folders(version.paths, version.columns)

    def _load(self, manifest_name: str) -> Version:
        return Version(**json.loads(self._versions.read_text(manifest_name)))


def parse_partition_value(path: str) -> str | None:
    """Return the partition value in a folder path, or None if it is unpartitioned."""
    folder_name = path.rpartition("/")[2]
    return (
        folder_name.removeprefix(f"{_PART}=")
        if folder_name.startswith(f"{_PART}=")
        else None
    )


def _version_suffix(commit_id: str) -> str:
    return f"{quote(commit_id, safe='')}.json"
