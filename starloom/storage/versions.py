"""Versioned Parquet outputs in which each write adds a subfolder instead of overwriting one.

A subfolder is committed once Spark has written its ``_SUCCESS`` marker. Partial writes are
therefore invisible, and readers keep a consistent snapshot during later writes. Only one job
at a time may add new rows to an output.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.storage.folder import Folder, OwnedFolder

# How long superseded versions are retained for in-flight readers.
RETENTION_SECONDS = 6 * 3600

# Later appends are grouped into subfolders of this many versions, so listings can skip fully superseded groups.
SHELF_VERSIONS = 256

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_GROUP_PATTERN = re.compile(r"from-(\d+)")
_VERSION_NAME_PATTERN = re.compile(r"v(?P<first>\d+)-(?P<last>\d+)-(?P<label>\w+)-\w+")
_BATCH_NAME_PATTERN = re.compile(r"batch-(\d+)")


def _write(rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder.path, partitionBy=list(partition_by) or None)


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders. With no paths, return a DataFrame the optimizer knows is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{schema_ddl}>>)) LIMIT 0"
    )


@dataclass(frozen=True)
class Version:
    """A subfolder covering the writes numbered ``first`` to ``last``, inclusive."""

    first: int
    last: int
    label: str
    folder: Folder

    def covers(self, other: Version) -> bool:
        return (
            self.first <= other.first
            and other.last <= self.last
            and self.folder.path != other.folder.path
        )


def _parse_versions(names: Sequence[str], folder: Folder) -> list[Version]:
    matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
    return [
        Version(int(m["first"]), int(m["last"]), m["label"], folder / m[0])
        for m in matches
    ]


def _find_first_missing_write(
    write_number: int, sorted_versions: Sequence[Version]
) -> int:
    """Return the first uncovered write at or after ``write_number``. Versions must be sorted oldest first."""
    for version in sorted_versions:
        if version.first <= write_number <= version.last:
            write_number = version.last + 1
    return write_number


class VersionedFolder:
    """A sequence of numbered writes, in which one version may supersede a range of earlier ones."""

    def __init__(self, folder: Folder, retention_seconds: float = RETENTION_SECONDS):
        self.folder = folder
        self._retention_seconds = retention_seconds
        self._known_complete: set[str] = set()
        self._written: list[Version] = []
        self._expiring: list[tuple[float, OwnedFolder]] = []

    def _listed(self, with_superseded: bool = False) -> list[Version]:
        """List committed and uncommitted versions, skipping fully superseded version groups by default."""
        names = self.folder.names()
        versions = _parse_versions(names, self.folder)
        groups = [
            match for match in map(_VERSION_GROUP_PATTERN.fullmatch, names) if match
        ]
        merged_versions = (
            self._current_among(versions) if groups and not with_superseded else []
        )
        for group in groups:
            if (
                _find_first_missing_write(int(group[1]), merged_versions)
                < int(group[1]) + SHELF_VERSIONS
            ):
                versions += _parse_versions(
                    (self.folder / group[0]).names(), self.folder / group[0]
                )
        return versions

    def _is_complete(self, version: Version) -> bool:
        return (
            version.folder.path in self._known_complete
            or (version.folder / _SUCCESS_MARKER).exists()
        )

    def _current_among(self, versions: Sequence[Version]) -> list[Version]:
        current: list[Version] = []
        for version in sorted(
            versions, key=lambda version: (-version.last, version.first)
        ):
            if (not current or version.first < current[-1].first) and self._is_complete(
                version
            ):
                current.append(version)
        return current[::-1]

    def current(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        versions = self._current_among(self._listed())
        self._known_complete = {version.folder.path for version in versions}
        return versions

    def unused(self) -> list[Folder]:
        """Return the superseded subfolders, which can be deleted once no reader needs them."""
        current = self.current()
        return [
            v.folder
            for v in self._listed(with_superseded=True)
            if any(c.covers(v) for c in current)
        ]

    def append(self, rows: DataFrame, label: str) -> Version:
        """Write the next version. Raise on a concurrent write conflict to avoid losing rows."""
        write_number = self._next_number()
        version = self._add(rows, write_number, write_number, label)
        if any(other.covers(version) for other in self._listed()):
            self._written.pop().folder.remove()
            raise RuntimeError(f"another job is writing to {self.folder.path}")
        return version

    def replace(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write a new version that supersedes all earlier ones."""
        return self._add(rows, 0, self._next_number(), label, partition_by)

    def merge(self, rows: DataFrame, versions: Sequence[Version]) -> Version:
        """Compact a range of current versions into one. Safe to run while another job appends."""
        return self._add(rows, versions[0].first, versions[-1].last, "merged")

    def _next_number(self) -> int:
        return max((version.last for version in self._listed()), default=0) + 1

    def _add(
        self,
        rows: DataFrame,
        first: int,
        last: int,
        label: str,
        partition_by: Sequence[str] = (),
    ) -> Version:
        group_start = last - last % SHELF_VERSIONS if first == last else 0
        parent = self.folder / f"from-{group_start:09d}" if group_start else self.folder
        target = OwnedFolder(
            parent, f"v{first:09d}-{last:09d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        _write(rows, target, partition_by)
        version = Version(first, last, label, target)
        self._retire_behind(version)
        return version

    def _retire_behind(self, latest: Version) -> None:
        """Delete superseded versions written by this instance once their retention period has expired."""
        now = time.monotonic()
        self._expiring += [
            (now + self._retention_seconds, v.folder)
            for v in self._written
            if latest.covers(v)
        ]
        self._written = [
            *(version for version in self._written if not latest.covers(version)),
            latest,
        ]
        while self._expiring and self._expiring[0][0] <= now:
            self._expiring.pop(0)[1].remove()


def export(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically replace the output with ``rows`` and return a DataFrame over the written files."""
    version = VersionedFolder(folder).replace(rows, "export", partition_by)
    return folder.spark.read.schema(rows.schema).parquet(version.folder.path)


def read_export(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read the latest committed ``export``, or return an empty DataFrame if there is none."""
    return read_folders(
        folder.spark,
        schema,
        [version.folder.path for version in VersionedFolder(folder).current()],
    )


def get_latest_export_path(folder: Folder) -> str:
    """Return the path of the plain Parquet folder containing the latest committed ``export``."""
    versions = VersionedFolder(folder).current()
    if not versions:
        raise FileNotFoundError(f"nothing has been exported to {folder.path}")
    return versions[-1].folder.path


class BatchLog:
    """An append-only table with exactly-once writes per batch ID."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = schema

    def _stored(self, batch_id: int | None) -> list[str]:
        """Return the path of one committed attempt for the given batch, or for every batch if None."""
        batch_glob = "*" if batch_id is None else f"{batch_id:010d}"
        attempts = dict(
            path.split("/")[:2]
            for path in self._folder.find(f"batch-{batch_glob}/*/{_SUCCESS_MARKER}")
        )
        return [
            (self._folder / name / attempt).path for name, attempt in attempts.items()
        ]

    def holds(self, batch_id: int) -> bool:
        return bool(self._stored(batch_id))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch unless it is already committed. Assign the next batch ID if none is given."""
        if batch_id is None:
            started_batches = filter(
                None, map(_BATCH_NAME_PATTERN.fullmatch, self._folder.names())
            )
            batch_id = max((int(match[1]) for match in started_batches), default=-1) + 1
        if not self.holds(batch_id):
            _write(
                rows,
                self._folder / f"batch-{batch_id:010d}" / f"attempt-{uuid.uuid4().hex}",
            )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        return read_folders(self._folder.spark, self._schema, self._stored(batch_id))
