"""Last-write-wins upserts on plain Parquet, using merge-on-read.

An upsert writes only its own rows, as a new version in the table's folder, and readers select the
row with the highest position for each key. Upserts are therefore idempotent and independent of
batch order. Small versions are compacted as they accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from starloom.operators.lookup import (
    can_broadcast,
    is_large,
    semi_join_keys,
    key_range_bucket,
)
from starloom.operators.typed import POSITION_COLUMN
from starloom.runtime import checkpoint_dataframe
from starloom.storage.folder import Folder
from starloom.storage.versions import Version, VersionedFolder, read_folders

MAX_VERSIONS = 24
# Auto-compaction merges only versions below this size, and at most three times this many bytes per batch.
SEALED_BYTES = 128 << 20
IS_REMOVED = "is_removed"

_EMPTY_LABEL = "empty"
_CORRECTION_COLUMN = "load_correction"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a keyed table, unaffected by later writes."""

    table: KeyedTable
    versions: Sequence[Version]

    @property
    def _filled(self) -> list[Version]:
        return [version for version in self.versions if version.label != _EMPTY_LABEL]

    def _stored(self) -> DataFrame:
        paths = [version.folder.path for version in self._filled]
        return read_folders(self.table.folder.spark, self.table.stored_schema, paths)

    def scan(self) -> DataFrame:
        """Return all stored rows, including superseded ones."""
        return self._stored().drop(_CORRECTION_COLUMN)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key. Skew is not a concern: a key has at most one row per version."""
        if len(self._filled) < 2:
            return rows
        window_sql = f"PARTITION BY {', '.join(self.table.keys)} ORDER BY {POSITION_COLUMN} DESC, {_CORRECTION_COLUMN} DESC"
        ranked_df = rows.selectExpr("*", f"row_number() OVER ({window_sql}) AS _age")
        return ranked_df.where("_age = 1").drop("_age")

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.where(
            f"({self.table.is_live}) AND {_CORRECTION_COLUMN}.{IS_REMOVED} IS NOT TRUE"
        ).drop(_CORRECTION_COLUMN)

    def _contested(self, bucketed_df: DataFrame) -> DataFrame | None:
        """Return the keys that appear in multiple versions, if they are small enough to broadcast.

        Falls back to the overlapping key-range buckets, or returns None if those cannot be broadcast.
        Only key columns are read, and only keys in overlapping buckets are shuffled.
        """
        bucket_files_df = bucketed_df.selectExpr(
            "_near", "_metadata.file_path"
        ).distinct()
        version_sql = "xxhash64(regexp_extract(file_path, '^.*/', 0))"
        buckets_df = bucket_files_df.groupBy("_near").agg(
            expr(f"min({version_sql}) < max({version_sql}) AS is_shared")
        )
        shared_buckets_df = checkpoint_dataframe(
            buckets_df.where("is_shared").select("_near")
        )
        if not can_broadcast(shared_buckets_df):
            return None
        key_counts_df = (
            bucketed_df.join(broadcast(shared_buckets_df), "_near", "semi")
            .groupBy(*self.table.keys)
            .count()
        )
        duplicate_keys_df = checkpoint_dataframe(
            key_counts_df.where("count > 1").drop("count")
        )
        return (
            duplicate_keys_df if can_broadcast(duplicate_keys_df) else shared_buckets_df
        )

    def resolved(self) -> DataFrame:
        """Return the latest row per key, including tombstones. Large tables shuffle only where versions overlap."""
        stored_df = self._stored()
        if len(self._filled) < 2 or not is_large(stored_df):
            return self._newest(stored_df)
        bucketed_df = stored_df.withColumn(
            "_near", key_range_bucket(stored_df, self.table.keys[0])
        )
        overlap_df = self._contested(bucketed_df)
        if overlap_df is None:
            return self._newest(stored_df)
        if overlap_df.isEmpty():
            return stored_df
        unique_df, candidates_df = (
            bucketed_df.join(broadcast(overlap_df), overlap_df.columns, how)
            for how in ("anti", "semi")
        )
        return unique_df.unionByName(self._newest(candidates_df)).select(
            stored_df.columns
        )

    def rows(self) -> DataFrame:
        """Return the current rows with their positions."""
        return self._live(self.resolved())

    def read(self) -> DataFrame:
        """Return the current rows without their positions."""
        return self.rows().drop(POSITION_COLUMN)

    def lookup(self, keys_df: DataFrame, predicate: Column | str = "true") -> DataFrame:
        """Return the current rows, with positions, that match ``keys_df`` on some or all key columns.

        ``predicate`` filters the scan. If it matches a row, it must also match all later rows for that key.
        """
        return self._live(
            self._newest(semi_join_keys(self._stored().where(predicate), keys_df))
        )


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert: the rows written and the table snapshots before and after."""

    after: Snapshot

    @property
    def before(self) -> Snapshot:
        return Snapshot(self.after.table, self.after.versions[:-1])

    @property
    def rows(self) -> DataFrame:
        return Snapshot(self.after.table, self.after.versions[-1:]).scan()


class KeyedTable:
    """A table with one row per key, stored in a dedicated folder.

    Rows for which the SQL predicate ``is_live`` is false are tombstones: writing one deletes its key.
    Compacted versions are sorted by ``sorted_by`` (default: the key) to enable data skipping in lookups.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        is_live: str = "true",
        position_type: str = "bigint",
        sorted_by: Sequence[str] = (),
    ):
        metadata_ddl = f"{POSITION_COLUMN} {position_type}, {_CORRECTION_COLUMN} struct<number bigint, {IS_REMOVED} boolean>"
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.stored_schema = StructType(
            [*self.schema, *StructType.fromDDL(metadata_ddl)]
        )
        self.keys = tuple(keys)
        self.is_live = is_live
        self.versions = VersionedFolder(folder)
        self._sorted_by = tuple(sorted_by) or self.keys

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self.versions.current())

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. They have no position, so any upsert supersedes them."""
        self._start_afresh(rows, "base")

    def clear(self) -> None:
        """Truncate the table, preserving the schema in its files."""
        self._start_afresh(Snapshot(self, []).scan(), _EMPTY_LABEL)

    def has_positions(self) -> bool:
        return any(
            version.label not in ("base", _EMPTY_LABEL)
            for version in self.versions.current()
        )

    def _start_afresh(self, rows: DataFrame, label: str) -> None:
        columns = (
            expr(f"CAST({f.name} AS {f.dataType.simpleString()})").alias(
                f.name, metadata=f.metadata
            )
            for f in self.schema
        )
        self.versions.replace(rows.select(*columns), label)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> UpsertResult:
        """Upsert rows, which must have unique keys and a position. The highest position per key takes precedence.

        If the previous write had the same ``batch_id``, return its result without writing again.
        """
        label = "upsert" if batch_id is None else f"batch{batch_id}"
        versions = self.versions.current()
        if batch_id is None or not versions or versions[-1].label != label:
            versions = (
                self._tidied(versions) if len(versions) >= MAX_VERSIONS else versions
            )
            versions.append(self.versions.append(rows, label))
        return UpsertResult(Snapshot(self, versions))

    def correct(self, rows: DataFrame) -> None:
        """Upsert corrections, which also supersede rows with the same position, even if those are reloaded.

        A row whose ``IS_REMOVED`` is true deletes its key.
        """
        correction_sql = f"struct({self.versions.current()[-1].last}L AS number, {IS_REMOVED}) AS {_CORRECTION_COLUMN}"
        self.upsert(
            rows.selectExpr(*self.schema.names, POSITION_COLUMN, correction_sql)
        )

    def compact(self) -> None:
        """Compact the table into one version so that reads are plain scans. Safe to run during a load."""
        versions = self.versions.current()
        if len(versions) > 1:
            self._fold(versions, 0)

    def _tidied(self, versions: list[Version]) -> list[Version]:
        """Compact the latest versions below ``SEALED_BYTES`` once their count or total size reaches its threshold."""
        sizes_newest_first = (version.folder.size() for version in reversed(versions))
        sizes = []
        for size in takewhile(lambda size: size < SEALED_BYTES, sizes_newest_first):
            sizes.insert(0, size)
            if sum(sizes) >= 2 * SEALED_BYTES:
                return self._fold(versions, len(versions) - len(sizes))
        if len(sizes) < MAX_VERSIONS:
            return versions
        return self._fold(
            versions, len(versions) - len(sizes) + _find_compaction_start(sizes)
        )

    def _fold(self, versions: list[Version], start: int) -> list[Version]:
        """Compact ``versions[start:]`` into one version and return the updated version list."""
        resolved_df = Snapshot(self, versions[start:]).resolved()
        if start == 0:
            resolved_df = resolved_df.where(self.is_live)
        return [
            *versions[:start],
            self.versions.merge(resolved_df.sort(*self._sorted_by), versions[start:]),
        ]


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest version no larger than all newer ones combined, or else the second to last.

    Each compaction then at least doubles the size of the version containing a row, so write
    amplification stays logarithmic however long the stream runs.
    """
    candidate_indices = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return min(next(candidate_indices, len(sizes)), len(sizes) - 2)
