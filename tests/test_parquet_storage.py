from random import Random

import pytest

from starloom.storage import keyed_table, versions
from starloom.storage.keyed_table import KeyedTable
from starloom.storage.versions import (
    BatchLog,
    VersionedFolder,
    export,
    get_latest_export_path,
)
from tests.support import assert_same_rows, get_executed_plan, make_df

ROW_SCHEMA = "key int, value string"


def _make_keyed_table(folder, **options) -> KeyedTable:
    return KeyedTable(folder / "table", ROW_SCHEMA, ["key"], **options)


def _make_updates_df(spark, *rows):
    return make_df(spark, f"{ROW_SCHEMA}, load_position bigint", rows).coalesce(1)


def _make_failing_df(spark):
    return spark.range(4).selectExpr(
        "int(id) AS key", "IF(id < 3, '', raise_error('disk full')) AS value"
    )


def test_out_of_order_upserts_keep_latest_values_within_version_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_VERSIONS", 4)
    rng, table = Random(5), _make_keyed_table(folder)
    table.replace(
        make_df(spark, ROW_SCHEMA, [(key, "stored") for key in range(10, 30)])
    )
    positions = iter(rng.sample(range(-100, 100), 200))
    batches = [
        [
            (key, rng.choice(["a", "", None]), next(positions))
            for key in rng.sample(range(20), 6)
        ]
        for _ in range(8)
    ]
    for batch in [*batches, *batches[:2]]:
        table.upsert(_make_updates_df(spark, *batch))
        assert len(table.versions.current()) <= 4

    sorted_updates = sorted(
        (row for batch in batches for row in batch), key=lambda row: row[2]
    )
    expected = dict.fromkeys(range(10, 30), "stored") | {
        key: value for key, value, _ in sorted_updates
    }
    assert_same_rows(table.read(), expected.items())
    table.compact()
    assert_same_rows(table.read(), expected.items())
    assert "Exchange" not in get_executed_plan(table.read())


def test_upsert_does_not_rewrite_sealed_versions(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_VERSIONS", 2)
    table = _make_keyed_table(folder)
    batches = [
        _make_updates_df(spark, *((key, "a", 1) for key in range(start, start + 500)))
        for start in range(0, 4_000, 500)
    ]
    sealed_bytes = 1.2 * table.upsert(batches[0]).after.versions[0].folder.size()
    monkeypatch.setattr(keyed_table, "SEALED_BYTES", sealed_bytes)
    for batch_df in batches[1:]:
        table.upsert(batch_df)
    assert 0 < max(unused.size() for unused in table.versions.unused()) < sealed_bytes
    assert table.read().count() == 4_000


def test_listing_skips_fully_superseded_version_groups(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "SHELF_VERSIONS", 3)
    df = spark.range(1).coalesce(1)
    writer = VersionedFolder(folder)
    appended_versions = [writer.append(df, "own") for _ in range(10)]
    writer.merge(df, appended_versions[:4])
    writer.merge(df, appended_versions[4:9])
    assert [
        (version.first, version.last) for version in VersionedFolder(folder).current()
    ] == [(1, 4), (5, 9), (10, 10)]
    assert sorted(
        version.last for version in writer._listed() if version.label == "own"
    ) == [1, 2, 9, 10]
    assert len(writer.unused()) == 9


def test_snapshot_is_isolated_from_later_writes(spark, folder):
    table = _make_keyed_table(folder)
    snapshot = table.upsert(_make_updates_df(spark, (1, "old", 1))).after
    table.upsert(_make_updates_df(spark, (1, "new", 2)))
    table.compact()
    assert_same_rows(snapshot.read(), [(1, "old")])


def test_retried_batch_sees_original_snapshot(spark, folder):
    _make_keyed_table(folder).upsert(_make_updates_df(spark, (1, "old", 1)), batch_id=0)
    for _ in range(2):
        result = _make_keyed_table(folder).upsert(
            _make_updates_df(spark, (1, "new", 2)), batch_id=1
        )
        assert_same_rows(result.before.read(), [(1, "old")])
        assert_same_rows(result.rows, [(1, "new", 2)])


def test_tombstone_deletes_key(spark, folder):
    table = _make_keyed_table(folder, is_live="value <> 'gone'")
    table.upsert(_make_updates_df(spark, (1, "a", 1), (2, "b", 1)))
    table.upsert(_make_updates_df(spark, (1, "gone", 2)))
    assert_same_rows(table.read(), [(2, "b")])
    table.compact()
    assert table.snapshot().scan().count() == 1


def test_failed_write_is_not_visible_to_readers(spark, folder):
    table = _make_keyed_table(folder)
    table.upsert(_make_updates_df(spark, (1, "kept", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(_make_failing_df(spark))
    table.upsert(_make_updates_df(spark, (2, "later", 2)))
    assert_same_rows(table.read(), [(1, "kept"), (2, "later")])


def test_export_supersedes_previous_export_without_deleting_files(spark, folder):
    (folder / "unrelated").make()
    previous_df = export(
        make_df(spark, ROW_SCHEMA, [(1, "a"), (2, "b")]), folder, ["value"]
    )
    export(make_df(spark, ROW_SCHEMA, [(3, "b")]), folder, ["value"])
    assert_same_rows(spark.read.parquet(get_latest_export_path(folder)), [(3, "b")])
    assert previous_df.count() == 2
    assert "unrelated" in folder.names()


def test_writer_deletes_only_its_own_superseded_versions(spark, folder):
    df = spark.range(1).coalesce(1)
    other_version = VersionedFolder(folder).append(df, "foreign")
    writer = VersionedFolder(folder, retention_seconds=0)
    own_version = writer.append(df, "own")
    writer.merge(df, [other_version, own_version])
    assert not own_version.folder.exists()
    assert [unused.path for unused in writer.unused()] == [other_version.folder.path]


def test_merge_preserves_concurrent_appends(spark, folder):
    df = spark.range(1).coalesce(1)
    writer = VersionedFolder(folder)
    versions_to_merge = [writer.append(df, "first"), writer.append(df, "second")]
    writer.append(df, "meanwhile")
    VersionedFolder(folder).merge(df, versions_to_merge)
    assert [version.label for version in writer.current()] == ["merged", "meanwhile"]


def test_concurrent_append_conflict_is_detected(spark, folder, monkeypatch):
    monkeypatch.setattr(VersionedFolder, "_next_number", lambda _: 1)
    VersionedFolder(folder).append(spark.range(1), "ours")
    with pytest.raises(RuntimeError, match="another job"):
        VersionedFolder(folder).append(spark.range(1), "alien")
    assert [version.label for version in VersionedFolder(folder).current()] == ["ours"]


def test_batch_log_append_is_idempotent_per_batch_id(spark, folder):
    log = BatchLog(folder, ROW_SCHEMA)
    assert log.read().isEmpty()
    with pytest.raises(Exception, match="disk full"):
        log.append(_make_failing_df(spark), 0)
    for batch_id in (0, 0, None):
        log.append(make_df(spark, ROW_SCHEMA, [(batch_id, "a")]), batch_id)
    assert_same_rows(log.read(), [(0, "a"), (None, "a")])
    assert_same_rows(log.read(1), [(None, "a")])
