import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    short_lived_shuffles,
    stage_as_parquet,
    create_work_folder,
)


def _fake_cluster_session(checkpoint_dir: str | None):
    """Return a stub SparkSession with a YARN master."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_work_folders_are_unique_and_under_checkpoint_dir():
    paths = {
        create_work_folder(_fake_cluster_session("hdfs:///shared"), "job").path
        for _ in range(2)
    }
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/job-") for path in paths)


def test_checkpoint_dataframe_uses_reliable_checkpoint(spark):
    df = checkpoint_dataframe(spark.range(10))
    assert df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().isDefined()
    assert df.count() == 10


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed == ["slow"]


def test_folder_listing_preserves_special_characters(folder):
    parent = folder / "a, b"
    names = ["%41", "x,y", "z z"]
    for name in names:
        (parent / name).make()
    assert parent.names() == names
    assert parent.find("*z") == ["z z"]
    assert (folder / "missing").names() == (folder / "missing").find("*") == []


def test_short_lived_shuffles_deletes_files_and_restores_config(spark):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    with short_lived_shuffles(spark):
        df = stage_as_parquet(spark.range(100).repartition(4), "numbers")
    # Poll because Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert df.count() == 100
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
