"""Spark session setup, shared work folders and job execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starloom.storage.folder import Folder

Result = TypeVar("Result")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams run for months, so store their state off-heap and let Spark clean up old checkpoints.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Plans are rebuilt for every micro-batch, so cache generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_spark_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    config = {**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its memory and local disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starloom-"))
    return configured_dir or sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named work folder on the cluster's shared storage."""
    return Folder(spark, _get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet, which allows column pruning and gives accurate size statistics.

    Use this instead of ``checkpoint_dataframe`` in loops. A checkpoint retains its plan's size estimate,
    and joins multiply those estimates on every iteration until query planning stalls.
    """
    folder = create_work_folder(df.sparkSession, prefix)
    df.write.options(**(options or {})).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each action finishes instead of waiting for garbage collection.

    Intended for chained ``stage_as_parquet`` steps, which never reuse a shuffle. The setting applies to
    the whole session until the context exits.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame so even concurrent actions reuse it, and unpersist it on exit."""
    df.persist()
    try:
        df.write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group.

    Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
