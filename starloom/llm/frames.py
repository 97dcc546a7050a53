"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    concat,
    inline,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from starloom.runtime import create_work_folder
from starloom.storage.folder import OwnedFolder

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of a to z, digits and non-ASCII characters. Expects lower-cased text.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number of digests for a broadcast join. Assumes at most a few numeric columns per digest.
MAX_BROADCAST_KEYS = 100_000

Stage = Callable[[DataFrame], DataFrame]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct passes through a generator, so downstream filters cannot make Spark evaluate it twice.
    """
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    return (
        rows.drop(*rows.schema[temp_col].dataType.names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return the array from 0 to ``count`` - 1, or an empty array if ``count`` is less than one."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in one call. Values must not contain commas."""
    parts = split(lit(",".join(map(str, values))), ",")
    return array_remove(parts, "").cast(f"array<{element_type}>")


def or_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def hash_fraction(column: str) -> Column:
    """Hash the column's value to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(column), lit(1 << 52)) / float(1 << 52)


def row_digest(key: str, text: str) -> Column:
    """Return the 16-byte MD5 digest of a row's key and text. A null text is treated as empty."""
    return unhex(md5(concat(to_json(array(key)), or_empty(text))))


def join_one_row_per_digest(
    rows: DataFrame, keys_df: DataFrame, digest_col: str
) -> DataFrame:
    """Join each row of the narrow, distinct ``keys_df`` to an arbitrary one of the wide ``rows`` with its digest.

    Rows are deduplicated within each task before the single shuffle, so a heavily duplicated digest
    does not cause skew. A small ``keys_df`` is broadcast, so unmatched rows are not shuffled at all.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys_df), digest_col).dropDuplicates([digest_col])
    return rows.dropDuplicates([digest_col]).join(keys_df.hint("merge"), digest_col)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as Parquet on shared storage and reads it back.

    Staged files are deleted when the context exits, so results must be written elsewhere before then.
    """
    folder = OwnedFolder(create_work_folder(spark, purpose), "scratch")

    def stage(rows: DataFrame) -> DataFrame:
        path = (folder / uuid.uuid4().hex).path
        rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield stage
    finally:
        folder.remove()
