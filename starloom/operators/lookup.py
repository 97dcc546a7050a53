"""Look up a micro-batch's keys in a much larger table without shuffling or fully scanning that table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, shiftright, substring

# Smaller tables are left to the planner; collecting key statistics would cost more than it saves.
LARGE_TABLE_BYTES = 10 << 20
MAX_BROADCAST_BYTES = 64 << 20
MAX_RANGES = 32

_ROW_OVERHEAD_BYTES = 32
_MAX_KEY_BUCKETS = 10_000


def is_large(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is at least ``LARGE_TABLE_BYTES``."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        >= LARGE_TABLE_BYTES
    )


def _total_bytes(keys_df: DataFrame) -> Column:
    string_casts = ", ".join(f"string({name})" for name in keys_df.columns)
    return expr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES} + octet_length(concat_ws('', {string_casts}))), 0)"
    )


def can_broadcast(keys_df: DataFrame) -> bool:
    """Return whether the keys are small enough to broadcast, using measured size rather than plan statistics."""
    return keys_df.select(_total_bytes(keys_df)).first()[0] <= MAX_BROADCAST_BYTES


def key_range_bucket(rows: DataFrame, key: str) -> Column:
    """Bucket nearby keys: integers in ranges of 1,024 and strings by their four-character prefix."""
    data_type = dict(rows.dtypes)[key]
    if data_type in ("int", "bigint"):
        return shiftright(key, 10)
    return substring(key, 1, 4) if data_type == "string" else col(key)


@dataclass(frozen=True)
class KeyStats:
    """The measured byte size of a key set and the ranges that cover all values of its leading column."""

    size: int
    ranges: list[tuple]

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyStats:
        """Collect key statistics, splitting ranges at the widest gaps so outliers do not force a full scan."""
        leading_key = keys_df.columns[0]
        keys_df, aggregates = keys_df.dropna(subset=leading_key), (
            F.min(leading_key),
            F.max(leading_key),
            _total_bytes(keys_df),
        )
        bucket_stats = (
            keys_df.groupBy(key_range_bucket(keys_df, leading_key))
            .agg(*aggregates)
            .limit(_MAX_KEY_BUCKETS + 1)
            .collect()
        )
        if len(bucket_stats) > _MAX_KEY_BUCKETS:
            bucket_stats = keys_df.agg(*aggregates).collect()
        if not bucket_stats:
            return cls(0, [])
        lows, highs, sizes = zip(*sorted(row[-3:] for row in bucket_stats))

        def get_gap_before(index: int):
            # Strings have no distance metric, so split their ranges at regular intervals.
            return (
                lows[index] - highs[index - 1]
                if isinstance(lows[0], (int, date))
                else index & -index
            )

        split_points = sorted(
            sorted(range(1, len(lows)), key=get_gap_before)[1 - MAX_RANGES :]
        )
        return cls(
            sum(sizes),
            [
                (lows[start], highs[end - 1])
                for start, end in pairwise([0, *split_points, len(lows)])
            ],
        )

    def overlaps(self, min_col: str, max_col: str) -> Column:
        """Build a predicate for ``[min_col, max_col]`` overlapping any key range, enabling Parquet data skipping."""
        predicates = (
            (col(max_col) >= low) & (col(min_col) <= high) for low, high in self.ranges
        )
        return reduce(or_, predicates, lit(False))

    def holds(self, key: str) -> Column:
        return self.overlaps(key, key)


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``.

    For a large table, key statistics are collected first to skip files and pages outside the key
    ranges. The keys are broadcast if they are small enough; otherwise both sides are shuffled.
    """
    if is_large(df):
        key_stats = KeyStats.of(keys_df)
        df = df.where(key_stats.holds(keys_df.columns[0]))
        keys_df = (
            broadcast(keys_df)
            if key_stats.size <= MAX_BROADCAST_BYTES
            else keys_df.distinct()
        )
    return df.join(keys_df, keys_df.columns, "semi")
