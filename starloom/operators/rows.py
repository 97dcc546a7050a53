"""Aggregations and joins that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the full row with the highest ``order`` for each key, with key columns first.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    packed_df = df.selectExpr(*keys, f"struct({value_cols}) AS _row")
    return (
        packed_df.groupBy(*keys)
        .agg(expr(f"max_by(_row, _row.{order}) AS _row"))
        .select(*keys, "_row.*")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows with the same key are identical.

    Each column is aggregated independently, so unused columns are pruned from the scan.
    """
    return df.dropDuplicates([key])


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an unskewed lookup using null-safe equality.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain join loses this when
    either input or the next step is grouped by the same keys. Null-safe keys hash differently from
    plain keys, so this join always gets its own shuffles. Small inputs are still broadcast.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
