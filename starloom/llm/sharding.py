"""Assigns documents to shards that are balanced by byte size, token count and row count.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for vector bin
packing", 2011. Each group of identical texts is assigned to the shard whose residual capacity has the
highest dot product with the group's demand vector.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.frames import (
    WHITESPACE_WORD_PATTERN,
    Stage,
    or_empty,
    scratch,
    unique_column_name,
)
from starloom.operators.ordered import SortedRows, sum_before
from starloom.operators.rows import skew_aware_join, union_all
from starloom.runtime import stage_as_parquet

DIMENSIONS = ("size", "n_tokens", "n_rows")
# Weight of each dimension in the dot product. Bytes take priority when all three cannot be balanced.
WEIGHTS = (1.0, 0.25, 0.05)

# Groups in the same tier differ in size by at most this factor.
_TIER_RATIO = 64
_PARTS_PER_SHARD = 64
_SORTED_PER_SHARD = 16


def with_size_metrics(
    documents: DataFrame, text: str = "text", tokens: Column | None = None
) -> DataFrame:
    """Add or replace ``text_digest``, ``size`` (UTF-8 bytes plus one separator) and ``n_tokens``.

    Tokens are whitespace-delimited words unless ``tokens`` supplies exact counts. Null text is treated as empty.
    """
    content = or_empty(text)
    tokens = (
        regexp_count(content, lit(WHITESPACE_WORD_PATTERN))
        if tokens is None
        else tokens
    )
    return documents.withColumns(
        {
            "text_digest": unhex(md5(content)),
            "size": octet_length(content).cast("bigint") + 1,
            "n_tokens": coalesce(tokens.cast("bigint"), lit(0)),
        }
    )


def _placement_order(sizes: np.ndarray, num_shards: int) -> np.ndarray:
    """Order the largest groups first and the smallest last, both by descending size, with the rest in input order.

    A full sort would place all byte-heavy groups before any row-heavy group could offset them.
    """
    ranks = np.argsort(np.argsort(-sizes, kind="stable"))
    tail_size = min(_SORTED_PER_SHARD * num_shards, len(sizes) // 2)
    return np.argsort(
        np.where(
            (ranks >= tail_size) & (ranks < len(sizes) - tail_size), tail_size, ranks
        ),
        kind="stable",
    )


def place(
    demands: np.ndarray, residual: np.ndarray, weights: Sequence[float]
) -> np.ndarray:
    """Return a shard ID for each demand, given the shards' residual capacities. Ties go to the first shard.

    Only shards with enough byte capacity are eligible, falling back to those with the most remaining.
    """
    residual = residual.copy()
    weighted_demands = demands * weights
    assignments = np.empty(len(demands), np.int32)
    for group in _placement_order(weighted_demands.sum(axis=1), len(residual)):
        is_eligible = residual[:, 0] >= min(demands[group, 0], residual[:, 0].max())
        assignments[group] = shard = np.where(
            is_eligible, residual @ weighted_demands[group], -np.inf
        ).argmax()
        residual[shard] -= demands[group]
    return assignments


def _assign_tier_shards(
    tier_groups: DataFrame,
    num_lanes: int,
    residual: np.ndarray,
    totals: np.ndarray,
    weights: Sequence[float],
) -> DataFrame:
    """Add ``shard``. Each lane (a hash bucket packed by one task) gets an equal share of every shard's residual."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("text_digest", "ascending"), ("part", "ascending")])
        demands = (
            np.column_stack([lane[name].to_numpy() for name in DIMENSIONS]) / totals
        )
        # Rotate the tie-breaking order per lane so that remainders do not accumulate in one shard.
        shard_order = np.roll(
            np.arange(len(residual), dtype=np.int32), -lane["lane"][0].as_py()
        )
        assignments = shard_order[
            place(demands, residual[shard_order] / num_lanes, weights)
        ]
        return lane.drop_columns("lane").append_column("shard", pa.array(assignments))

    with_lane = tier_groups.withColumn(
        "lane", pmod(xxhash64("text_digest", "part"), lit(num_lanes))
    )
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in tier_groups.dtypes)
    return with_lane.groupBy("lane").applyInArrow(pack_lane, f"{schema_ddl}, shard int")


def _assign_group_shards(
    rows: DataFrame,
    totals: np.ndarray,
    num_shards: int,
    weights: Sequence[float],
    lane_groups: int,
    stage: Stage,
) -> DataFrame:
    """Assign groups to shards by size tier, largest first. Each tier offsets the imbalance left by earlier ones."""
    sum_exprs = [F.sum(name).alias(name) for name in DIMENSIONS]
    largest_share = greatest(
        *(col(name) / float(total) for name, total in zip(DIMENSIONS, totals))
    )
    tier_expr = log(float(_TIER_RATIO), largest_share * float(totals[-1])).cast("int")
    groups = stage(
        rows.groupBy("text_digest", "part")
        .agg(*sum_exprs)
        .withColumn("tier", tier_expr)
    )
    residual = np.full((num_shards, len(DIMENSIONS)), 1 / num_shards)
    assigned_tiers = []
    for tier, count in sorted(groups.groupBy("tier").count().collect(), reverse=True):
        tier_groups = groups.where(col("tier") == tier).drop("tier")
        assigned_tiers.append(
            stage(
                _assign_tier_shards(
                    tier_groups, -(-count // lane_groups), residual, totals, weights
                )
            )
        )
        for shard, *load in (
            assigned_tiers[-1].groupBy("shard").agg(*sum_exprs).collect()
        ):
            residual[shard] -= load / totals
    return union_all(assigned_tiers).select("text_digest", "part", "shard")


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    weights: Sequence[float] = WEIGHTS,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 within each shard) to the output of ``with_size_metrics``.

    Identical texts get adjacent slots in the same shard. A group is split only if it has more bytes than
    a whole shard, and its parts are then assigned as separate groups. Each task handles at most about
    ``lane_groups`` aggregated groups, and only per-shard loads are collected to the driver.

    All rows are preserved, including duplicates. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    documents = documents.drop("shard", "slot")
    row_id_col = unique_column_name(documents, "row")
    # Materialise the row IDs so that they stay stable across task retries.
    documents = stage_as_parquet(
        documents.withColumn(row_id_col, monotonically_increasing_id()), "shard-rows"
    )
    rows = documents.select(
        row_id_col, "text_digest", "size", "n_tokens", lit(1).alias("n_rows")
    )
    sums = rows.select(*(F.sum(name) for name in DIMENSIONS)).first()
    if sums[-1] is None:
        return documents.drop(row_id_col).withColumns(
            {"shard": lit(0), "slot": lit(0).cast("bigint")}
        )
    totals = np.maximum(np.array(sums, float), 1)

    # There are always fewer oversized groups than shards, so they are safe to broadcast.
    is_split = (F.sum("size") * num_shards > totals[0]).alias("is_split")
    oversized = rows.groupBy("text_digest").agg(is_split).where("is_split")
    salt = when(
        col("is_split"), pmod(xxhash64(row_id_col), lit(num_shards * _PARTS_PER_SHARD))
    ).otherwise(0)
    with scratch(documents.sparkSession, "shard-groups") as stage:
        rows = rows.join(broadcast(stage(oversized)), "text_digest", "left").withColumn(
            "part", salt
        )
        group_shards = _assign_group_shards(
            rows, totals, num_shards, weights, lane_groups, stage
        )
        sharded = stage(
            skew_aware_join(rows, group_shards, ["text_digest", "part"]).select(
                "shard", "text_digest", row_id_col
            )
        )
        with_slots = SortedRows.by(sharded, "shard", "text_digest", row_id_col).scan(
            "shard", slot=sum_before("1")
        )
    return documents.join(
        with_slots.rows.select(row_id_col, "shard", "slot"), row_id_col
    ).drop(row_id_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    file_index = floor(col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
