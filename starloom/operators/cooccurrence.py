"""Compute exact co-occurrence counts for item pairs that meet a minimum support (basket count).

Single-item baskets and infrequent items are pruned first, and the remaining items are hashed into blocks.
A tile is a pair of blocks. Each basket contributes only two item lists to a tile, whose pairs are generated,
counted and filtered within one task. Counting therefore never shuffles a pair that is not in the result.

The largest baskets are excluded from pair generation. A pair in ``min_support`` baskets still occurs after
removing any ``min_support - 1`` of them, so those baskets are tracked as a bitmask on each item instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.rows import skew_aware_join
from starloom.runtime import stage_as_parquet

SMALL_BASKET = 100

_MASK_BITS = 63


class Baskets:
    """Frequent pair mining over distinct ``basket``, ``item`` and ``scope`` rows. Items pair only within a scope."""

    def __init__(
        self,
        basket_items_df: DataFrame,
        min_support: int,
        scope: Sequence[str] = (),
        small_basket: int = SMALL_BASKET,
    ):
        self._min_baskets = min_support
        self._scope = list(scope)
        self._tasks = int(
            basket_items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Put the scope columns last because sorting is fast only when the leading key has high cardinality.
        contents_df = basket_items_df.groupBy("basket", *scope).agg(
            expr("collect_list(item) AS items")
        )
        self._contents = stage_as_parquet(
            contents_df.where("size(items) > 1"), "basket-contents"
        )
        with_bits_df = skew_aware_join(
            self._contents, self._set_aside(small_basket), ["basket", *scope], "left"
        )
        exploded_df = with_bits_df.selectExpr(
            *scope, "basket", "bit", "explode(items) AS item"
        )
        item_stats_df = exploded_df.groupBy("item", *scope).agg(
            expr("count(*) AS baskets"), expr("bit_or(bit) AS mask")
        )
        frequent_df = skew_aware_join(
            exploded_df.where("bit IS NULL"),
            item_stats_df.where(f"baskets >= {min_support}"),
            ["item", *scope],
        )
        sorted_items = expr(
            "sort_array(collect_list(struct(item, coalesce(mask, 0) AS mask))) AS items"
        )
        # The join spreads each basket across partitions, so raw rows are cheaper to shuffle than partial lists.
        item_lists_df = (
            frequent_df.repartition("basket", *scope)
            .groupBy("basket", *scope)
            .agg(sorted_items)
        )
        self._lists = stage_as_parquet(item_lists_df.drop("basket"), "basket-lists")

    def _set_aside(self, small_basket: int) -> DataFrame:
        """Select the largest baskets in each scope and assign each a distinct mask ``bit``."""
        large_df = self._contents.where(f"size(items) > {small_basket}")
        sizes_df = large_df.selectExpr(*self._scope, "basket", "size(items) AS count")
        window_spec = (
            f"PARTITION BY {', '.join(['0', *self._scope])} ORDER BY count DESC, basket"
        )
        ranked_df = sizes_df.selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS place"
        )
        largest_df = ranked_df.where(f"place < {min(self._min_baskets, _MASK_BITS)}")
        return stage_as_parquet(
            largest_df.selectExpr(
                *self._scope, "basket", "shiftleft(1L, place) AS bit"
            ),
            "largest-baskets",
        )

    def frequent_pairs(self) -> DataFrame:
        """Return pairs with ``item < partner`` whose ``baskets`` count meets the minimum support."""
        block_id = f"pmod(xxhash64(x.item), {2 * math.isqrt(self._tasks)})"
        block_ids = f"array_distinct(transform(items, x -> {block_id}))"
        blocks = f"transform({block_ids}, own -> struct(own, filter(items, x -> {block_id} = own))) AS blocks"
        blocks_df = self._lists.selectExpr(*self._scope, blocks).selectExpr(
            "*", "inline(blocks) AS (block_x, xs)"
        )
        block_pairs_df = blocks_df.selectExpr(
            *self._scope, "block_x", "xs", "inline(blocks) AS (block_y, ys)"
        )
        tiles_df = block_pairs_df.where(
            "block_x < block_y OR block_x = block_y AND size(xs) > 1"
        )
        tile_keys = (*self._scope, "block_x", "block_y")
        # Pre-aggregate identical lists so that a very frequent pair does not become a hot key.
        list_counts_df = tiles_df.groupBy(*tile_keys, "xs", "ys").count()
        # Fix the partition count because AQE would size partitions by the small pre-explode input.
        exploded_df = list_counts_df.repartition(self._tasks, *tile_keys).selectExpr(
            *tile_keys, "count", "ys", "explode(xs) AS x"
        )
        pairs_df = exploded_df.selectExpr(
            *tile_keys, "count", "x", "explode(ys) AS y"
        ).where("block_x < block_y OR x.item < y.item")
        pair_keys = expr("least(x.item, y.item) AS item"), expr(
            "greatest(x.item, y.item) AS partner"
        )
        support_df = pairs_df.groupBy(*tile_keys, *pair_keys).agg(
            expr("sum(count) + first(bit_count(x.mask & y.mask)) AS baskets")
        )
        return support_df.where(f"baskets >= {self._min_baskets}").drop(
            "block_x", "block_y"
        )

    def holding(self, pairs_df: DataFrame) -> DataFrame:
        """Return one row for each given pair and each ``basket`` that contains it.

        Candidates come from the item's partner list or the basket's items, whichever is shorter. A popular
        item has many partners and many baskets, so copying its list to each would cost partners * baskets.
        """
        scope = self._scope
        partners_df = pairs_df.groupBy("item", *scope).agg(
            expr("collect_list(partner) AS partners")
        )
        basket_items_df = self._contents.selectExpr(
            *scope, "basket", "size(items) AS basket_size", "explode(items) AS item"
        )
        partners_sql = "IF(size(partners) < basket_size, partners, NULL) AS partners"
        probe_df = skew_aware_join(
            basket_items_df, partners_df, ["item", *scope]
        ).selectExpr(*scope, "basket", "item", partners_sql)
        candidates_df = skew_aware_join(
            probe_df, self._contents, ["basket", *scope]
        ).selectExpr(
            *scope,
            "basket",
            "item",
            "explode(coalesce(array_intersect(items, partners), items)) AS partner",
        )
        join_keys = ["item", "partner", *scope]
        return skew_aware_join(
            candidates_df.where("item < partner"),
            pairs_df.select(join_keys),
            join_keys,
            "semi",
        )
