"""Market basket analysis. A basket is what one customer buys in one store on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.cooccurrence import Baskets
from starloom.operators.rows import skew_aware_join, union_all
from starloom.runtime import short_lived_shuffles, stage_as_parquet

MIN_PAIR_BASKETS = 3
MIN_SET_BASKETS = 4
MIN_SET_SIZE = 3

_BASKET = ("customer_id", "store_name", "store_city", "sale_date")


def _basket_items(fact_sales: DataFrame) -> DataFrame:
    """Return distinct ``basket`` and ``item`` pairs, with the ``basket_size``.

    ``basket`` is a surrogate key. Its values are nondeterministic, so they are materialised before use.
    """
    valid_sales = fact_sales.dropna(subset=[*_BASKET, "product_id"])
    baskets = valid_sales.groupBy(*_BASKET).agg(
        expr("collect_set(product_id) AS items")
    )
    baskets_with_id = stage_as_parquet(
        baskets.selectExpr("monotonically_increasing_id() AS basket", "items"),
        "baskets",
    )
    return baskets_with_id.selectExpr(
        "basket", "size(items) AS basket_size", "explode(items) AS item"
    )


def find_product_pairs(
    fact_sales: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return the product pairs that occur in at least ``min_baskets`` baskets, with their lift."""
    items = _basket_items(fact_sales)
    pairs = (
        Baskets(items, min_baskets)
        .frequent_pairs()
        .toDF("product_a", "product_b", "baskets")
    )
    item_counts = items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    total_baskets = items.selectExpr("count(DISTINCT basket)").scalar()
    lift = (
        expr("double(baskets)") * total_baskets / expr("double(baskets_a) * baskets_b")
    )
    return pairs.withColumn("lift", lift)


def find_frequent_itemsets(
    fact_sales: DataFrame,
    min_baskets: int = MIN_SET_BASKETS,
    min_size: int = MIN_SET_SIZE,
) -> DataFrame:
    """Return all itemsets of at least ``min_size`` (>= 2) products that occur in at least ``min_baskets`` baskets.

    Itemsets grow by one product per pass. Each intermediate row links a basket to a frequent itemset
    made of ``prefix`` and ``item``; a frequent pair with a shared prefix is an itemset of the next size.
    There is no maximum itemset size. Baskets with fewer than ``min_size`` products are pruned.
    """
    with short_lived_shuffles(fact_sales.sparkSession):
        items = _basket_items(fact_sales).where(f"basket_size >= {min_size}")
        occurrences = items.selectExpr(
            "basket", "CAST(array() AS array<bigint>) AS prefix", "item"
        )
        itemsets_by_level: list[DataFrame] = []
        while True:
            baskets = Baskets(occurrences, min_baskets, ["prefix"])
            itemsets_by_level.append(
                stage_as_parquet(baskets.frequent_pairs(), "product-sets")
            )
            if itemsets_by_level[-1].isEmpty():
                break
            next_occurrences = baskets.holding(itemsets_by_level[-1]).selectExpr(
                "basket", "concat(prefix, array(item)) AS prefix", "partner AS item"
            )
            occurrences = stage_as_parquet(next_occurrences, "product-set-holders")
    itemsets = union_all(itemsets_by_level).selectExpr(
        "concat(prefix, array(item, partner)) AS ids", "baskets"
    )
    return itemsets.where(f"size(ids) >= {min_size}").selectExpr(
        "array_join(CAST(ids AS array<string>), ',') AS products",
        "size(ids) AS set_size",
        "baskets",
    )
