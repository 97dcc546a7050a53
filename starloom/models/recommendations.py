"""Recommend products based on each customer's affinity to learned product groups.

Groups are found by label propagation between products and customers, which increases the
modularity of the bipartite purchase graph (Barber and Clark, Physical Review E, 2009). Every purchase
has full weight and purchases are never paired, so cost is linear in the length of a customer's history.

A product's score is its share of its group's purchases times that group's share of the customer's
purchases, plus its share of all purchases. Within a group, and across all groups the customer has not
bought from, scores follow popularity order. Scoring only the most popular products in each therefore
gives the exact top K without a cross join of customers and products. Results are deterministic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from starloom.operators.ordered import SortedRows, sum_before
from starloom.operators.rows import skew_aware_join, union_all
from starloom.runtime import checkpoint_dataframe, stage_as_parquet

TOP_K = 10
NUM_ITERATIONS = 4

# Pseudocount added to each group's purchases to avoid inflated scores in very small groups.
_PRIOR_PURCHASES = 20
# Chunk size for generating candidates for customers with long histories, such as the walk-in account.
_STRAND = 1024


def _with_group_volume(members_df: DataFrame) -> DataFrame:
    """Add ``volume``, the total ``degree`` of each member's group."""
    return skew_aware_join(
        members_df,
        members_df.groupBy("group").agg(expr("sum(degree) AS volume")),
        ["group"],
    )


def _reassign_groups(
    purchases_df: DataFrame, total: int, side: str, neighbors_df: DataFrame
) -> DataFrame:
    """Assign each customer or product to the neighboring group with the highest modularity gain."""
    edges_df = skew_aware_join(
        purchases_df,
        _with_group_volume(neighbors_df).drop("degree"),
        [neighbors_df.columns[0]],
    )
    edge_counts_df = edges_df.groupBy(
        f"{side}_id", col(f"{side}_degree").alias("degree"), "group", "volume"
    ).count()
    best_group = expr(
        f"max_by(group, struct(count - degree * (volume / {total}), xxhash64(group))) AS group"
    )
    return stage_as_parquet(
        edge_counts_df.groupBy(f"{side}_id", "degree").agg(best_group), "taste-groups"
    )


def _cluster_products(purchases_df: DataFrame, total: int) -> DataFrame:
    """Return each ``product_id`` with its ``degree`` (buyer count), assigned ``group`` and group ``volume``."""
    products_df = purchases_df.selectExpr(
        "product_id", "product_degree AS degree", "product_id AS group"
    ).distinct()
    for _ in range(NUM_ITERATIONS):
        products_df = _reassign_groups(
            purchases_df,
            total,
            "product",
            _reassign_groups(purchases_df, total, "customer", products_df),
        )
    return checkpoint_dataframe(_with_group_volume(products_df))


def _top_candidate_products(
    affinities_df: DataFrame, products_df: DataFrame, top_k: int
) -> DataFrame:
    """Return the top ``owned + top_k`` products per customer and group, leaving room to drop past purchases."""
    by_popularity = SortedRows.by(
        products_df.withColumn("falling", -col("degree")),
        "group",
        "falling",
        "product_id",
    )
    ranked_df = by_popularity.scan("group", rank=sum_before("1")).rows
    max_rank = f"owned + {top_k - 1}"
    chunks_df = affinities_df.selectExpr(
        "*", f"explode(sequence(0, {max_rank}, {_STRAND})) AS start"
    )
    candidate_ranks_df = chunks_df.repartition("customer_id", "start").selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_STRAND - 1}, {max_rank}))) AS rank",
    )
    return skew_aware_join(candidate_ranks_df, ranked_df, ["group", "rank"])


def recommend(fact_sales: DataFrame, before: date, top_k: int = TOP_K) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, trained on all sales before the cutoff date."""
    purchases_df = (
        fact_sales.where(f"sale_date < DATE '{before}'")
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )
    pairs_df = purchases_df = checkpoint_dataframe(purchases_df)
    for side in ("customer", "product"):
        degrees_df = pairs_df.groupBy(f"{side}_id").agg(
            count("*").alias(f"{side}_degree")
        )
        purchases_df = skew_aware_join(purchases_df, degrees_df, [f"{side}_id"])
    purchases_df = stage_as_parquet(purchases_df, "purchases")
    total = max(1, purchases_df.count())
    products_df = _cluster_products(purchases_df, total)

    labeled_df = skew_aware_join(purchases_df, products_df, ["product_id"])
    affinities_df = labeled_df.groupBy("customer_id", "customer_degree", "group").agg(
        expr("count(*) AS owned")
    )
    overall_df = purchases_df.selectExpr(
        "customer_id", "0 AS group", "customer_degree AS owned"
    ).distinct()
    popularity = f"degree / {total}"
    affinity = f"owned / customer_degree * degree / (volume + {_PRIOR_PURCHASES})"
    candidate_sources = (
        (
            _top_candidate_products(affinities_df, products_df, top_k),
            f"{popularity} + {affinity}",
        ),
        (
            _top_candidate_products(
                overall_df, products_df.withColumn("group", lit(0)), top_k
            ),
            popularity,
        ),
        (purchases_df, "double(NULL)"),
    )
    candidates_df = union_all(
        df.selectExpr("customer_id", "product_id", f"{score} AS score")
        for df, score in candidate_sources
    )
    scored_df = candidates_df.groupBy("customer_id", "product_id").agg(
        expr("max(score) AS score"), expr("bool_or(score IS NULL) AS is_owned")
    )
    rank_sql = "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS place"
    ranked_df = scored_df.where("NOT is_owned").selectExpr(
        "customer_id", rank_sql, "product_id", "score"
    )
    return ranked_df.where(f"place <= {top_k}")
