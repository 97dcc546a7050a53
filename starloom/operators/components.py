"""Find connected components of rows linked directly or transitively by shared values.

The graph is contracted iteratively: each node merges into a nearby node with a lower random
priority, which shrinks even a long path by a constant factor per iteration. See Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from starloom.operators.rows import skew_aware_join
from starloom.runtime import checkpoint_dataframe, stage_as_parquet

# Maximum Arrow batches (10,000 nodes each by default) in memory per task, regardless of partition size.
_BATCHES_AT_ONCE = 25


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` with an edge to the ``leader`` it merges into within its component.

    Each node is first aggregated to two of its neighbors, so even a high-degree node is one row. Each
    task then runs union-find on bounded chunks of its rows, which avoids most of the later iterations.
    """

    # Self-contained so that executors do not need this package installed.
    def find_local_components(batches):
        from itertools import islice

        import numpy as np
        import pyarrow as pa

        while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
            table = pa.Table.from_batches(chunk)
            adjacency, priorities = np.split(
                np.stack([column.to_numpy() for column in table.columns]), 2
            )
            node_ids, first_index, inverse_index = np.unique(
                adjacency.ravel(), return_index=True, return_inverse=True
            )
            priority_order = np.argsort(priorities.ravel()[first_index], kind="stable")
            nodes, *neighbors = np.argsort(priority_order)[inverse_index].reshape(
                adjacency.shape
            )
            sources = np.tile(nodes, len(neighbors))
            targets = np.concatenate(neighbors)
            parents = np.arange(len(node_ids))
            while not np.array_equal(
                source_roots := parents[sources], target_roots := parents[targets]
            ):
                np.minimum.at(
                    parents,
                    np.maximum(source_roots, target_roots),
                    np.minimum(source_roots, target_roots),
                )
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
            yield pa.record_batch(
                {
                    "node": adjacency[0],
                    "leader": node_ids[priority_order[parents[nodes]]],
                }
            )

    bidirectional_df = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    adjacency_df = bidirectional_df.groupBy("node").agg(
        expr(f"min_by(other, xxhash64({seed}, other)) AS lowest"),
        expr(f"max_by(other, xxhash64({seed}, other)) AS highest"),
    )
    prioritized_df = adjacency_df.selectExpr(
        "*", *(f"xxhash64({seed}, {name})" for name in adjacency_df.columns)
    )
    return prioritized_df.mapInArrow(
        find_local_components, "node bigint, leader bigint"
    )


def _relabel_nodes(rows: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    labeled_df = skew_aware_join(
        rows,
        leaders_df.selectExpr(f"node AS {node_col}", "leader AS _label"),
        [node_col],
        "left",
    )
    return labeled_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its component ID, ``leader``, given bigint edges ``a``-``b``."""
    contractions: list[DataFrame] = []
    while not (edges := stage_as_parquet(edges.where("a <> b"), "edges")).isEmpty():
        contractions.append(checkpoint_dataframe(_leaders(edges, len(contractions))))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )
        edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    labels_df = (
        contractions.pop()
        if contractions
        else edges.selectExpr("a AS node", "b AS leader")
    )
    for contraction_df in reversed(contractions):
        labels_df = _relabel_nodes(contraction_df, "leader", labels_df)
    return labels_df


def group_by_shared_tokens(rows: DataFrame, tokens: DataFrame, name: str) -> DataFrame:
    """Group rows that share a token, directly or transitively.

    ``rows`` has a unique bigint ``node``, and ``tokens`` has ``node`` and ``token``. Adds
    ``group_name``, the group's minimum value of the SQL expression ``name``, and ``group_size``.
    Nodes that share a token are linked to one representative rather than pairwise, so even a
    frequent token produces only one edge per node.
    """
    token_bounds_df = tokens.groupBy("token").agg(
        expr("min(node) AS b"), expr("max(node) AS last")
    )
    # Spark underestimates the size of exploded rows and might broadcast all tokens without the hint.
    edges = skew_aware_join(
        tokens, token_bounds_df.where("b < last").hint("merge"), ["token"]
    ).selectExpr("node AS a", "b")
    members_df = rows.join(connected_components(edges), "node", "left")
    members_df = checkpoint_dataframe(
        members_df.withColumn("leader", coalesce("leader", "node"))
    )
    groups_df = members_df.groupBy("leader").agg(
        expr(f"min({name}) AS group_name"), expr("count(*) AS group_size")
    )
    return skew_aware_join(members_df, groups_df, ["leader"]).drop("leader")
