"""Near-duplicate detection using MinHash LSH, with a star graph of candidate edges per bucket.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Each bucket's members are compared with its most central member, using their full shingle sets.
3. A member outside its centre's component (``is_stray``) may still match another member. Unless pruned
   by an overlap bound, these unmatched members become centres themselves, in blocks of bounded size.

This accounts for every match within a bucket, however large, without expanding any bucket into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.arrays import lengths_to_offsets, slices
from starloom.llm.frames import (
    Stage,
    join_one_row_per_digest,
    or_empty,
    row_digest,
    scratch,
    unique_column_name,
)
from starloom.llm.minhash import (
    SimilarityConfig,
    MinHashSketcher,
    are_similar,
    shingle_sets,
    find_spanning_edges,
)
from starloom.operators.components import connected_components
from starloom.operators.rows import skew_aware_join
from starloom.runtime import stage_as_parquet

BLOCK_SHINGLES = 500_000


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(row) for row in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``set_digest`` and the LSH ``buckets``."""

    @arrow_udf("n_shingles bigint, set_digest binary, buckets array<bigint>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher = MinHashSketcher(similarity)
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(batch[rows], similarity.shingle_words)
                sizes = pa.array(map(len, sets))
                digests = pa.array(map(xxhash.xxh3_128_digest, sets))
                fields = [sizes, digests, _to_list_array(sketcher.buckets(sets))]
                yield pa.StructArray.from_arrays(
                    fields, ["n_shingles", "set_digest", "buckets"]
                )

    return texts.withColumn("sketch", sketch_texts("text")).select(
        "doc_id", "row", "sketch.*"
    )


def _assign_bucket_centres(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return the members of each multi-node bucket with its ``centre``, the member with the most LSH collisions.

    Among variants of one text this picks the original, which is closer to each than they are to each other.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    members = stage(skew_aware_join(members, bucket_sizes.hint("merge"), ["bucket"]))
    centrality = members.groupBy("node").agg(
        F.sum(col("count") - 1).alias("centrality")
    )
    centres = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "node")).alias("top"))
    )
    candidates = skew_aware_join(members, centres, ["bucket"])
    return candidates.selectExpr(
        "bucket", "node", "top.node AS centre", "top.centrality"
    )


def _verify_candidate_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct member-to-centre edges ``a``-``b`` that pass the exact Jaccard check."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text_a"]):
                sets = (
                    shingle_sets(batch[column][rows], similarity.shingle_words)
                    for column in ("text_a", "text_b")
                )
                is_similar = [
                    are_similar(left, right, similarity) for left, right in zip(*sets)
                ]
                yield batch[rows].select(["a", "b"]).filter(is_similar)

    edges = (
        candidates.where("node <> centre")
        .selectExpr("node AS a", "centre AS b")
        .distinct()
    )
    for side in "ab":
        edges = skew_aware_join(
            edges,
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}").hint("merge"),
            [side],
        )
    return edges.mapInArrow(filter_similar_pairs, "a bigint, b bigint")


def _with_component_label(
    rows: DataFrame, node: str, components: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Add or replace ``label_col`` with the node's component leader, or the node itself if it has no edges."""
    joined = skew_aware_join(
        rows, components.withColumnRenamed("node", node), [node], "left"
    )
    return joined.withColumn(label_col, coalesce("leader", node)).drop("leader")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    buckets = (
        members.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("is_divided"))
        .where("is_divided")
    )
    return skew_aware_join(members, buckets, ["bucket"], "semi")


def _with_overlap_bounds(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``n_shared``, the number of shingles shared with other input nodes, and drop nodes with too few to match.

    This prunes documents that only have a long passage in common, however many there are.
    """

    @arrow_udf("array<bigint>")
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slices(batch):
                yield _to_list_array(
                    shingle_sets(batch[rows], similarity.shingle_words)
                )

    by_shingle = texts.select(
        "node", explode(extract_shingles("text")).alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).where("holders = 1")
    with_counts = texts.join(
        unshared_shingles.groupBy("node").count().hint("merge"), "node", "left"
    )
    with_bounds = with_counts.withColumn(
        "n_shared", expr("n_shingles - coalesce(count, 0)")
    ).drop("count")
    return with_bounds.where(
        similarity.holds(col("n_shared"), col("n_shingles"), col("n_shared"))
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members with enough shared shingles to match a set at least as large as the smallest in their bucket."""
    with_sizes = members.join(texts.select("node", "n_shingles", "n_shared"), "node")
    with_sizes = skew_aware_join(
        with_sizes,
        with_sizes.groupBy("bucket").agg(F.min("n_shingles").alias("smallest")),
        ["bucket"],
    )
    can_match = similarity.holds(
        col("n_shared"), col("n_shingles"), greatest("smallest", "n_shared")
    )
    return with_sizes.where(can_match).select(members.columns)


def _assign_blocks(
    members: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Add ``label``, ``is_stray`` and ``block`` to the nodes' texts. Nodes in a block share a centre."""
    nodes = members.groupBy("node", "label").agg(
        F.max(struct("centrality", "centre"))["centre"].alias("home"),
        bool_or("is_stray").alias("is_stray"),
    )
    # Force a sort-merge join: near-duplicates compress so well that Spark would underestimate and broadcast them.
    nodes = nodes.join(texts.hint("merge"), "node")
    block_counts = nodes.groupBy("home", "is_stray").agg(
        ceil(F.sum("n_shingles") / block_shingles).alias("parts")
    )
    block_id = xxhash64("home", "is_stray", pmod(xxhash64("node"), "parts"))
    return skew_aware_join(nodes, block_counts, ["home", "is_stray"]).withColumn(
        "block", block_id
    )


def _links_of_strays(
    members: DataFrame, blocks: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Find label edges ``a``-``b`` between each block of unmatched members and every block it shares a bucket with."""
    bucket_blocks = members.join(blocks.select("node", "block"), "node").groupBy(
        "bucket", "block"
    )
    bucket_blocks = bucket_blocks.agg(bool_or("is_stray").alias("has_stray"))
    unmatched_blocks = bucket_blocks.where("has_stray").selectExpr(
        "bucket", "block AS centres"
    )
    block_pairs = stage(
        skew_aware_join(bucket_blocks, unmatched_blocks, ["bucket"])
        .selectExpr("centres", "block AS members")
        .distinct()
    )

    def group_by_block_pair(side: str):
        rows = blocks.selectExpr(f"block AS {side}", "label", "n_shared", "text")
        joined = skew_aware_join(block_pairs, rows.hint("merge"), [side])
        # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
        return joined.toDF(*joined.columns).groupBy("centres", "members")

    def find_edges(centre_rows: pa.Table, member_rows: pa.Table) -> pa.Table:
        edges = np.array(
            find_spanning_edges(centre_rows, member_rows, similarity), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return (
        group_by_block_pair("centres")
        .cogroup(group_by_block_pair("members"))
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _label_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    stage: Stage,
) -> DataFrame:
    """Add a ``label`` column identifying each node's connected component."""
    candidates = stage(_assign_bucket_centres(nodes, stage))
    candidate_nodes = stage(
        nodes.select("node", "first.row", "n_shingles").join(candidates, "node", "semi")
    )
    texts = stage(
        join_one_row_per_digest(
            texts.select("row", "text"), candidate_nodes, "row"
        ).drop("row")
    )
    components = stage(
        connected_components(_verify_candidate_edges(candidates, texts, similarity))
    )
    nodes = _with_component_label(nodes, "node", components)

    members = _with_component_label(
        _with_component_label(candidates.where("node <> centre"), "node", components),
        "centre",
        components,
        "hub",
    )
    members = stage(
        _filter_multi_component_buckets(
            stage(members.withColumn("is_stray", expr("label <> hub")))
        )
    )
    if members.isEmpty():
        return nodes
    texts = stage(_with_overlap_bounds(texts.join(members, "node", "semi"), similarity))
    members = stage(
        _filter_multi_component_buckets(
            _prune_by_overlap_bound(members, texts, similarity)
        )
    )
    if members.isEmpty():
        return nodes
    label_edges = _links_of_strays(
        members,
        stage(_assign_blocks(members, texts, block_shingles)),
        similarity,
        stage,
    )
    return _with_component_label(nodes, "label", connected_components(label_edges))


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``keeper``.

    ``component_id`` is the minimum key in the document's connected component, including its own,
    and ``keeper`` is the ``row_digest`` of the document with that key. A text that is null or has
    no words has no shingles and no matches. Keys are not used for matching, so they may be duplicated
    or null; ``component_id`` is null only if all keys in the component are. Other columns are ignored.
    """
    texts = documents.select(key, row_digest(key, text), or_empty(text)).toDF(
        "doc_id", "row", "text"
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row")
    with scratch(documents.sparkSession, "near-duplicates") as stage:
        sketches = stage(_compute_sketches(texts, similarity))
        distinct_sets = sketches.where("n_shingles > 0").groupBy(
            "set_digest", "n_shingles"
        )
        distinct_sets = distinct_sets.agg(
            F.min(sort_key).alias("first"), first("buckets").alias("buckets")
        )
        # Materialize the node IDs so that they stay stable across task retries.
        nodes = stage(distinct_sets.withColumn("node", monotonically_increasing_id()))
        nodes = stage(
            _label_components(nodes, texts, similarity, block_shingles, stage).select(
                "set_digest", "first", "label"
            )
        )
        with_min_key = skew_aware_join(
            nodes, nodes.groupBy("label").agg(F.min("first").alias("least")), ["label"]
        )
        rows = skew_aware_join(
            sketches, with_min_key.select("set_digest", "least"), ["set_digest"], "left"
        )
        rows = rows.withColumn("least", coalesce("least", sort_key))
        groups = rows.selectExpr(
            "doc_id",
            "n_shingles",
            "least.doc_id AS component_id",
            "least.row AS keeper",
        )
        return stage_as_parquet(groups, "duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum key in each near-duplicate group, preserving all columns.

    Texts without words are not grouped and are kept. Rows with the same key and text are
    deduplicated to one arbitrary row.
    """
    digest_col = unique_column_name(documents, "row")
    canonical_digests = (
        near_duplicate_groups(documents, similarity, key, text)
        .select(col("keeper").alias(digest_col))
        .distinct()
    )
    return join_one_row_per_digest(
        documents.withColumn(digest_col, row_digest(key, text)),
        canonical_digests,
        digest_col,
    ).drop(digest_col)
