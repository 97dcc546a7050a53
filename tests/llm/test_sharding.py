import random
from collections import defaultdict

import numpy as np

from starloom.llm.sharding import assign_shards, place, with_size_metrics, write_shards
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def compute_skew_ratio(shards, metric_fn):
    loads = [sum(map(metric_fn, rows)) for rows in shards.values()]
    return max(loads) / min(loads)


def test_dot_product_heuristic_pairs_complementary_demands():
    demands = np.array([[0.4, 0.1], [0.4, 0.1], [0.1, 0.39], [0.1, 0.39]])
    assert place(demands, np.full((2, 2), 0.5), (1, 1)).tolist() == [0, 1, 0, 1]
    assert place(demands[1:3], np.array([[0.2, 0.9], [0.5, 0.1]]), (1, 1)).tolist() == [
        1,
        0,
    ]


def test_shards_balance_bytes_tokens_and_rows_and_colocate_duplicates(
    spark, as_if_large
):
    rng = random.Random(1)
    syllable_sets = ["a b", "lengthy syllables"]
    texts = [
        generate_text(rng, int(rng.lognormvariate(3, 0.8)), rng.choice(syllable_sets))
        for _ in range(4_000)
    ]
    rows = [
        *enumerate(texts + [texts[0]] * 150 + texts[:99]),
        *EDGE_CASE_ROWS,
        (1, generate_text(rng, 12_000)),
    ]
    sharded_df = assign_shards(
        with_size_metrics(documents(spark, rows, ["shard", "size", "part"])),
        6,
        lane_groups=700,
    )
    shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(6))
    expected = [
        (
            doc_id,
            len((text or "").encode()) + 1,
            len(split_on_whitespace(text)),
            "extra",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "n_tokens", "part"), expected)
    assert compute_skew_ratio(shards, lambda row: row.size) < 1.02
    assert compute_skew_ratio(shards, lambda row: row.n_tokens) < 1.05
    assert compute_skew_ratio(shards, lambda row: 1) < 1.15
    locations_by_text = defaultdict(list)
    for row in (row for group in shards.values() for row in group):
        locations_by_text[row.text or ""].append((row.shard, row.slot))
    assert all(
        group[-1] == (group[0][0], group[0][1] + len(group) - 1)
        for group in locations_by_text.values()
    )


def test_splits_oversized_group_even_when_rows_are_identical(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        *((doc_id, generate_text(rng, 10)) for doc_id in range(1_000)),
        *[(7, generate_text(rng, 10))] * 500,
    ]
    sharded_df = assign_shards(with_size_metrics(documents(spark, rows)), 8)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=50)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert compute_skew_ratio(group_by_shard(written_df), lambda row: row.size) < 1.02
    assert_same_rows(written_df.select("doc_id", "text"), rows)


def test_handles_empty_input_and_single_null_text(spark):
    empty_df, single_row_df = (
        assign_shards(with_size_metrics(documents(spark, rows)), 4)
        for rows in ([], [(None, None)])
    )
    assert empty_df.dtypes == single_row_df.dtypes
    assert (empty_df.collect(), [row.slot for row in single_row_df.collect()]) == (
        [],
        [0],
    )
