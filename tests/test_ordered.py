from random import Random

import pytest

from starloom.operators.ordered import (
    SortedRows,
    earliest,
    following,
    max_before,
    previous,
    sum_before,
    with_rank,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about half the rows in one group, a null group, and mostly null values."""
    rng = Random(11)
    groups = ["hot"] * 5 + [None, None, "", "a", "z"]
    values = [None] * 60 + [-1, 5]
    records = [
        (rng.choice(groups), n, rng.choice(values), rng.choice([0, 0, 0, 1, 2]))
        for n in range(600)
    ]
    return make_df(spark, "team string, n int, value int, score int", records)


@pytest.mark.parametrize("group", [(), ("team",)])
def test_scan_across_partitions_matches_window_functions(rows, as_if_large, group):
    measures = {
        measure_fn.__name__: measure_fn("value")
        for measure_fn in (sum_before, previous, following, earliest, max_before)
    }
    result = SortedRows.by(rows, "team", "n").scan(*group, **measures)
    window = f"{'PARTITION BY team' if group else ''} ORDER BY team, n"
    expected_df = rows.selectExpr(
        "*",
        f"sum(coalesce(value, 0)) OVER ({window}) - coalesce(value, 0)",
        f"lag(value) IGNORE NULLS OVER ({window})",
        f"lead(value) IGNORE NULLS OVER ({window})",
        f"first(value, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert_same_rows(result.rows, expected_df)


def test_skewed_group_is_partitioned_evenly(rows, as_if_large):
    partition_sizes = (
        SortedRows.by(rows, "team", "n").sliced.groupBy("_slice").count().collect()
    )
    assert len(partition_sizes) == 8
    assert max(size for _, size in partition_sizes) < 600 / 5


def test_ties_share_rank_across_partitions(rows, as_if_large):
    expected_df = rows.selectExpr(
        "*", "rank() OVER (PARTITION BY team ORDER BY score DESC)"
    )
    assert_same_rows(with_rank(rows, "place", "score", "n", "team"), expected_df)


def test_group_columns_must_be_prefix_of_sort_columns(rows):
    with pytest.raises(ValueError, match="prefix"):
        SortedRows.by(rows, "team", "n").scan("n", total=sum_before("value"))
