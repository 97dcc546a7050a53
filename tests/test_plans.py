"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest

from starloom.catalog import jobs
from starloom.loading import upkeep
from starloom.operators import lookup
from starloom.operators.offers import feed_offers, latest_offers_per_key
from starloom.operators.rows import skew_aware_join
from starloom.operators.typed import type_messages
from starloom.plans.sales import DIM_SELLER
from starloom.sources.datasets import read_table
from starloom.storage.keyed_table import KeyedTable
from tests.support import assert_same_rows, get_executed_plan, make_df, settings


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def _get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for names in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", names)
    }


def test_payload_is_parsed_once_when_filtered(spark, data_dir):
    typed_df = type_messages(read_table(spark, data_dir, "topic_messages")).where(
        "sale_id > 5"
    )
    assert get_executed_plan(typed_df).count("from_json(") == 1


def test_upsert_prunes_columns_and_preaggregates_before_single_shuffle(spark, data_dir):
    plan = get_executed_plan(
        latest_offers_per_key(
            feed_offers(read_table(spark, data_dir, "raw_records"), DIM_SELLER),
            DIM_SELLER,
        )
    )
    assert _get_scanned_columns(plan) == {
        "arrival_no",
        *(field.name for field in DIM_SELLER.fields),
    }
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan.partition("Exchange")[2]


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(
    spark, as_if_large
):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key").selectExpr("max(value + count)")
        )
        assert "skew=true" in get_executed_plan(
            skew_aware_join(skewed_df, counts_df, ["key"]).selectExpr(
                "max(value + count)"
            )
        )


@pytest.fixture
def lightly_changed_table(spark, folder):
    table = KeyedTable(folder, "id bigint, value string", ["id"])
    table.replace(spark.range(100).selectExpr("id", "'old' AS value"))
    return table.upsert(
        spark.range(98, 102).selectExpr("id", "'new' AS value", "id AS load_position")
    ).after


@pytest.mark.parametrize(
    "broadcast_bytes, shuffles_all", [(1000, False), (50, False), (10, True)]
)
def test_read_with_overlapping_keys_broadcasts_only_within_size_limit(
    lightly_changed_table, as_if_large, monkeypatch, broadcast_bytes, shuffles_all
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = lightly_changed_table.read()
    assert ("Broadcast" not in get_executed_plan(df)) == shuffles_all
    assert_same_rows(df, [(key, "old" if key < 98 else "new") for key in range(102)])


def test_versions_with_disjoint_keys_are_read_without_shuffle(
    spark, folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 100)
    table = KeyedTable(folder, "id bigint, value string", ["id"])
    for start in range(0, 60_000, 20_000):
        table.upsert(
            spark.range(start, start + 20_000).selectExpr(
                "id", "'new' AS value", "id AS load_position"
            )
        )
    df = table.read()
    assert not re.search("Exchange|Sort", get_executed_plan(df))
    assert df.count() == 60_000


def test_key_ranges_exclude_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_RANGES", 3)
    keys_df = make_df(
        spark,
        "id bigint",
        zip([-(2**63), 5, 7, 3_000, 9_000, None, 10**9, 10**9 + 5_000]),
    )
    assert lookup.KeyStats.of(keys_df).ranges == [
        (-(2**63), -(2**63)),
        (5, 9_000),
        (10**9, 10**9 + 5_000),
    ]


def test_typed_view_prunes_unselected_columns(spark, data_dir):
    plan = get_executed_plan(jobs()["typed_records"](spark, data_dir).select("sale_id"))
    assert _get_scanned_columns(plan) == {"arrival_no", "global_sale_id"}


def test_feed_is_filtered_before_deduplication(
    spark, data_dir, folder, as_if_large, monkeypatch
):
    plans = []
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        upkeep, "export", lambda df, _: plans.append(get_executed_plan(df))
    )
    upkeep.compact_feed(read_table(spark, data_dir, "raw_records"), folder)
    assert plans[0].rindex("first(") < plans[0].index("LeftSemi")


def test_lookup_pushes_down_key_range_filter(spark, lightly_changed_table, as_if_large):
    matched_df = lightly_changed_table.lookup(spark.range(97, 99))
    assert "GreaterThanOrEqual(id,97), LessThanOrEqual(id,98)" in get_executed_plan(
        matched_df
    )
    assert_same_rows(matched_df, [(97, "old", None), (98, "new", 98)])
