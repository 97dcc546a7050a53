from collections import Counter
from datetime import date
from itertools import combinations, pairwise
from random import Random

import pytest

from starloom.mining.baskets import find_frequent_itemsets
from starloom.mining.identities import (
    resolve_customer_identities,
    resolve_place_identities,
)
from starloom.operators import components
from starloom.operators.components import connected_components
from starloom.operators.cooccurrence import Baskets
from tests.support import assert_same_rows, make_df, sum_plan_metric, settings


def test_connected_components_handles_chains_stars_and_cycles_in_small_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    node_ids = Random(2).sample(range(-(2**40), 2**40), 130)
    chain = node_ids[:60]
    star = node_ids[60:120]
    cycle = node_ids[120:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    nodes_by_component: dict[int, set] = {}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        for row in connected_components(
            make_df(spark, "a bigint, b bigint", edges)
        ).collect():
            nodes_by_component.setdefault(row.leader, set()).add(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, cycle))
    )


@pytest.mark.exhaustive
def test_long_chain_converges_in_few_iterations_with_bounded_size_estimates(
    spark, as_if_large, monkeypatch
):
    original_leaders = components._leaders
    size_estimates = []

    def spy_on_leaders(edges_df, seed):
        size_estimates.append(
            edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert len(size_estimates) < 20 and size_estimates[-1] < 2**30
        return original_leaders(edges_df, seed)

    monkeypatch.setattr(components, "_leaders", spy_on_leaders)
    labels_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_same_rows(labels_df.groupBy("leader").count().drop("leader"), [(100_001,)])


def test_accounts_match_on_email_or_full_name_and_postal_code(spark):
    # Synthetic customer accounts.
    accounts = [
        (5, " A@x.example", "Ann", "Lee", "1"),
        (4, "a@X.example ", "Bo", "Kim", "2"),
        (3, None, "BO", " kim", "2"),
        (6, "", "Bo", "Kim", ""),
        (7, " ", "Bo", "Kim", ""),
        (8, "É@x.example", "BoK", "im", "2"),
        (9, "é@x.example", None, None, None),
    ]
    schema = "customer_id bigint, email string, first_name string, last_name string, postal_code string"
    expected = [
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        *((unmatched_id, unmatched_id, 1) for unmatched_id in (6, 7, 8, 9)),
    ]
    assert_same_rows(
        resolve_customer_identities(make_df(spark, schema, accounts)), expected
    )


def test_places_in_same_city_match_within_edit_distance_one(spark):
    clusters = [
        [" PET  shop", "Pet Shops", "Pet😀Shops", "et Shop"],
        ["Pte Shop"],
        ["x", "y"],
        [""],
        [" "],
    ]
    stores = [
        {"store_name": name, "store_city": "Town"}
        for names in clusters
        for name in names
    ]
    stores.append({"store_name": "et Shop", "store_city": "Towns"})
    suppliers = [{"supplier_name": "et Shop", "supplier_city": "Town"}]
    assert_same_rows(
        resolve_place_identities(
            make_df(spark, "dim_store", stores),
            make_df(spark, "dim_supplier", suppliers),
        ),
        [
            *(
                ("dim_store", name, "Town", names[0], "Town", len(names))
                for names in clusters
                for name in names
            ),
            ("dim_store", "et Shop", "Towns", "et Shop", "Towns", 1),
            ("dim_supplier", "et Shop", "Town", "et Shop", "Town", 1),
        ],
    )


def _make_basket_items_df(spark, baskets):
    return make_df(
        spark,
        "basket int, item int",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_for_mixed_basket_sizes(spark, min_baskets):
    rng = Random(4)
    transactions = [
        sorted(rng.sample(range(30), size))
        for size in [2, 3, 4] * 15 + [9, 9, 12, 20, 30]
    ]
    transactions += [transactions[0]] * 20
    basket_pairs = [
        (i, *pair)
        for i, items in enumerate(transactions)
        for pair in combinations(items, 2)
    ]
    support = Counter(row[1:] for row in basket_pairs)
    baskets = Baskets(
        _make_basket_items_df(spark, transactions), min_baskets, small_basket=4
    )
    pairs_df = baskets.frequent_pairs()
    assert_same_rows(
        pairs_df,
        [(*pair, count) for pair, count in support.items() if count >= min_baskets],
    )
    assert_same_rows(
        baskets.holding(pairs_df),
        [row for row in basket_pairs if support[row[1:]] >= min_baskets],
    )


def test_very_large_baskets_are_not_exploded_into_pairs(spark):
    transactions = [range(5000), range(5000), [1, 2], *([item] for item in range(5000))]
    pairs_df = Baskets(_make_basket_items_df(spark, transactions), 3).frequent_pairs()
    assert_same_rows(pairs_df, [(1, 2, 3)])
    assert sum_plan_metric(pairs_df, "Generate", "numOutputRows") < 10


def test_large_basket_pairs_are_counted_without_being_shuffled(spark, as_if_large):
    rng = Random(5)
    transactions = [sorted(rng.sample(range(4_000), 300)) for _ in range(60)]
    support = Counter(pair for items in transactions for pair in combinations(items, 2))
    pairs_df = Baskets(_make_basket_items_df(spark, transactions), 4).frequent_pairs()
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in support.items() if count >= 4]
    )
    assert (
        0
        < sum_plan_metric(pairs_df, "Exchange", "shuffleRecordsWritten")
        < sum(map(len, transactions))
        < support.total() / 100
    )


@pytest.mark.parametrize("giants", [0, 2])
def test_basket_lookup_shuffle_size_is_bounded_for_skewed_items(
    spark, as_if_large, giants
):
    paired_items = range(1, 2_000)
    small_baskets = [[0, item] for item in paired_items] * 3
    transactions = [*small_baskets, *[[0, *paired_items]] * giants]
    baskets = Baskets(_make_basket_items_df(spark, transactions), 3)
    basket_pairs_df = baskets.holding(baskets.frequent_pairs())
    assert_same_rows(
        basket_pairs_df,
        [(i, 0, item) for i, items in enumerate(transactions) for item in items[1:]],
    )
    assert (
        0
        < sum_plan_metric(basket_pairs_df, "Exchange", "dataSize")
        < 500 * sum(map(len, transactions))
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(6)
    baskets = [set(rng.sample(range(8, 16), rng.randint(1, 5))) for _ in range(40)] + [
        set(range(300))
    ]
    common_fields = {"store_name": "", "store_city": "", "sale_date": date(2023, 1, 1)}
    facts = [
        {"customer_id": i, "product_id": item, **common_fields}
        for i, items in enumerate(baskets)
        for item in items
    ]
    null_date_facts = [{**fact, "sale_date": None} for fact in facts]
    expected = [
        (",".join(map(str, itemset)), size, support)
        for size in range(3, 9)
        for itemset in combinations(range(8, 16), size)
        if (support := sum(basket.issuperset(itemset) for basket in baskets)) >= 4
    ]
    assert {size for _, size, _ in expected} >= {3, 4}
    assert_same_rows(
        find_frequent_itemsets(
            make_df(spark, "fact_sales", facts * 2 + null_date_facts)
        ),
        expected,
    )
