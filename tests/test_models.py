"""Evaluate each model on held-out data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from starloom.models import categories, customers, demand, queries, recommendations
from starloom.sources.datasets import read_table, read_tables
from tests.support import assert_same_rows, make_df, open_duckdb, plans_for_large_data

CUTOFF = queries.TRAINING_CUTOFF


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, large_dir):
    result = _to_pandas(queries.customer_segments(spark, large_dir))
    features = np.log1p(
        result[["recency_days", "sales", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.revenue.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(result)), result.segment].sum()
        <= 0.45 * (features.values**2).sum()
    )


def test_identical_customers_get_same_segment(spark):
    sales_df = make_df(
        spark,
        "fact_sales",
        [{"customer_id": id_, "sale_date": date(2023, 9, 30)} for id_ in (1, 2, None)],
    )
    assert_same_rows(
        customers.segment_customers(sales_df, CUTOFF),
        [(1, 1, 1, 0, 0), (2, 1, 1, 0, 0)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(
    spark, data_root, scale
):
    result = _to_pandas(queries.repeat_purchase_scores(spark, str(data_root / scale)))
    num_positives = result.bought_again.sum()
    num_negatives = (~result.bought_again).sum()
    roc_auc = (
        result.probability.rank()[result.bought_again].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.75
    assert result.probability.mean() == pytest.approx(
        result.bought_again.mean(), abs=0.1
    )


def test_repeat_purchase_label_covers_90_days_from_cutoff(spark):
    repeat_dates = {
        1: CUTOFF,
        2: date(2023, 12, 29),
        3: date(2023, 12, 30),
        4: None,
        5: date(2023, 9, 30),
    }
    sales = [
        {"customer_id": id_, "sale_date": day}
        for id_, repeat_date in repeat_dates.items()
        for day in (date(2023, 9, 1), repeat_date)
    ]
    assert_same_rows(
        customers.repeat_purchase_scores(make_df(spark, "fact_sales", sales), CUTOFF),
        [*((id_, 1, 30, id_ <= 2, 0.5) for id_ in (1, 2, 3, 4)), (5, 2, 1, False, 0.5)],
    )


def _get_purchases_by_customer(data_dir: str, comparison: str) -> dict[int, set]:
    rows = open_duckdb(data_dir).execute(
        "SELECT customer_id, list(product_id) FROM fact_sales WHERE customer_id IS NOT NULL "
        f"AND product_id IS NOT NULL AND sale_date {comparison} '{CUTOFF}' GROUP BY ALL"
    )
    return {customer: set(products) for customer, products in rows.fetchall()}


def _get_validated_recommendations(spark, data_dir: str) -> dict[int, set]:
    purchased = _get_purchases_by_customer(data_dir, "<")
    catalogue = set().union(*purchased.values())
    rankings: dict[int, list] = {customer: [] for customer in purchased}
    for customer, *entry in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        rankings[customer].append(entry)
    recommended = {
        customer: {product for _, product, _ in entries}
        for customer, entries in rankings.items()
    }
    for customer, entries in rankings.items():
        assert len(recommended[customer]) == min(
            10, len(catalogue) - len(purchased[customer])
        )
        assert recommended[customer] <= catalogue and recommended[customer].isdisjoint(
            purchased[customer]
        )
        assert [rank for rank, _, _ in entries] == list(
            range(1, len(recommended[customer]) + 1)
        )
        assert entries == sorted(entries, key=lambda entry: -entry[2])
    return recommended


@pytest.mark.parametrize("scale, factor", [("sf0.01", 1), ("sf0.1", 2)])
def test_recommendations_beat_popularity_baseline(spark, data_root, scale, factor):
    data_dir = str(data_root / scale)
    recommended = _get_validated_recommendations(spark, data_dir)
    train = _get_purchases_by_customer(data_dir, "<")
    held_out = _get_purchases_by_customer(data_dir, ">=")
    buyer_counts = pd.Series(
        [product for products in train.values() for product in products]
    ).value_counts()
    popular_products = list(
        buyer_counts.sort_index().sort_values(ascending=False, kind="stable").index
    )
    hits = baseline_hits = 0
    for customer in train.keys() & held_out.keys():
        best_sellers = [
            p
            for p in popular_products[: len(train[customer]) + 10]
            if p not in train[customer]
        ][:10]
        hits += not held_out[customer].isdisjoint(recommended[customer])
        baseline_hits += not held_out[customer].isdisjoint(best_sellers)
    assert hits >= factor * baseline_hits > 0


def test_recommends_all_unpurchased_products_in_small_catalogue(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "_STRAND", 3)
    assert any(_get_validated_recommendations(spark, dirty_dir).values())


def test_recommendations_do_not_depend_on_history_chunk_size(
    spark, small_dir, monkeypatch
):
    expected = queries.product_recommendations(spark, small_dir).collect()
    monkeypatch.setattr(recommendations, "_STRAND", 2)
    with plans_for_large_data(spark):
        assert_same_rows(queries.product_recommendations(spark, small_dir), expected)


@pytest.mark.parametrize("scale, factor", [("sf0.01", 1.05), ("sf0.1", 0.9)])
def test_forecast_error_is_within_factor_of_flat_baseline(
    spark, data_root, scale, factor
):
    result = _to_pandas(queries.category_demand_forecast(spark, str(data_root / scale)))
    expected_totals = open_duckdb(data_root / scale).execute(
        "SELECT category, sum(sale_quantity) FILTER (sale_date BETWEEN '2023-12-04' AND '2023-12-31'), "
        "sum(sale_quantity) FILTER (sale_date BETWEEN '2023-11-06' AND '2023-12-03'), 28 "
        "FROM fact_sales JOIN dim_product USING (product_id) WHERE category <> '' GROUP BY category"
    )
    totals = result.groupby("category").agg(
        {"actual_units": "sum", "baseline_units": "sum", "sale_date": "nunique"}
    )
    assert_same_rows(totals.itertuples(), expected_totals.fetchall())
    forecast_error, baseline_error = (
        np.linalg.norm(result[column] - result.actual_units)
        for column in ("forecast_units", "baseline_units")
    )
    assert forecast_error <= factor * baseline_error


def test_single_outlier_does_not_create_weekly_seasonality(spark):
    products_df = make_df(spark, "dim_product", [{"product_id": 1, "category": "Toy"}])
    sales = [
        (1, CUTOFF - timedelta(days_ago), 50_000 if days_ago == 100 else 10)
        for days_ago in range(1, 365)
    ]
    sales_df = make_df(
        spark, "product_id bigint, sale_date date, sale_quantity int", sales
    )
    forecasts = [
        row.forecast_units
        for row in demand.forecast(sales_df, products_df, CUTOFF).collect()
    ]
    assert forecasts == pytest.approx([10] * 28, rel=0.02)


def test_forecast_uses_two_years_of_history(spark):
    products_df = make_df(spark, "dim_product", [{"product_id": 1, "category": "Toy"}])
    sales = [
        (1, CUTOFF - timedelta(days_ago), 60 if days_ago == 700 else 10)
        for days_ago in range(1, 729)
    ]
    sales_df = make_df(
        spark, "product_id bigint, sale_date date, sale_quantity int", sales
    )
    same_weekday, next_day, *_ = sorted(
        demand.forecast(sales_df, products_df, CUTOFF).collect()
    )
    assert same_weekday.forecast_units > next_day.forecast_units


def test_forecast_is_zero_for_categories_with_only_returns_or_old_sales(spark):
    products_df = make_df(
        spark,
        "dim_product",
        [{"product_id": id_, "category": str(id_)} for id_ in (1, 2, 3)],
    )
    sales = [(1, date(2023, 9, 30), -5), (2, date(2000, 1, 1), 1), (3, CUTOFF, 1)]
    sales_df = make_df(
        spark, "product_id bigint, sale_date date, sale_quantity int", sales
    )
    result_df = demand.forecast(sales_df, products_df, CUTOFF).select(
        "category", "forecast_units"
    )
    assert_same_rows(result_df, [("1", 0.0), ("2", 0.0)] * 28)


def test_category_predictions_beat_majority_class_baseline(spark, large_dir):
    result = _to_pandas(queries.fill_product_category(spark, large_dir))
    expected = open_duckdb(large_dir).execute(
        "SELECT product_id, nullif(category, '') AS known FROM dim_product WHERE known IS NULL OR product_id % 5 = 0"
    )
    assert_same_rows(zip(result.product_id, result.known_category), expected.fetchall())
    assert result.confidence.between(0, 1).all()
    held_out = result.dropna(subset="known_category")
    baseline_accuracy = held_out.known_category.value_counts(normalize=True).max()
    assert (held_out.known_category == held_out.predicted_category).mean() >= (
        1 + baseline_accuracy
    ) / 2


@pytest.mark.parametrize("known, expected", [("Toy", ("Toy", 1.0)), ("", (None, None))])
def test_predictions_include_product_without_attributes(spark, known, expected):
    products_df = make_df(
        spark, "dim_product", [{"product_id": 1}, {"product_id": 2, "category": known}]
    )
    assert categories.predict_categories(products_df).where(
        "product_id = 1"
    ).collect() == [(1, None, *expected)]


def test_classifier_handles_high_cardinality_categories(spark):
    products_df = spark.range(6_000).selectExpr(
        "id AS product_id",
        "IF(id < 5990, 'kind ' || id % 3000, NULL) AS category",
        "'thing' || id % 3000 AS name",
        *(f"name AS {column}" for column in ("description", "material")),
        *(f"1.0 AS {column}" for column in ("price", "weight")),
    )
    predictions_df = categories.predict_categories(products_df).select(
        "product_id", "predicted_category"
    )
    assert_same_rows(
        predictions_df, [(key, f"kind {key % 3000}") for key in range(5990, 6000)]
    )


def test_held_out_categories_do_not_affect_predictions(spark, small_dir):
    products_df = read_table(spark, small_dir, "dim_product")
    relabeled_df = products_df.withColumn(
        "category", expr("IF(product_id % 5 = 0, 'Other', category)")
    )
    assert_same_rows(
        *(
            categories.predict_categories(df, "product_id % 5 = 0").drop(
                "known_category"
            )
            for df in (products_df, relabeled_df)
        )
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda sales_df, _: customers.repeat_purchase_scores(sales_df, CUTOFF).drop(
            "bought_again"
        ),
        lambda sales_df, _: recommendations.recommend(sales_df, CUTOFF),
        lambda sales_df, products_df: demand.forecast(
            sales_df, products_df, CUTOFF
        ).drop("actual_units"),
    ],
    ids=["repeat purchases", "recommendations", "forecast"],
)
def test_held_out_sales_do_not_affect_predictions(spark, small_dir, predict):
    sales_df, products_df = read_tables(spark, small_dir, "fact_sales", "dim_product")
    assert_same_rows(
        predict(sales_df, products_df),
        predict(sales_df.where(col("sale_date") < CUTOFF), products_df),
    )
