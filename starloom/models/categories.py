"""Product category classification from names, descriptions and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.rows import skew_aware_join
from starloom.runtime import checkpoint_dataframe

SMOOTHING = 0.5


def _terms_sql() -> str:
    """Build SQL for a product's text tokens and price and weight buckets, each prefixed with its column name."""
    token_exprs = [
        rf"transform(regexp_extract_all(lower(coalesce({column}, '')), r'[\p{{L}}\p{{N}}]+', 0), "
        f"word -> '{column}:' || word)"
        for column in ("name", "description", "material")
    ]
    bucket_exprs = [
        f"array(concat_ws(':', '{column}', floor(2 * log1p(greatest({column}, 0)))))"
        for column in ("price", "weight")
    ]
    return f"concat({', '.join([*token_exprs, *bucket_exprs])})"


def _fit_naive_bayes(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a naive Bayes model, returned as two DataFrames so it scales to any number of terms and categories.

    Each category has a log ``prior`` and the log probability of an ``unseen`` term. Each term seen
    in a category has a ``weight`` that is added to that baseline. Weights are decimals, so their
    sums do not depend on row order.
    """
    counts = checkpoint_dataframe(
        training.selectExpr("category", "explode(terms) AS term")
        .groupBy("term", "category")
        .count()
    )
    vocab_size = counts.select("term").distinct().count()
    categories = training.groupBy("category").agg(
        expr("ln(count(*)) AS prior"),
        expr(f"-ln(sum(size(terms)) / {SMOOTHING}D + {vocab_size}) AS unseen"),
    )
    weights = counts.selectExpr(
        "term",
        "category",
        f"CAST(log1p(count / {SMOOTHING}D) AS decimal(8,5)) AS weight",
    )
    return weights, checkpoint_dataframe(categories)


def predict_categories(
    dim_product: DataFrame, holdout_condition: str = "false"
) -> DataFrame:
    """Predict a category and confidence with naive Bayes for every product that has no category.

    A product's candidates are the categories that share a term with it, plus the largest category.
    Labelled products that match the SQL predicate ``holdout_condition`` are excluded from training
    and also scored, so the model can be evaluated against their ``known_category``.
    """
    products = dim_product.selectExpr(
        "product_id",
        "nullif(category, '') AS known_category",
        f"known_category IS NOT NULL AND NOT ({holdout_condition}) AS is_training",
        f"array_distinct({_terms_sql()}) AS terms",
    )
    products_to_score = products.where("NOT is_training")
    weights, categories = _fit_naive_bayes(
        products.where("is_training").selectExpr("known_category AS category", "terms")
    )

    terms = products_to_score.selectExpr(
        "product_id", "size(terms) AS length", "explode(terms) AS term"
    )
    # Always include the largest category, so a product with no known terms still gets a prediction.
    largest_category = categories.selectExpr(
        "max_by(category, struct(prior, category))"
    ).scalar()
    fallback = products_to_score.selectExpr(
        "product_id", "size(terms) AS length", "0 AS weight"
    ).withColumn("category", largest_category)
    candidate_weights = (
        skew_aware_join(terms, weights, ["term"]).drop("term").unionByName(fallback)
    )
    weight_sums = candidate_weights.groupBy("product_id", "length", "category").agg(
        expr("double(sum(weight)) AS evidence")
    )
    scores = skew_aware_join(weight_sums, categories, ["category"]).selectExpr(
        "product_id", "category", "prior + length * unseen + evidence AS score"
    )
    odds = scores.selectExpr(
        "*", "exp(score - max(score) OVER (PARTITION BY product_id)) AS odds"
    )
    predictions = odds.groupBy("product_id").agg(
        expr("max_by(category, struct(score, category)) AS predicted_category"),
        expr("1 / sum(odds) AS confidence"),
    )
    return products_to_score.select("product_id", "known_category").join(
        predictions, "product_id", "left"
    )
