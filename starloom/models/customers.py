"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from starloom.functions.measures import money_sum
from starloom.runtime import checkpoint_dataframe

NUM_SEGMENTS = 5
HORIZON_DAYS = 90


def _log1p_features(*exprs: str) -> Column:
    """Return an array of ln(1 + x) for each SQL expression, clipping negative values to 0."""
    return array(*(F.expr(f"log1p(greatest({expr}, 0))") for expr in exprs))


def segment_customers(
    fact_sales: DataFrame, as_of: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment customers with k-means on the recency, frequency and monetary value (RFM) of sales before ``as_of``.

    Segments are numbered by ascending revenue, so labels are comparable across runs. There are
    fewer than ``num_segments`` only if there are fewer distinct feature vectors.
    """
    purchases = fact_sales.where(
        f"customer_id IS NOT NULL AND sale_date < DATE '{as_of}'"
    )
    customers = checkpoint_dataframe(
        purchases.groupBy("customer_id").agg(
            F.expr(f"datediff(DATE '{as_of}', max(sale_date)) AS recency_days"),
            F.expr("count(*) AS sales"),
            money_sum("sale_total_price").alias("revenue"),
        )
    )
    log_features = _log1p_features("recency_days", "sales", "revenue")
    num_segments = customers.select(log_features).distinct().limit(num_segments).count()
    if num_segments < 2:
        return customers.withColumn("segment", lit(0))
    features = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    model = KMeans(k=num_segments, seed=1, maxIter=40, tol=0.01).fit(features)
    centroid_revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment_sql = f"int(array_position(array({', '.join(map(str, clusters_by_revenue))}), prediction)) - 1"
    return model.transform(features).selectExpr(
        *customers.columns, f"{segment_sql} AS segment"
    )


def _build_customer_features(
    fact_sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features and the ``bought_again`` label for each customer with a sale before ``cutoff``."""
    purchases = fact_sales.where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    daily_counts = purchases.groupBy(
        "customer_id", F.expr(f"datediff(DATE '{cutoff}', sale_date) AS age")
    ).count()
    history_filter = "FILTER (WHERE age > 0)"
    customers = daily_counts.groupBy("customer_id").agg(
        F.expr(f"sum(count) {history_filter} AS prior_sales"),
        F.expr(f"min(age) {history_filter} AS recency_days"),
        F.expr(f"max(age) {history_filter} AS tenure_days"),
        F.expr(f"count(*) {history_filter} AS visits"),
        F.expr(f"count_if(age <= {horizon_days}) {history_filter} AS recent_visits"),
        F.expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS bought_again"),
    )
    log_features = _log1p_features(
        "recency_days",
        "tenure_days",
        "visits",
        "recent_visits",
        # Expected visits since the last purchase, based on the customer's historical visit rate.
        f"recency_days * visits / (tenure_days - recency_days + {horizon_days})",
    )
    return customers.where("visits > 0").withColumn("logs", log_features)


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression of ``label`` on ``logs`` and return its log-odds as an expression over ``logs``."""
    if training.isEmpty():
        return lit(0.0)
    examples = training.withColumn("features", array_to_vector(col("logs")))
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(examples)
    terms = (
        col("logs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def repeat_purchase_scores(
    fact_sales: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's probability of buying within the horizon, along with the actual outcome.

    A logistic regression is trained on the horizon ending at ``cutoff``, so no data from that day
    onwards leaks into training. If there is no training data, every probability is 0.5.
    """
    training = _build_customer_features(
        fact_sales, cutoff - timedelta(horizon_days), horizon_days
    )
    log_odds = _fit_log_odds(
        checkpoint_dataframe(
            training.selectExpr("logs", "double(bought_again) AS label")
        )
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    customers = _build_customer_features(fact_sales, cutoff, horizon_days)
    return customers.select(
        "customer_id", "prior_sales", "recency_days", "bought_again", probability
    )
