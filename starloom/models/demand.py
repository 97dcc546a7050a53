"""Forecast daily units per product category as a level multiplied by weekly seasonality.

Both are weighted means over all training days. Weights decay exponentially by week, quickly for
the level and slowly for the seasonality. Days far above the category's typical volume are also
downweighted, as in a Cauchy M-estimator, so a single bulk import is not learned as a weekly pattern.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.measures import whole_sum
from starloom.runtime import checkpoint_dataframe

FORECAST_DAYS = 28
_RECENT_DAYS = 28
# Weekly decay factors applied to each day's weight.
_LEVEL_DECAY = 0.65
_SEASONALITY_DECAY = 0.98
# A day with this multiple of the typical units gets half the weight.
_OUTLIER_FACTOR = 10

# Annual units at which a category's own seasonality and the overall seasonality have equal weight.
_POOLING_UNITS = 20_000

_IS_RECENT = f"day BETWEEN -{_RECENT_DAYS} AND -1"


def _daily_units(
    fact_sales: DataFrame, dim_product: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Sum ``units`` per category and ``day`` offset from ``start_date``, with a 0-1 outlier weight in ``trust``."""
    sales_df = fact_sales.selectExpr(
        "*", f"datediff(sale_date, DATE '{start_date}') AS day"
    ).where(f"day < {horizon_days}")
    product_units_df = sales_df.groupBy("product_id", "day").agg(
        whole_sum("sale_quantity").alias("units")
    )
    categorized_df = product_units_df.join(
        dim_product.where("category <> ''"), "product_id"
    )
    daily_df = categorized_df.groupBy("category", "day").agg(
        expr("sum(units) AS units")
    )
    # Each window partition has at most one row per calendar day.
    weight = _decay_weight_sql(_SEASONALITY_DECAY)
    window = "OVER (PARTITION BY category)"
    typical_units = f"exp(try_divide(sum({weight} * log1p(abs(units))) {window}, sum({weight}) {window}))"
    return daily_df.selectExpr(
        "*", f"1 / (1 + pow(units / ({_OUTLIER_FACTOR} * {typical_units}), 2)) AS trust"
    )


def _decay_weight_sql(decay: float) -> str:
    """Build SQL for a day's decay weight. Weights sum to one per weekday and are zero from day 0 onward."""
    return f"IF(day < 0, {1 - decay}D * pow({decay}D, (-1 - day) DIV 7), 0)"


def _weekly_units_sql(decay: float, weekdays: range) -> str:
    """Build SQL for weighted mean weekly units on ``weekdays``. Missing days count as zero units at full weight."""
    weight = f"IF(pmod(day, 7) BETWEEN {weekdays[0]} AND {weekdays[-1]}, {_decay_weight_sql(decay)}, 0)"
    excluded_weight = f"sum({weight} * (1 - trust)) / {len(weekdays)}"
    return f"coalesce(sum({weight} * trust * units) / (1 - {excluded_weight}), 0)"


def _category_histories(daily_df: DataFrame) -> DataFrame:
    """Aggregate to one row per category with sales before day 0. Only ``actuals`` uses data from day 0 onward."""
    weekday_units = ", ".join(
        f"greatest(52 * {_weekly_units_sql(_SEASONALITY_DECAY, range(n, n + 1))}, 0)"
        for n in range(7)
    )
    history_df = daily_df.groupBy("category").agg(
        expr("min(day) AS first_day"),
        expr(f"sum(IF({_IS_RECENT}, units, 0)) / {_RECENT_DAYS} AS baseline_units"),
        expr(f"{_weekly_units_sql(_LEVEL_DECAY, range(7))} AS recent_units"),
        expr(f"array({weekday_units}) AS weekday_units"),
        expr(
            "map_from_entries(collect_list(IF(day >= 0, struct(day, units), NULL))) AS actuals"
        ),
    )
    year_units = (
        "aggregate(weekday_units, 0D, (total, units) -> total + units) AS year_units"
    )
    return history_df.where("first_day < 0").selectExpr("*", year_units)


def forecast(
    fact_sales: DataFrame,
    dim_product: DataFrame,
    start_date: date,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily units per category from ``start_date``, alongside actuals and a constant baseline.

    The level averages the category's recent mean with its annual share of the recent mean across
    all categories. Together with pooled seasonality, this stabilizes forecasts for small categories.
    """
    history_df = checkpoint_dataframe(
        _category_histories(
            _daily_units(fact_sales, dim_product, start_date, horizon_days)
        )
    )
    weekday_totals = ", ".join(f"sum(weekday_units[{weekday}])" for weekday in range(7))
    overall_df = history_df.selectExpr(
        "struct(sum(recent_units) AS recent_units, sum(year_units) AS year_units, "
        f"array({weekday_totals}) AS weekday_units)"
    )
    calendar_df = history_df.withColumn("overall", overall_df.scalar()).selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    )
    pooled_units = "coalesce(overall.recent_units * try_divide(year_units, overall.year_units), recent_units)"
    level = f"(recent_units + {pooled_units}) / 2"
    pooled_share = "(overall.weekday_units[day % 7] + 1) / (overall.year_units + 7)"
    weekday_share = f"(weekday_units[day % 7] + {_POOLING_UNITS} * {pooled_share}) / (year_units + {_POOLING_UNITS})"
    return calendar_df.selectExpr(
        "category",
        f"date_add(DATE '{start_date}', day) AS sale_date",
        "coalesce(actuals[day], 0) AS actual_units",
        "baseline_units",
        f"round(greatest({level} * {weekday_share}, 0), 6) AS forecast_units",
    )
