"""Measures and labels shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
UNKNOWN = "unknown"


def to_money(amount: str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, treating null as 0."""
    return F.expr(f"CAST(coalesce({amount}, 0) AS {MONEY_TYPE})")


def money_sum(amount: str) -> Column:
    """Return the exact sum of an amount, or 0 for empty or all-null input."""
    return to_money(f"sum({amount})")


def whole_sum(expr: str) -> Column:
    """Return the sum of an integer expression, or 0 for empty or all-null input."""
    return F.expr(f"coalesce(sum({expr}), 0L)")


def sales_aggregates() -> list[Column]:
    """Return the ``sales``, ``units`` and ``revenue`` aggregates over fact rows."""
    return [
        F.expr("count(*) AS sales"),
        whole_sum("sale_quantity").alias("units"),
        money_sum("sale_total_price").alias("revenue"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up ``sales_aggregates`` results under the same column names."""
    return [
        whole_sum("sales").alias("sales"),
        whole_sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    ]


def label(expr: str) -> Column:
    """Replace null or empty strings with 'unknown'."""
    return F.expr(f"coalesce(nullif({expr}, ''), '{UNKNOWN}')")


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space; null if either is null."""
    return F.expr("concat(first_name, ' ', last_name)")
