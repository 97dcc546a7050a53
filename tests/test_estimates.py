"""Verify that sketch-based estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.quality.queries import approx_hot_keys, approx_star_counts
from starloom.reports.queries import approx_buyers_by_period, approx_sale_quantiles
from starloom.sql_library import statement
from tests.support import open_duckdb


@pytest.fixture(params=["sample", "dirty"])
def data_dir(request, data_root, dirty_dir) -> str:
    return dirty_dir if request.param == "dirty" else str(data_root / "sf0.1")


def _query_exact_rows(data_dir, query_name) -> list[tuple]:
    return open_duckdb(data_dir).execute(statement(query_name)).fetchall()


def test_approx_star_counts_within_tolerance(spark, data_dir):
    table_names = [
        row[0] for row in _query_exact_rows(data_dir, "rows_per_offered_key")
    ]
    estimates = dict(approx_star_counts(spark, data_dir).collect())
    assert estimates == {
        name: pytest.approx(table_names.count(name), rel=0.05, abs=2)
        for name in set(table_names)
    }


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in _query_exact_rows(data_dir, "rows_per_offered_key")
        if row[0] != "fact_sales"
    }
    (total_rows,) = (
        open_duckdb(data_dir).execute("SELECT count(*) FROM raw_records").fetchone()
    )
    estimates = {
        row[:3]: row.estimated_rows
        for row in approx_hot_keys(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key for key, row_count in exact.items() if row_count >= total_rows / 100
    }
    for key, estimate in estimates.items():
        assert exact[key] >= total_rows / 200
        assert estimate == pytest.approx(exact[key], abs=total_rows / 200)


def test_approx_buyers_by_period_within_tolerance(spark, data_dir):
    exact = _query_exact_rows(data_dir, "exact_buyers_by_period")
    estimates = {
        row[:4]: row.buyers
        for row in approx_buyers_by_period(spark, data_dir).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact
    }


def test_approx_sale_quantiles_within_tolerance(spark, data_dir):
    totals = dict(_query_exact_rows(data_dir, "sorted_totals_by_category"))
    estimates = approx_sale_quantiles(spark, data_dir).collect()
    assert {row.category: row.sales for row in estimates} == {
        name: len(v) for name, v in totals.items()
    }
    for category, sale_count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(totals[category], value) + 1
            max_rank = bisect_right(totals[category], value)
            tolerance = sale_count / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * sale_count <= max_rank + tolerance
            )
