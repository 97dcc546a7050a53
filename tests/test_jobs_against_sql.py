"""Verify that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.catalog import jobs
from starloom.sql_library import has_statement
from tests.support import assert_matches_sql

JOBS = jobs()
EXACT_JOBS = [name for name in JOBS if has_statement(name)]


class JobsAgainstSql:
    """Base class that checks all exact jobs against DuckDB. Subclasses provide the ``data_dir`` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, data_dir):
        """Run the selected comparisons in a thread pool, since small jobs spend most of their time waiting."""

        def assert_job_matches_sql(name: str) -> None:
            assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

        selected_jobs = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        pool = ThreadPoolExecutor(4)
        yield {
            name: pool.submit(assert_job_matches_sql, name) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job(self, comparisons, name):
        comparisons[name].result()


class TestOnTheSampleTables(JobsAgainstSql):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        return str(data_root / "sf0.01")


@pytest.mark.exhaustive
class TestOnEmptyTables(JobsAgainstSql):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_dir):
        return empty_dir


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", sorted(JOBS.keys() - EXACT_JOBS))
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    assert all(row[-1] == 0 for row in JOBS[name](spark, empty_dir).collect())
