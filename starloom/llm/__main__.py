"""Command-line entry point for corpus jobs: ``python -m starloom.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.catalog import discover_jobs
from starloom.llm import queries
from starloom.runtime import get_spark_session
from starloom.storage.folder import Folder
from starloom.storage.versions import export, get_latest_export_path


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="starloom.llm", description="Run a corpus job and export its result."
    )
    parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument("output", help="folder to export the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session(
        f"starloom {args.name}"
    )
    output_folder = Folder(spark, args.output)
    export(jobs[args.name](spark, args.data_dir), output_folder)
    print(get_latest_export_path(output_folder))


if __name__ == "__main__":
    main()
