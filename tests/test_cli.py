from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.catalog import jobs
from starloom.cli import main
from tests.support import assert_same_rows, write_files

# Synthetic sales data.
SALES_CSV = (
    "sale_customer_id,customer_first_name,customer_last_name,sale_product_id,product_name,customer_age\n"
    "7,Ann,Lee,5,Bowl,n/a\n7,Ann,Kim,6,Leash\n"
)


def test_load_query_reset_and_reload_end_to_end(spark, folder, capsys):
    write_files(folder / "csv", {"MOCK_DATA.csv": SALES_CSV})
    warehouse_args = ["--warehouse", f"{folder.path}/star"]
    state_args = ["--state", f"{folder.path}/state"]
    load_args = [*warehouse_args, *state_args, "--topic-dir", f"{folder.path}/topics"]

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out.strip()

    def read_sales():
        return spark.read.parquet(
            run_cli(
                "sql",
                *warehouse_args,
                "SELECT sale_id, product_id FROM fact_sales",
                "--output",
                f"{folder.path}/out",
            )
        )

    assert "Ann Kim" in run_cli("chain", "--csv-dir", f"{folder.path}/csv", *load_args)
    assert "Leash" in run_cli("job", "top_products_per_category", f"{folder.path}/star")
    assert "n/a" in run_cli("quarantine", *warehouse_args, *state_args)
    assert "fact_sales" in run_cli("compact", *warehouse_args)
    assert_same_rows(read_sales(), [(1, 5), (2, 6)])
    assert (
        len(run_cli("export", *warehouse_args, f"{folder.path}/export").splitlines())
        == 6
    )

    assert "change_type" in run_cli("repair", *load_args)
    assert "-merged-" in run_cli("reset", *warehouse_args)
    assert read_sales().isEmpty()
    with pytest.raises(
        StreamingQueryException, match="customer_age is malformed at offset 1"
    ):
        run_cli("load", *load_args, "--strict")
    run_cli("load", *load_args, "--until-caught-up")
    assert_same_rows(read_sales(), [(1, 5), (2, 6)])


def test_published_files_feed_streaming_query_and_backfill(folder, capsys):
    write_files(folder / "csv", {"MOCK_DATA.csv": SALES_CSV})
    topic_args = ["--topic-dir", f"{folder.path}/topics"]
    state_args = ["--state", f"{folder.path}/state"]
    main(["publish", "--csv-dir", f"{folder.path}/csv", *topic_args])
    main(["follow", "sales-detail", *topic_args, *state_args, "--until-caught-up"])
    main(["show", "sales-detail", *state_args])
    main(["backfill", *topic_args, *state_args, "--warehouse", f"{folder.path}/star"])
    output = capsys.readouterr().out
    assert "published 2 messages from 1 files" in output
    assert output.count("Ann Kim") == 2
    assert "|fact_sales|0|0|0|2|0|0|2|" in output.replace(" ", "")


def test_job_docs_are_up_to_date():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in job_docs


def test_missing_warehouse_exits_with_clear_error(folder):
    with pytest.raises(SystemExit, match="there is no table at"):
        main(["check", "--warehouse", folder.path])


def test_servers_and_topic_dir_are_mutually_exclusive(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "publish",
                "--csv-dir",
                "files",
                "--servers",
                "broker.example:9092",
                "--topic-dir",
                "topics",
            ]
        )
    assert "not allowed with" in capsys.readouterr().err
