"""Tests for the persisted output and idempotency of batch jobs."""

from pathlib import Path

from starloom.loading import queries
from starloom.loading.backfill import backfill
from starloom.loading.fan_out import load_records, open_quarantine
from starloom.loading.upkeep import (
    add_missing_members,
    compact_feed,
    find_winning_records,
)
from starloom.operators.routing import route_records
from starloom.operators.typed import cast_feed, type_messages
from starloom.plans.sales import DIM_CUSTOMER, STAR_TABLES
from starloom.sources.datasets import FEED_SCHEMA, read_table
from starloom.storage.versions import read_export
from starloom.storage.warehouse import ParquetWarehouse
from tests.support import (
    assert_same_rows,
    make_feed_rows,
    make_df,
    make_message_rows,
    write_data_dir,
)


def _make_star_tables(spark, **rows_by_table):
    return {
        table.name: make_df(spark, table.name, rows_by_table.get(table.name, ()))
        for table in STAR_TABLES
    }


def _make_store_rows(*names):
    return [{"store_name": name, "store_city": ""} for name in names]


def test_backfill_is_idempotent(spark, folder):
    warehouse = ParquetWarehouse(folder / "star")
    quarantine = open_quarantine(folder)
    warehouse.restore(
        _make_star_tables(
            spark,
            dim_customer=[{"customer_id": 1}, {"customer_id": 2}, {"customer_id": 9}],
        )
    )
    customers = [
        ("1", None),
        ("2", ""),
        ("3", "new"),
        ("3", "y" * 101),
        ("x", "y" * 101),
    ]
    payloads = [
        {"sale_customer_id": key, "customer_first_name": name}
        for key, name in customers
    ]
    typed_df = type_messages(
        make_df(spark, "topic_messages", make_message_rows(payloads))
    )
    for expected in ((3, 1, 1, 1, 1, 1, 4), (4, 1, 1, 0, 0, 3, 4)):
        report_df = backfill(typed_df, warehouse, quarantine).where(
            "table_name = 'dim_customer'"
        )
        assert_same_rows(report_df.drop("table_name"), [expected])
    assert_same_rows(
        quarantine.read(0).select("load_position", "reason"),
        [(4, "overlong"), (5, "malformed")],
    )


def test_upsert_deduplicates_quarantined_values(spark, folder, monkeypatch):
    monkeypatch.setattr(queries, "open_quarantine", lambda _: open_quarantine(folder))
    records = make_feed_rows([{"sale_customer_id": "1", "customer_age": "n/a"}] * 2) * 3
    queries.upsert_dim_customer(
        spark, write_data_dir(Path(folder.path, "data"), raw_records=records)
    )
    quarantine_df = spark.read.parquet(
        f"{folder.path}/quarantine", recursiveFileLookup=True
    )
    assert_same_rows(
        quarantine_df.select("load_position", "raw_value"), [(1, "n/a"), (2, "n/a")]
    )


def test_inferred_members_are_inserted_once_and_replaced_by_late_arriving_rows(
    spark, folder
):
    facts = [
        {"sale_id": i, "customer_id": key, "store_name": "A"}
        for i, key in enumerate([1, 2, 2, None])
    ]
    warehouse = ParquetWarehouse(folder)
    warehouse.restore(
        _make_star_tables(
            spark,
            fact_sales=facts,
            dim_customer=[{"customer_id": 1, "first_name": "Ann"}],
        )
    )

    assert_same_rows(add_missing_members(warehouse), [("dim_customer", "2", "", 2)])
    assert_same_rows(
        warehouse.read(DIM_CUSTOMER).select("customer_id", "first_name"),
        [(1, "Ann"), (2, None)],
    )
    assert add_missing_members(warehouse).isEmpty()

    late_record = {
        "arrival_no": -(2**63),
        "sale_customer_id": "2",
        "customer_first_name": "Bo",
    }
    routed_df = route_records(
        cast_feed(make_df(spark, "raw_records", make_feed_rows([late_record]))),
        [DIM_CUSTOMER],
    )
    load_records(routed_df, warehouse, None, [DIM_CUSTOMER])
    assert_same_rows(
        warehouse.read(DIM_CUSTOMER).select("customer_id", "first_name"),
        [(1, "Ann"), (2, "Bo")],
    )


def test_feed_compaction_preserves_winning_records(spark, folder, dirty_dir):
    feed_df = read_table(spark, dirty_dir, "raw_records")
    retained_df = compact_feed(feed_df, folder)
    compacted_df = read_export(folder, FEED_SCHEMA)
    assert_same_rows(
        compacted_df, feed_df.distinct().join(retained_df, "arrival_no", "semi")
    )
    assert_same_rows(find_winning_records(compacted_df), retained_df)
