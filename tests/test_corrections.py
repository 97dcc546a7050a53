"""Tests for repairing quarantined values and rolling back a delivery. Data is synthetic, some deliberately invalid."""

from datetime import datetime

from starloom.loading.corrections import withdraw
from starloom.loading.fan_out import load_records
from starloom.operators.routing import route_records
from starloom.operators.typed import cast_feed
from starloom.plans.sales import DIM_SELLER, FACT_SALES, STAR_TABLES
from starloom.storage.warehouse import ParquetWarehouse
from tests.support import assert_same_rows, make_feed_rows, make_df


def test_withdraw_restores_previous_rows_and_survives_replay(spark, folder):
    def make_timestamp(day: int) -> datetime:
        return datetime(2024, 1, day)

    updates = [
        ("1", "early", 1),
        *((key, "bad", 2) for key in "1234"),
        ("4", "late", 3),
    ]
    records = (
        {
            "sale_seller_id": key,
            "seller_country": country,
            "sent_at": make_timestamp(day),
        }
        for key, country, day in updates
    )
    feed_df = make_df(spark, "raw_records", make_feed_rows(records))
    baseline = {table.name: make_df(spark, table.name, []) for table in STAR_TABLES}
    baseline["dim_seller"] = make_df(
        spark, "dim_seller", [{"seller_id": key, "country": "stored"} for key in (1, 2)]
    )
    warehouse = ParquetWarehouse(folder)
    routed_df = route_records(cast_feed(feed_df), [DIM_SELLER])
    warehouse.restore(baseline)
    load_records(routed_df, warehouse, None, [DIM_SELLER])

    changes_df = withdraw(
        feed_df, baseline, warehouse, [(make_timestamp(2), make_timestamp(3))]
    ).select("key_1", "change_type", "arrival_no")
    assert_same_rows(
        changes_df,
        [("1", "restored", 1), ("2", "restored", None), ("3", "removed", None)],
    )
    warehouse.tables["dim_seller"].compact()
    load_records(routed_df, warehouse, None, [DIM_SELLER])
    sellers_df = warehouse.read(DIM_SELLER).select("seller_id", "country")
    assert_same_rows(sellers_df, [(1, "early"), (2, "stored"), (4, "late")])
    next_changes_df = withdraw(
        feed_df,
        baseline,
        warehouse,
        [
            (make_timestamp(2), make_timestamp(3)),
            (make_timestamp(1), make_timestamp(2)),
        ],
    )
    assert_same_rows(
        next_changes_df.select("key_1", "change_type", "arrival_no"),
        [("1", "restored", None)],
    )
