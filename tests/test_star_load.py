import json

import pytest
from starloom.plans.sales import DIM_CUSTOMER, FACT_SALES, STAR_TABLES
from starloom.sources.replay import Replay
from starloom.sources.topics import FolderTopic
from starloom.sql_library import statement
from starloom.streaming.drills import load_with_crash_recovery, read_while_loading
from starloom.streaming.queries import live_star_reads
from tests.support import assert_same_rows, make_df, make_message_rows


def _make_sale(sale_id, customer_id=None, first_name=None, **fields):
    return {
        "global_sale_id": sale_id,
        "sale_customer_id": customer_id,
        "customer_first_name": first_name,
        **fields,
    }


# Synthetic test messages, in arrival order.
MESSAGES = [
    _make_sale(
        "1",
        "7",
        "Ann",
        customer_age="30",
        sale_product_id="5",
        product_name="Bowl",
        store_name="A",
        store_city="X",
    ),
    _make_sale(
        "2",
        "007",
        "Bo",
        customer_last_name="Kim",
        sale_product_id="5",
        product_name="Leash",
        sale_date="1/2/2021",
    ),
    _make_sale(
        "3",
        "",
        sale_product_id="6",
        product_name="Cage",
        store_name="",
        store_city="",
        supplier_name="S",
    ),
    _make_sale(
        None,
        "8",
        "Cy",
        customer_age="n/a",
        supplier_name="S",
        supplier_city="Z",
        store_name="A ",
        store_city="X",
    ),
    "{not json",
    _make_sale("1", "7", "Di", customer_age="", store_name="A"),
    _make_sale("4", "8", "y" * 101),
]


def _make_messages_df(spark, payloads):
    return make_df(spark, "topic_messages", make_message_rows(payloads)).coalesce(1)


def _topic(folder, payloads) -> FolderTopic:
    topic = FolderTopic(folder / "topic")
    topic.append(_make_messages_df(folder.spark, payloads))
    return topic


def test_crash_recovery_replays_only_uncommitted_batch(spark, folder):
    replay = Replay(
        _make_messages_df(
            spark, [_make_sale(sale_id, "7", f"name {sale_id}") for sale_id in "123"]
        ),
        "msg_offset",
    )
    warehouse = load_with_crash_recovery(replay, folder / "star", folder / "load")

    def get_load_positions(table):
        return sorted(
            row.load_position
            for row in warehouse.tables[table.name].snapshot().scan().collect()
        )

    assert get_load_positions(DIM_CUSTOMER) == [1, 2, 2, 3]
    assert get_load_positions(FACT_SALES) == [1, 2, 3]
    assert_same_rows(warehouse.read(DIM_CUSTOMER).select("first_name"), [("name 3",)])
