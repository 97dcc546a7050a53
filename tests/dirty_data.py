"""Generate a small, seeded dataset that is far dirtier and more skewed than real data.

All data is synthetic, including the malformed payloads. Values are drawn from small pools, so
duplicate keys and ties are common, and a third of the rows share one hot key.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starloom.plans.model import Field, Table
from starloom.plans.sales import CSV_FIELDS, FIELDS, STAR_TABLES

TEXTS = [
    "Ash",
    "ash",
    "Ash ",
    " A  sh",
    "Asp",
    "Wasp",
    "",
    "NULL",
    "Зоя",
    "é",
    "😀",
    "～",
    'a,"b"\\\n|',
]
IDS = [2, 3, 4, 5, 6, 7, -3, 0, 7_000_000_000_123]
RAW_VALUES_BY_TYPE = {
    "int": [
        "7",
        " 7 ",
        "+007",
        "-2",
        "0",
        "2147483647",
        "",
        " ",
        "1.5",
        "n/a",
        "2147483648",
    ],
    "decimal": [
        "1.005",
        "-1.005",
        "5.",
        ".5",
        "1e1",
        "9.99",
        "",
        "12,50",
        "99.95",
        "99999999999",
    ],
    "date": [
        "1/2/2024",
        "01/02/2024",
        "12/31/2023",
        "2/29/2024",
        "",
        "2/30/2023",
        "2024-01-09",
    ],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "{}",
    "[]",
    "[{}]",
    "7",
    '"text"',
    "null",
    "ping",
    "{'id': '1'}",
    '{"id": "',
]


def _id(rng: Random) -> int:
    return 1 if rng.random() < 0.35 else rng.choice(IDS)


def _random_text(rng: Random) -> str:
    return TEXTS[0] if rng.random() < 0.35 else rng.choice(TEXTS)


def _random_raw_value(rng: Random, field: Field) -> str | None:
    if rng.random() < 0.06:
        return None
    if field.is_text:
        return (
            "😀" * rng.choice([50, 51, 100, 101, 201])
            if rng.random() < 0.03
            else _random_text(rng)
        )
    if field.data_type == "bigint":
        number = (
            rng.randrange(40)
            if field.empty_is_invalid and rng.random() < 0.7
            else _id(rng)
        )
        return rng.choice([str(number)] * 9 + [f" {number:+04d}", "", "x", "9" * 19])
    return rng.choice(RAW_VALUES_BY_TYPE[field.data_type.partition("(")[0]])


def _records(rng: Random, count: int) -> list[dict]:
    records: list[dict] = []
    while len(records) < count:
        is_duplicate = records and rng.random() < 0.25
        new_record = {
            name: _random_raw_value(rng, field) for name, field in FIELDS.items()
        }
        records.append(
            rng.choice([records[-1], rng.choice(records)])
            if is_duplicate
            else new_record
        )
    return records


def _random_sent_at(rng: Random) -> datetime:
    """Pick a timestamp in 15-minute steps, so exact 30-minute gaps occur, some across a DST transition."""
    base_time = rng.choice(
        [datetime(2024, 1, 7, 22), datetime(2024, 1, 20), datetime(2024, 3, 10)]
    )
    return base_time + timedelta(
        minutes=15 * rng.randrange(24), microseconds=rng.choice([0, 0, 1])
    )


def _random_stored_value(rng: Random, field: Field):
    pools = {
        "int": [1, 2, -1, 0, 2**31 - 1],
        "date": [
            date(2023, 1, 31),
            date(2023, 2, 1),
            date(2023, 4, 9),
            date(2024, 2, 29),
            date(2000, 1, 1),
        ],
        "decimal": [
            Decimal("1.0"),
            Decimal("1.2"),
            Decimal("-1.0"),
            Decimal("0.0"),
            Decimal("9.9"),
        ],
    }
    pool = pools.get(field.data_type.partition("(")[0])
    if pool:
        return pool[0] if rng.random() < 0.35 else rng.choice(pool)
    return _random_text(rng) if field.is_text else _id(rng)


def _random_stored_rows(rng: Random, table: Table) -> list[dict]:
    rows_by_key: dict[tuple, dict] = {}
    row: dict = {}
    for _ in range(
        {"sale_id": 900, "store_name": 90, "supplier_name": 90}.get(table.keys[0], 16)
    ):
        if not row or rng.random() < 0.8:
            row = {
                c.name: (
                    _random_stored_value(rng, c.field)
                    if c.name in table.keys or rng.random() < 0.9
                    else None
                )
                for c in table.columns
            }
        if "sale_id" in row:
            row = {
                **row,
                "sale_id": rng.choice([-200, 3900, 2**62]) + rng.randrange(400),
            }
        rows_by_key[tuple(row[key] for key in table.keys)] = row
    return list(rows_by_key.values())


def _random_csv_text(rng: Random) -> str:
    header = rng.choice([CSV_FIELDS, CSV_FIELDS[::-1], (*CSV_FIELDS[3:], "channel")])
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
    writer.writerow(header)
    for record in _records(rng, rng.randrange(25)):
        cells = [record.get(name) for name in header]
        writer.writerow(rng.choice([cells] * 8 + [cells[:22], [*cells, "surplus"]]))
    return buffer.getvalue()


def generate_dirty_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    payloads = [
        json.dumps(record, ensure_ascii=rng.random() < 0.2)
        for record in _records(rng, 240)
    ]
    payloads += MALFORMED_PAYLOADS * 2 + [
        '{"global_sale_id": 12, "Store_Name": {"id": [1]}, "id": true}'
    ]
    rng.shuffle(payloads)
    raw_records = [
        {"arrival_no": 7 * index - 70, "sent_at": _random_sent_at(rng), **record}
        for index, record in enumerate(_records(rng, 240))
    ]
    raw_records += rng.choices(raw_records, k=20) + [raw_records[5]] * 100
    rng.shuffle(raw_records)
    names = [
        "MOCK_DATA.csv",
        "MOCK_DATA (2).csv",
        "MOCK_DATA (10).csv",
        "MOCK_DATA+%20é.csv",
        "MOCK_DATA[1].csv",
    ]
    csv_texts = {
        name: _random_csv_text(rng)
        for name in [*names, "mock_data.csv", "year=2023/MOCK_DATA.csv"]
    }
    csv_texts |= {
        "MOCK_DATA (3).csv": csv_texts[names[0]],
        "MOCK_DATA (4).csv": "",
        "MOCK_DATA (5).csv": "",
    }
    return {
        "csv_files": [
            (name, datetime(2024, 1, rng.choice([1, 15, 27])), text)
            for name, text in csv_texts.items()
        ],
        "topic_messages": [
            (3 * index, _random_sent_at(rng), payload)
            for index, payload in enumerate(payloads)
        ],
        "raw_records": raw_records,
        **{table.name: _random_stored_rows(rng, table) for table in STAR_TABLES},
    }
