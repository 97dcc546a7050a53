import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.conversions import convert_sql, failure_reason_sql
from starloom.operators.typed import cast_feed, build_typed_view
from tests.support import make_feed_rows, make_df

VALID = {
    "int": {
        " 12 ": 12,
        "+7": 7,
        "007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "0" * 40 + "5": 5,
    },
    "bigint": {"2147483648": 2**31, "-9223372036854775808": -(2**63)},
    "decimal(10,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "5.": Decimal(5),
        " .5 ": Decimal("0.5"),
        "+.5E+1": Decimal(5),
        "1e0000002": Decimal(100),
        "0.004" + "9" * 60: Decimal(0),
        "0e999": Decimal(0),
        "1e-999999999": Decimal(0),
    },
    "decimal(3,1)": {"4.25": Decimal("4.3"), "99.94": Decimal("99.9")},
    "date": {
        "1/2/2021": date(2021, 1, 2),
        "02/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    },
}
MALFORMED = {
    "int": ["1.5", "abc", " ", "\t7", "7\n", "+", "1 2", "٧", "1e1"],
    "bigint": ["7L", "0x10"],
    "decimal(10,2)": ["$5", "12,50", ".", "e1", "1e", "NaN", "Infinity", "1.0d"],
    "decimal(3,1)": ["0.0.0e1"],
    "date": [
        "2/30/2021",
        "2/29/1900",
        "13/1/2021",
        "2021-01-02",
        "1/2/21",
        " 1/2/2021",
        "1/1/0000",
    ],
}
OUT_OF_RANGE = {
    "int": ["2147483648"],
    "bigint": ["9223372036854775808"],
    "decimal(10,2)": ["99999999.995", "1e8", "1e2147483647"],
    "decimal(3,1)": ["99.95"],
    "date": [],
}


def _evaluate(spark, texts, expression) -> dict:
    return dict(
        make_df(spark, "text string", zip(texts))
        .selectExpr("text", expression)
        .collect()
    )


@pytest.mark.parametrize("data_type", VALID)
def test_converts_valid_strings_and_returns_null_otherwise(spark, data_type):
    invalid = [None, "", *MALFORMED[data_type], *OUT_OF_RANGE[data_type]]
    expected = VALID[data_type] | dict.fromkeys(invalid)
    assert _evaluate(spark, expected, convert_sql("text", data_type)) == expected


@pytest.mark.parametrize("data_type", VALID)
def test_failure_reason_distinguishes_out_of_range_from_malformed(spark, data_type):
    expected = dict.fromkeys(MALFORMED[data_type], "malformed")
    expected |= dict.fromkeys(OUT_OF_RANGE[data_type], "out_of_range")
    assert _evaluate(spark, expected, failure_reason_sql("text", data_type)) == expected


def _parse_price_in_python(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip(" ")):
        return None
    if abs(Decimal(text)) >= Decimal("99999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


DECIMAL_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0459]{0,9}\.?[0459]{0,4}(e[+-]?[0-9]{0,2})? ?", fullmatch=True
)


@settings(max_examples=8, deadline=None, database=None)
@given(texts=st.lists(DECIMAL_LIKE_STRINGS, min_size=40, max_size=80))
def test_decimal_conversion_matches_python(spark, texts):
    converted = _evaluate(spark, texts, convert_sql("text", "decimal(10,2)"))
    assert converted == {text: _parse_price_in_python(text) for text in texts}


def _make_strict_view(spark, record):
    feed_df = make_df(spark, "raw_records", make_feed_rows([record]))
    return build_typed_view(cast_feed(feed_df), "arrival_no", strict=True)


def test_strict_view_accepts_empty_and_missing_values(spark):
    assert (
        _make_strict_view(spark, {"customer_age": "", "sale_quantity": "3"})
        .first()
        .sale_quantity
        == 3
    )


@pytest.mark.parametrize(
    "name, text", [("customer_age", "n/a"), ("global_sale_id", "")]
)
def test_strict_view_fails_even_if_invalid_column_is_not_selected(spark, name, text):
    with pytest.raises(Exception, match=f"invalid {name} at arrival_no 1"):
        _make_strict_view(spark, {name: text}).select("store_name").collect()
