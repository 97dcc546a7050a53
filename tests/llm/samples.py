"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "1234 ... 5678",
    "Ünï ÇODE é  ΣΑΣ İ K 😀😀   日本語 end\x00end",
    "<|endoftext|>  it's\r\nTWO  lines \n",
    "a" * 3_000,
    "the same five words again " * 400,
)
# Includes null keys, duplicate keys and an exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9_000),
    (
        None,
        "a text without any key at all, which is long enough to be judged like the others",
    ),
    (None, None),
    (9_100, "one key for two texts: this is the first of them"),
    (9_100, "and this, quite unlike it, is the second"),
    *[(9_200, "a row that stands in the table twice, equal in each of its columns")]
    * 2,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(
    rng: random.Random,
    count: int,
    syllables: str = "ka lo mi nu pe ra si to vu we é zi",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, *syllables: str) -> str:
    return " ".join(words(rng, word_count, *syllables))


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\x0b\x0c\r]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return split_on_whitespace(
        "".join(
            char if char.isalnum() or ord(char) > 127 else " " for char in lower(text)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra edge-case column names and ``conflicting_columns``."""
    extra_columns = dict.fromkeys(
        ("a.b c", "_fields", "_row", "count", *conflicting_columns), lit("extra")
    )
    return (
        make_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
    )
