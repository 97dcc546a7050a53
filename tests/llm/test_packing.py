import random
from itertools import combinations, permutations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.bin_search import best_fit_decreasing, fill, improve_packing
from starloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starloom.llm.tokenizer import Vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_tokens import library
from tests.support import assert_same_rows, make_df

VOCABULARY_FILE = "word_bpe_49k.json"


@given(st.lists(st.integers(0, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_fill(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    improved_bins = improve_packing(initial_bins, 30)
    assert sorted(
        (idx, size) for items in improved_bins for size, idx in items
    ) == list(enumerate(sizes))
    assert all(fill(items) <= 30 for items in improved_bins) and len(
        improved_bins
    ) <= len(initial_bins)
    assert sum(fill(items) ** 2 for items in improved_bins) >= sum(
        fill(items) ** 2 for items in initial_bins
    )


@pytest.mark.parametrize(
    "start",
    [[[6], [4], [10]], [[5, 4], [5, 3], [3]], [[5, 2, 2], [5, 3], [3]]],
    ids=["move", "one for one", "two for one"],
)
def test_each_swap_type_can_eliminate_a_bin(start):
    indices = iter(range(10))
    assert list(
        map(
            fill,
            improve_packing(
                [[(size, next(indices)) for size in sizes] for sizes in start], 10
            ),
        )
    ) == [10, 10]


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    rng = random.Random(1)
    sizes = [rng.randint(200, 500) for _ in range(3_000)]
    initial_bins = best_fit_decreasing(sizes, 1_000)
    improved_bins = improve_packing(initial_bins, 1_000)
    assert len(improved_bins) < 0.98 * len(initial_bins)
    # The result is a local optimum: no move, one-for-one swap or two-for-one swap increases the squared fill.
    for left_bin, right_bin in permutations(
        [items for items in improved_bins if fill(items) < 1_000], 2
    ):
        for outgoing_items, (size, _) in product(
            [(), *combinations(left_bin, 1), *combinations(left_bin, 2)], right_bin
        ):
            delta = size - fill(outgoing_items)
            assert (
                not max(fill(left_bin), fill(right_bin))
                < max(fill(left_bin) + delta, fill(right_bin) - delta)
                <= 1_000
            )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    rows = [
        *((i, generate_text(rng, rng.randint(0, 40))) for i in range(300)),
        *EDGE_CASE_ROWS,
        (500, "a " * 63),
        (501, "a " * 64),
    ]
    chunks_df = chunk_documents(
        documents(spark, rows, ["length"]),
        Vocabulary.load(VOCABULARY_FILE, splits_words=True),
        64,
        1,
    )
    packed_df = pack_chunks(chunks_df, 64, lane_pieces=200)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    encode = library(VOCABULARY_FILE)
    expected = [
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, text in rows
        for ids in [[*encode(text or ""), 1]]
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    total_tokens = sum(len(chunk[-1]) for chunk in expected)
    assert (
        max(map(len, sequences.values())) == 64
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) < 1.04 * total_tokens / 64


def test_handles_edge_case_lengths_and_column_name_collisions(spark):
    schema = "length bigint, offset string, _row string, lane string"
    packed_df = pack_chunks(
        make_df(spark, schema, [(None, "a", "b", "c"), (8, "a", "b", "c")]), 8
    )
    assert_same_rows(
        packed_df.select("length", "_row", "lane", "offset"),
        [(None, "b", "c", 0), (8, "b", "c", 0)],
    )
    assert (
        pack_chunks(
            chunk_documents(
                documents(spark, []), Vocabulary.load(VOCABULARY_FILE), 8, 1
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="does not fit"):
        pack_chunks(make_df(spark, schema, [(9,)]), 8).collect()
