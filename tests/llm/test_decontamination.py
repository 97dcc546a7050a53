import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.decontamination import build_benchmark_passages, find_contamination
from starloom.llm.word_automaton import UNKNOWN_WORD, WordAutomaton
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    split_normalized_words,
    generate_text,
)
from tests.support import make_df

# All benchmark items in these tests are synthetic.
ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items):
    words = split_normalized_words(text)
    hit_indices = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_indices.update(range(start, start + n))
                item_ids.add(item_id)
    return len(words), sorted(hit_indices), sorted(map(str, item_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.integers(0, 400),
)
def test_automaton_finds_all_nested_and_overlapping_matches(patterns, length):
    word_ids = random.Random(length).choices(
        [UNKNOWN_WORD, 0, 1, 2], [1, 9, 4, 2], k=length
    )
    widths = np.array([len(pattern) for pattern in patterns], np.int32)
    automaton, accept_states = WordAutomaton.build(
        np.array(sum(patterns, []), np.int32), lengths_to_offsets(widths)[:-1], widths
    )
    expected_matches = {
        (start + len(pattern), state)
        for pattern, state in zip(patterns, accept_states)
        for start in range(length)
        if word_ids[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(word_ids, np.int32)))) == sorted(
        expected_matches
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 3_000], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force_search(spark, automaton_bytes):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randint(3, 25))) for item_id in range(8, 20)
    ]
    items += [
        (2, items[3][1]),
        (8, "Same five, WORDS"),
        (None, "1234"),
        (3, None),
        (4, "?!"),
        (5, "日本語 end"),
        items[0],
    ]
    texts = []
    for _ in range(150):
        excerpts = [
            rng.choice(items[:12])[1].split()[rng.randint(0, 2) :][: rng.randint(8, 25)]
            for _ in range(3)
        ]
        filler = generate_text(rng, rng.randint(0, 2))
        texts.append(
            filler.join(
                f"{rng.choice('-x ')}{', '.join(excerpt).title()}\n"
                for excerpt in excerpts
            )
        )
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (500, f"{generate_text(rng, 30_000)} {items[1][1]}"),
    ]
    passages_df = build_benchmark_passages(make_df(spark, ITEM_SCHEMA, items))
    results = find_contamination(
        documents(spark, rows, ["spans", "_found"]),
        passages_df,
        "text",
        automaton_bytes,
    ).collect()
    assert len(results) == len(rows) and sum(row.n_hit > 0 for row in results) > 40
    for row in results:
        hit_indices = [
            index
            for span in row.spans
            for index in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, hit_indices, row.item_ids) == brute_force_contamination(
            row.text, items
        )
        assert (row.n_hit, row["_found"]) == (len(hit_indices), "extra")


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Which café?", "the blue one")],
    )
    text = "😀😀 -- WHICH\n  café?! Surely... The BLUE one."
    passages_df = build_benchmark_passages(items_df, fields=("question", "answer"))
    row = find_contamination(documents(spark, [(1, text)]), passages_df).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHICH\n  café",
        "The BLUE one",
    ]


def test_large_benchmark_uses_single_pass_and_matches_every_ngram_of_long_item(spark):
    rng = random.Random(2)
    items = [(item_id, generate_text(rng, 600)) for item_id in range(400)]
    item_words = items[7][1].split()
    rows = [
        (start, " ".join(item_words[start : start + 10]))
        for start in range(len(item_words))
    ]
    result_df = find_contamination(
        documents(spark, rows),
        build_benchmark_passages(make_df(spark, ITEM_SCHEMA, items)),
    )
    assert result_df.inputFiles() == []
    for row in result_df.collect():
        assert (row.n_hit, row.item_ids) == (
            (10, ["7"]) if row.doc_id <= len(item_words) - 10 else (0, [])
        )


def test_matches_do_not_cross_document_boundaries(spark):
    passages_df = build_benchmark_passages(
        make_df(spark, ITEM_SCHEMA, [(1, "one two three"), (2, "three")])
    )
    adjacent_df = make_df(
        spark, "doc_id bigint, text string", [(1, "one two"), (2, None), (3, "three")]
    ).coalesce(1)
    results = find_contamination(adjacent_df, passages_df).collect()
    assert [(row.n_hit, row.item_ids) for row in results] == [
        (0, []),
        (0, []),
        (1, ["2"]),
    ]


def test_empty_inputs_produce_no_matches(spark):
    empty_passages_df = build_benchmark_passages(make_df(spark, ITEM_SCHEMA, []))
    row = find_contamination(
        documents(spark, [(1, "two words")]), empty_passages_df
    ).first()
    assert (row.n_words, row.n_hit) == (2, 0)
    assert find_contamination(documents(spark, []), empty_passages_df).collect() == []
