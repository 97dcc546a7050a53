import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import suffix_anchors, suffix_runs
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.suffix_anchors import extract_anchors, repeat_extents
from starloom.llm.suffix_runs import common_prefix, decode_run, encode_run, merge_runs
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

REPETITIVE_BYTES = st.text("ab\0", max_size=60).map(str.encode)


def brute_force_repeated_positions(contents, length):
    """Return the positions in each byte string that are covered by a repeated window of `length` bytes."""
    windows_by_doc = [
        [content[start : start + length] for start in range(len(content) - length + 1)]
        for content in contents
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    return [
        {
            pos
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for pos in range(start, start + length)
        }
        for doc_windows in windows_by_doc
    ]


def encode_runs(runs):
    return [encode_run((suffix, ()) for suffix in run) for run in runs]


@given(st.lists(st.lists(REPETITIVE_BYTES, max_size=8), max_size=9))
def test_merged_runs_are_sorted_with_correct_lcp_lengths(runs):
    merged = list(merge_runs(list(map(decode_run, encode_runs(runs)))))
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert merged == [(lcp, suffix, ()) for lcp, suffix in zip(lcps, sorted_suffixes)]


def test_common_prefix_is_compressed_and_not_compared_again(monkeypatch):
    rng = random.Random(1)
    prefix = rng.randbytes(1_000)
    runs = encode_runs(
        [[prefix + rng.randbytes(3) for _ in range(100)] for _ in range(8)]
    )
    comparison_offsets = []
    assert all(len(run) < 2_500 for run in runs)
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda *args: comparison_offsets.append(args[2]) or common_prefix(*args),
    )
    assert len(list(merge_runs(list(map(decode_run, runs))))) == 800
    assert sum(offset < len(prefix) for offset in comparison_offsets) == len(runs) - 1


@settings(max_examples=500, deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=5), st.integers(1, 14))
def test_anchors_are_sufficient_to_find_all_repeats(contents, length):
    run = encode_run(
        (content[pos:end], (content[start:pos], doc_idx, pos))
        for doc_idx, (content, batches) in enumerate(
            extract_anchors(pa.array(contents), length)
        )
        for anchors in batches
        for start, pos, end in anchors
    )
    entries = list(decode_run(run))
    covered_positions = [set() for _ in contents]
    extents = repeat_extents(
        [entry[0] for entry in entries], [entry[2][0] for entry in entries], length
    )
    for (_, _, (_, doc_idx, pos)), left_extent, right_extent in zip(entries, *extents):
        covered_positions[doc_idx].update(range(pos - left_extent, pos + right_extent))
    assert covered_positions == brute_force_repeated_positions(contents, length)


def test_yields_anchors_in_batches_when_every_byte_is_an_anchor():
    ((content, batches),) = extract_anchors(pa.array([b"=" * 100_000]), 400)
    batch_sizes = [len(anchors) for anchors in batches]
    assert (sum(batch_sizes), max(batch_sizes)) == (
        len(content) - 399,
        suffix_anchors.ANCHORS_AT_ONCE,
    )


@pytest.mark.parametrize(
    "length, bucket_suffixes, at_once",
    [
        (400, 50_000, suffix_anchors.ANCHORS_AT_ONCE),
        (40, 25, suffix_anchors.ANCHORS_AT_ONCE),
        (40, 25, 3),
    ],
    ids=["plain", "hot cores are dealt", "small portions"],
)
def test_removed_bytes_match_brute_force(
    spark, as_if_large, monkeypatch, length, bucket_suffixes, at_once
):
    monkeypatch.setattr(suffix_anchors, "ANCHORS_AT_ONCE", at_once)
    rng = random.Random(2)
    passage = generate_text(rng, length // 2)
    texts = [
        generate_text(rng, 20)
        + passage[rng.randrange(length) :][: rng.randrange(3 * length)]
        + generate_text(rng, 9)
        for _ in range(90)
    ]
    # These texts share a prefix, but each continuation appears in only two documents.
    texts += [f"{passage[: length - 5]}{i // 2:03}{'-' * 9}{i}" for i in range(80)]
    for size in (length - 1, length):
        borderline_passage = "".join(rng.choices("abcdefgh", k=size))
        texts += [f"<{borderline_passage}>", f"[{borderline_passage}]"]
    halves = generate_text(rng, length // 8), generate_text(rng, length // 8)
    long_text = generate_text(rng, 25_000)
    texts += [*halves, "".join(halves), *[texts[0]] * 60]
    texts += [long_text + long_text[5_000:6_000], "ab" * 150 + "c" + "ab" * 300]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, generate_text(rng, 150))] * 30]
    corpus_df = documents(spark, rows, ["removed", "_spans", "content"])
    actual = remove_repeated_passages(
        corpus_df, length, bucket_suffixes=bucket_suffixes
    ).collect()
    contents = [(row.text or "").encode() for row in actual]
    assert len(actual) == len(rows)
    for row, content, covered_positions in zip(
        actual, contents, brute_force_repeated_positions(contents, length)
    ):
        boundaries = [
            pos
            for pos in range(len(content) + 1)
            if (pos in covered_positions) != (pos - 1 in covered_positions)
        ]
        assert [boundary for span in row.removed for boundary in span] == boundaries
        assert row.kept_bytes == bytes(
            byte for pos, byte in enumerate(content) if pos not in covered_positions
        )
        assert row["_spans"] == row.content == "extra"


def test_shorter_repeats_are_reported_but_not_removed(spark, as_if_large):
    rng = random.Random(4)
    passage = generate_text(rng, 40)
    texts = [
        generate_text(rng, 9)
        + passage[rng.randrange(150) :][: rng.randrange(60)]
        + generate_text(rng, 9)
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    corpus_df = documents(spark, rows, ["repeated", "_runs"])
    actual = remove_repeated_passages(corpus_df, 40, report_bytes=20).collect()
    contents = [(row.text or "").encode() for row in actual]
    assert len(actual) == len(rows) and any(
        row.repeated and not row.removed for row in actual
    )
    assert {row["_runs"] for row in actual} == {"extra"}
    for column, length in (("removed", 40), ("repeated", 20)):
        for row, content, covered_positions in zip(
            actual, contents, brute_force_repeated_positions(contents, length)
        ):
            boundaries = [
                pos
                for pos in range(len(content) + 1)
                if (pos in covered_positions) != (pos - 1 in covered_positions)
            ]
            assert [boundary for span in row[column] for boundary in span] == boundaries


def test_kept_text_excludes_partial_utf8_characters(spark):
    # In UTF-8, É and ĉ share their last byte, and é and è share their first byte.
    cleaned_df = remove_repeated_passages(
        documents(spark, [(1, "aÉ shared éb"), (2, "cĉ shared èd")]), 8
    )
    assert dict(cleaned_df.select("doc_id", "kept_text").collect()) == {
        1: "ab",
        2: "cd",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
