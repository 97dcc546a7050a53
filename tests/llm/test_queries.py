"""Test the built-in corpus jobs on sample data against SQL or the reference implementations in other test modules."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries
from starloom.llm.__main__ import main
from starloom.sql_library import statement
from tests.llm import test_quality, test_repeated_passages
from tests.llm.samples import split_normalized_words, generate_text
from tests.llm.test_tokens import library
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def table(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


@pytest.fixture(scope="module")
def rows(data_dir):
    return table(data_dir, "documents", "doc_id", "text")


def test_document_languages(spark, data_dir):
    languages = dict(table(data_dir, "documents", "doc_id", "lang"))
    held_out = [
        row
        for row in queries.document_languages(spark, data_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.95


def test_document_licenses(spark, data_dir, rows):
    phrases = {
        "gpl": "gnu general public license",
        "apache": "apache license",
        "cc-by": "cc by",
        "mit": "mit license",
    }
    expected = []
    for doc_id, text in rows:
        words = split_normalized_words(text)
        labels_by_offset = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                ",".join(sorted(set(labels_by_offset.values()))),
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.document_licenses(spark, data_dir).drop("labels", "score"), expected
    )


def test_document_token_counts(spark, data_dir, rows):
    encode = library("byte_bpe_50k.json")
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text in rows
        for count in [len(encode(text))]
    ]
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected)


def test_page_url_verdicts(spark, data_root):
    # The smallest dataset has only two dozen labelled pages to train on.
    data_dir = str(data_root / "sf0.1")
    actual = queries.page_url_verdicts(spark, data_dir).collect()
    assert_same_rows([row[:1] for row in actual], table(data_dir, "pages", "page_id"))
    assert {row.verdict for row in actual if row.rule is None} == {"allow", "block"}
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == "block")
                for row in actual
                if row.rule
            ]
        )
        > 0.9
    )


def test_document_quality(spark, data_dir, rows):
    actual = queries.document_quality(spark, data_dir).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [
            (doc_id, *test_quality.brute_force_quality_metrics(text))
            for doc_id, text in rows
        ],
    )
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in actual if row.doc_id in labels]
        )
        > 0.93
    )


def test_document_shards(spark, data_dir, rows):
    encode = library("byte_bpe_50k.json")
    actual = queries.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), len(encode(text)))
        for doc_id, text in rows
    ]
    assert_same_rows([(*row[:3], row.n_tokens) for row in actual], expected)
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row.size for row in actual]
    )
    assert len(shard_sizes) == 16 and shard_sizes.max() <= max(
        1.05 * shard_sizes.mean(), *(row.size for row in actual)
    )


def test_repeated_passage_removal(spark, data_dir, rows):
    contents = [text.encode() for _, text in rows]
    expected = []
    positions_per_length = [
        test_repeated_passages.brute_force_repeated_positions(contents, length)
        for length in (400, 200)
    ]
    for (doc_id, _), content, removed_positions, repeated_positions in zip(
        rows, contents, *positions_per_length
    ):
        kept_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in removed_positions
        )
        n_spans = sum(pos - 1 not in removed_positions for pos in removed_positions)
        expected.append(
            (
                doc_id,
                len(content),
                len(removed_positions),
                n_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
                len(repeated_positions),
            )
        )
    assert_same_rows(queries.repeated_passage_removal(spark, data_dir), expected)


def test_reports_repeated_passage_below_removal_threshold(spark, tmp_path):
    # This test uses synthetic texts.
    rng = random.Random(3)
    passage = generate_text(rng, 51)
    passage_size = len(passage.encode())
    assert passage_size < 400
    texts = [f"<{passage}>", f"[{passage}]", generate_text(rng, 200), None]
    make_df(spark, "doc_id bigint, text string", enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual_df = queries.repeated_passage_removal(spark, str(tmp_path)).drop(
        "n_bytes", "n_spans", "kept_sha256"
    )
    assert_same_rows(
        actual_df, [(0, 0, passage_size), (1, 0, passage_size), (2, 0, 0), (3, 0, 0)]
    )


def test_packed_sequences(spark, data_dir, rows):
    encode = library("word_bpe_49k.json")
    actual = queries.packed_sequences(spark, data_dir).collect()
    sequence_lengths = Counter()
    expected = [
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
        for doc_id, text in rows
        for ids in [np.array([*encode(text), 1], "<u4")]
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2
    )


@pytest.mark.parametrize(
    "job", [queries.benchmark_contamination, queries.near_duplicate_documents]
)
def test_jobs_match_reference_sql(spark, data_root, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_root}/sf0.01/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(statement(job.__name__))
        actual_df = job(spark, f"{data_root}/sf0.01")
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_cli_runs_job(spark, data_dir, rows, tmp_path, capsys):
    main(["benchmark_contamination", data_dir, str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(rows)
