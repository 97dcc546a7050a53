import random

import numpy as np
import pytest

import corpus_pipeline
from starloom.runtime import stage_as_parquet
from tests.llm.samples import generate_text, words
from tests.llm.test_tokens import library
from tests.support import make_df

# The last four column names collide with the operators' output columns.
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, kept string, removed int, n_hit int, original int"


def write_folder(spark, path, documents=(), labels=(), benchmark=()):
    make_df(spark, DOCUMENT_SCHEMA, documents).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    # The benchmark item and the low-quality documents are synthetic.
    benchmark_text = generate_text(rng, 20)
    passage = generate_text(rng, 51)
    texts = {i: generate_text(rng, 120) for i in range(60)}
    texts |= {100 + i: " | ".join(words(rng, 100)) for i in range(8)} | {
        110: None,
        111: "",
        112: "too short",
    }
    texts |= {200: texts[1], 201: f"{texts[2]} and more"}
    texts |= {
        300: f"{generate_text(rng, 90)}.{passage}",
        301: f"{passage}!{generate_text(rng, 90)}",
    }
    texts |= {
        302: passage,
        400: f"{generate_text(rng, 90)} {benchmark_text}",
        None: generate_text(rng, 4_000),
    }
    rows = [
        (doc_id, text, None, text and len(text) or None, "own", 1, 2, 3)
        for doc_id, text in texts.items()
    ]
    labels = [(i, 1, None) for i in range(30)]
    data_dir = write_folder(
        spark, tmp_path, [*rows, rows[0]], labels, [(1, benchmark_text), (None, None)]
    )

    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    dropped_ids_by_stage = [{*range(100, 108), 110, 111, 112}, {200, 201}, {302}, {400}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_df, docs_df = docs_df, stage_as_parquet(
            stage(spark, docs_df, data_dir), name
        )
        remaining_ids -= dropped_ids
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    assert docs_df.count() == len(remaining_ids)
    for doc_id, text, _, n_chars, *passthrough_values in docs_df.collect():
        assert (text, n_chars, passthrough_values) == (
            texts[doc_id].replace(passage, ""),
            len(text),
            ["own", 1, 2, 3],
        )
    chunks = corpus_pipeline.pack_documents(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in chunks} == remaining_ids and {
        row.doc_id for row in chunks if row.piece
    } == {None}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_pass_through_null_and_empty_texts(spark, tmp_path, stage):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [(None,), (1, ""), (1, "")])
    assert stage(spark, docs_df, write_folder(spark, tmp_path)).count() == 3


def test_cli_exports_sequences_of_deduplicated_texts(spark, tmp_path, capsys):
    rng = random.Random(2)
    encode = library("word_bpe_49k.json")
    texts = [generate_text(rng, 300) for _ in range(20)]
    corpus_pipeline.main(
        [
            write_folder(spark, tmp_path, enumerate(texts + texts[:3])),
            str(tmp_path / "out"),
        ]
    )
    sequences = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    chunks = [
        chunk.tolist()
        for row in sequences
        for chunk in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    assert sorted(chunks) == sorted([*encode(text), 1] for text in texts)


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path)).collect() == []
