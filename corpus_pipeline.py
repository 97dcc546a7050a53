"""Converts raw documents into packed training sequences. This file is part of ``starloom.llm``.

Each stage takes a session, the output of the previous stage, and the data directory, which
contains the labels and the benchmark. All stages except the last preserve the input columns.
Every stage accepts nulls in any column and duplicate rows, and returns empty output for empty input.

``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` runs all stages and exports the sequences.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starloom.llm.corpus import read_corpus_table, read_documents, read_trusted_ids
from starloom.llm.decontamination import build_benchmark_passages, find_contamination
from starloom.llm.frames import WHITESPACE_WORD_PATTERN
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    pack_chunks,
    build_training_chunks,
)
from starloom.llm.quality import fit_importance_model, evaluate_quality
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.runtime import get_spark_session, stage_as_parquet
from starloom.storage.folder import Folder
from starloom.storage.versions import export, get_latest_export_path

# Short enough to match a typical 50-word passage, but longer than a boilerplate sentence.
MIN_REPEAT_BYTES = 200


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the key and text, and nest the full row in ``original`` to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = fit_importance_model(docs, read_trusted_ids(spark, data_dir))
    return (
        evaluate_quality(_wrap_original_row(docs), model)
        .where("kept")
        .select("original.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. Drop a document if the removal leaves no words."""
    has_removals = size("removed") > 0
    cleaned = remove_repeated_passages(_wrap_original_row(docs), MIN_REPEAT_BYTES)
    updated_row = col("original").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.where(
        ~has_removals | col("kept_text").rlike(WHITESPACE_WORD_PATTERN)
    )
    return filtered.select(
        when(has_removals, updated_row).otherwise(col("original")).alias("row")
    ).select("row.*")


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a ten-word passage from a benchmark item, or an entire shorter item."""
    passages = build_benchmark_passages(read_corpus_table(spark, data_dir, "benchmark"))
    return (
        find_contamination(_wrap_original_row(docs), passages)
        .where("n_hit = 0")
        .select("original.*")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents for ``assemble_sequences``. Null text is treated as empty."""
    return pack_chunks(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, data_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to export the sequences to")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session(
        "starloom corpus pipeline"
    )
    target = Folder(spark, args.output)
    export(assemble_sequences(run(spark, args.data_dir)), target)
    print(get_latest_export_path(target))


if __name__ == "__main__":
    main()
