"""Sequence packing for tokenized documents. Only documents longer than one training sequence are split."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.arrays import to_binary_array, lengths_to_offsets, ranges, slices
from starloom.llm.bin_search import best_fit_decreasing, improve_packing
from starloom.llm.frames import or_empty, unique_column_name
from starloom.llm.tokenizer import Encoder, Vocabulary
from starloom.runtime import stage_as_parquet

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``, the token
    IDs as little-endian uint32 values. A null or empty text yields one chunk containing only ``eos_id``.
    Keys are passed through, so they may be null or duplicated. Other columns are ignored.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for rows in slices(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][rows])
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                token_counts = np.diff(offsets) + 1
                n_chunks = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(token_counts)), n_chunks)
                chunk_indices = ranges(np.zeros_like(n_chunks), n_chunks)
                lengths = np.minimum(
                    capacity, token_counts[doc_indices] - chunk_indices * capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": lengths,
                        "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = documents.select(col(key).alias("doc_id"), or_empty(text).alias("text"))
    key_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_and_chunk,
        f"doc_id {key_type}, piece int, start bigint, length bigint, ids binary",
    )


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``chunk_documents`` with the word-level BPE vocabulary and default sequence length, and add checksums."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", tokenizer_dir, splits_words=True)
    return chunk_documents(
        documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))


def pack_chunks(
    chunks: DataFrame, capacity: int, lane_pieces: int = 50_000
) -> DataFrame:
    """Bin-pack chunks into as few sequences as the search finds, adding ``sequence_id`` and ``offset``.

    Chunks are hashed evenly into partitions (``lane``) of about ``lane_pieces`` rows, regardless of key.
    A task packs a partition by best-fit decreasing, then swaps chunks between underfilled sequences (see
    ``bin_search``). Only lengths are shuffled to the task. Where the search reaches the lower bound,
    each partition adds less than one sequence compared with packing globally.

    Every row is placed, including duplicates. A null ``length`` counts as zero, and one above ``capacity``
    raises an error. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_id_col = unique_column_name(chunks, "row")
    # Materialize the row IDs so that they stay stable across task retries.
    chunks = stage_as_parquet(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    n_partitions = max(1, -(-chunks.count() // lane_pieces))

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(row_id_col)
        sizes = partition["length"].to_pylist()
        if max(sizes) > capacity:
            raise ValueError(
                f"a piece of {max(sizes)} tokens does not fit in {capacity}"
            )
        sequence_ids, offsets = np.zeros((2, len(sizes)), np.int64)
        partition_id = partition["lane"][0].as_py()
        for bin_index, items in enumerate(
            improve_packing(best_fit_decreasing(sizes, capacity), capacity)
        ):
            offset = 0
            for size, row_index in items:
                sequence_ids[row_index], offsets[row_index] = (
                    bin_index * n_partitions + partition_id,
                    offset,
                )
                offset += size
        return pa.table(
            {
                row_id_col: partition[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    lengths = chunks.select(
        row_id_col,
        coalesce("length", lit(0)).alias("length"),
        pmod(xxhash64(row_id_col), lit(n_partitions)).alias("lane"),
    )
    assignments = lengths.groupBy("lane").applyInArrow(
        pack_partition, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    return chunks.join(assignments.hint("merge"), row_id_col).drop(row_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the start ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", col("parts.offset").alias("offsets"), token_ids.alias("ids")
    )
