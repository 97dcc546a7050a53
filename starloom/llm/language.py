"""Language identification: a GRU classifies every byte, and the predictions are mean-pooled per document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    substring,
    transform,
    when,
)

from starloom.llm.arrays import lengths_to_offsets, flatten_bytes, ranges, slices
from starloom.llm.byte_gru import PAD, ByteGru, train_byte_gru
from starloom.llm.frames import hash_fraction, index_range, expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
WINDOW_BYTES = 64

_WINDOWS_PER_EXAMPLE = 16
# Inference batch size, chosen so that the hidden states fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and the trained network, which is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteGru | None


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into consecutive padded byte windows. Return the windows and each window's text index."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    remaining_bytes = (
        np.repeat(lengths, window_counts)
        - ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    padded = np.full((len(remaining_bytes), WINDOW_BYTES), PAD, np.int16)
    padded[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return padded.T, np.repeat(np.arange(len(texts)), window_counts)


def _sample_training_windows(labelled_df: DataFrame, max_windows: int) -> pa.Table:
    """Sample distinct windows from throughout the texts by content hash, roughly balanced across languages."""
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    count_by_lang = create_map(
        *(lit(value) for row in lang_counts for value in row)
    ).cast("map<string,bigint>")
    contents_df = labelled_df.where(_has_letter("text")).select(
        "lang", col("text").cast("binary").alias("content")
    )
    stride = greatest(
        lit(WINDOW_BYTES), ceil(length("content") / _WINDOWS_PER_EXAMPLE)
    ).cast("int")
    strided_windows = transform(
        index_range(ceil(length("content") / stride).cast("int")),
        lambda index: substring("content", index * stride + 1, WINDOW_BYTES),
    )
    windows_df = contents_df.select("lang", explode(strided_windows).alias("window"))
    hashed_df = windows_df.withColumn(
        "turn", hash_fraction("window") * count_by_lang[col("lang")]
    )
    # Pre-filter within each task so that the task applying the final limit receives few rows.
    candidates_df = hashed_df.where(
        col("turn") < max_windows / max(1, len(lang_counts))
    ).distinct()
    return candidates_df.orderBy("turn", "lang", "window").limit(max_windows).toArrow()


def fit_language_model(
    documents: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_windows: int = 20_000,
    units: int = 12,
    steps: int = 300,
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. Return an empty model if there are none.

    Only the training sample is collected to the driver: at most ``max_windows`` windows of 64 bytes.
    The model does not depend on the order or partitioning of the rows.
    """
    labelled_df = documents.select(
        col(label_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    sample = _sample_training_windows(labelled_df.dropna(subset="lang"), max_windows)
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(sample["window"].combine_chunks())
    return LanguageModel(
        tuple(languages), train_byte_gru(windows, labels, units, steps)
    )


def _predict_mean_pooled(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    """Predict each text's language from its mean byte probabilities. Column 0 is the ``UNDETERMINED`` fallback."""
    probability_sums, label_counts = np.zeros((2, len(texts), 1 + len(model.languages)))
    windows, text_indices = _split_into_windows(texts)
    for batch_start in range(
        0, len(text_indices) if model.network else 0, _WINDOWS_PER_BATCH
    ):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        probabilities = model.network.probabilities(windows[:, batch])
        is_top_label = (probabilities == probabilities.max(axis=1, keepdims=True)) & (
            probabilities > 0
        )
        np.add.at(
            probability_sums[:, 1:], text_indices[batch], probabilities.sum(axis=0).T
        )
        np.add.at(label_counts[:, 1:], text_indices[batch], is_top_label.sum(axis=0).T)
    best_idx = (np.arange(len(texts)), probability_sums.argmax(axis=1))
    lengths = np.maximum(1, np.diff(flatten_bytes(texts)[1]))
    predicted_langs = pa.array([UNDETERMINED, *model.languages]).take(best_idx[1])
    fields = [
        predicted_langs,
        np.round(probability_sums[best_idx] / lengths, 4),
        np.round(label_counts[best_idx] / lengths, 4),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_share"])


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_share``, using only the text and without a shuffle.

    The network reads the full text in consecutive windows, each in both directions. ``score`` is
    the predicted language's mean probability over all bytes. ``lang_share`` is the fraction of bytes
    classified as that language, which is low for mixed-language texts. Ties go to the first language
    by name. A text that is null or has no letters gets ``und`` and zeros, as does every text if the
    model is empty.

    All rows and other columns are preserved; existing columns with these three names are replaced.
    """

    @arrow_udf("lang_pred string, score double, lang_share double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_mean_pooled(model, texts[row_slice])
                for row_slice in slices(texts)
            ]
        )

    return expand_struct(
        documents, predict(when(_has_letter(text_col), col(text_col)).otherwise(""))
    )
