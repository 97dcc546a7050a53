"""Detects benchmark contamination in documents, using one Aho-Corasick automaton for all benchmark items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    col,
    concat,
    concat_ws,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    slices,
)
from starloom.llm.frames import (
    PLAIN_WORD_PATTERN,
    ascii_lower,
    find_all,
    index_range,
    let,
    or_empty,
    unique_column_name,
    expand_struct,
)
from starloom.llm.word_automaton import STATE_BYTES, UNKNOWN_WORD, WordAutomaton
from starloom.runtime import stage_as_parquet

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>"
)
_SPACE = 0x20
# Lower-cases A to Z and maps non-alphanumeric ASCII bytes to a space.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Longer items are split into overlapping passages so that no single item exceeds an automaton's memory budget.
_PASSAGE_WINDOWS = 256


class _TokenizedTexts:
    """The flattened, normalised words of a batch of texts, with their offsets in the original texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        self._original = np.insert(data, offsets, _SPACE)
        self._origins = offsets + np.arange(1, len(offsets) + 1)
        normalised = np.frombuffer(
            self._original.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
        )
        in_word = normalised != _SPACE
        self._starts, self._ends = (
            (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        )
        encoded = to_binary_array(
            normalised[in_word], lengths_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.numbers = encoded.indices.to_numpy()
        self.bounds = self._starts.searchsorted(self._origins)

    def spans(self, text_idx: int, is_hit: np.ndarray) -> list[dict]:
        """Return each run of matched words as word indices and character offsets in the original text."""
        first_words, end_words = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        byte_offset = self._origins[text_idx]
        word_offset = self.bounds[text_idx]
        char_starts = byte_offset + np.flatnonzero(
            self._original[byte_offset : self._origins[text_idx + 1]] & 0xC0 != 0x80
        )
        char_offsets = char_starts.searchsorted(
            [
                self._starts[word_offset + first_words],
                self._ends[word_offset + end_words - 1],
            ]
        )
        runs = np.column_stack([first_words, end_words, *char_offsets]).tolist()
        return [
            dict(zip(("first_word", "end_word", "start", "end"), run)) for run in runs
        ]


class _ContaminationScanner:
    """An automaton over all passage windows, with a mapping from its accepting states to benchmark items."""

    def __init__(self, passages: pa.Table):
        words = _TokenizedTexts(passages["passage"].combine_chunks())
        widths = passages["width"].to_numpy()
        n_windows = np.diff(words.bounds) - widths + 1
        passage_indices = np.repeat(np.arange(len(passages), dtype=np.int32), n_windows)
        starts = ranges(words.bounds[:-1], n_windows)
        self._automaton, accepting_states = WordAutomaton.build(
            words.numbers, starts, widths[passage_indices]
        )
        self._accepting = np.sort(accepting_states)
        self._sources = passage_indices[accepting_states.argsort()]
        self._widths = widths
        self._item_ids = passages["item_id"].to_numpy()
        self._numbers = {word: word_id for word_id, word in enumerate(words.distinct)}

    def _items(self, states: np.ndarray) -> set[str]:
        starts, ends = (
            self._accepting.searchsorted(np.unique(states), side)
            for side in ("left", "right")
        )
        return set(self._item_ids[self._sources[ranges(starts, ends - starts)]]) - {
            None
        }

    def scan(self, texts: pa.Array, earlier: list[dict | None]) -> list[dict]:
        """Scan each text and merge its matches with the results from an earlier automaton."""
        words = _TokenizedTexts(texts)
        results = [
            prev_result or {"n_words": n_words, "n_hit": 0, "item_ids": [], "spans": []}
            for prev_result, n_words in zip(earlier, np.diff(words.bounds).tolist())
        ]
        word_ids = np.array(
            [self._numbers.get(word, UNKNOWN_WORD) for word in words.distinct], np.int32
        )
        ends, states = self._automaton.matches(word_ids[words.numbers])
        starts = (
            ends - self._widths[self._sources[self._accepting.searchsorted(states)]]
        )
        text_indices = words.bounds.searchsorted(ends) - 1
        in_one_text = starts >= words.bounds[text_indices]
        text_indices, group_starts = np.unique(
            text_indices[in_one_text], return_index=True
        )
        for text_idx, match_indices in zip(
            text_indices.tolist(),
            np.split(np.flatnonzero(in_one_text), group_starts[1:]),
        ):
            result = results[text_idx]
            is_hit = np.zeros(result["n_words"], bool)
            is_hit[
                ranges(
                    starts[match_indices] - words.bounds[text_idx],
                    ends[match_indices] - starts[match_indices],
                )
            ] = True
            for span in result["spans"]:
                is_hit[span["first_word"] : span["end_word"]] = True
            item_ids = sorted(
                self._items(states[match_indices]).union(result["item_ids"])
            )
            result.update(
                n_hit=int(is_hit.sum()),
                item_ids=item_ids,
                spans=words.spans(text_idx, is_hit),
            )
        return results


def build_benchmark_passages(
    benchmark: DataFrame,
    window_words: int = 10,
    key_col: str = "item_id",
    fields: Sequence[str] = ("text",),
) -> DataFrame:
    """Split benchmark items into distinct rows of ``passage``, ``width`` and ``item_id``.

    A passage holds normalised words from one of the ``fields``, such as a question or its answer.
    A window is an n-gram of ``width`` consecutive words. A field with fewer than ``window_words``
    words yields one window, and a field that is null or has no words yields none.
    """

    def split_into_passages(words: Column) -> Column:
        width = least(size(words), lit(window_words))

        def build_passage(passage_idx: Column) -> Column:
            passage_words = F.slice(
                words,
                passage_idx * _PASSAGE_WINDOWS + 1,
                _PASSAGE_WINDOWS + window_words - 1,
            )
            return struct(
                array_join(passage_words, " ").alias("passage"), width.alias("width")
            )

        n_passages = when(
            width > 0, ceil((size(words) - width + 1) / _PASSAGE_WINDOWS)
        ).otherwise(0)
        return transform(index_range(n_passages.cast("int")), build_passage)

    passages = concat(
        *(
            let(
                find_all(ascii_lower(or_empty(field)), PLAIN_WORD_PATTERN),
                split_into_passages,
            )
            for field in fields
        )
    )
    return benchmark.select(
        inline(passages), col(key_col).cast("string").alias("item_id")
    ).distinct()


def _estimate_automaton_bytes(passages: DataFrame) -> int:
    """Estimate the memory needed for the passages, assuming that no two windows share a state."""
    n_windows = size(split("passage", " ")).cast("bigint") - col("width") + 1
    size_bytes = n_windows * (col("width") + 1) * STATE_BYTES + octet_length(
        concat_ws(" ", "passage", "item_id")
    )
    return passages.select(F.sum(size_bytes)).first()[0] or 0


def _scan_content(
    scanner: _ContaminationScanner, content: Column, earlier: Column
) -> Column:
    schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, prev_results in batches:
            for row_slice in slices(texts):
                yield pa.array(
                    scanner.scan(texts[row_slice], prev_results[row_slice].to_pylist()),
                    arrow_type,
                )

    return scan(content, earlier)


def find_contamination(
    documents: DataFrame,
    passages: DataFrame,
    text_col: str = "text",
    automaton_bytes: int = 256 << 20,
) -> DataFrame:
    """Match each full text against the windows from ``build_benchmark_passages``. Documents are not shuffled.

    Matching ignores ASCII case, punctuation and whitespace. The added columns are ``n_words``,
    ``n_hit`` (words covered by any match), ``item_ids`` (distinct, sorted as strings) and ``spans``
    (each run of matched words as word indices and character offsets in the original text, zero-based
    and end-exclusive). An item with a null id still matches but is not listed. A null text has no
    words. All rows and other columns are preserved; existing columns with these names are replaced.

    The memory needed for the passages is estimated first, then the automaton is built once and sent
    to the tasks. The default ``automaton_bytes`` fits about 1.5 million ten-word windows. Larger
    inputs are sharded across several automata, which takes one pass each and gives the same result.
    """
    n_shards = max(1, -(-_estimate_automaton_bytes(passages) // automaton_bytes))
    result_col = unique_column_name(documents, "found")
    scanned_df = documents.withColumn(
        result_col, lit(None).cast(f"struct<{_SCAN_RESULT_SCHEMA}>")
    )
    for shard in range(n_shards):
        shard_passages = passages.where(
            pmod(xxhash64("passage", "item_id"), lit(n_shards)) == shard
        )
        scan_result = _scan_content(
            _ContaminationScanner(shard_passages.toArrow()),
            or_empty(text_col).cast("binary"),
            col(result_col),
        )
        scanned_df = (
            stage_as_parquet(scanned_df, "contamination") if shard else scanned_df
        ).withColumn(result_col, scan_result)
    return expand_struct(scanned_df, col(result_col)).drop(result_col)
