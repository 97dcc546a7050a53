"""Removes long duplicate byte strings using a distributed merge sort of suffixes.

1. Count the fingerprints of all anchor cores (``suffix_anchors``). A unique core cannot be part of a repeat.
2. Each task sorts the remaining anchors' suffixes into front-coded runs (``suffix_runs``), one per
   bucket of cores, and the runs are shuffled by bucket.
3. A loser tree merges each bucket's runs into its part of the suffix array. The LCPs identify the repeats.

A core with more suffixes than fit in one bucket is salted across several. Each bucket finds its local
repeats and emits digests of that core's windows, which are counted to find cross-bucket repeats.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    isnull,
    map_from_entries,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starloom.llm.frames import (
    Stage,
    or_empty,
    row_digest,
    scratch,
    unique_column_name,
    expand_struct,
)
from starloom.llm.suffix_anchors import (
    Anchor,
    extract_anchors,
    core_length,
    repeat_extents,
)
from starloom.llm.suffix_runs import decode_run, encode_run, merge_runs
from starloom.operators.rows import skew_aware_join
from starloom.runtime import short_lived_shuffles, stage_as_parquet

BUCKET_SUFFIXES = 50_000

_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_ROWS_PER_BATCH = 10_000

Span = tuple[int, int]


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _merge_span_arrays(column: str) -> Column:
    """Apply ``_merge_spans`` to each array of spans in a non-null column."""

    @arrow_udf(_SPANS_TYPE)
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        merged = [
            _merge_spans((span["start"], span["end"]) for span in row_spans.as_py())
            for row_spans in spans
        ]
        return pa.array(merged, spans.type)

    return merge_spans_udf(column)


def _fingerprints(content: bytes, anchors: list[Anchor], window: int) -> list[int]:
    length = core_length(window)
    return [
        xxh3_64_intdigest(content[pos : pos + length]) >> 1 for _, pos, _ in anchors
    ]


def _count_core_occurrences(contents: DataFrame, window: int) -> DataFrame:
    """Count the occurrences of each ``core`` in each ``row``, as ``uses``."""
    schema = StructType.fromDDL("row binary, core bigint, uses bigint")
    arrow_schema = to_arrow_schema(schema)

    def count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_id, (content, anchor_batches) in zip(
                batch["row"].to_pylist(), extract_anchors(batch["content"], window)
            ):
                cores = chain.from_iterable(
                    _fingerprints(content, anchors, window)
                    for anchors in anchor_batches
                )
                for core, count in Counter(cores).items():
                    yield row_id, core, count

    return contents.mapInArrow(
        lambda batches: _to_record_batches(count_cores(batches), arrow_schema), schema
    )


def _candidate_suffixes(
    content: bytes, anchors: list[Anchor], candidate: dict, window: int
) -> Iterator[tuple]:
    """Yield ``(bucket key, suffix, payload)`` for anchors whose core occurs more than once.

    Identical suffixes with identical left contexts are emitted once if they come from duplicate rows,
    or overlap as in periodic text. The payload then records where that repeated region ends.
    """
    row_id = candidate["row"]
    salt_counts = candidate["parts_of"]
    selected, repeat_ends, last_seen = [], {}, {}
    for core, (start, pos, end) in zip(
        _fingerprints(content, anchors, window), anchors
    ):
        if core in salt_counts:
            context = content[start:pos], content[pos:end]
            first_pos, prev_end = last_seen.get(context, (pos, -1))
            if start > prev_end:
                first_pos = pos
                selected.append((core, pos, *context))
            if first_pos != pos or candidate["is_repeated"]:
                repeat_ends[first_pos] = end
            last_seen[context] = first_pos, end
    for core, pos, left_context, suffix in selected:
        is_salted = salt_counts[core] > 1
        # Nearby anchors share a salt so that their spans can be merged before leaving the bucket.
        salt = (
            xxh3_64_intdigest(row_id, pos // window) % salt_counts[core]
            if is_salted
            else 0
        )
        yield core + salt, suffix, (
            left_context,
            row_id,
            pos,
            repeat_ends.get(pos, 0),
            is_salted,
        )


def _build_sorted_runs(
    candidates: DataFrame, window: int, num_buckets: int, max_suffixes: int
) -> DataFrame:
    """Build front-coded runs per ``bucket``. A task sorts at most ``max_suffixes`` at a time."""

    def iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            metadata = batch.drop_columns("content").to_struct_array()
            for (content, anchor_batches), fields in zip(
                extract_anchors(batch["content"], window), metadata
            ):
                candidate = fields.as_py(maps_as_pydicts="strict")
                for anchors in anchor_batches:
                    yield from _candidate_suffixes(content, anchors, candidate, window)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = iter_suffixes(batches)
        while True:
            runs = defaultdict(list)
            for bucket_key, suffix, payload in islice(pending, max_suffixes):
                runs[bucket_key % num_buckets].append((suffix, payload))
            if not runs:
                return
            yield pa.record_batch(
                {"bucket": list(runs), "run": list(map(encode_run, runs.values()))}
            )

    return candidates.mapInArrow(sort_partition, "bucket bigint, run binary")


def _find_bucket_repeats(runs: list[bytes], window: int) -> Iterator[tuple]:
    """Merge a bucket's runs and yield its repeated spans (null digest) and the windows of its salted cores.

    A window carries its row ID only if it is not already known to be repeated.
    """
    lcps, suffixes, payloads = zip(*merge_runs([decode_run(run) for run in runs]))
    extents = repeat_extents(lcps, [payload[0] for payload in payloads], window)
    spans_by_row = defaultdict(list)
    seen_contexts = set()
    for suffix, payload, left_extent, right_extent in zip(
        suffixes, payloads, *(extent.tolist() for extent in extents)
    ):
        left_context, row_id, pos, repeat_end, is_salted = payload
        start, end = (
            (pos - len(left_context), repeat_end)
            if repeat_end
            else (pos - left_extent, pos + right_extent)
        )
        if start < end:
            spans_by_row[row_id].append((start, end))
        if is_salted and (context := left_context + suffix) not in seen_contexts:
            seen_contexts.add(context)
            for offset, window_start in enumerate(
                range(pos - len(left_context), pos + len(suffix) - window + 1)
            ):
                unmatched_row_id = (
                    None if start <= window_start <= end - window else row_id
                )
                yield unmatched_row_id, window_start, window_start + window, xxh3_128_digest(
                    context[offset : offset + window]
                )
    for row_id, row_spans in spans_by_row.items():
        for start, end in _merge_spans(row_spans):
            yield row_id, start, end, None


def _merge_runs_to_spans(runs: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return ``(row, start, end)`` spans that together cover exactly the repeated bytes."""
    schema = StructType.fromDDL("row binary, start bigint, end bigint, digest binary")
    arrow_schema = to_arrow_schema(schema)

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_runs = [run for batch in batches for run in batch["run"].to_pylist()]
        yield from _to_record_batches(
            _find_bucket_repeats(bucket_runs, window), arrow_schema
        )

    bucket_results = stage(runs.groupBy("bucket").applyInArrow(merge_bucket, schema))
    # Each bucket emits at most one row ID per window digest, so the collected lists stay small.
    unmatched_spans = collect_list(
        when(isnotnull("row"), struct("row", "start", "end"))
    ).alias("unknown")
    windows = (
        bucket_results.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.count("*").alias("reports"), unmatched_spans)
    )
    cross_bucket_spans = windows.where("reports > 1").select(inline("unknown"))
    return (
        bucket_results.where("digest IS NULL")
        .drop("digest")
        .unionByName(cross_bucket_spans)
    )


def _find_repeated_spans(
    contents: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each ``row`` that has any. Spans may overlap."""
    with scratch(contents.sparkSession, "suffixes") as stage:
        core_counts = stage(_count_core_occurrences(contents, window))
        repeated_cores = stage(
            core_counts.groupBy("core")
            .agg(F.sum("uses").alias("total"))
            .where("total > 1")
        )
        num_buckets = (
            1
            + (repeated_cores.select(F.sum("total")).first()[0] or 0) // bucket_suffixes
        )
        salt_counts = repeated_cores.select(
            "core", ceil(col("total") / bucket_suffixes).alias("parts")
        )
        core_entries = collect_set(struct("core", "parts"))
        row_metadata = (
            skew_aware_join(core_counts, salt_counts, ["core"])
            .groupBy("row")
            .agg(
                map_from_entries(core_entries).alias("parts_of"),
                (F.count("*") > size(core_entries)).alias("is_repeated"),
            )
        )
        candidates = contents.dropDuplicates(["row"]).join(
            stage(row_metadata).hint("merge"), "row"
        )
        spans_by_row = _merge_runs_to_spans(
            _build_sorted_runs(candidates, window, num_buckets, bucket_suffixes),
            window,
            stage,
        ).groupBy("row")
        return stage_as_parquet(
            spans_by_row.agg(collect_set(struct("start", "end")).alias("spans")),
            "repeated-spans",
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 400,
    key: str = "doc_id",
    text: str = "text",
    bucket_suffixes: int = BUCKET_SUFFIXES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or share a document, but never
    cross a document boundary. Adds ``removed`` (the merged spans, as byte offsets with exclusive ends),
    ``kept_bytes``, and ``kept_text``, which omits any character split by a span boundary.

    Set ``report_bytes`` to also report repeats too short to remove, at the cost of a second search. It adds
    ``repeated``: the merged spans of the input covered by repeated substrings of that length.

    Null text is treated as empty. The key only distributes duplicate texts across tasks, so it may be
    null or non-unique, and a duplicate row counts as another occurrence of its text. All rows and
    columns are preserved, except that existing columns with the output names are overwritten.
    """
    if min_bytes < 1 or (report_bytes is not None and report_bytes < 1):
        raise ValueError("a repeat is at least one byte long")
    schema = StructType.fromDDL(
        f"removed {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    )
    arrow_type = to_arrow_type(schema)

    def remove_spans(content: bytes, spans: list[dict]) -> tuple:
        removed = _merge_spans((span["start"], span["end"]) for span in spans)
        offsets = [0, *(offset for span in removed for offset in span), len(content)]
        segments = [
            content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ]
        return (
            removed,
            b"".join(segments),
            "".join(segment.decode(errors="ignore") for segment in segments),
        )

    @arrow_udf(schema)
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                remove_spans(content, row_spans) if row_spans else None
                for content, row_spans in pairs
            ],
            arrow_type,
        )

    row_id_col, spans_col, report_col = (
        unique_column_name(documents, prefix) for prefix in ("row", "spans", "runs")
    )
    content = or_empty(text).cast("binary")
    keyed = documents.withColumn(row_id_col, row_digest(key, text))

    def find_repeats(window: int, output_col: str) -> DataFrame:
        contents = keyed.where(F.length(content) >= window).select(
            col(row_id_col).alias("row"), content.alias("content")
        )
        return _find_repeated_spans(contents, window, bucket_suffixes).toDF(
            row_id_col, output_col
        )

    if report_bytes is None:
        repeats = find_repeats(min_bytes, spans_col)
    else:
        # Release the first search's shuffle files before the second one starts.
        with short_lived_shuffles(documents.sparkSession):
            report_spans = find_repeats(report_bytes, report_col).withColumn(
                report_col, _merge_span_arrays(report_col)
            )
            repeats = find_repeats(min_bytes, spans_col).join(
                report_spans, row_id_col, "full"
            )
    with_spans = skew_aware_join(keyed, repeats, [row_id_col], "left")
    # Only texts with repeats are sent to the Python worker.
    trimmed = remove_spans_udf(when(isnotnull(spans_col), content), spans_col)
    empty_spans = array().cast(_SPANS_TYPE)
    unchanged = struct(
        empty_spans.alias("removed"),
        content.alias("kept_bytes"),
        or_empty(text).alias("kept_text"),
    )
    cleaned = expand_struct(
        with_spans, when(isnull(spans_col), unchanged).otherwise(trimmed)
    ).drop(row_id_col, spans_col)
    return (
        cleaned
        if report_bytes is None
        else cleaned.withColumn("repeated", coalesce(report_col, empty_spans)).drop(
            report_col
        )
    )
