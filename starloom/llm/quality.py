"""Quality filtering by text statistics and an importance score, using only built-in DataFrame functions.

The score is the log-likelihood ratio of a text's hashed unigrams and bigrams under two
multinomials, one for trusted documents and one for the raw corpus, divided by the n-gram count. See
Xie et al., "Data selection for language models via importance resampling", 2023.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.frames import (
    WHITESPACE_WORD_PATTERN,
    constant_array,
    find_all,
    hash_fraction,
    index_range,
    let,
    or_empty,
    expand_struct,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = r"[#*$%&|<>]"
# Words and runs of ASCII punctuation are separate tokens, so that markup produces its own features.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Weights are integers in thousandths of a nat, so that sums are exact and reproducible across machines.
_WEIGHT_UNIT = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of trusted probability to raw probability for each hash bucket."""

    weights: tuple[int, ...] = field(repr=False)


def _hashed_ngram_features(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""

    def hash_ngrams(tokens: Column) -> Column:
        unigrams = transform(tokens, lambda token: pmod(F.hash(token), lit(n_buckets)))
        bigrams = transform(
            index_range(size(tokens) - 1),
            lambda i: pmod(F.hash(tokens[i], tokens[i + 1]), lit(n_buckets)),
        )
        return concat(unigrams, bigrams)

    return let(find_all(text, _TOKEN), hash_ngrams)


def fit_importance_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n_buckets: int = 1 << 15,
    max_trusted: int = 200_000,
    pseudo_count: float = 2.0,
) -> ImportanceModel:
    """Fit the model in one pass, counting n-grams in all ``documents`` and in those with a ``key`` in ``trusted_ids``.

    At most ``max_trusted`` trusted keys are sampled by hash and broadcast. Counts are partially
    aggregated in each task, and only ``n_buckets`` totals are collected. Raw counts are scaled to the
    trusted total before both are smoothed with ``pseudo_count``, so low-count buckets get weights near
    zero, and all weights are zero if no document is trusted. Null keys are not trusted.
    """
    trusted_keys = trusted_ids.select(col(key).alias("key")).dropna().distinct()
    # Pre-filter by hash so that the single task applying the limit receives few keys.
    candidate_keys = trusted_keys.where(
        hash_fraction("key") * trusted_keys.count() < 2 * max_trusted
    )
    sample = (
        candidate_keys.orderBy(hash_fraction("key"), "key")
        .limit(max_trusted)
        .withColumn("is_trusted", lit(True))
    )
    labelled = documents.select(col(key).alias("key"), or_empty(text).alias("text"))
    labelled = labelled.join(broadcast(sample), "key", "left")
    features = labelled.select(
        "is_trusted",
        explode(_hashed_ngram_features(col("text"), n_buckets)).alias("bucket"),
    )
    counts = (
        features.groupBy("bucket")
        .agg(count("is_trusted").alias("target"), count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(1, sum(row.raw for row in counts))
    weights = [0] * n_buckets
    for bucket, target, raw in counts:
        weights[bucket] = round(
            _WEIGHT_UNIT
            * math.log((target + pseudo_count) / (raw * scale + pseudo_count))
        )
    return ImportanceModel(tuple(weights))


def importance(text: Column, model: ImportanceModel) -> Column:
    """Return the log-likelihood ratio in nats per n-gram, or 0 for a text without tokens."""
    weights = constant_array(model.weights, "bigint")

    def compute_mean_weight(features: Column) -> Column:
        total = aggregate(
            features, lit(0).cast("bigint"), lambda acc, bucket: acc + weights[bucket]
        )
        return total / greatest(size(features), lit(1)) / _WEIGHT_UNIT

    return let(_hashed_ngram_features(text, len(model.weights)), compute_mean_weight)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return (size(values) - size(array_distinct(values))).cast("bigint")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting avoids all-pairs comparison."""

    def hash_window(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (prev_window["hash"] == window["hash"]) | (
                next_window["hash"] == window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(
        transform(index_range(size(words) - REPEAT_WINDOW + 1), hash_window),
        count_from_hashes,
    ).cast("bigint")


def text_statistics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    return let(
        find_all(text, WHITESPACE_WORD_PATTERN),
        lambda words: struct(
            size(words).cast("bigint").alias("n_words"),
            length(concat_ws("", words)).cast("bigint").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            let(lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def evaluate_quality(
    documents: DataFrame,
    model: ImportanceModel,
    text: str = "text",
    min_importance: float = -0.35,
) -> DataFrame:
    """Add the ``text_statistics`` fields, ``importance``, ``base_failed`` and ``kept``, without a shuffle.

    ``base_failed`` flags texts with fewer than ten words, or with over 20% of their words in repeated
    five-word windows. Any other document is kept if its importance is at least ``min_importance``.
    Text resembling the trusted set scores about zero or higher however clean the corpus is, and the default
    rejects text whose n-grams are on average 30% rarer in the trusted set. A null text is treated as empty
    and fails. All rows and other columns are preserved; existing columns with the output names are replaced.
    """
    content = or_empty(text)
    statistics = text_statistics(content)
    metrics = let(
        statistics,
        lambda stats: stats.withField("importance", importance(content, model)),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    quality_flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("importance") >= min_importance),
    }
    return expand_struct(documents, metrics).withColumns(quality_flags)
