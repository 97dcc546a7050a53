"""Character-level language models for accepted and rejected URLs, built with native DataFrame functions only.

Both are variable-order Markov models with Witten-Bell smoothing: each context reserves some probability
mass for the next shorter context, and an unseen context backs off entirely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    nvl,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    try_divide,
)

from starloom.llm.frames import Stage, index_range, let
from starloom.operators.rows import skew_aware_join

CLASS_LABELS = ("accepted", "rejected")
# Broadcast the ratios of at most this many of the most frequent n-grams. The rest are too rare to be hot keys.
MAX_BROADCAST_GRAMS = 200_000

_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256


def _explode_ngrams(order: int) -> Column:
    """Emit one row per character of ``address``, including the end marker, with its ``order`` preceding characters."""
    characters = split(concat(lit(_START * order), "address", lit(_END)), "")
    ngrams = let(
        characters,
        lambda chars: transform(
            index_range(size(chars) - order),
            lambda start: concat_ws("", F.slice(chars, start + 1, order + 1)),
        ),
    )
    return explode(ngrams).alias("gram")


def _explode_suffixes(order: int) -> Column:
    """Emit one row per suffix of ``gram``: its last character with 0 to ``order`` characters of context."""
    return explode(
        array(*(right("gram", lit(length)) for length in range(1, order + 2)))
    ).alias("ending")


def smoothed_counts(examples: DataFrame, order: int) -> DataFrame:
    """Fit both models from rows of ``address`` with their ``accepted`` and ``rejected`` counts.

    Returns one row per ``context`` and ``ending`` (the context plus the next character). For each class,
    it holds the character's discounted probability in that context and the context's backoff weight.
    Each context's window partition is bounded by the alphabet size.
    """
    sum_exprs = [F.sum(label).alias(label) for label in CLASS_LABELS]
    ngram_counts = (
        examples.select(_explode_ngrams(order), *CLASS_LABELS)
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    suffix_counts = (
        ngram_counts.select(_explode_suffixes(order), *CLASS_LABELS)
        .groupBy("ending")
        .agg(*sum_exprs)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", expr("left(ending, length(ending) - 1)")
    )
    context_window = Window.partitionBy("context")
    probability_cols = []
    for label in CLASS_LABELS:
        num_distinct = count_if(col(label) > 0).over(context_window)
        denominator = F.sum(label).over(context_window) + num_distinct
        probability_cols += [
            try_divide(label, denominator).alias(f"own_{label}"),
            try_divide(num_distinct, denominator).alias(f"rest_{label}"),
        ]
    return suffix_counts.select("context", "ending", *probability_cols)


def _with_ngram_log_ratios(
    ngrams: DataFrame, counts: DataFrame, order: int
) -> DataFrame:
    """Add ``ratio``: the log of each n-gram's rejected probability divided by its accepted probability."""
    discounted_cols, backoff_cols = (
        [f"{prefix}_{label}" for label in CLASS_LABELS] for prefix in ("own", "rest")
    )
    levels = ngrams.select("*", _explode_suffixes(order)).withColumn(
        "context", expr("left(ending, length(ending) - 1)")
    )
    levels = skew_aware_join(
        levels, counts.select("ending", *discounted_cols), ["ending"], "left"
    )
    levels = skew_aware_join(
        levels, counts.select("context", *backoff_cols).distinct(), ["context"], "left"
    )
    sorted_levels = sort_array(
        collect_list(struct(F.length("ending"), *discounted_cols, *backoff_cols))
    )

    def compute_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            return (
                nvl(level[f"own_{label}"], lit(0.0))
                + nvl(level[f"rest_{label}"], lit(1.0)) * lower_order_prob
            )

        return aggregate(sorted_levels, lit(1 / _ALPHABET_SIZE), interpolate)

    return levels.groupBy(*ngrams.columns).agg(
        log(compute_probability("rejected") / compute_probability("accepted")).alias(
            "ratio"
        )
    )


def likelihood_ratios(
    addresses: DataFrame, counts: DataFrame, order: int, stage: Stage
) -> DataFrame:
    """Add ``log_ratio`` (rejected over accepted, in nats per character) for each distinct ``address``.

    Sums use decimals so that the result does not depend on the order in which partial aggregates are merged.
    """
    # Key by digest to avoid copying the full address once per character.
    digest = sha2("address", 256).alias("digest")
    occurrences = addresses.select(digest, "address").select(
        "digest", _explode_ngrams(order)
    )
    ratios = stage(
        _with_ngram_log_ratios(occurrences.groupBy("gram").count(), counts, order)
    )
    num_ngrams, num_occurrences = ratios.select(count("*"), F.sum("count")).first()
    if num_ngrams <= MAX_BROADCAST_GRAMS:
        scored = occurrences.join(broadcast(ratios), "gram")
    else:
        frequent_ratios = broadcast(
            ratios.where(col("count") >= num_occurrences / MAX_BROADCAST_GRAMS)
        )
        rare_occurrences = occurrences.join(frequent_ratios, "gram", "anti")
        scored = occurrences.join(frequent_ratios, "gram").unionByName(
            rare_occurrences.join(ratios.hint("merge"), "gram")
        )
    mean_ratios = scored.groupBy("digest").agg(
        (F.sum(col("ratio").cast("decimal(8,5)")).cast("double") / count("*")).alias(
            "log_ratio"
        )
    )
    return addresses.select("*", digest).join(mean_ratios, "digest").drop("digest")


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps a log-likelihood ratio to a rejection probability."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, held_out: DataFrame) -> Calibration:
        """Fit two normal distributions of equal variance to the log ratios of held-out examples.

        Returns the default calibration unless both classes are present and the rejected mean is higher.
        """
        ratio = col("log_ratio")
        sums = held_out.select(
            *(
                F.sum(col(label) * ratio**power)
                for power in range(3)
                for label in CLASS_LABELS
            )
        ).first()
        num_accepted, num_rejected, accepted_sum, rejected_sum, *sums_of_squares = sums
        if (
            not num_accepted
            or not num_rejected
            or rejected_sum / num_rejected <= accepted_sum / num_accepted
        ):
            return cls()
        accepted_mean = accepted_sum / num_accepted
        rejected_mean = rejected_sum / num_rejected
        variance = (
            sum(sums_of_squares)
            - accepted_mean * accepted_sum
            - rejected_mean * rejected_sum
        ) / (num_accepted + num_rejected)
        slope = (rejected_mean - accepted_mean) / max(variance, 1e-6)
        return cls(
            round(slope, 6),
            round(
                math.log(num_rejected / num_accepted)
                - slope * (accepted_mean + rejected_mean) / 2,
                6,
            ),
        )

    def probability(self, log_ratio: Column) -> Column:
        return (1 + tanh((log_ratio * self.slope + self.intercept) / 2)) / 2
