"""URL filtering with DataFrame functions only: rules label matching URLs and train a model for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from starloom.llm.frames import (
    ascii_lower,
    or_empty,
    scratch,
    unique_column_name,
    expand_struct,
)
from starloom.llm.url_model import Calibration, likelihood_ratios, smoothed_counts
from starloom.operators.rows import skew_aware_join
from starloom.runtime import stage_as_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# One fold of the labelled addresses is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _host_and_path(url_column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(or_empty(url_column), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none).

    Ties go to the first rule. Host and path are empty for a null URL or one without ``://``.
    """
    parsed = expand_struct(pages, struct(*_host_and_path(url_column)))

    def build_verdict_struct(name: str | None, verdict: str | None) -> Column:
        return struct(
            lit(name).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("verdict"),
        )

    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            build_verdict_struct(rule.name, rule.verdict),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return expand_struct(
        parsed, coalesce(*rule_matches, build_verdict_struct(None, None))
    )


def _rejection_scores(labelled: DataFrame, order: int) -> DataFrame:
    """Train on ``verdict`` and return ``log_ratio`` and ``block_probability`` for each distinct ``address``."""
    label_counts = labelled.groupBy("address").agg(
        count_if(col("verdict") == ALLOW).alias("accepted"),
        count_if(col("verdict") == BLOCK).alias("rejected"),
    )
    is_held_out = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
    with scratch(labelled.sparkSession, "url-model") as stage:
        # Use a fixed partition count, because AQE cannot anticipate the explode to one row per character.
        num_partitions = int(
            label_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        addresses = stage(label_counts.repartition(num_partitions, xxhash64("address")))
        examples = addresses.where(~is_held_out).where("accepted + rejected > 0")
        has_both_classes = all(
            examples.select(F.sum("accepted"), F.sum("rejected")).first()
        )
        counts = stage(smoothed_counts(examples.where(lit(has_both_classes)), order))
        scored = stage_as_parquet(
            likelihood_ratios(addresses, counts, order, stage), "url-scores"
        )
    probability = Calibration.fit(scored.where(is_held_out)).probability(
        col("log_ratio")
    )
    return scored.select(
        "address", "log_ratio", F.round(probability, 6).alias("block_probability")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    order: int = 4,
    max_probability: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add the ``apply_url_rules`` columns, ``log_ratio``, ``block_probability`` and a verdict for every row.

    The hosts and paths that rules allow or block train the models in ``url_model``, with contexts of
    up to ``order`` characters. A URL that matches no rule is blocked if its probability exceeds
    ``max_probability``. A null or malformed URL is scored as the empty address. Unless the training
    data contains both classes, nothing is learned and every probability is 0.5.

    ``examples`` is a DataFrame of any size with additional training URLs, each with its ``verdict``.
    They are used only for training and never override a verdict. Null or unknown labels are ignored.

    All input rows and columns are preserved, including duplicate rows. Columns with the same name as
    an output column are overwritten.
    """
    annotated = apply_url_rules(pages, rules, url_column).drop(
        "log_ratio", "block_probability"
    )
    join_key = unique_column_name(annotated, "address")
    annotated = annotated.withColumn(join_key, concat("host", "path"))
    labelled = annotated.select(col(join_key).alias("address"), "verdict")
    if examples is not None:
        labelled = labelled.unionByName(
            examples.select(
                concat(*_host_and_path(url_column)).alias("address"), "verdict"
            )
        )
    scores = _rejection_scores(labelled, order)
    scored = skew_aware_join(
        annotated, scores.withColumnRenamed("address", join_key), [join_key], "left"
    ).drop(join_key)
    predicted_verdict = when(
        col("block_probability") > max_probability, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))
