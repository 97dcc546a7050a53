"""Counts tokens with a cache keyed by content digest, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, unhex

from starloom.llm.frames import (
    join_one_row_per_digest,
    or_empty,
    scratch,
    unique_column_name,
)
from starloom.llm.tokenizer import Vocabulary, token_count
from starloom.operators.rows import skew_aware_join
from starloom.runtime import stage_as_parquet
from starloom.storage.folder import Folder


class TokenCountCache:
    """An append-only Parquet cache of token counts, keyed by tokenizer version and content digest.

    Each run writes to its own subfolder, so jobs can share a cache. If two jobs store the same
    count, it is deduplicated on lookup.
    """

    SCHEMA = "tokenizer_version string, digest binary, n_tokens bigint"

    def __init__(self, folder: Folder):
        self._folder = folder

    def entries(self) -> DataFrame:
        reader = self._folder.spark.read.schema(self.SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder.make().path)

    def lookup(self, version: str, digests: DataFrame) -> DataFrame:
        """Return cached counts for the given distinct digests. For a small batch the cache is scanned, not shuffled."""
        cached = self.entries().where(col("tokenizer_version") == version)
        return join_one_row_per_digest(
            cached.select("digest", "n_tokens"), digests, "digest"
        )

    def append(self, version: str, counts: DataFrame) -> DataFrame:
        """Write counts to the cache and read them back, so downstream actions do not recompute them."""
        path = (self._folder / f"run-{uuid.uuid4().hex}").path
        counts.select(
            lit(version).alias("tokenizer_version"), "digest", "n_tokens"
        ).write.parquet(path)
        return (
            self._folder.spark.read.schema(self.SCHEMA)
            .parquet(path)
            .select("digest", "n_tokens")
        )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _get_or_compute_counts(
    contents: DataFrame, vocabulary: Vocabulary, cache: TokenCountCache
) -> DataFrame:
    """Return one count per distinct digest. Lookups use only digests, so a warm cache shuffles little or no text."""
    with scratch(contents.sparkSession, "token-misses") as stage:
        digests = stage(contents.select("digest").distinct())
        hits = stage_as_parquet(cache.lookup(vocabulary.version, digests), "token-hits")
        misses = stage(digests.join(hits, "digest", "anti"))
        if misses.isEmpty():
            return hits
        new_counts = join_one_row_per_digest(contents, misses, "digest").withColumn(
            "n_tokens", token_count("content", vocabulary)
        )
        return hits.unionByName(cache.append(vocabulary.version, new_counts))


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    cache: TokenCountCache,
    text: str = "text",
    normalise: Callable[[Column], Column] = or_empty,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding special tokens.

    Hashing and counting apply to ``normalise(text)``. Null is treated as empty text, which has no
    tokens. The cache is read once, and distinct cache misses are encoded and appended to it.
    Texts are deduplicated within each task first, so a heavily duplicated text does not become a hot key.

    All rows are preserved, including duplicates. An existing ``n_tokens`` column is overwritten.
    """
    content = or_empty(normalise(col(text)))
    contents = documents.select(
        _digest(content).alias("digest"), content.alias("content")
    )
    digest_col = unique_column_name(documents, "digest")
    counts = _get_or_compute_counts(contents, vocabulary, cache).withColumnRenamed(
        "digest", digest_col
    )
    keyed = documents.withColumn(digest_col, _digest(content)).drop("n_tokens")
    return skew_aware_join(keyed, counts, [digest_col], "left").drop(digest_col)
