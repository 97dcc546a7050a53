"""Predefined jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from starloom.llm.corpus import read_corpus_table, read_documents, read_trusted_ids
from starloom.llm.decontamination import build_benchmark_passages, find_contamination
from starloom.llm.frames import or_empty
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from starloom.llm.licenses import build_license_index, scan_licenses
from starloom.llm.minhash import SimilarityConfig
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.packing import SEQUENCE_TOKENS, pack_chunks, build_training_chunks
from starloom.llm.quality import fit_importance_model, evaluate_quality
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.sharding import assign_shards, with_size_metrics
from starloom.llm.token_counts import TokenCountCache, count_tokens
from starloom.llm.tokenizer import Vocabulary, token_count
from starloom.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from starloom.runtime import create_work_folder
from starloom.storage.folder import Folder

TOKEN_LIMIT = 512
SHARDS = 16
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _load_byte_bpe_vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", splits_words=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").where(~is_held_out)
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_share"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences and the word positions where it names one of the four most common."""
    documents = read_documents(spark, data_dir)
    scanned = scan_licenses(
        documents, build_license_index(documents, NAME_TEMPLATES + NOTICE_TEMPLATES)
    )
    name_matches = F.filter(
        "licenses", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["first_word"]).alias("first_word"),
        array_max(name_matches["first_word"]).alias("last_word"),
        _listed(name_matches["label"]).alias("base_labels"),
        _listed(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens. Without ``cache_dir`` the cache starts empty."""
    cache = TokenCountCache(
        Folder(spark, cache_dir)
        if cache_dir
        else create_work_folder(spark, "token-counts")
    )
    documents = read_documents(spark, data_dir).withColumn(
        "n_bytes", octet_length(or_empty("text")).cast("bigint")
    )
    token_counts = count_tokens(documents, _load_byte_bpe_vocabulary(), cache)
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of five-word shingles, and flag each group's minimum ID as kept."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to a model learned from the rules."""
    classified = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, and flag as kept those that pass the quality rules and resemble the trusted set."""
    documents = read_documents(spark, data_dir)
    scored = evaluate_quality(
        documents, fit_importance_model(documents, read_trusted_ids(spark, data_dir))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "importance")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word passages from benchmark items."""
    passages = build_benchmark_passages(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(read_documents(spark, data_dir), passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by bytes, BPE tokens and rows, keeping duplicates adjacent."""
    size_metrics = with_size_metrics(
        read_documents(spark, data_dir),
        tokens=token_count("text", _load_byte_bpe_vocabulary()),
    ).select(
        "doc_id",
        "text_digest",
        "size",
        "n_tokens",
        crc32(or_empty("text")).alias("text_crc32"),
    )
    return assign_shards(size_metrics, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed and retained content after dropping repeated substrings of 400+ bytes.

    A fifty-word passage is often below that threshold and is retained, so ``n_repeated`` counts the input
    bytes in repeated substrings of 200+ bytes, whether or not they were removed.
    """
    n_bytes = octet_length(or_empty("text")).cast("bigint")
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=400, report_bytes=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        expr(
            "aggregate(repeated, 0L, (total, run) -> total + run.end - run.start)"
        ).alias("n_repeated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's sequence and offset after packing into as few 4,096-token sequences as the search finds."""
    return pack_chunks(
        build_training_chunks(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )
