import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import frames
from starloom.llm import tokenizer as encoding
from starloom.llm.token_counts import TokenCountCache, count_tokens
from starloom.llm.tokenizer import Encoder, Vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 \u3000aZ9'.,×µßÉéΣİ\u0301😀日",
    " ",
    " ",
    "'s",
    "<|endoftext|>",
    "<|startoftext|>",
]
FRAGMENTS += [*"。、！がア한ก\u0958\u3099\u180e\u0338=-(]/"]


def library(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "at_once", [encoding.CHARACTERS_AT_ONCE, 1], ids=["usual", "cut at every boundary"]
)
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name, at_once):
    monkeypatch.setattr(encoding, "CHARACTERS_AT_ONCE", at_once)
    encoder = Encoder(Vocabulary.load(name, splits_words=True))
    encode = library(name)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(encode, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize(
    "unit", ["日本語のテキスト。", "3141,59;", "नमस्ते दुनिया ", "aGVsbG8+d29ybGQ/"]
)
def test_long_text_without_plain_words_is_encoded_in_bounded_chunks(unit):
    text = unit * 5_000
    assert max(
        map(len, encoding._split_at_token_boundaries(text))
    ) <= encoding.CHARACTERS_AT_ONCE + len(unit)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, _ = Encoder(Vocabulary.load(name, splits_words=True)).encode(
            pa.array([text])
        )
        assert ids.tolist() == library(name)(text)


@pytest.mark.parametrize(
    "name, by_word, broadcast_limit",
    [("byte_bpe_50k.json", True, 0), ("piece_bpe_32k.model", False, 100)],
)
def test_token_counts_match_reference_tokenizer(
    spark, folder, monkeypatch, name, by_word, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(random.Random(1), 30_000)),
        *((i, "a hot text") for i in range(2, 40)),
    ]
    cache = TokenCountCache(folder)
    encode = library(name)
    counts_df = count_tokens(
        documents(spark, rows, ["n_tokens", "_digest"]),
        Vocabulary.load(name, None, by_word),
        cache,
    )
    expected = [(doc_id, len(encode(text or "")), "extra") for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "_digest"), expected)
    assert cache.entries().count() == len({text or "" for _, text in rows})


def test_encodes_only_cache_misses_for_current_tokenizer_version(spark, folder):
    cache = TokenCountCache(folder)
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    # Fake counts distinguish cache hits from tokenizer output.
    cache.append(
        vocabulary.version,
        spark.sql("SELECT unhex(sha2('known', 256)) AS digest, 77L AS n_tokens"),
    )
    cache.append(
        "another",
        spark.sql("SELECT unhex(sha2('new', 256)) AS digest, 88L AS n_tokens"),
    )
    corpus_df = documents(spark, enumerate(["known", " known ", "new", "new"]))
    for _ in range(2):
        counts_df = count_tokens(corpus_df, vocabulary, cache, normalise=trim)
        assert_same_rows(
            counts_df.select("doc_id", "n_tokens"), enumerate([77, 77, 1, 1])
        )
        assert cache.entries().count() == len(folder.names()) == 3


def test_small_batch_scans_large_cache_once_and_shuffles_only_hits(
    spark, folder, as_if_large
):
    cache = TokenCountCache(folder)
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    # Fake counts: each number's token count equals its value. Append twice to simulate two jobs caching the same entries.
    entries_df = spark.range(5_000).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest", "id AS n_tokens"
    )
    for _ in range(2):
        cache.append(vocabulary.version, entries_df)
    hits_df = cache.lookup(
        vocabulary.version, entries_df.where("n_tokens = 7").select("digest")
    )
    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]

    existing_cache_files = set(cache.entries().inputFiles())
    counts_df = count_tokens(
        documents(spark, enumerate(["7", "4999", "new"])), vocabulary, cache
    )
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), enumerate([7, 4_999, 1]))
    assert existing_cache_files.isdisjoint(counts_df.inputFiles())


def test_empty_input_writes_no_cache_entries(spark, folder):
    assert (
        count_tokens(
            documents(spark, []),
            Vocabulary.load("byte_bpe_50k.json"),
            TokenCountCache(folder),
        ).collect()
        == []
    )
    assert folder.names() == []
