import random
from collections import Counter

import pytest

from starloom.llm.quality import ImportanceModel, fit_importance_model, evaluate_quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    split_on_whitespace,
    words,
)
from tests.support import make_df


def brute_force_quality_metrics(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_trusted_ids_df(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "B\n", "\n", " \n", "é#<\t", "😀\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    long_text = generate_text(rng, 60_000)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (500, f"{long_text} {long_text[:9_000]}"),
    ]
    scored_df = evaluate_quality(
        documents(spark, rows, ["KEPT", "n_words", "importance"]), ImportanceModel((0,))
    )
    assert_no_python_udfs(scored_df)
    columns = "text n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    actual = scored_df.select(*columns).collect()
    assert len(actual) == len(rows)
    for text, *metrics, is_kept in actual:
        assert (
            tuple(metrics) == brute_force_quality_metrics(text)
            and is_kept != metrics[-1]
        )


@pytest.mark.parametrize("junk_count", [0, 60])
def test_keeps_unlabelled_prose_and_drops_low_quality_texts(spark, junk_count):
    rng = random.Random(2)
    # Synthetic low-quality texts that pass the heuristic rules: navigation bars, repeated exclamations and markup.
    low_quality_texts = [
        rng.choice([" | ", "!! ", "### "]).join(words(rng, 80))
        for _ in range(junk_count)
    ]
    corpus_df = documents(
        spark,
        enumerate([*(generate_text(rng, 80) for _ in range(300)), *low_quality_texts]),
    )
    model = fit_importance_model(
        corpus_df,
        make_trusted_ids_df(spark, [*range(150), 1, 1, None, 10**6]),
        max_trusted=120,
    )
    assert sorted(
        row.doc_id for row in evaluate_quality(corpus_df, model).where("kept").collect()
    ) == list(range(300))


def test_importance_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    corpus_df = documents(spark, [(1, "x y"), (2, "z z")])
    model = fit_importance_model(
        corpus_df, make_trusted_ids_df(spark, [1]), pseudo_count=1
    )
    # Raw counts are halved to match the trusted total, giving weights of
    # ln(2/1.5) for x, y and "x y", ln(1/2) for z and ln(1/1.5) for "z z".
    scores = dict(
        evaluate_quality(corpus_df, model).select("doc_id", "importance").collect()
    )
    assert scores == pytest.approx({1: 0.288, 2: (-0.693 * 2 - 0.405) / 3})


def test_weights_are_zero_without_trusted_documents(spark):
    assert not any(
        fit_importance_model(
            documents(spark, EDGE_CASE_ROWS), make_trusted_ids_df(spark, [])
        ).weights
    )
    empty_df = documents(spark, [])
    assert (
        evaluate_quality(
            empty_df, fit_importance_model(empty_df, make_trusted_ids_df(spark, [1]))
        ).collect()
        == []
    )
