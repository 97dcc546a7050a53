import math
import random
from collections import Counter, defaultdict

import pytest

from starloom.llm import url_model
from starloom.llm.queries import URL_RULES
from starloom.llm.url_model import Calibration, likelihood_ratios, smoothed_counts
from starloom.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules, filter_urls
from starloom.runtime import stage_as_parquet
from tests.llm.samples import assert_no_python_udfs, words
from tests.support import assert_same_rows, make_df

# All URLs in this module are synthetic.
PAGE_SCHEMA = "url string, verdict string, _address string, log_ratio string"
EXAMPLE_SCHEMA = "address string, accepted bigint, rejected bigint"


def log_probability(address, examples, order):
    """Compute the reference log probability of an address using Witten-Bell smoothing."""
    counts_by_context = defaultdict(Counter)
    for example, count in examples:
        padded = "^" * order + example + "$"
        for pos in range(order, len(padded)) if count else ():
            for length in range(order + 1):
                counts_by_context[padded[pos - length : pos]][padded[pos]] += count
    padded, total = "^" * order + address + "$", 0
    for pos in range(order, len(padded)):
        probability = 1 / 256
        for char_counts in filter(
            None,
            (
                counts_by_context[padded[pos - length : pos]]
                for length in range(order + 1)
            ),
        ):
            probability = (
                char_counts[padded[pos]] + len(char_counts) * probability
            ) / (char_counts.total() + len(char_counts))
        total += math.log(probability)
    return total


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.COM/en/X?q=/",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/#://",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("x\n://net/es/\n", "net", "/es/\n", "net/es/", BLOCK),
        ("http://É.net/ES/", "É.net", "/ES/", None, None),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    actual_df = apply_url_rules(make_df(spark, PAGE_SCHEMA, expected), URL_RULES)
    assert_same_rows(
        actual_df.select("url", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize("broadcast_grams", [1_000, 5])
def test_likelihood_ratios_match_reference_markov_models(
    spark, monkeypatch, broadcast_grams
):
    monkeypatch.setattr(url_model, "MAX_BROADCAST_GRAMS", broadcast_grams)
    train_rows = [("abab.x/", 3, 0), ("aab.x/é", 1, 1), ("bbba.y/", 0, 2)]
    counts_df = smoothed_counts(make_df(spark, EXAMPLE_SCHEMA, train_rows), 2)
    addresses_df = make_df(
        spark, EXAMPLE_SCHEMA, [*train_rows, ("",), ("zz😀ab",), ("ab" * 10_000,)]
    )
    scored_df = likelihood_ratios(
        addresses_df, counts_df, 2, lambda df: stage_as_parquet(df, "ratios")
    )
    assert_no_python_udfs(counts_df)
    assert_no_python_udfs(scored_df)
    actual = scored_df.collect()
    assert len(actual) == 6
    examples_by_class = [
        [(example[0], example[class_idx]) for example in train_rows]
        for class_idx in (1, 2)
    ]
    for row in actual:
        accepted_log_prob, rejected_log_prob = (
            log_probability(row.address, examples, 2) for examples in examples_by_class
        )
        assert row.log_ratio == pytest.approx(
            (rejected_log_prob - accepted_log_prob) / (len(row.address) + 1), abs=1e-4
        )


def test_calibration_puts_decision_boundary_midway_between_balanced_classes(spark):
    held_out = [(1.0, 1, 0), (3.0, 1, 0), (5.0, 0, 1), (7.0, 0, 1)]
    calibration = Calibration.fit(
        make_df(spark, "log_ratio double, accepted int, rejected int", held_out)
    )
    assert calibration == Calibration(4, -16)


def test_model_classifies_urls_with_no_matching_rule(spark):
    rng = random.Random(1)
    syllables_by_label = {ALLOW: "news docs wiki help", BLOCK: "win bet xx 77"}
    sites = [
        (ALLOW, "good.test"),
        (BLOCK, "bad.test"),
        (ALLOW, "new.test"),
        (BLOCK, "new.test"),
    ]
    rows = [
        (
            f"http://{host}/{'-'.join(words(rng, 4, syllables_by_label[label]))}",
            "old",
            label,
        )
        for label, host in sites * 60
    ]
    rows += [rows[2]] * 100 + [(None,), ("no scheme",)]
    rules = [UrlRule(ALLOW, "good.test", "/"), UrlRule(BLOCK, "bad.test", "/")]
    actual = filter_urls(make_df(spark, PAGE_SCHEMA, rows), rules).collect()
    assert len(actual) == len(rows)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in actual
    )
    assert all(row.verdict == row["_address"] for row in actual if row.host)


def test_trains_on_labelled_examples_without_rules(spark):
    rng = random.Random(2)
    syllables_by_label = {ALLOW: "news docs wiki help", BLOCK: "win bet xx 77"}
    labelled_rows = [
        (f"http://a.test/{'-'.join(words(rng, 4, syllables_by_label[label]))}", label)
        for label in [ALLOW, BLOCK] * 80
    ]
    held_out = labelled_rows[:40]
    train_rows = [*labelled_rows[40:], (None, None), ("http://a.test/win", "unsure")]
    pages_df = make_df(spark, PAGE_SCHEMA, [(url,) for url, _ in held_out])
    classified_df = filter_urls(
        pages_df, [], examples=make_df(spark, PAGE_SCHEMA, train_rows)
    )
    assert_same_rows(
        classified_df.select("url", "verdict", "rule"),
        [(*row, None) for row in held_out],
    )


def test_model_trained_on_single_class_blocks_nothing(spark):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [*((f"http://a.net/es/{i}",) for i in range(9)), ("http://a.org/es/1",)],
    )
    unmatched_row = filter_urls(pages_df, URL_RULES).where("rule IS NULL").first()
    assert (unmatched_row.verdict, unmatched_row.block_probability) == (ALLOW, 0.5)
    assert filter_urls(make_df(spark, PAGE_SCHEMA, []), URL_RULES).collect() == []
