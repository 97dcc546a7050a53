import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_duplicates
from starloom.llm.minhash import SimilarityConfig, MinHashSketcher, shingle_sets
from starloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    split_on_whitespace,
    words,
)
from tests.support import assert_same_rows


def shingles(text):
    tokens = split_on_whitespace(lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(1, len(tokens) - 4))
        if tokens
    }


def brute_force_near_duplicates(rows, threshold_percent):
    doc_shingles = [shingles(text) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        intersection_size = len(doc_shingles[left] & doc_shingles[right])
        if intersection_size and 100 * intersection_size >= threshold_percent * len(
            doc_shingles[left] | doc_shingles[right]
        ):
            groups[left] |= groups[right]
            for idx in groups[left]:
                groups[idx] = groups[left]
    return [
        (
            doc_id,
            len(shingle_set),
            min({rows[idx][0] for idx in group} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, group in zip(rows, doc_shingles, groups)
    ]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**9)}"
    return edited


@pytest.mark.parametrize("length", [10, 3_000], ids=["mostly empty bins", "full bins"])
def test_minhash_signatures_estimate_jaccard_similarity(length):
    rng = random.Random(1)
    sketcher = MinHashSketcher(SimilarityConfig())
    errors = []
    for _ in range(40):
        tokens = words(rng, length)
        texts = [" ".join(tokens[: length * 9 // 10]), " ".join(tokens[length // 10 :])]
        left_signature, right_signature = sketcher.signatures(
            shingle_sets(pa.array(texts), 5)
        )
        left_set, right_set = map(shingles, texts)
        errors.append(
            (left_signature == right_signature).mean()
            - len(left_set & right_set) / len(left_set | right_set)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_groups_match_brute_force_pairwise_comparison(spark, as_if_large):
    rng = random.Random(2)
    # Clusters of variants that omit the original, so most edges do not involve a bucket's centre.
    originals = words(rng, 110), words(rng, 150)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 3))
        for original in originals
        for _ in range(120)
    ]
    long_text = words(rng, 600)
    sliding_windows = [long_text[start : start + 100] for start in range(0, 500, 6)]
    # A pair sharing 17 of 20 shingles is exactly at the threshold; a pair sharing 16 is below it.
    borderline = [
        tokens[:length]
        for prefix_length in (21, 20)
        for tokens in [words(rng, 24)]
        for length in (24, prefix_length)
    ]
    texts = [
        *map(" ".join, variants + sliding_windows + borderline),
        *["Many  COPIES", "many\ncopies"] * 80,
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    groups_df = near_duplicate_groups(
        documents(spark, rows, ["row", "node"]),
        SimilarityConfig(85),
        block_shingles=4_000,
    )
    assert_same_rows(groups_df.drop("keeper"), brute_force_near_duplicates(rows, 85))


def test_shared_boilerplate_does_not_trigger_extra_comparisons(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_links_of_strays",
        lambda *_: pytest.fail("the bound should settle this"),
    )
    rng = random.Random(3)
    passage = generate_text(rng, 200)
    groups_df = near_duplicate_groups(
        documents(
            spark,
            [(doc_id, f"{passage} {generate_text(rng, 60)}") for doc_id in range(400)],
        )
    )
    assert groups_df.where("doc_id = component_id").count() == 400


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rng = random.Random(4)
    original = words(rng, 200_000)
    rows = [
        (5, " ".join(original)),
        (3, " ".join(apply_random_edits(rng, original, 500))),
        (5, "another text"),
        *EDGE_CASE_ROWS,
    ]
    corpus_df = documents(spark, rows, ["keeper"])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(rows[1:]))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
