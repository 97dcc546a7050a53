import random

import pytest

from starloom.llm.license_templates import NAME_TEMPLATES, LicenseTemplate
from starloom.llm.licenses import build_license_index, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    split_normalized_words,
    generate_text,
)

MIT_NOTICE = (
    "# Permission is hereby granted, free of charge, to any person or firm obtaining a copy of this\n"
    '# software and related documentation files (the "Software"), to deal in the Software without restriction'
)


def test_finds_license_names_at_exact_word_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "GNU general",
        "Public-License",
        "license",
        "apache",
        "CC",
        "by",
        "cc_by",
        "MIT",
        "mité",
        "gnu",
        "x",
    ]
    texts = [
        rng.choice(" \n,").join(rng.choices(fragments, k=rng.randint(1, 30)))
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (500, f"{generate_text(rng, 100_000)} {'cc by ' * 5_000}"),
    ]
    corpus_df = documents(spark, rows, ["n_words", "LICENSES"])
    scanned_df = scan_licenses(
        corpus_df, build_license_index(corpus_df, NAME_TEMPLATES)
    )
    assert_no_python_udfs(scanned_df)
    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = split_normalized_words(row.text)
        expected = [
            (start, template.label)
            for template in NAME_TEMPLATES
            for phrase in [split_normalized_words(template.text)]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert row.n_words == len(words)
        assert [(match.first_word, match.label) for match in row.licenses] == sorted(
            expected
        )


def test_edited_notice_matches_unless_key_phrase_is_missing(spark):
    texts = [
        f"two words {MIT_NOTICE}",
        MIT_NOTICE.replace("without restriction", "with restriction"),
        MIT_NOTICE[40:],
    ]
    corpus_df = documents(
        spark,
        enumerate([*texts, "free of charge and without restriction", "CC BY-NC 4.0"]),
    )
    matches_by_doc = dict(
        scan_licenses(corpus_df, build_license_index(corpus_df))
        .select("doc_id", "licenses")
        .collect()
    )
    assert {match.label for match in matches_by_doc[0]} == {"mit"}
    assert 0.8 <= matches_by_doc[0][0].coverage < 1
    assert matches_by_doc[1] == matches_by_doc[2] == matches_by_doc[3] == []
    assert [match.label for match in matches_by_doc[4]] == ["cc-by", "cc-by-nc"]


def test_indexes_template_by_rarest_words_in_corpus(spark):
    corpus_df = documents(spark, enumerate(["use the", "the use of", "of the gadget"]))
    index = build_license_index(
        corpus_df, [LicenseTemplate("own", "the gadget use of zebras")], rare_words=2
    )
    assert index.postings == {"zebras": [(0, 4)], "gadget": [(0, 1)]}


def test_handles_empty_input_and_rejects_single_word_template(spark):
    empty_df = documents(spark, [])
    assert (
        scan_licenses(empty_df, build_license_index(empty_df, NAME_TEMPLATES)).collect()
        == []
    )
    with pytest.raises(ValueError, match="two words"):
        build_license_index(empty_df, [LicenseTemplate("own", "word")])
