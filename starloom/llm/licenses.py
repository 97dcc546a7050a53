"""Licence detection with a positional inverted index of rare words, using only built-in DataFrame functions.

Each template is indexed by its words with the highest inverse document frequency (IDF). Wherever
one of these occurs in a document, its postings vote for template start positions. Positions with
at least two votes are then verified against the template's key phrases and wording.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    pmod,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.llm.frames import (
    PLAIN_WORD_PATTERN,
    constant_array,
    find_all,
    index_range,
    let,
    or_empty,
    expand_struct,
)
from starloom.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

# The only non-ASCII character that lower-cases to an ASCII letter. It must not match the letter K.
_KELVIN_SIGN = "\N{KELVIN SIGN}"


def _tokenize_text(text_col: str) -> Column:
    return find_all(
        lower(replace(or_empty(text_col), lit(_KELVIN_SIGN), lit("\ufffd"))),
        PLAIN_WORD_PATTERN,
    )


def _tokenize_template(text: str) -> list[str]:
    return re.findall(PLAIN_WORD_PATTERN, text.lower())


@dataclass(frozen=True)
class LicenseIndex:
    """Templates, the IDF of their words, and the (template index, position) postings of each rare word."""

    templates: tuple[LicenseTemplate, ...]
    idf: Mapping[str, float]
    postings: Mapping[str, Sequence[tuple[int, int]]]


def build_license_index(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    text_col: str = "text",
    rare_words: int = 6,
) -> LicenseIndex:
    """Index each template by the ``rare_words`` words with the lowest document frequency in the corpus.

    Only one count per template word is collected to the driver, regardless of corpus size.
    """
    tokenized_templates = [_tokenize_template(template.text) for template in templates]
    if not tokenized_templates or min(map(len, tokenized_templates)) < 2:
        raise ValueError("an index needs templates, each of at least two words")
    vocabulary = sorted({word for words in tokenized_templates for word in words})
    # Append one null per document so that the same pass also counts the documents.
    matched_words = array_append(
        array_intersect(_tokenize_text(text_col), constant_array(vocabulary, "string")),
        lit(None),
    )
    doc_freqs = dict(
        documents.select(explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    idf = {
        word: 1 + math.log((1 + doc_freqs.get(None, 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }
    postings = defaultdict(list)
    for template_idx, words in enumerate(tokenized_templates):
        rarest_first = sorted(
            (-idf[word], position) for position, word in enumerate(words)
        )
        for _, position in rarest_first[: max(2, rare_words)]:
            postings[words[position]].append((template_idx, position))
    return LicenseIndex(tuple(templates), idf, dict(postings))


def _candidate_starts(words: Column, index: LicenseIndex) -> Column:
    """Return starts with at least two votes, in text order, encoded as ``start * n_templates + template_idx``."""
    n_templates = len(index.templates)
    offsets = [
        [template_idx - position * n_templates for template_idx, position in postings]
        for postings in index.postings.values()
    ]
    offsets_by_word = map_from_arrays(
        constant_array(index.postings, "string"),
        array(*(constant_array(word_offsets, "bigint") for word_offsets in offsets)),
    )

    def get_votes(position: Column) -> Column:
        return transform(
            offsets_by_word[words[position]],
            lambda offset: position.cast("bigint") * n_templates + offset,
        )

    rare_word_positions = F.filter(
        index_range(size(words)), lambda i: words[i].isin(*index.postings)
    )
    return let(
        sort_array(flatten(transform(rare_word_positions, get_votes))),
        lambda sorted_votes: array_distinct(
            F.filter(sorted_votes, lambda vote, i: vote == get(sorted_votes, i + 1))
        ),
    )


def _template_struct(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    words = _tokenize_template(template.text)
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    phrases = [
        f" {' '.join(_tokenize_template(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]
    return struct(
        lit(template.label).alias("label"),
        lit(len(words)).alias("length"),
        # Allow inserted words in a licence notice, but not in a licence name.
        lit(len(words) // 4 if template.key_phrases else 0).alias("slack"),
        constant_array(phrases, "string").alias("phrases"),
        constant_array(distinct_words, "string").alias("words"),
        constant_array(
            (idf[word] / total_idf for word in distinct_words), "double"
        ).alias("shares"),
    )


def _score_candidate(words: Column, candidate: Column, index: LicenseIndex) -> Column:
    """Build the match struct for a candidate start. Its coverage is null if any key phrase is missing."""
    n_templates = len(index.templates)
    template_idx = pmod(candidate, lit(n_templates)).cast("int")
    start = floor(candidate / n_templates).cast("int")

    def compute_coverage(template: Column, window_words: Column) -> Column:
        passage = concat(lit(" "), array_join(window_words, " "), lit(" "))
        matched_weights = F.filter(
            template["shares"],
            lambda _, i: array_contains(window_words, template["words"][i]),
        )
        total_weight = F.round(
            aggregate(matched_weights, lit(0.0), lambda acc, weight: acc + weight), 6
        )
        return when(
            forall(template["phrases"], lambda phrase: passage.contains(phrase)),
            total_weight,
        )

    def build_match(template: Column) -> Column:
        window_start = greatest(start - template["slack"], lit(0))
        window_words = F.slice(
            words,
            window_start + 1,
            start + template["length"] + template["slack"] - window_start,
        )
        return struct(
            template_idx.alias("template"),
            template["label"].alias("label"),
            greatest(start, lit(0)).cast("bigint").alias("first_word"),
            let(
                window_words,
                lambda bound_words: compute_coverage(template, bound_words),
            ).alias("coverage"),
        )

    return let(
        array(*(_template_struct(template, index.idf) for template in index.templates))[
            template_idx
        ],
        build_match,
    )


def scan_licenses(
    documents: DataFrame,
    index: LicenseIndex,
    text_col: str = "text",
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (all matches in the full text) without a shuffle.

    Each match has a ``template`` index, ``label``, zero-based ``first_word`` and ``coverage``, the
    IDF-weighted fraction of the template's words found at that position. A match must contain all
    key phrases and reach ``min_coverage``. Case and ASCII punctuation are ignored. Matches are ordered
    by position, then template index, and may overlap. A null text is treated as empty and has no matches.

    All rows and other columns are preserved; existing columns with these two names are replaced.
    """

    def find_matches(words: Column) -> Column:
        scored_candidates = transform(
            _candidate_starts(words, index),
            lambda candidate: _score_candidate(words, candidate, index),
        )
        matches = F.filter(
            scored_candidates, lambda match: match["coverage"] >= min_coverage
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("licenses")
        )

    return expand_struct(documents, let(_tokenize_text(text_col), find_matches))
