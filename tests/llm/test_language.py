import random

import numpy as np
import pytest

from starloom.llm.byte_gru import PAD, ByteGru
from starloom.llm.language import fit_language_model, identify_languages
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df

# Three synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {"aa": "kat lom pir", "bb": "tak mol rip", "cc": "ña çe öü"}
LABELLED_SCHEMA = "text string, lang string"


def generate_examples(seed, counts):
    rng = random.Random(seed)
    return [
        (generate_text(rng, 25, SYLLABLES[lang]), lang)
        for lang, count in zip(SYLLABLES, counts)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "bb"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        make_df(
            spark, LABELLED_SCHEMA, generate_examples(1, (400, 40, 5)) + invalid_rows
        ),
        max_windows=150,
        steps=120,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru.random(3, 4, rng, np.float64)
    windows = rng.integers(5, size=(7, 4))
    labels = np.array([0, 2, 1, 2])
    windows[4:, 1] = PAD
    for weights, gradient in zip(
        network.weights, network.loss_and_gradients(windows, labels)[1]
    ):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        weights += perturbation
        loss_plus = network.loss_and_gradients(windows, labels)[0]
        weights -= 2 * perturbation
        loss_minus = network.loss_and_gradients(windows, labels)[0]
        assert loss_plus - loss_minus == pytest.approx(
            2 * (gradient * perturbation).sum(), 1e-4
        )
        weights += perturbation


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru.random(2, 4, np.random.default_rng(2))

    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3, PAD, PAD) == pytest.approx(
        predict_middle(1, 2, 3), abs=1e-6
    )


def test_classifies_held_out_texts_including_rare_language(spark, model):
    rows = identify_languages(
        make_df(spark, LABELLED_SCHEMA, generate_examples(2, (30, 30, 30))), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 50_000, SYLLABLES['aa'])} {generate_text(rng, 100_000, SYLLABLES['bb'])}"
    [row] = (
        identify_languages(documents(spark, [(1, text)]), model)
        .select("lang_pred", "lang_share")
        .collect()
    )
    assert row == ("bb", pytest.approx(2 / 3, abs=0.03))


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = identify_languages(
        documents(spark, EDGE_CASE_ROWS, ["Score", "lang_pred"]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", row.score > 0, row["_fields"]) == (
            has_letter,
            has_letter,
            "extra",
        )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    row = identify_languages(documents(spark, [(1, "kat")]), untrained_model).first()
    assert (row.lang_pred, row.score) == ("und", 0)
