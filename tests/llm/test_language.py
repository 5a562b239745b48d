"""Tests for language identification using three synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm.language import (
    Phrases,
    estimate_shares,
    fit_language_model,
    identify_languages,
)
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import create_df

LANGUAGES = {
    "north": "ka sk ri ud en ol".split(),
    "south": "la mi en ño ta ri".split(),
    "east": "山 川 田 ра ни".split(),
}
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    langs = ["north"] * 60 + ["south", "east"] * 4
    rows = [(lang, prose(rng, 100, LANGUAGES[lang])) for lang in langs]
    edge_case_rows = [(None, "qqq"), ("mute", "123"), ("mute", None), rows[0]]
    return fit_language_model(
        create_df(spark, SCHEMA, rows + edge_case_rows).coalesce(2)
    )


def test_identifies_unseen_monolingual_texts(spark, model, rng):
    langs = rng.choices(list(LANGUAGES), k=200)
    texts = [
        prose(rng, rng.choice([3, 20, 2000]), LANGUAGES[lang]).upper() for lang in langs
    ]
    preds = column(identify_languages(documents(spark, texts), model), "language")
    assert model.languages == sorted(LANGUAGES)
    assert [[tuple(part) for part in p.mixture] for p in preds] == [
        [(lang, 1.0)] for lang in langs
    ]
    assert all(p.lang == lang and 0.9 < p.score <= 1 for p, lang in zip(preds, langs))


def test_mixture_proportions_are_estimated_from_full_text(model, rng):
    text = f"{prose(rng, 30_000, LANGUAGES['north'])} {prose(rng, 70_000, LANGUAGES['south'])}"
    ((lang, score, mixture),) = model.identify(pa.array([text]), penalty=15)
    assert lang == "south" and score == pytest.approx(0.7, abs=0.01)
    assert dict(mixture) == pytest.approx({"south": 0.7, "north": 0.3}, abs=0.01)


def test_penalty_controls_detection_of_secondary_language(model, rng):
    text = pa.array(
        [f"{prose(rng, 4, LANGUAGES['east'])} {prose(rng, 200, LANGUAGES['north'])}"]
    )
    detected = [
        [lang for lang, _ in model.identify(text, penalty)[0][2]] for penalty in (15, 0)
    ]
    assert detected == [["north"], ["north", "east"]]


def test_only_texts_without_letters_are_undetermined_regardless_of_batching(model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ½", "ω", "ka la"]
    batch_preds = model.identify(pa.array(texts), 15)
    assert batch_preds == [
        model.identify(pa.array([text], "string"), 15)[0] for text in texts
    ]
    for text, (lang, score, _) in zip(texts, batch_preds):
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )


def test_estimated_shares_maximize_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 60)) ** [[4], [8]]
    phrases = Phrases(likelihoods, np.ones(60), np.array([60]))
    shares, (log_likelihood,) = estimate_shares(phrases, np.ones((2, 1), bool))
    grid = {p: np.log([p, 1 - p] @ likelihoods).sum() for p in np.linspace(0, 1, 999)}
    assert shares[0, 0] == pytest.approx(max(grid, key=grid.get), abs=0.01)
    assert log_likelihood == pytest.approx(max(grid.values()), abs=0.01)


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, SCHEMA, []))
    assert column(
        identify_languages(documents(spark, ["word"]), empty_model), "language.lang"
    ) == ["und"]
