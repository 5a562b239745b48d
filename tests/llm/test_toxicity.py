"""Tests for the clause grammar and supervised toxicity model. All insults and threats are synthetic."""

import pytest

from furrow.llm import toxicity_grammar as grammar
from furrow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    column,
    documents,
    apply_random_edits,
    prose,
)
from tests.support import create_df

TOXIC = [
    "You are an idiot.",
    "You’re such a stupid moron",
    "I will kill you",
    "Kill yourself!",
    "It is not raining. You idiot!",
    'He said "hello". You are scum',
    "Nice weather.\nDu bist ein Trottel",
]
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you",
    "She said you are an idiot",
    'The note read "Go away. You moron", which was rude.',
    "We will kill the process",
    "Smoking can kill you",
    "The idiotype of an antibody is a closer skill",
]


def test_flags_toxic_clauses_but_not_keywords_alone(spark):
    texts = TOXIC + HARMLESS + EDGE_CASE_TEXTS
    scores = column(score_toxicity(documents(spark, texts)), "toxicity")
    assert [text for text, score in zip(texts, scores) if score >= 0.3] == TOXIC
    assert len(set(scores[-len(EDGE_CASE_TEXTS) :])) == 1 and 0 < scores[-1] < 0.05


def test_composed_grammar_matches_applying_transducers_sequentially(rng):
    transducers = [build() for build in grammar.CASCADE]
    composed = grammar.build_clause_grammar()
    for _ in range(2000):
        clause = [(rng.randrange(9), rng.random()) for _ in range(rng.randrange(12))]
        tokens, final_weight = clause, 1.0
        for transducer in transducers:
            state, output_tokens = 0, []
            for symbol, strength in tokens:
                state, output, weight = transducer.arcs[state][symbol]
                output_tokens.append((output, strength * weight))
            tokens, final_weight = (
                output_tokens,
                final_weight * transducer.final_weights[state],
            )
        match_score = sum(
            strength for symbol, strength in tokens if symbol in grammar.MATCHES
        )
        assert composed.score(clause) == pytest.approx(match_score * final_weight)


def test_learns_abusive_stems_and_detects_them_in_unseen_texts(spark, rng):
    def generate_toxic_text():
        return " ".join(
            f"{prose(rng, 5)} grox{rng.choice(SYLLABLES)}" for _ in range(4)
        )

    true_labels = [int(i % 7 == 0) for i in range(400)]
    texts = [
        prose(rng, rng.randrange(10, 200)) + (" " + generate_toxic_text()) * is_toxic
        for is_toxic in true_labels
    ]
    labels = [*enumerate(true_labels[:200]), (0, 1), (None, 1), (201, None), (9999, 1)]
    docs = documents(spark, [*texts, None, prose(rng, 50_000)])
    model = fit_toxicity_model(
        docs, create_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert list(model.stems) == ["grox"]
    scores = column(score_toxicity(docs, model), "toxicity")
    assert [int(score >= 0.3) for score in scores] == [*true_labels, 0, 0]


def test_does_not_learn_benign_stems_from_toxic_near_duplicates(spark, rng):
    def generate_toxic_text():
        return " ".join(
            f"{prose(rng, 20)} grox{rng.choice(SYLLABLES)}" for _ in range(4)
        )

    spam = generate_toxic_text()
    toxic_texts = [generate_toxic_text() for _ in range(30)] + [
        apply_random_edits(rng, spam, 2) for _ in range(60)
    ]
    texts = toxic_texts + [prose(rng, 100) for _ in range(300)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels_df = create_df(spark, "doc_id bigint, toxic int", labels)
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert list(model.stems) == ["grox"] and min(model.weights) >= 0


def test_duplicate_lines_are_scored_once(spark):
    duplicate_lines = "What vile weather\n" * 8
    distinct_lines = "".join(f"What vile weather on day {day}\n" for day in range(8))
    duplicate_score, distinct_score = column(
        score_toxicity(documents(spark, [duplicate_lines, distinct_lines])), "toxicity"
    )
    assert duplicate_score < 0.3 < distinct_score


def test_detects_toxicity_at_end_of_long_text(spark, rng):
    text = prose(rng, 100_000)
    docs = documents(spark, [text, f"{text}. You idiot"])
    clean_score, toxic_score = column(score_toxicity(docs), "toxicity")
    assert toxic_score > 0.3 > clean_score


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_returns_default_model_when_a_class_is_missing(spark, labels):
    labels_df = create_df(spark, "doc_id bigint, toxic int", labels)
    assert (
        fit_toxicity_model(documents(spark, ["some text"]), labels_df)
        == ToxicityModel()
    )
