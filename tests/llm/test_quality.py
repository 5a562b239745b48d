"""Tests for text statistics, threshold-based quality rules and the learned rule ensemble."""

import re
from collections import Counter

import numpy as np
import pytest

from furrow.llm.learning import sigmoid
from furrow.llm.quality_model import FEATURES, fit_quality_model, score_quality
from furrow.llm.quality_rules import Threshold, apply_quality_rules, drop_low_quality
from furrow.llm.text_statistics import COUNTS, STOP_WORDS, statistics
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import create_df


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    freqs = Counter(ngrams)
    repeat_indices = {
        i + j for i, ngram in enumerate(ngrams) if freqs[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
        "n_exclamations": text.count("!"),
        "n_stop_words": sum(word.lower() in STOP_WORDS for word in words),
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_repeat_words": len(repeat_indices),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(
            bool(re.match(r"\s*[-*]\s", line, re.A)) for line in lines
        ),
    }


def generate_low_quality_text(rng, kind):
    words = prose(rng, rng.randrange(20, 150)).split()
    return {
        "many_symbols": " ".join(word + "###" * (len(word) > 3) for word in words),
        "mostly_capitals": " ".join(words).upper(),
        "repeated_passages": " ".join(["the", *words[:6]] * 9),
    }[kind]


def test_counts_match_python_reference(spark, rng):
    parts = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "The\t",
        "É🙂 ",
        "* ",
        "#7! ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(parts[: 1 + n % 12], k=rng.randrange(70)))
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab c d e f a bc d e f",
        prose(rng, 40_000) * 2,
        "x " * 50_000,
    ]
    counts_df = documents(spark, texts).withColumn("counts", statistics("text", COUNTS))
    actual = [row.asDict() for row in column(counts_df, "counts")]
    assert actual == [compute_reference_counts(text or "") for text in texts]


def test_low_quality_texts_fail_expected_rules_and_clean_texts_pass(spark, rng):
    kinds = ["many_symbols", "mostly_capitals", "repeated_passages"]
    at_repeat_limit = "a b c d e " * 2 + " ".join(f"word{i}" for i in range(40))
    good = [at_repeat_limit, *(prose(rng, n_words) for n_words in (10, 99, 5000))]
    bad = [
        None,
        prose(rng, 9),
        at_repeat_limit[:-7],
        *(generate_low_quality_text(rng, kind) for kind in kinds),
    ]
    docs = documents(spark, good + bad)
    failed_rules = [[name] for name in ("too_short", "repeated_passages", *kinds)]
    expected = [[]] * len(good) + [["too_short", "odd_word_length"], *failed_rules]
    assert column(apply_quality_rules(docs), "rules.failed") == expected
    assert column(drop_low_quality(docs), "text") == good


def test_custom_thresholds(spark):
    docs = documents(spark, ["ja ja", "ja nee nee", "nee"])
    thresholds = [Threshold("unwilling", "stop_word_share", low=0.5, from_words=2)]
    assert column(drop_low_quality(docs, thresholds, stop_words=["ja"]), "text") == [
        "ja ja",
        "nee",
    ]
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="no such statistics"):
        drop_low_quality(docs, [Threshold("odd", "n_sonnets", low=1)])


def test_sparse_ensemble_generalizes_and_scores_match_rule_weights(spark, rng):
    kinds = [None] * 4 + ["many_symbols", "mostly_capitals", "repeated_passages"]
    sampled = rng.choices(kinds, k=600)
    texts = [
        (
            generate_low_quality_text(rng, kind)
            if kind
            else prose(rng, rng.randrange(20, 150))
        )
        for kind in sampled
    ]
    true_labels = [int(kind is None) for kind in sampled]
    noisy = [(i, label ^ (i % 50 == 0)) for i, label in enumerate(true_labels[:400])]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    labels = create_df(
        spark, "doc_id bigint, quality int", [*noisy, (None, 0), (400, None), (600, 0)]
    )
    model = fit_quality_model(docs, labels, penalty=0.01)
    assert 1 <= len(model.rules) <= 15

    scored_df = score_quality(docs, model).withColumn(
        "values", statistics("text", FEATURES)
    )
    scores = np.array(column(scored_df, "quality_score"))
    assert np.mean((scores[400:600] >= 0.5) == true_labels[400:]) >= 0.97
    features = dict(zip(FEATURES, np.array(column(scored_df, "values")).T))
    margins = model.intercept + sum(
        rule.weight * rule.applies(features) for rule in model.rules
    )
    assert scores == pytest.approx(sigmoid(margins))


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, ["one", "two words", None])
    model = fit_quality_model(
        docs, create_df(spark, "doc_id bigint, quality int", labels)
    )
    scores = column(score_quality(docs, model), "quality_score")
    assert scores == pytest.approx([score] * 3, abs=1e-3)
