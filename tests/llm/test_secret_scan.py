"""Tests for secret scanning. All keys and passwords are synthetic and grant no access."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import char_network
from furrow.llm.findings import generate_synthetic_findings
from furrow.llm.secret_scan import (
    BASE_RULES,
    SECRET_FORMATS,
    find_secrets,
    fit_secret_model,
)
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents, prose

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = (
    "token API_Key ſecret passwd = : \" ' AKIA ABCDEFG 0123456 abcdef0 x 🙂 -".split()
)
FRAGMENTS += [" "]


def plain_base_spans(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_base_spans_match_reference_regexes(spark, secret_model, rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x" * 200_000,
        prose(rng, 50_000) + " token=" + "a1" * 40_000,
    ]
    found = column(find_secrets(documents(spark, texts), secret_model), "secrets")
    base = [
        [tuple(span[:3]) for span in spans if span.kind in BASE_RULES]
        for spans in found
    ]
    assert base == [plain_base_spans(text or "") for text in texts]
    assert {span[0] for spans in base for span in spans} == set(BASE_RULES)


def test_recall_and_false_positive_rate_on_unseen_findings(plain_docs, secret_model):
    unseen = generate_synthetic_findings(
        plain_docs, SECRET_FORMATS[::-1], count=1500
    ).collect()
    found = secret_model.scan(pa.array([row.text for row in unseen]))
    true_positives = [bool(spans) for row, spans in zip(unseen, found) if row.label]
    extra_kinds = [{span[0] for span in spans} - set(BASE_RULES) for spans in found]
    false_positives = [
        bool(kinds) for row, kinds in zip(unseen, extra_kinds) if not row.label
    ]
    assert np.mean(true_positives) >= 0.96 and np.mean(false_positives) <= 0.04


def test_network_detects_secrets_missed_by_rules_and_ignores_clean_text(
    secret_model, rng
):
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=36))
    secrets = {
        f"ghp_{key}": "use {} here",
        "Tiger42!": "pwd={} now",
        key[:12]: "ftp://me:{}@host",
    }
    texts = [context.format(secret) for secret, context in secrets.items()]
    clean = [
        prose(rng, 2000),
        "see /usr/lib/python3.11/encodings",
        "Licensed as: Version 2.0.",
    ]
    found = secret_model.scan(pa.array(texts + clean))
    extracted = [
        [text[s[1] : s[2]] for s in spans] for text, spans in zip(texts + clean, found)
    ]
    assert extracted == [[secret] for secret in secrets] + [[]] * len(clean)


def test_windows_fully_cover_long_span():
    text = "".join(map(chr, range(0x100, 0x200)))
    windows = char_network.iter_windows([(text, 5, 250)])
    bodies = (
        window[char_network.BEFORE : -char_network.AFTER] for _, window in windows
    )
    assert set("".join(bodies)) == set(text[5:250])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in char_network.init_weights(rng).items()
    }
    symbols = rng.integers(0, 128, (6, 80))
    labels = np.arange(6) % 2

    def compute_loss(name, delta):
        margins, _ = char_network.forward(
            weights | {name: weights[name] + delta}, symbols
        )
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for name, gradient in char_network.compute_gradients(
        weights, symbols, labels
    ).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        central_diff = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert np.sum(gradient * perturbation) == pytest.approx(central_diff, rel=1e-4)


def test_rejects_single_class_training_data(plain_docs):
    with pytest.raises(ValueError, match="each label"):
        fit_secret_model(
            generate_synthetic_findings(plain_docs, SECRET_FORMATS[:1], count=50)
        )
