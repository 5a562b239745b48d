"""Model fixtures shared across test modules."""

import random

import pytest

from furrow.llm.findings import generate_synthetic_findings
from furrow.llm.piece_vocabulary import load_vocabulary
from furrow.llm.pii import PII_FORMATS, fit_pii_model
from furrow.llm.secret_scan import SECRET_FORMATS, fit_secret_model
from tests.llm.texts import documents, prose


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def plain_docs(spark):
    return documents(spark, [prose(random.Random(seed), 30) for seed in range(100)])


@pytest.fixture(scope="session")
def pii_model(plain_docs):
    return fit_pii_model(generate_synthetic_findings(plain_docs, PII_FORMATS))


@pytest.fixture(scope="session")
def secret_model(plain_docs):
    return fit_secret_model(generate_synthetic_findings(plain_docs, SECRET_FORMATS))


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
