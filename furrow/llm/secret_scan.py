"""Secret detection with three base rules and a character-level network for other candidates."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furrow.llm import char_network
from furrow.llm.batches import text_udf
from furrow.llm.findings import FindingFormat, sample_findings
from furrow.llm.learning import Calibration, calibrate, calibration_mask


class SecretPattern(NamedTuple):
    """A regex that reports capture group ``span`` if group ``measured`` has length >= ``least``."""

    regex: str
    least: int = 0
    measured: int = 0
    span: int = 0


BASE_RULES = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        measured=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern("[0-9a-f]{16,}"),
}
# Broad patterns: passwords in URLs, assigned values and long tokens that are not plain words.
CANDIDATE_PATTERNS = {
    "login": SecretPattern(r"://[^\s:/@]+:([^\s/@]+)@", span=1),
    "value": SecretPattern(
        r"""(?:=|:[ "']|(?i:password is )) *["']?([!#-&(-+\--~]{6,})""", span=1
    ),
    "token": SecretPattern(
        r"(?:^|[^\w+/.-])([\w+/.-]*(?:[0-9]|[a-z][A-Z])(?:[\w+/.-]*[\w+/-])?=*)",
        least=12,
        measured=1,
        span=1,
    ),
}

_KEY_PREFIXES = (
    'key = "|"auth": "|AWS_SECRET=|Authorization: Bearer |client_key: |credential=|sig='
)
_PASSWORD_PREFIXES = "password: |pwd=|pass = \"|my password is |DB_PASS=|passphrase: '|Passwort: |secret="
_SETTING_PREFIXES = (
    'name = "|"title": "|path=|Note: |version: |color=|id=|user: |class="|href="|mode='
)
# Formats for credentials (label 1) and similar-looking identifiers and settings (label 0).
SECRET_FORMATS = (
    FindingFormat(
        1,
        f"||||{_KEY_PREFIXES}",
        "ghp_{b36}|sk-{b48}|sk_live_{b24}|AIza{b35}|glpat-{b20}|hf_{b34}",
    ),
    FindingFormat(
        1,
        f"||||{_KEY_PREFIXES}",
        "xoxb-{d11}-{d12}-{b24}|eyJ{b30}.eyJ{b50}.{b43}|ASIA{U16}|SG.{b22}",
    ),
    FindingFormat(1, f"||{_KEY_PREFIXES}", "{b20}|{b32}|{B40}|{B42}==|{b64}"),
    FindingFormat(
        1, _KEY_PREFIXES, "{x32}|{X40}|{U24}|{b14}|{x8}-{x4}-{x4}-{x4}-{x12}"
    ),
    FindingFormat(
        1,
        _PASSWORD_PREFIXES,
        "{w6}{d2}|{u1}{w5}{d3}{p1}|{b10}|{w4}{p1}{w4}{d1}|{b4}{p1}{b6}{p1}",
    ),
    FindingFormat(
        1, "postgres://app:|https://bot:", "{b12}@{w6}|{w6}{d3}@{w4}.net|{x10}@{w7}"
    ),
    FindingFormat(
        0,
        f"||||{_SETTING_PREFIXES}",
        "{w3}{u1}{w5}{u1}{w4}|{u1}{w6}{u1}{w7}{d1}|{w5}_{w6}_v{d1}",
    ),
    FindingFormat(
        0,
        f"||||{_SETTING_PREFIXES}",
        "/{w3}/{w5}{d1}.{d2}/{w6}|{w6}-{d1}.{d2}.{d1}.zip|IMG_{d8}.jpg",
    ),
    FindingFormat(
        0, "|https://|see www.", "{w7}.com/{w4}/20{d2}/{w5}-{w6}|{w4}{d1}.{w7}.org"
    ),
    FindingFormat(
        0, "||id=|request ", "{x8}-{x4}-{x4}-{x4}-{x12}|{u3}-{d4}-{d6}|{u2}{d10}"
    ),
    FindingFormat(
        0, "||on |at: ", "20{d2}-{d2}-{d2}T{d2}|{d16}|{d3}.{d2}.{d3}.{d3}|{d1}.{d12}"
    ),
    FindingFormat(
        0, "|to |mail: ", "{w9}.{d2}@{w4}{d1}.{w7}.com|{w5}.{w6}{d2}@{w6}.org|{w12}{d2}"
    ),
    FindingFormat(
        0,
        _SETTING_PREFIXES,
        "{w6}|{w9}|{u1}{w7}|{w4}-{w5}|#{x6}|{d1}.{d2}.{d2}|{w5}{d2}|{d6}",
    ),
    FindingFormat(
        0,
        f"{_KEY_PREFIXES}|{_PASSWORD_PREFIXES}",
        "********|xxxxxxxxxxxx|<{w4}_{w3}>|$({u3}_{u5})|required",
    ),
    FindingFormat(0, "commit |sha256: |md5 |checksum=", "{x40}|{x64}|{X32}|{x12}"),
    FindingFormat(
        0, "https://user:|ftp://name:", "password@{w6}|****@{w4}.net|$PASS@{w7}"
    ),
)


class SecretModel(NamedTuple):
    weights: char_network.Weights
    calibration: Calibration

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int, float]]]:
        """Return each text's secret spans, sorted by start and then by pattern definition order."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row, kind, (_, start, end) in _matches(texts, BASE_RULES):
            spans_by_row[row].append((kind, start, end, 1.0))
        candidates = list(_matches(texts, CANDIDATE_PATTERNS))
        margins = char_network.predict_margins(
            self.weights, [span for *_, span in candidates]
        )
        scores = self.calibration.probabilities(margins).tolist()
        for (row, kind, (_, start, end)), score in zip(candidates, scores):
            if score >= self.calibration.thresholds[kind]:
                spans_by_row[row].append((kind, start, end, round(score, 3)))
        return [
            _drop_covered_spans(spans) if spans else spans for spans in spans_by_row
        ]


def fit_secret_model(
    findings: DataFrame,
    *,
    recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 500,
) -> SecretModel:
    """Train the network on the candidates overlapping up to ``max_findings`` labelled findings.

    A quarter is held out to calibrate scores and tune each pattern's threshold to the target
    ``recall``. Use ``findings.generate_synthetic_findings`` with ``SECRET_FORMATS`` for initial
    training data. Findings with nulls are ignored. Raises if either class has too few examples.
    """
    sample = sample_findings(findings, max_findings).collect()
    examples = [
        (kind, span, sample[row].label)
        for row, kind, span in _matches(
            pa.array([finding.text for finding in sample], "string"), CANDIDATE_PATTERNS
        )
        if span[1] < sample[row].end and sample[row].start < span[2]
    ]
    kinds, labels = (np.array([example[i] for example in examples]) for i in (0, 2))
    holdout = calibration_mask(labels)
    train_spans, holdout_spans = (
        [examples[i][1] for i in np.flatnonzero(mask)] for mask in (~holdout, holdout)
    )
    weights = char_network.train(train_spans, labels[~holdout], steps)
    margins = char_network.predict_margins(weights, holdout_spans)
    calibration = calibrate(
        margins, labels[holdout], kinds[holdout], list(CANDIDATE_PATTERNS), recall
    )
    return SecretModel(weights, calibration)


def find_secrets(
    docs: DataFrame, model: SecretModel, *, text: str = "text", output: str = "secrets"
) -> DataFrame:
    """Add the secret spans (``kind, start, end, score``) in each full text, without a shuffle.

    Base rule matches are always included with a score of 1; assignment spans include the key name.
    The network scores each candidate, which is included if it meets its threshold and is not
    contained in another span. Null and empty texts have no spans. Duplicate rows get the same ones.
    """
    spans_schema = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn(output, text_udf(model.scan, spans_schema, 2**22)(text))


def _matches(
    texts: pa.Array, patterns: Mapping[str, SecretPattern]
) -> Iterator[tuple[int, str, char_network.Span]]:
    """Yield ``(row, kind, span)`` per match, prefiltering with Arrow's faster regex engine."""
    for kind, pattern in patterns.items():
        compiled = re.compile(pattern.regex, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.regex)
        ).to_pylist():
            text = texts[row].as_py()
            for match in compiled.finditer(text):
                if len(match[pattern.measured]) >= pattern.least:
                    yield row, kind, (text, *match.span(pattern.span))


def _drop_covered_spans(spans: list[tuple]) -> list[tuple]:
    kind_order = [*BASE_RULES, *CANDIDATE_PATTERNS]
    result = []
    max_end = 0
    for kind, start, end, score in sorted(spans, key=lambda span: (span[1], -span[2])):
        if kind in BASE_RULES or end > max_end:
            result.append((kind, start, end, score))
        max_end = max(max_end, end)
    return sorted(result, key=lambda span: (span[1], kind_order.index(span[0])))
