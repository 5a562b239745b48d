"""Finding and redacting personal data with boosted trees, from built-in functions only.

Four base rules find what is certain. Loose generators then propose overlapping candidates, boosted
trees score each by its format and its context, and calibrated thresholds choose the further spans.
The trees are a literal of the plan, so all of this is one projection, without Python or a shuffle.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    exp,
    explode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_element_at,
    upper,
    when,
)

from furrow.llm.expressions import (
    nested_literal,
    count_characters,
    let,
    luhn_sum,
    record,
)
from furrow.llm.findings import FindingFormat, sample_findings
from furrow.llm.learning import (
    Calibration,
    Tree,
    fit_boosted_trees,
    calibrate,
    calibration_mask,
)
from furrow.llm.spans import find_matches, replace_spans, drop_covered_spans

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
BASE_RULES = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# If two patterns match the same span, the first determines its kind. The strict patterns for a
# kind catch numbers that the broader ones would merge with adjacent numbers.
CANDIDATE_PATTERNS = (
    (
        "mailbox",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| ?[\[(]at[\])] ?)"
        r"[\p{L}\p{N}-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\p{N}-]++)*+",
    ),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    ("device", r"[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}){2,}+"),
    ("birthdate", r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("nationalid", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
    (
        "account",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{8,}+|(?:[ -][0-9]{4}){3}(?![0-9]))",
    ),
    ("account", r"[0-9](?:[ .-]?[0-9]){11,}+"),
    (
        "telephone",
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    ),
    ("telephone", r"[+(0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
)
CANDIDATE_KINDS = tuple(dict(CANDIDATE_PATTERNS))
# Every base rule and candidate pattern requires one of these, so other texts are scanned only once.
CANDIDATE_PREFILTER = r"[0-9@:(\[](?:(?<=[0-9@])|(?<=:)[A-Fa-f]|at)"

CHARACTER_CLASSES = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    r"[()\[\]]",
    r"\+",
)
CUES_BEFORE = (
    r"(?i)\b(call|phone|tel|tél|telefon|teléfono|fax|mobile|whatsapp)\b",
    r"(?i)\b(card|visa|amex|paid|account|iban|konto|compte|tarjeta)\b",
    r"(?i)\b(ssn|social security|tax id|passport|insurance)\b",
    r"(?i)\b(born|birth|birthday|dob|geboren|naissance|nacimiento)\b",
    r"(?i)\b(order|invoice|tracking|isbn|serial|timestamp|ref|sku|doi|version|build|total)\b",
    r"[$€£#]$",
    r"[\p{L}\p{N}_]$",
    r"[0-9][.,:/-]$",
    r"[0-9] $",
)
CUES_AFTER = (r"^[\p{L}\p{N}_]", r"^[.,:/-][0-9]", r"^ \+?[0-9]")

_PHONE_PREFIXES = "call |phone: |Tel. |fax |mobile |Telefon "
_REFERENCE_PREFIXES = (
    "order |invoice no. |tracking |ISBN |serial |timestamp |ref #|SKU |build |total: $"
)
_DATE_TEMPLATES = "{d2}/{d2}/19{d2}|{d2}.{d2}.20{d2}|19{d2}-{d2}-{d2}|20{d2}-{d2}-{d2}|{d1}/{d2}/19{d2}"
_CARD_TEMPLATES = "{d16}|{d15}|{d4} {d4} {d4} {d4}|{d4}-{d4}-{d4}-{d4}|{d4}.{d4}.{d4}.{d4}|{d4} {d6} {d5}"
# Formats for PII (label 1) and similar-looking hard negatives (label 0). A number that fails the
# Luhn check counts as a mistyped card only after a context keyword or next to other numbers.
PII_FORMATS = (
    FindingFormat(1, "", _CARD_TEMPLATES, luhn=True),
    FindingFormat(0, "", _CARD_TEMPLATES, luhn=False),
    FindingFormat(1, "card |Visa: |paid with |Amex |account no. ", _CARD_TEMPLATES),
    FindingFormat(1, "12/27 |4021 ", "{d16}|{d15}"),
    FindingFormat(1, "", "{d16} {d2}|{d16} +{d1}|{d16} {d16}"),
    FindingFormat(
        1,
        f"||||{_PHONE_PREFIXES}",
        "({d3}) {d3}-{d4}|{d3}-{d3}-{d4}|{d3}.{d3}.{d4}|1-{d3}-{d3}-{d4}",
    ),
    FindingFormat(
        1,
        f"||{_PHONE_PREFIXES}",
        "0{d1} {d2} {d2} {d2} {d2}|0{d2} {d4} {d4}|0{d3}/{d7}|+{d2} {d6}",
    ),
    FindingFormat(
        1,
        f"||||{_PHONE_PREFIXES}",
        "+{d1} ({d3}) {d3}-{d4}|+{d1} {d3}-{d3}-{d4}|+{d2} {d3} {d7}",
    ),
    FindingFormat(1, _PHONE_PREFIXES, "{d10}|{d3}-{d4}|{d3} {d3} {d3}|0{d10}|{d8}"),
    FindingFormat(1, "||SSN |social security no. ", "{d3}-{d2}-{d4}"),
    FindingFormat(1, "SSN: |tax id |passport |account ", "{d9}|{d3} {d2} {d4}"),
    FindingFormat(
        1,
        "|IBAN ",
        "{u2}{d20}|{u2}{d2} {d4} {d4} {d4} {d4} {d2}|{u2}{d2} {u4} {d4} {d4} {d4}",
    ),
    FindingFormat(
        1, "born |born on |date of birth: |DOB |geboren am ", _DATE_TEMPLATES
    ),
    FindingFormat(
        1, "|from ", "{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}|{x4}:{x3}::{x4}:{x3}:{x4}"
    ),
    FindingFormat(
        1, "|MAC ", "{x2}:{x2}:{x2}:{x2}:{x2}:{x2}|{X2}:{X2}:{X2}:{X2}:{X2}:{X2}"
    ),
    FindingFormat(
        1, "|mail ", "{w6} [at] {w7} [dot] org|{w4}.{w5}(at){w6}.com|{w3}é@{w3}ü{w3}.de"
    ),
    FindingFormat(
        0,
        _REFERENCE_PREFIXES,
        "{d16}|{d15}|{d12}|{d10}|{d9}|{d4}-{d4}-{d4}-{d4}|{d3}-{d3}-{d4}",
    ),
    FindingFormat(
        0,
        f"|{_REFERENCE_PREFIXES}",
        "978-{d1}-{d2}-{d6}-{d1}|{d3}-{d7}-{d7}|{u2}{d2}{U8}|{u2}{d10}",
    ),
    FindingFormat(
        0,
        "|about |€",
        "{d7}|{d8}|{d9}|{d10}|1{d12}|{d22}|{d40}|{d1} {d3} {d3}|{d2}.{d3}.{d3}",
    ),
    FindingFormat(
        0, "|= |(", "{d1}.{d7}|{d2}.{d14}|0.{d16}|{d6}.{d2}|{d2}.{d1}.{d5}.{d3}"
    ),
    FindingFormat(
        0,
        "|pages |(",
        "19{d2}-20{d2}|{d3}-{d4}|{d2} {d2} {d2} {d2}|{d1} {d2} {d3} {d2} {d3}",
    ),
    FindingFormat(0, "|on |published |since |updated: ", _DATE_TEMPLATES),
    FindingFormat(
        0, "|at ", "{d2}:{d2}:{d2}|{d1}:{d2}:{d2}|20{d2}-{d2}-{d2} {d2}:{d2}:{d2}"
    ),
    FindingFormat(0, "|install ", "{w6}@latest|{w5}@{d1}x|{w4}@{d2}|{w4}@{w9}"),
    FindingFormat(
        0,
        "|commit |key=",
        "{x40}|{x9}f{d8}a{x9}|{d10}e{x7}|{x5}c{d13}|{X32}|{u4}{d7}{u9}",
    ),
)


class PiiModel(NamedTuple):
    trees: list[Tree]
    calibration: Calibration


def fit_pii_model(
    findings: DataFrame, *, recall: float = 0.98, max_findings: int = 20_000
) -> PiiModel:
    """Fit boosted trees on the candidates overlapping up to ``max_findings`` labelled findings.

    A quarter is held out to calibrate scores and tune each kind's threshold to the target
    ``recall``. Use ``findings.generate_synthetic_findings`` with ``PII_FORMATS`` for initial
    training data. Findings with nulls are ignored. Raises if either class has too few examples.
    """
    sample_df = sample_findings(findings, max_findings)
    candidates_df = sample_df.select(
        "*", explode(find_matches(col("text"), CANDIDATE_PATTERNS)).alias("candidate")
    )
    overlap = least("end", "candidate.end") - greatest("start", "candidate.start")
    # Exclude fragments of a positive finding, since their label is ambiguous.
    overlapping_df = candidates_df.where(
        overlap > 0.8 * col("label") * (col("end") - col("start"))
    )
    columns = [
        "order",
        "candidate.kind",
        _extract_features(col("candidate")).alias("features"),
        "label",
    ]
    examples = sorted(overlapping_df.select(*columns).collect())
    kinds, features, labels = (
        np.array([row[i] for row in examples]) for i in (1, 2, 3)
    )
    holdout = calibration_mask(labels)
    trees = fit_boosted_trees(
        features[~holdout],
        labels[~holdout],
        count=60,
        depth=5,
        rate=0.4,
        feature_share=0.8,
    )
    margins = sum(tree.predict(features[holdout]) for tree in trees)
    return PiiModel(
        trees,
        calibrate(margins, labels[holdout], kinds[holdout], CANDIDATE_KINDS, recall),
    )


def pii_spans(text: Column | str, model: PiiModel) -> Column:
    """Return the PII spans (``kind, start, end, score``) in the full text, sorted by start.

    Base rule matches are always included with a score of 1. A candidate is included if it meets
    its threshold and is not contained in another span. Null text yields an empty array.
    """
    text = col(text) if isinstance(text, str) else text
    thresholds = nested_literal(model.calibration.thresholds, "map<string, double>")

    def to_sortable_span(match: Column, rank_offset: int, score: Column) -> Column:
        span = record(
            kind=match["kind"], start=match["start"], end=match["end"], score=score
        )
        sort_key = array(match["start"], -match["end"], rank_offset + match["rank"])
        return record(order=sort_key, span=span)

    base_matches = F.filter(find_matches(text, BASE_RULES.items()), _passes_base_rule)
    scored_candidates = transform(
        find_matches(text, CANDIDATE_PATTERNS),
        lambda match: to_sortable_span(
            match,
            len(BASE_RULES),
            _predict_probability(_extract_features(match), model),
        ),
    )
    accepted = concat(
        transform(base_matches, lambda match: to_sortable_span(match, 0, lit(1.0))),
        F.filter(
            scored_candidates,
            lambda x: x["span"]["score"] >= thresholds[x["span"]["kind"]],
        ),
    )
    spans = drop_covered_spans(
        sort_array(accepted)["span"], lambda span: span["kind"].isin(*BASE_RULES)
    )
    return when(text.rlike(CANDIDATE_PREFILTER), spans).otherwise(array())


def find_pii(
    docs: DataFrame, model: PiiModel, *, text: str = "text", output: str = "pii"
) -> DataFrame:
    """Add a column with each document's ``pii_spans``. Duplicate rows get identical spans."""
    return docs.withColumn(output, pii_spans(text, model))


def redact_pii(docs: DataFrame, model: PiiModel, *, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Texts without PII, including null and empty ones, pass through unchanged, except that
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    def redact(valid_text: Column) -> Column:
        return replace_spans(
            valid_text, pii_spans(valid_text, model), build_placeholder
        )

    return docs.withColumn(text, let(make_valid_utf8(text), redact))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match["value"], "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Check that the number has 13 to 19 digits and a valid Luhn checksum."""
    return when(length(digits).between(13, 19), luhn_sum(digits) % 10 == 0).otherwise(
        False
    )


def _passes_base_rule(match: Column) -> Column:
    octets = split(match["value"], r"\.")
    octets_in_range = forall(
        octets, lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$")
    )
    return (
        when(match["kind"] == "ip", octets_in_range)
        .when(match["kind"] == "card", _is_card_number(_extract_digits(match)))
        .when(match["kind"] == "phone", length(_extract_digits(match)).between(9, 15))
        .otherwise(True)
    )


def _extract_features(match: Column) -> Column:
    """Build a feature vector from a candidate's format and surrounding context."""
    value = match["value"]

    def build_vector(group_lengths: Column) -> Column:
        format_features = [
            match["rank"],
            length(value),
            size(group_lengths),
            array_max(group_lengths),
            get(group_lengths, 0),
            get(group_lengths, 1),
            try_element_at(group_lengths, lit(-1)),
            value.startswith("0"),
            _is_card_number(_extract_digits(match)),
        ]
        char_counts = [
            count_characters(value, char_class) for char_class in CHARACTER_CLASSES
        ]
        left_context = [match["before"].rlike(cue) for cue in CUES_BEFORE]
        right_context = [match["after"].rlike(cue) for cue in CUES_AFTER]
        features = (*format_features, *char_counts, *left_context, *right_context)
        return array(
            *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
        )

    digit_groups = regexp_extract_all(value, lit("[0-9]+"), 0)
    return let(transform(digit_groups, length), build_vector)


def _predict_probability(features: Column, model: PiiModel) -> Column:
    """Sum the tree predictions and convert the margin to a calibrated probability."""
    trees = nested_literal(
        [tree._asdict() for tree in model.trees],
        "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>",
    )
    n_internal_nodes = len(model.trees[0].cuts)
    levels = sequence(lit(1), lit(n_internal_nodes.bit_length()))

    def predict_margin(vector: Column) -> Column:
        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (vector[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            return tree["leaves"][
                aggregate(levels, lit(0), select_child) - n_internal_nodes
            ]

        return aggregate(trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree))

    logit = model.calibration.intercept + model.calibration.slope * let(
        features, predict_margin
    )
    return 1 / (1 + exp(-logit))
