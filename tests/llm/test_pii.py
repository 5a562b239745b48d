"""Finding and redacting personal data. Every address and number here is made up for the tests."""

import re
from itertools import product
from statistics import mean

from furrow.llm.findings import FindingFormat, generate_synthetic_findings
from furrow.llm.pii import BASE_RULES, PII_FORMATS, find_pii, redact_pii
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents, prose

BOM = "\N{BYTE ORDER MARK}"
FRAGMENTS = (
    "a.b @ @x.org . .1 .25 .256 .007 + +1 ( ) - 4111 1111 42 0 🙂 é _ %".split() + [" "]
)


def passes_luhn(digits):
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def plain_base_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark, pii_model, rng):
    weights = [6 if re.fullmatch(r"\.?\d+", fragment) else 1 for fragment in FRAGMENTS]
    texts = ["".join(rng.choices(FRAGMENTS, weights, k=60)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000000000001.2.3.4"]
    found = column(find_pii(documents(spark, texts), pii_model), "pii")
    base = [
        sorted(tuple(span[:3]) for span in spans if span.kind in BASE_RULES)
        for spans in found
    ]
    assert base == [sorted(plain_base_spans(text or "")) for text in texts]
    assert {span[0] for spans in base for span in spans} == set(BASE_RULES)


def test_recall_and_false_positive_rate_on_unseen_findings(plain_docs, pii_model):
    unseen = find_pii(
        generate_synthetic_findings(plain_docs, PII_FORMATS[::-1], count=1500),
        pii_model,
    ).collect()
    extra_kinds = [
        {span.kind for span in row.pii} - set(BASE_RULES)
        for row in unseen
        if not row.label
    ]
    assert mean(bool(row.pii) for row in unseen if row.label) >= 0.96
    assert mean(map(bool, extra_kinds)) <= 0.04


def test_redaction_depends_on_format_and_context(spark, pii_model, rng):
    long_text = prose(rng, 50_000)
    redactions = {
        f"{BOM}🙂 ann@farm.example,{BOM}or 10.0.0.1": f"{BOM}🙂 [EMAIL],{BOM}or [IP]",
        "+1 (555) 555-0100 and 4111 1111 1111 1111": "[PHONE] and [CARD]",
        "write to me@10.0.0.1 today": "write to [EMAIL] today",
        "or (555) 555-0100 instead": "or [TELEPHONE] instead",
        "born on 04/07/1985 in town": "born on [BIRTHDATE] in town",
        "card 4111111111111112 was mistyped": "card [ACCOUNT] was mistyped",
        "ask ann [at] farm [dot] example": "ask [MAILBOX]",
        long_text + " a@b.example" * 3000: long_text + " [EMAIL]" * 3000,
    }
    clean_texts = [
        *EDGE_CASE_TEXTS[:-1],
        "published 04/07/1985",
        "order 4111111111111112",
        "v2.0.",
        long_text,
    ]
    docs = documents(spark, [*redactions, *clean_texts])
    assert column(redact_pii(docs, pii_model), "text") == [
        *redactions.values(),
        *clean_texts,
    ]


def test_adjacent_numbers_are_fully_redacted(spark, pii_model):
    numbers = [
        "+1 (555) 555-0100",
        "4111111111111111",
        "4111111111111112",
        "192.0.2.44",
    ]
    texts = [
        f"here {first} {second} there" for first, second in product(numbers, repeat=2)
    ]
    for text in column(redact_pii(documents(spark, texts), pii_model), "text"):
        assert re.fullmatch(r"here( \[[A-Z]+\]){1,2} there", text)


def test_luhn_validity_of_synthetic_numbers_matches_format(plain_docs):
    formats = [
        FindingFormat(int(luhn), "", "{d16}|{d4} {d6} {d5}", luhn)
        for luhn in (True, False)
    ]
    for row in generate_synthetic_findings(plain_docs, formats, count=200).collect():
        assert passes_luhn(row.text[row.start : row.end].replace(" ", "")) == row.label


def test_long_number_in_plain_prose_is_redacted_only_if_luhn_valid(
    spark, pii_model, rng
):
    numbers = [str(rng.randrange(10**15, 10**16)) for _ in range(200)]
    docs = documents(
        spark, [f"{prose(rng, 8)} {number} {prose(rng, 8)}" for number in numbers]
    )
    for number, text in zip(numbers, column(redact_pii(docs, pii_model), "text")):
        assert (number in text) != passes_luhn(number)


def test_redacts_grouped_card_number_followed_by_expiry_date(spark, pii_model):
    docs = documents(spark, ["use 4111 1111 1111 1111 12/27 today"])
    assert "1111" not in redact_pii(docs, pii_model).first().text


def test_long_repetitive_inputs_do_not_cause_stack_overflow(spark, pii_model):
    texts = [
        "a" * 200_000 + "@",
        "1 " * 99_000,
        "1." * 5_000,
        "a@b" + ".c" * 99_000,
        "1:" * 50_000,
    ]
    found = column(find_pii(documents(spark, texts), pii_model), "pii")
    assert [sum(span.kind in BASE_RULES for span in spans) for spans in found] == [
        0,
        0,
        1250,
        1,
        0,
    ]
