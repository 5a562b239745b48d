"""Tests for the prose excerpts surrounding generated findings. All test data is synthetic."""

import re

from furrow.llm.findings import (
    FindingFormat,
    sample_findings,
    generate_synthetic_findings,
)
from tests.llm.texts import documents
from tests.support import physical_plan

FORMATS = [FindingFormat(1, "", "{d4}")]


def collect_excerpts(docs, **kwargs):
    rows = generate_synthetic_findings(docs, FORMATS, count=600, **kwargs).collect()
    return {excerpt for row in rows for excerpt in re.findall("[a-z]+", row.text)}


def test_excerpts_are_sampled_across_full_text_regardless_of_partitioning(spark):
    docs = documents(spark, ["".join(letter * 300 for letter in "abcde")] * 100)
    excerpts = collect_excerpts(docs)
    assert set("".join(excerpts)) == set("abcde")
    assert set(map(len, excerpts)) == {120}
    assert collect_excerpts(docs.repartition(5)) == excerpts


def test_excerpt_count_and_length_are_configurable(spark):
    docs = documents(spark, [letter * 500 for letter in "abcdefgh"])
    assert (
        list(map(len, collect_excerpts(docs, prose_samples=3, prose_characters=200)))
        == [200] * 3
    )


def test_short_text_is_not_truncated(spark):
    assert collect_excerpts(documents(spark, ["short", "", None])) == {"short"}


def test_downstream_physical_plan_does_not_embed_excerpts(spark):
    sample = sample_findings(
        generate_synthetic_findings(documents(spark, ["haystack"]), FORMATS, count=60),
        100,
    )
    rows = sample.collect()
    assert len(rows) == 60 and any("haystack" in row.text for row in rows)
    assert "haystack" not in physical_plan(sample)
