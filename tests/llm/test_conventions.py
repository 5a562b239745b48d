"""Contract tests for all document annotation operators: edge-case inputs and physical plans."""

import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from furrow.llm import (
    language,
    pii,
    quality_model,
    secret_scan,
    segmentation,
    sharding,
    toxicity,
)
from furrow.llm.quality_rules import apply_quality_rules
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, create_df, physical_plan

NATIVE_OPERATORS = ["quality rules", "quality model", "personal data", "sharding"]
OPERATORS = [*NATIVE_OPERATORS, "segmentation", "toxicity", "secrets", "language"]
CONFLICTING_COLUMNS = ["text", "doc_id", "row", "shard", "stripe", "count", "x", "a.b"]


@pytest.fixture
def operators(vocabulary, secret_model, pii_model):
    rule = quality_model.Rule(
        (quality_model.Condition("digit_share", True, 0.5),), -2.0
    )
    language_model = language.LanguageModel(
        ["any"], np.zeros((1, 2**language.BUCKET_BITS), "f")
    )
    return {
        "quality rules": apply_quality_rules,
        "quality model": partial(
            quality_model.score_quality, model=quality_model.RuleEnsemble(1.0, [rule])
        ),
        "personal data": partial(pii.find_pii, model=pii_model),
        "sharding": lambda docs, text, output: sharding.assign_shards(
            docs, sharding.build_uniform_tree(8), id="key", output=output
        ),
        "segmentation": partial(segmentation.encode_texts, vocabulary=vocabulary),
        "toxicity": toxicity.score_toxicity,
        "secrets": partial(secret_scan.find_secrets, model=secret_model),
        "language": partial(language.identify_languages, model=language_model),
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, operators, name
):
    # The last text is deliberately invalid UTF-8.
    contents = [None if text is None else text.encode() for text in EDGE_CASE_TEXTS] + [
        b"a\xff 1.2.3.4"
    ]
    raw_df = create_df(
        spark, "key int, bytes binary", [*enumerate(contents), (None, b"no id")] * 2
    )
    extra_columns = {column: lit(column) for column in [*CONFLICTING_COLUMNS, "out"]}
    docs = raw_df.coalesce(1).withColumns(
        {"body": col("bytes").cast("string"), **extra_columns}
    )
    result_df = operators[name](docs, text="body", output="out")
    result_rows = result_df.collect()
    assert result_df.columns == docs.columns and all(
        row.out is not None for row in result_rows
    )
    assert_same_rows(
        [row[:-1] for row in result_rows], [row[:-1] for row in docs.collect()]
    )

    plan = physical_plan(result_df)
    assert len(re.findall("Python|Pandas|MapInArrow", plan)) == (
        name not in NATIVE_OPERATORS
    )
    assert ("Exchange" in plan) == (name == "sharding")
    assert (
        operators[name](docs.where("key < 0"), text="body", output="out").collect()
        == []
    )
