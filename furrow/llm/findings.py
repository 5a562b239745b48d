"""Synthetic labelled findings to bootstrap the span classifiers until reviewed data is available.

A findings table has the columns ``text``, ``start``, ``end`` and ``label``: a passage, a span in
it, and 1 if the span is sensitive or 0 if it is a false positive. Synthetic values in known formats
are inserted into corpus excerpts so that a model learns the typical context for that corpus.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    length,
    lit,
    ltrim,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from furrow.llm.expressions import nested_literal, let, luhn_sum
from furrow.session import materialize

# Shape placeholders, e.g. ``{d4}`` for four digits. Characters cycle through the listed alphabets.
ALPHABETS = {
    "d": [string.digits],
    "u": [string.ascii_uppercase],
    "U": [string.ascii_uppercase + string.digits],
    "x": ["0123456789abcdef"],
    "X": ["0123456789ABCDEF"],
    "b": [string.ascii_letters + string.digits],
    "B": [string.ascii_letters + string.digits + "+/"],
    "p": ["!#$%&*?@_-"],
    "w": ["bcdfghlmnprstvw", "aeiou", "dlmnrst"],
}


class FindingFormat(NamedTuple):
    """Prefixes (``leads``) and value templates (``shapes``) for a ``label``, both ``|``-separated.

    If ``luhn`` is set, the last digit is chosen to pass (True) or fail (False) the Luhn check.
    """

    label: int
    leads: str
    shapes: str
    luhn: bool | None = None


def generate_synthetic_findings(
    docs: DataFrame,
    formats: Sequence[FindingFormat],
    count: int = 6000,
    *,
    prose_samples: int = 500,
    prose_characters: int = 120,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Generate ``count`` findings, distributed evenly across ``formats``.

    Context is an excerpt of ``prose_characters`` characters at a hash-based offset in each of
    ``prose_samples`` documents. Some findings have no context; if the corpus is empty, none have any.

    The result is materialized in the shared directory. A lazy plan would copy all the excerpts into
    every derived filter and column, and Spark retains the text of its query plans.
    """
    num_positions = greatest(length(text) - prose_characters + 1, lit(1))
    start = pmod(xxhash64(id, lit("excerpt")), num_positions).cast("int") + 1
    excerpts = docs.select(xxhash64(id), substring(text, start, prose_characters))
    sample = (
        excerpts.toDF("order", "prose")
        .dropna()
        .orderBy("order", "prose")
        .take(prose_samples)
    )
    lines = [line for row in sample for line in row.prose.split("\n")]
    lines += [""] * (len(lines) // 10 + 1)
    prose_literal = nested_literal(lines, "array<string>")
    formats_literal = nested_literal(
        [
            {
                "label": fmt.label,
                "luhn": fmt.luhn,
                "leads": fmt.leads.split("|"),
                "shapes": [_expand_shape(shape) for shape in fmt.shapes.split("|")],
            }
            for fmt in formats
        ],
        "array<struct<label: int, luhn: boolean, "
        "leads: array<string>, shapes: array<array<string>>>>",
    )

    def sample_index(salt: Column | str, num_options: Column) -> Column:
        return pmod(xxhash64("id", lit(salt)), num_options).cast("int")

    def sample_element(salt: str, options: Column) -> Column:
        return get(options, sample_index(salt, size(options)))

    def sample_char(alphabet: Column, i: Column) -> Column:
        return substring(alphabet, sample_index(i, length(alphabet)) + 1, 1)

    # Use a separate projection so that each of the two large literals is referenced only once.
    line_indices = array(
        *(sample_index(side, lit(len(lines))) for side in ("before", "after"))
    )
    templates = docs.sparkSession.range(0, count, 1, 2).select(
        "id",
        get(formats_literal, (col("id") % len(formats)).cast("int")).alias("form"),
        transform(line_indices, lambda i: get(prose_literal, i)).alias("around"),
    )
    fmt, context = col("form"), col("around")
    prefix = sample_element("lead", fmt["leads"])
    raw_value = concat_ws(
        "", transform(sample_element("shape", fmt["shapes"]), sample_char)
    )
    closing_quote = regexp_extract(prefix, "[\"']$", 0)
    suffix = sample_element(
        "ending", nested_literal([" ", " ", ". ", ", ", "\n", "! "], "array<string>")
    )
    parts = templates.select(
        concat(ltrim(concat(context[0], lit(" "))), prefix).alias("before"),
        let(raw_value, lambda value: _with_check_digit(value, fmt["luhn"])).alias(
            "value"
        ),
        rtrim(concat(closing_quote, suffix, context[1])).alias("after"),
        fmt["label"].alias("label"),
    )
    findings = parts.select(
        concat("before", "value", "after").alias("text"),
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
        "label",
    )
    return materialize(findings, "findings")


def sample_findings(findings: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` findings with no null fields, sorted by the row hash in ``order``."""
    complete = findings.select("text", "start", "end", "label").dropna()
    return complete.withColumn("order", xxhash64("*")).orderBy("order").limit(limit)


def _with_check_digit(value: Column, should_pass: Column) -> Column:
    payload = left(value, length(value) - 1)
    partial_sum = luhn_sum(concat(regexp_replace(payload, "[^0-9]", ""), lit("0")))
    check_digit = pmod((~should_pass).cast("int") - partial_sum, lit(10))
    return when(should_pass.isNull(), value).otherwise(
        concat(payload, check_digit.cast("string"))
    )


def _expand_shape(shape: str) -> list[str]:
    """Expand a shape template into the allowed characters for each position."""
    allowed_chars = []
    for name, repeats, literal in re.findall(r"\{(\w)(\d+)\}|(.)", shape):
        alphabets = ALPHABETS[name] if name else [literal]
        allowed_chars += [
            alphabets[i % len(alphabets)] for i in range(int(repeats or 1))
        ]
    return allowed_chars
