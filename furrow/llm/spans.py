"""Finding, thinning and replacing spans of a text, from built-in functions only.

A span is a struct with ``start`` and ``end``. All work is n log n in the length of the text.
"""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    substring,
    transform,
    when,
)

from furrow.llm.expressions import nested_literal, let, record, running

CONTEXT_BEFORE, CONTEXT_AFTER = 32, 8


def find_matches(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """The leftmost non-overlapping matches of each pattern, none of which may match nothing.

    Each has ``kind`` and ``rank`` (the pattern's name and place), ``start``, ``end``, ``value``
    and the context ``before`` and ``after`` it, which stops at the next match of its kind.
    """

    def of_pattern(pattern: Column, rank: Column) -> Column:
        def located(values: Column, gaps: Column) -> Column:
            def match(end: Column, at: Column) -> Column:
                return record(
                    kind=pattern["kind"],
                    rank=rank,
                    start=end - length(values[at]),
                    end=end,
                    value=values[at],
                    before=substring(gaps[at], -CONTEXT_BEFORE, CONTEXT_BEFORE),
                    after=substring(gaps[at + 1], 1, CONTEXT_AFTER),
                )

            steps = transform(
                values, lambda value, at: length(gaps[at]) + length(value)
            )
            return transform(
                let(steps, lambda bound: running(bound, operator.add)), match
            )

        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, pattern["regex"]))
            return let(gaps, lambda bound: located(values, bound))

        return let(regexp_extract_all(text, pattern["regex"], 0), with_gaps)

    table = [{"kind": kind, "regex": regex} for kind, regex in patterns]
    return flatten(
        transform(
            nested_literal(table, "array<struct<kind: string, regex: string>>"),
            of_pattern,
        )
    )


def _with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """``body(spans, reach)``, where ``reach[i]`` is the furthest end among the first i spans."""

    def bound(spans: Column) -> Column:
        ends = concat(array(lit(0)), spans["end"])
        reach = let(ends, lambda values: running(values, greatest))
        return let(reach, lambda values: body(spans, values))

    return let(spans, bound)


def drop_covered_spans(spans: Column, always: Callable[[Column], Column]) -> Column:
    """Of spans in order of start, those that end after all earlier ones or ``always`` stay."""
    return _with_running_max_end(
        spans,
        lambda spans, reach: F.filter(
            spans, lambda span, at: always(span) | (span["end"] > reach[at])
        ),
    )


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """The text with a marker for each span, given in order of start. Overlapping spans merge."""

    def rewrite(spans: Column, reach: Column) -> Column:
        # Cutting UTF-8 at a code point means counting from the start each time; UTF-32 does not.
        def from_units(units: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                piece = substring(units, 4 * start + 1, 4 * (end - start))
                return decode(concat(lit(b"\x00\x00\xfe\xff"), piece), "UTF-32")

            def up_to(span: Column, at: Column) -> Column:
                opens = span["start"] >= reach[at]
                return when(
                    opens, concat(between(reach[at], span["start"]), marker(span))
                )

            rest = between(element_at(reach, -1), length(text))
            return concat_ws("", transform(spans, up_to), rest)

        rewritten = let(encode(text, "UTF-32"), from_units)
        return when(size(spans) > 0, rewritten).otherwise(text)

    return _with_running_max_end(spans, rewrite)
