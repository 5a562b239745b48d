"""Helpers for building complex column expressions over arrays."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Computing it in an earlier projection is not enough: the optimizer may inline it into a lambda,
    where it is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Embed nested lists and dictionaries in the query plan as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative array, which must be cheap to evaluate.

    The prefix scan doubles its stride each pass for O(n log n) work; appending would be O(n^2).
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    last_step = floor(log2(size(numbers) + 1)).cast("int")
    return aggregate(sequence(lit(0), last_step), numbers, apply_scan_step)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters in ``text`` that match a regex character class such as ``[0-9]``."""
    return length(text) - length(regexp_replace(text, character_class, ""))


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. Valid numbers sum to a multiple of ten."""

    def to_luhn_value(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    return total(transform(split(reverse(digits), ""), to_luhn_value))
