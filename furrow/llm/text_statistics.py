"""Counts and ratios that describe a text, from built-in functions only.

Words are separated by ASCII white space. Lines are separated by line feeds and count only if they
hold a word. A null text counts as empty, and a ratio to nothing is 0.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from furrow.llm.expressions import count_characters, let, record, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
# The commonest function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it was for on with as be are have this by from not
    der die das und den von zu mit ist im nicht ein eine auf für sich dem des als
    le la les de du un une et en que qui dans pour pas sur est au par avec
    el los las del y se por con para no es una su al lo
    """.split())


class TextParts(NamedTuple):
    """A text and its pieces, each computed once per row."""

    text: Column
    words: Column
    lines: Column
    stop_words: Sequence[str]


def _count_lines(pattern: str) -> Callable[[TextParts], Column]:
    return lambda parts: size(F.filter(parts.lines, lambda line: line.rlike(pattern)))


def _count_stop_words(parts: TextParts) -> Column:
    return size(F.filter(parts.words, lambda word: lower(word).isin(*parts.stop_words)))


def _count_consecutive_duplicate_words(parts: TextParts) -> Column:
    """Words that equal the word before them."""
    return size(
        F.filter(parts.words, lambda word, at: word == get(parts.words, at - 1))
    )


def _count_duplicate_ngram_words(parts: TextParts) -> Column:
    """Words inside any window of five that occurs twice or more, its first occurrence included.

    Windows are compared by their 64-bit hashes. Sorting brings equal ones together, so a long text
    costs n log n, and a text without repeats is not sorted at all.
    """
    words = parts.words

    def starts_of_repeats(ordered: Column) -> Column:
        def repeated(window: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["hash"] for step in (-1, 1))
            return (window["hash"] == before) | (window["hash"] == after)

        return sort_array(F.filter(ordered, repeated)["start"])

    def covered(starts: Column) -> Column:
        def added(start: Column, at: Column) -> Column:
            return least(start - get(starts, at - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, added))

    def count(hashes: Column) -> Column:
        ordered = sort_array(
            transform(hashes, lambda value, at: record(hash=value, start=at))
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(
            let(let(ordered, starts_of_repeats), covered)
        )

    windows = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: xxhash64(
            *(get(words, start + step) for step in range(REPEAT_WINDOW))
        ),
    )
    return when(size(words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)


COUNTS: dict[str, Callable[[TextParts], Column]] = {
    "n_words": lambda parts: size(parts.words),
    "word_chars": lambda parts: length(concat_ws("", parts.words)),
    "n_symbols": lambda parts: count_characters(parts.text, "[#*$%&|<>]"),
    "n_capitals": lambda parts: count_characters(parts.text, r"\p{Lu}"),
    "n_digits": lambda parts: count_characters(parts.text, "[0-9]"),
    "n_exclamations": lambda parts: count_characters(parts.text, "!"),
    "n_stop_words": _count_stop_words,
    "n_distinct_words": lambda parts: size(array_distinct(parts.words)),
    "n_echo_words": _count_consecutive_duplicate_words,
    "n_repeat_words": _count_duplicate_ngram_words,
    "n_lines": lambda parts: size(parts.lines),
    "n_dup_lines": lambda parts: size(parts.lines) - size(array_distinct(parts.lines)),
    "n_bullet_lines": _count_lines(r"^\s*+[-*•‣▪]\s"),
}
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
}


def statistics(
    text: Column | str, names: Iterable[str], stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """A struct of the named ``COUNTS`` and ``RATIOS``. Nothing else is computed."""
    names = list(dict.fromkeys(names))
    if unknown := set(names) - {*COUNTS, *RATIOS}:
        raise ValueError(f"There are no such statistics: {sorted(unknown)}")
    needed = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, [name])
    )

    def counts_of(pieces: Column) -> Column:
        parts = TextParts(pieces["text"], pieces["words"], pieces["lines"], stop_words)
        return record(**{name: COUNTS[name](parts).cast("long") for name in needed})

    def value(counts: Column, name: str) -> Column:
        if name in COUNTS:
            return counts[name]
        part, whole = RATIOS[name]
        return counts[part] / greatest(counts[whole], lit(1))

    text = coalesce(text, lit(""))
    pieces = record(
        text=text,
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    return let(
        let(pieces, counts_of),
        lambda counts: record(**{name: value(counts, name) for name in names}),
    )
