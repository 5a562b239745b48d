"""Heuristic quality rules: a table of thresholds, compiled into one projection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, size, when

from furrow.llm.expressions import let, record
from furrow.llm.text_statistics import STOP_WORDS, statistics


class Threshold(NamedTuple):
    """Inclusive bounds on a statistic, enforced for texts with at least ``from_words`` words."""

    name: str
    statistic: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def broken(self, stats: Column) -> Column:
        value = stats[self.statistic]
        out_of_range = lit(False)
        if self.low is not None:
            out_of_range |= value < self.low
        if self.high is not None:
            out_of_range |= value > self.high
        return out_of_range & (stats["n_words"] >= self.from_words)


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=10),
    Threshold("repeated_passages", "repeat_word_share", high=0.2),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "mean_word_length", low=2, high=15),
    Threshold("many_symbols", "symbols_per_word", high=0.25),
    Threshold("many_exclamations", "exclamations_per_word", high=0.5),
    Threshold("mostly_capitals", "capital_share", high=0.6),
    Threshold("mostly_digits", "digit_share", high=0.5, from_words=50),
    Threshold("few_stop_words", "stop_word_share", low=0.02, from_words=100),
    Threshold("repeated_lines", "dup_line_share", high=0.5),
    Threshold("mostly_bullets", "bullet_line_share", high=0.9, from_words=50),
    Threshold("short_lines", "words_per_line", low=2, from_words=50),
)


def compile_thresholds(
    text: Column | str,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    report: Sequence[str] = (),
) -> Column:
    """Build a struct of ``statistics``, ``failed`` and ``kept``, tokenizing the text only once.

    ``statistics`` contains those required by the thresholds plus any listed in ``report``.
    ``failed`` lists the names of the violated thresholds in definition order.
    """

    def evaluate_rules(stats: Column) -> Column:
        failed_names = array(
            *(when(rule.broken(stats), rule.name) for rule in thresholds)
        )
        return let(
            F.filter(failed_names.cast("array<string>"), lambda name: name.isNotNull()),
            lambda failed: record(
                statistics=stats, failed=failed, kept=size(failed) == 0
            ),
        )

    required_stats = ["n_words", *report, *(rule.statistic for rule in thresholds)]
    return let(statistics(text, required_stats, stop_words), evaluate_rules)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    report: Sequence[str] = (),
    text: str = "text",
    output: str = "rules",
) -> DataFrame:
    """Add the ``compile_thresholds`` result for each full text, with no shuffle or Python UDF.

    Bounds are inclusive. Null text counts as zero words, so it fails the default thresholds.
    Duplicate rows get identical results. The default thresholds and stop words target English,
    German, French and Spanish prose; other languages need their own.
    """
    return docs.withColumn(
        output, compile_thresholds(text, thresholds, stop_words, report)
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, without modifying them."""
    return docs.where(compile_thresholds(text, thresholds, stop_words)["kept"])
