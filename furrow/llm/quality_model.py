"""RuleFit quality classifier: a sparse ensemble of weighted rules (Friedman and Popescu 2008).

Each decision path in a boosted tree is a conjunction of thresholds on text statistics. Lasso
logistic regression selects a small subset, which is compiled into a single column expression.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from furrow.llm.corpus import sample_labelled_texts
from furrow.llm.expressions import let
from furrow.llm.learning import NO_SPLIT, Tree, fit_boosted_trees, fit_logistic
from furrow.llm.text_statistics import RATIOS, statistics

FEATURES = ("n_words", *RATIOS)


class Condition(NamedTuple):
    """The predicate ``statistic > cut`` if ``above`` is true, otherwise ``statistic <= cut``."""

    statistic: str
    above: bool
    cut: float

    def holds(self, stats: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = stats[self.statistic]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


class Rule(NamedTuple):
    """A rule that adds ``weight`` to the log odds of good quality when all its conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def applies(self, stats: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        return reduce(
            lambda a, b: a & b,
            (condition.holds(stats) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if " + " and ".join(map(str, self.conditions))


class RuleEnsemble(NamedTuple):
    intercept: float
    rules: list[Rule]

    def score(self, text: Column | str) -> Column:
        """Return the probability of good quality, computing only the statistics the rules use."""

        def predict_margin(stats: Column) -> Column:
            terms = (
                when(rule.applies(stats), rule.weight).otherwise(0.0)
                for rule in self.rules
            )
            return sum(terms, lit(self.intercept))

        required_stats = [
            condition.statistic for rule in self.rules for condition in rule.conditions
        ]
        return 1 / (
            1
            + exp(-let(statistics(text, ["n_words", *required_stats]), predict_margin))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
    penalty: float = 0.001,
    id: str = "doc_id",
    text: str = "text",
) -> RuleEnsemble:
    """Fit rules on up to ``max_examples`` labelled documents; a higher penalty selects fewer rules.

    Features are computed in Spark with the same expressions used for scoring, so the text is never
    collected to the driver. Null labels are ignored. With no examples, every text scores 0.5.
    """
    examples_df = sample_labelled_texts(docs, labels, label, max_examples, id, text)
    feature_rows = examples_df.select(
        "label", statistics("text", FEATURES).alias("values")
    ).collect()
    train_data = np.array(
        sorted((row.label, *row["values"]) for row in feature_rows), float
    )
    train_data = train_data.reshape(-1, 1 + len(FEATURES))
    return fit_rules(train_data[:, 1:], train_data[:, 0], penalty)


def fit_rules(features: np.ndarray, labels: np.ndarray, penalty: float) -> RuleEnsemble:
    """Fit an ensemble on a ``FEATURES`` matrix, keeping the shortest path per distinct split."""
    stats = dict(zip(FEATURES, features.T))
    trees = fit_boosted_trees(
        features, labels, count=24, depth=3, rate=0.3, feature_share=0.5
    )
    paths_by_split = {}
    for path in sorted(
        (path for tree in trees for path in _iter_decision_paths(tree)), key=len
    ):
        mask = Rule(path).applies(stats)
        paths_by_split.setdefault(np.packbits(mask ^ mask[:1]).tobytes(), (path, mask))
    indicators = np.array([mask for _, mask in paths_by_split.values()], float)
    indicators = indicators.reshape(len(paths_by_split), len(features)).T
    intercept, weights = fit_logistic(
        indicators, labels, l1=penalty * len(features), l2=1e-3
    )
    rules = [
        Rule(path, float(weight))
        for (path, _), weight in zip(paths_by_split.values(), weights)
    ]
    nonzero_rules = (rule for rule in rules if rule.weight)
    return RuleEnsemble(
        intercept, sorted(nonzero_rules, key=lambda rule: -abs(rule.weight))
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    text: str = "text",
    output: str = "quality_score",
) -> DataFrame:
    """Add a quality score in [0, 1], computed on the full text with no shuffle or Python UDF.

    Null text is scored as an empty string. Duplicate rows get identical scores.
    """
    return docs.withColumn(output, model.score(text))


def _iter_decision_paths(
    tree: Tree, node: int = 0, path: tuple = ()
) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions on the path to each descendant of ``node``."""
    if node < len(tree.cuts) and tree.cuts[node] != NO_SPLIT:
        for above in (False, True):
            condition = Condition(FEATURES[tree.features[node]], above, tree.cuts[node])
            child_path = (
                *(prev for prev in path if prev[:2] != condition[:2]),
                condition,
            )
            yield child_path
            yield from _iter_decision_paths(tree, 2 * node + 1 + above, child_path)
