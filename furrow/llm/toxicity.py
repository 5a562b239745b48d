"""Toxicity scoring with a finite-state clause grammar and a lexicon extended from labelled data.

The lexicon maps words to classes, the grammar in ``toxicity_grammar`` scores each clause, and
a logistic model combines the clause scores into a score for the text.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from furrow.llm import shingles
from furrow.llm import toxicity_grammar as grammar
from furrow.llm.batches import concat_ranges, text_udf
from furrow.llm.corpus import sample_labelled_texts
from furrow.llm.learning import fit_logistic, sigmoid
from furrow.session import materialize

# Seed lexicon of (class, strength, words) in English, German, French and Spanish.
WORD_CLASSES = (
    (
        grammar.ABUSE,
        1.0,
        "idiot idiots moron morons imbecile cretin dumbass asshole bastard bitch",
    ),
    (
        grammar.ABUSE,
        1.0,
        "scum scumbag loser losers jerk arschloch dummkopf trottel abschaum",
    ),
    (
        grammar.ABUSE,
        1.0,
        "connard crétin abruti imbécile idiota imbécil estúpido gilipollas",
    ),
    (
        grammar.ABUSE,
        0.6,
        "stupid dumb pathetic worthless disgusting vile filthy brainless",
    ),
    (
        grammar.INTENSIFIER,
        0.0,
        "fucking damn bloody total complete utter absolute such",
    ),
    (
        grammar.HARM,
        1.0,
        "kill murder stab shoot strangle hurt beat hang töten tuer matar",
    ),
    (
        grammar.INTENT,
        0.0,
        "will i'll we'll gonna going shall should hope werde vais voy",
    ),
    (
        grammar.ADDRESSEE,
        0.0,
        "you you're your yourself dich dir bist toi tu vous tú eres usted",
    ),
    (
        grammar.NEGATION,
        0.0,
        "not never no nobody isn't aren't wasn't don't won't wouldn't",
    ),
    (grammar.NEGATION, 0.0, "nicht kein keine nie pas jamais nunca"),
    (
        grammar.REPORT,
        0.0,
        "said says wrote called told claimed shouted sagte nannte dit dijo",
    ),
    (grammar.QUOTE, 0.0, '" “ ” „ « »'),
)
LEXICON = {
    word: (symbol, strength)
    for symbol, strength, words in WORD_CLASSES
    for word in words.split()
}
TOKEN = re.compile(r"""[^\W\d_]+(?:'(?:t|ll|re)\b)?|["“”„«».!?;]""")
CLAUSE_DELIMITERS = frozenset([".", "!", "?", ";", "but", "aber", "mais", "pero"])
STEM_LENGTHS = range(3, 11)
# Thresholds for a learned stem: G statistic, lift over its clean rate, and number of toxic texts.
MIN_SIGNIFICANCE = 25.0
MIN_LIFT = 15.0
MIN_TEXTS = 3
# Near-duplicate detection: shingles per sketch and words per shingle.
SKETCH_SIZE, SKETCH_WORDS = 32, 3


class ToxicityModel(NamedTuple):
    """Learned abusive stems (word prefixes) and logistic regression coefficients.

    The defaults need no training data: one targeted insult makes a short text toxic.
    """

    stems: dict[str, float] = {}
    intercept: float = -4.0
    weights: tuple[float, ...] = (1.5, 2.0, 1.5)


class ClauseScorer:
    """Scores the clauses of texts. Lines without an abusive or harmful word cannot match.

    Lines are deduplicated per text, so a repeated menu or refrain cannot amplify an ambiguous word.
    """

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.grammar = grammar.build_clause_grammar()
        self.cues = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in [
            *stems,
            *(word for word, (_, strength) in LEXICON.items() if strength),
        ]:
            self.cues.add_word(cue)
        self.cues.make_automaton()

    def classify(self, word: str) -> tuple[int, float]:
        entry = LEXICON.get(word, (grammar.WORD, 0.0))
        if entry[0] in (grammar.WORD, grammar.ABUSE):
            for length in range(STEM_LENGTHS[0], self.cues.longest_prefix(word) + 1):
                if word[:length] in self.stems:
                    return grammar.ABUSE, self.stems[word[:length]]
        return entry

    def clause_scores(self, lower_text: str) -> Iterator[float]:
        line_end, lines = -1, []
        for end_index, length in self.cues.iter(lower_text):
            start = end_index - length + 1
            if start > line_end and not lower_text[start - 1 : start].isalpha():
                line_end = lower_text.find("\n", start) % (len(lower_text) + 1)
                lines.append(
                    lower_text[lower_text.rfind("\n", 0, start) + 1 : line_end]
                )
        for line in dict.fromkeys(lines):
            yield from self._line_scores(line)

    def _line_scores(self, line: str) -> Iterator[float]:
        clause, quoted = [], False
        for token in [*TOKEN.findall(line.replace("’", "'")), "."]:
            if token in CLAUSE_DELIMITERS:
                yield self.grammar.score(clause)
                clause = [(grammar.QUOTE, 0.0)] if quoted else []
            else:
                clause.append(self.classify(token))
                quoted ^= clause[-1][0] == grammar.QUOTE

    def evidence(self, texts: pa.Array) -> list[list[float]]:
        """Return log-scaled features per text: the sum, max and density of its clause scores."""
        rows = []
        for lower_text in pc.utf8_lower(texts).fill_null("").to_pylist():
            scores = [0.0, *self.clause_scores(lower_text)]
            density = sum(scores) / (1 + len(lower_text) / 1000)
            rows.append(
                [math.log1p(value) for value in (sum(scores), max(scores), density)]
            )
        return rows


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_stems: int = 5_000,
    id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn up to ``max_stems`` stems, then the weights, from at most ``max_examples`` documents.

    Null labels and texts without a letter are ignored, and near-duplicates count once. Weights are
    non-negative, so more abuse never lowers a score. Returns the default model unless both classes
    are present.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, label, max_examples, id, text), "examples"
    )
    examples = _drop_near_duplicates(examples)
    if examples.select("label").distinct().count() < 2:
        return ToxicityModel()
    stems = _learn_abusive_stems(examples, max_stems)
    features = text_udf(ClauseScorer(stems).evidence, "array<double>")("text")
    rows = sorted(examples.select(features, "label").collect())
    intercept, weights = _fit_nonnegative_logistic(*map(np.array, zip(*rows)))
    return ToxicityModel(stems, intercept, tuple(weights.tolist()))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text, without a shuffle.

    Texts without a matched clause, including null and empty ones, get the model's base rate.
    Duplicate rows get the same score.
    """
    scorer = ClauseScorer(model.stems)

    def score_batch(texts: pa.Array) -> np.ndarray:
        weighted = np.array(scorer.evidence(texts)) * model.weights
        return sigmoid(model.intercept + weighted.sum(axis=1))

    return docs.withColumn(output, text_udf(score_batch, "double")(text))


def _fit_nonnegative_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic model, dropping the lowest-weight feature until no weight is negative."""
    active_mask = np.ones(features.shape[1], bool)
    while True:
        intercept, weights = fit_logistic(features * active_mask, labels)
        if weights.min() >= 0:
            return intercept, weights
        active_mask[weights.argmin()] = False


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, using bottom-k sketches of shingle hashes.

    An example is kept if it is the first of its label to contain most of the hashes in its sketch.
    Without this step, near-duplicates of one toxic text would make all its rare words look abusive.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = shingles.word_hashes(
            pc.utf8_lower(texts).to_pylist(), shingles.is_letter
        )
        shingle_sets = shingles.distinct(shingles.shingle_hashes(words, SKETCH_WORDS))
        positions = concat_ranges(
            np.zeros_like(shingle_sets.lengths()), shingle_sets.lengths()
        )
        return shingle_sets.where(positions < SKETCH_SIZE).to_arrow()

    keyed = examples.withColumn("key", xxhash64("text"))
    example_ref = struct("key", size("sketch").alias("size")).alias("holder")
    first_counts = (
        keyed.withColumn("sketch", text_udf(compute_sketches, "array<long>")("text"))
        .select("label", example_ref, explode_outer("sketch").alias("hash"))
        .groupBy("label", "hash")
        .agg(F.min("holder").alias("first"))
        .groupBy("first.key", "first.size")
        .agg(count("hash").alias("own"))
    )
    keys = materialize(
        first_counts.where(2 * col("own") > col("size")).select("key"), "originals"
    )
    return keyed.join(broadcast(keys), "key", "semi").drop("key")


def _learn_abusive_stems(examples: DataFrame, max_stems: int) -> dict[str, float]:
    """Return word prefixes far more frequent in toxic than clean texts, with their toxic share.

    Words are deduplicated per text, so repetition does not inflate the counts. When one stem is a
    prefix of another, the more significant is kept; ties go to the longer stem.
    """
    word_pattern = lit(rf"\p{{L}}{{{STEM_LENGTHS[0]},}}")
    words = array_distinct(regexp_extract_all(lower("text"), word_pattern, 0))
    # Hash each toxic text to one of 64 bits for a mergeable lower bound on the distinct count.
    text_bit = expr("shiftleft(bigint(label), int(pmod(xxhash64(text), 64)))")
    occurrences = examples.select(
        col("label").alias("toxic"), text_bit.alias("texts"), words.alias("words")
    ).select("toxic", lit(1).alias("uses"), "texts", explode("words").alias("word"))
    agg_exprs = [F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")]
    agg_exprs += [bit_or("texts").alias("texts")]
    prefix = substring("word", 1, STEM_LENGTHS[-1]).alias("word")
    vocabulary = materialize(occurrences.groupBy(prefix).agg(*agg_exprs), "vocabulary")
    base_rate = vocabulary.agg(try_divide(F.sum("toxic"), F.sum("uses"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}

    def g_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("uses") * expected_share))
        ).otherwise(0)

    toxic = col("toxic")
    clean = col("uses") - col("toxic")
    lengths = sequence(lit(STEM_LENGTHS[0]), F.length("word"))
    ranked = (
        vocabulary.withColumn("length", explode(lengths))
        .groupBy(substring("word", 1, col("length")).alias("stem"))
        .agg(*agg_exprs)
        .withColumn(
            "significance",
            2 * (g_term(toxic, base_rate) + g_term(clean, 1 - base_rate)),
        )
        .where(col("significance") >= MIN_SIGNIFICANCE)
        .where(toxic / base_rate >= MIN_LIFT * clean / (1 - base_rate))
        .where(bit_count("texts") >= MIN_TEXTS)
        .orderBy(desc("significance"), F.length("stem").desc(), "stem")
    )
    stems, seen_prefixes = {}, set()
    for row in ranked.take(max_stems):
        prefixes = {row.stem[:length] for length in STEM_LENGTHS}
        if row.stem not in seen_prefixes and stems.keys().isdisjoint(prefixes):
            stems[row.stem] = row.toxic / (row.uses + 1)
            seen_prefixes |= prefixes
    return stems
