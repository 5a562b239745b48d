"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark import TaskContext

from furrow.llm.components import connected_components
from furrow.llm.jaccard_join import drop_near_duplicates, similarity_groups
from tests.llm.texts import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import assert_same_rows, create_df

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def group_similar_brute_force(texts, width, threshold):
    """Return (doc ID, shingle count, smallest ID in its component, degree) for each text."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        sets.append({tuple(words[start : start + width]) for start in starts})
    roots, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(i, len(sets[i]), roots[i], degrees[i]) for i in range(len(texts))]


def generate_overlapping_texts():
    """Generate a dense cluster, an edit chain, templates, small-vocabulary texts and exact ties."""
    rng = random.Random(3)
    base, passage, chain_text = (prose(rng, n_words) for n_words in (90, 60, 120))
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)] + [
        base.upper()
    ] * 30
    for _ in range(40):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 1))
    texts += [f"{prose(rng, rng.randrange(1, 12))} {passage}" for _ in range(40)]
    for include_template, n_unique_words in [(True, 1), (True, 8), (False, 8)]:
        template = prose(rng, 63)
        suffixes = (
            " ".join(f"f{rng.random()}" for _ in range(n_unique_words))
            for _ in range(12)
        )
        texts += [template] * include_template + [
            f"{template} {suffix}" for suffix in suffixes
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(80)]
    texts += [prose(rng, 50) for _ in range(20)] + [
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(f"w{i}" for i in range(n_words)) for n_words in (19, 20, 23, 24)]
    long_text = prose(rng, 20_000)
    texts += [long_text, apply_random_edits(rng, long_text, 100)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, 0.85, 7), (1, 0.4, 512)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, threshold, block_sets):
    texts = generate_overlapping_texts()
    groups = similarity_groups(
        documents(spark, texts),
        shingle_words=width,
        threshold=threshold,
        block_sets=block_sets,
    )
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(
        groups.collect(), group_similar_brute_force(texts, width, threshold)
    )


def test_deduplication_handles_extra_columns_and_null_or_duplicate_ids(spark):
    texts = generate_overlapping_texts()
    rows = [("own", text, i, None) for i, text in enumerate(texts)]
    null_id_rows = [("no id", texts[0], None, 1)] * 2
    same_id_rows = [("first", "aa", -1, 2), ("last", "zz", -1, 3)]
    schema = "size string, body string, key int, row int"
    docs = create_df(
        spark, schema, rows + rows[:50] + null_id_rows + same_id_rows
    ).coalesce(2)
    deduplicated_df = drop_near_duplicates(docs, block_sets=7, id="key", text="body")
    root_rows = [
        rows[i]
        for i, _, root, _ in group_similar_brute_force(texts, 5, 0.8)
        if i == root
    ]
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.collect(), root_rows + null_id_rows + same_id_rows[1:]
    )


def test_task_retries_do_not_change_groups(spark, rng):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This task fails on purpose.")

    base = prose(rng, 80)
    texts = [apply_random_edits(rng, base, n_edits) for n_edits in range(8)] * 2
    flaky_df = documents(spark, texts).mapInArrow(
        fail_once, "doc_id bigint, text string"
    )
    assert_same_rows(
        similarity_groups(flaky_df).collect(), group_similar_brute_force(texts, 5, 0.8)
    )


def test_empty_table_has_no_groups(spark):
    assert similarity_groups(documents(spark, [])).isEmpty()


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="threshold"):
        similarity_groups(documents(spark, []), threshold=0)


def test_connected_components_of_shuffled_chain_and_star_graph(spark, rng):
    chain = rng.sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (99, 99),
    ]
    expected = [(node, 0) for node in range(1, 24)]
    expected += [(node, 100) for node in [*range(101, 200), 500]]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)).collect(),
        expected,
    )
