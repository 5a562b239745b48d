"""Tests for fingerprinting, Hamming search and leak detection using brute-force references."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from furrow.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    window_fingerprints,
    window_size,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    apply_random_edits,
    prose,
)
from tests.support import assert_same_rows, create_df


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items).coalesce(1)


def find_leaks_brute_force(texts, items):
    """Yield leaks in whitespace-tokenized texts by comparing every passage with every item."""
    docs, items = (
        [list(pairwise(text.split())) for text in dataset] for dataset in (texts, items)
    )
    item_freqs = Counter(bigram for item in items for bigram in set(item))
    for item_id, item in enumerate(items):
        weights = {bigram: 1 / (1 + math.log(item_freqs[bigram])) for bigram in item}
        for doc_id, doc in enumerate(docs):
            passages = []
            for start in range(1 - len(item), len(doc)):
                window = doc[max(start, 0) : start + len(item)]
                is_aligned = any(a == b for a, b in zip(window, item[max(-start, 0) :]))
                if is_aligned or len(window) == min(len(item), len(doc)):
                    intersection = math.fsum(
                        weights.get(bigram, 0) for bigram in set(window)
                    )
                    union = math.fsum(
                        weights.get(bigram, 1) for bigram in {*window, *item}
                    )
                    passages.append(
                        (intersection / union, max(start, 0), len(window) + 1)
                    )
            best = max(passages, key=lambda passage: passage[0], default=(0,))
            if best[0] >= 0.6:
                yield doc_id, item_id, *best


@pytest.mark.parametrize("sizes", [[1, 4, 255], [7, 256, 900]])
def test_fingerprints_match_bitwise_majority_per_window(sizes):
    hashes = np.random.default_rng(0).integers(0, 2**64, 600, np.uint64)
    hashes[100:500] = 2**64 - 1
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes)):
        windows = (bits[i : i + size].sum(axis=0) * 2 > size for i in range(601 - size))
        assert actual.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(w)) for w in windows
        ]


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_radius_search_matches_brute_force(rng, radius):
    stored = [rng.getrandbits(64) for _ in range(40)]
    queries = [
        rng.choice(stored)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(15)))
        for _ in range(3000)
    ]
    index = HammingIndex(np.array(stored, np.uint64), radius)
    assert set(index.search(np.array(queries, np.uint64))) == {
        (q, s)
        for q, query in enumerate(queries)
        for s, entry in enumerate(stored)
        if (query ^ entry).bit_count() <= radius
    }


def test_window_size_covers_at_least_80_percent_of_item():
    assert all(
        0.8 * length <= window_size(length) <= length for length in range(1, 3000)
    )


def test_multi_pass_search_finds_verbatim_items_regardless_of_position_and_case(
    spark, rng
):
    items = [prose(rng, n_words) for n_words in (5, 14, 37, 59, 400)]
    filler = prose(rng, 30_000)
    texts = [
        items[0],
        f"{items[1].upper()}!! {prose(rng, 40)}",
        f"{filler} {' | '.join(items[2].split())}",
        f"one two {items[3]} {items[4]} {items[3]}",
    ]
    halves = [" ".join(items[2].split()[:18]), " ".join(items[2].split()[18:])]
    clean_texts = [*halves, filler, "too short to tell", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts + clean_texts)
    edge_case_items = [(1, items[1]), (7, None), (8, ""), (9, "too short to tell")]
    benchmark_df = benchmark(spark, [*enumerate(items), *edge_case_items])
    matches = [
        (0, 0, 0, 5),
        (1, 1, 0, 14),
        (2, 2, 30_000, 37),
        (3, 3, 2, 59),
        (3, 4, 61, 400),
    ]
    two_pass_config = LeakSearchConfig(items_per_pass=3)
    assert_same_rows(
        find_leaks(docs.union(docs), benchmark_df, two_pass_config).collect(),
        [
            (doc_id, item_id, 1.0, start, n_words)
            for doc_id, item_id, start, n_words in matches
        ]
        * 2,
    )
    assert (
        column(drop_contaminated(docs, benchmark_df, two_pass_config), "text")
        == clean_texts
    )


def test_high_recall_for_items_with_one_substituted_word(spark, rng):
    items = [
        [f"w{item_id}x{i}" for i in range(rng.randrange(30, 60))]
        for item_id in range(100)
    ]
    texts = [
        " ".join([prose(rng, 20), *item[:15], "other", *item[16:], "end"])
        for item in items
    ]
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(map(" ".join, items)))
    )
    rows = leaks.collect()
    assert len(rows) >= 90
    for leak in rows:
        n_bigrams = len(items[leak.doc_id]) - 1
        assert (leak.item_id, leak.similarity) == (
            leak.doc_id,
            (n_bigrams - 2) / (n_bigrams + 2),
        )


@pytest.mark.parametrize("different_words", [9, 5000])
def test_finds_edited_items_down_to_similarity_threshold(spark, rng, different_words):
    def random_words(min_words, max_words):
        count = rng.randint(min_words, max_words)
        return " ".join(f"w{rng.randrange(different_words)}" for _ in range(count))

    # The items and their edited copies are synthetic test data.
    template = random_words(15, 15)
    items = [
        f"{template if i % 3 == 0 else ''} {random_words(12, 50)}" for i in range(15)
    ]
    copies = [
        apply_random_edits(rng, item, n_edits)
        for item in items
        for n_edits in range(1, 11)
    ]
    texts = [f"{random_words(0, 20)} {copy} {random_words(0, 20)}" for copy in copies]
    texts += [f"{random_words(20, 20)} {item.rsplit(' ', 4)[0]}" for item in items]
    expected = list(find_leaks_brute_force(texts, items))
    assert {int(leak[2] * 10) for leak in expected} >= {6, 7, 8}
    leaks = find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    assert_same_rows(leaks.collect(), expected)


@pytest.mark.parametrize("search", [LeakSearchConfig(), LeakSearchConfig(radius=11)])
def test_document_shorter_than_item_is_compared_in_full(spark, search):
    # The item and its shortened copies are synthetic test data.
    item = [f"w{i}" for i in range(42)]
    copies = [item, item[:-1], item[3:], item[:20] + item[21:], item[8:34], item[8:33]]
    docs = documents(spark, map(" ".join, copies))
    benchmark_df = benchmark(spark, [(1, " ".join(item))])
    similarities = [1.0, 40 / 41, 38 / 41, 39 / 42, 25 / 41]
    assert_same_rows(
        find_leaks(docs, benchmark_df, search).collect(),
        [
            (i, 1, similarity, 0, len(copies[i]))
            for i, similarity in enumerate(similarities)
        ],
    )
    assert column(drop_contaminated(docs, benchmark_df, search), "text") == [
        " ".join(copies[-1])
    ]


def test_shared_template_is_downweighted(spark):
    template = " ".join(f"t{i}" for i in range(41))
    items = [
        f"{template} " + " ".join(f"q{i}x{j}" for j in range(6)) for i in range(50)
    ]
    docs = documents(
        spark, [f"{template} a b c d e f", items[3].replace("q3x5", "other")]
    )
    shared_weight = 40 / (1 + math.log(50))
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)))
    assert_same_rows(
        leaks.collect(), [(1, 3, (shared_weight + 5) / (shared_weight + 7), 0, 47)]
    )


def test_multi_pass_search_scans_corpus_once_without_collecting_benchmark(
    spark, rng, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [prose(rng, 30) for _ in range(7)]
    docs = documents(spark, items)
    docs = docs.mapInArrow(count_rows, docs.schema)
    monkeypatch.setattr(
        type(docs), "toLocalIterator", lambda *_, **__: pytest.fail("Collected.")
    )
    leaks = find_leaks(
        docs, benchmark(spark, enumerate(items)), LeakSearchConfig(items_per_pass=2)
    )
    assert_same_rows(leaks.collect(), [(i, i, 1.0, 0, 30) for i in range(7)])
    assert rows_read.value == len(items)


def test_empty_tables(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, "a b c d e")])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, ["a b c d e"]), benchmark(spark, [])).count()
        == 1
    )
