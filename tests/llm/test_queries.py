"""Tests for query output columns, digests and held-out accuracy on the sample corpus."""

import hashlib
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest

from furrow.llm import queries
from tests.llm import test_pii, test_secret_scan
from tests.llm.test_quality import compute_reference_counts


def sample(data_dirs, table_name):
    return pq.read_table(f"{data_dirs['sample']}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def corpus(data_dirs):
    """Return the sample documents keyed by ID, merged with their labels where available."""
    docs, labels = (
        {row["doc_id"]: row for row in sample(data_dirs, table_name)}
        for table_name in ("documents", "labels")
    )
    return {doc_id: labels.get(doc_id, {}) | row for doc_id, row in docs.items()}


@pytest.fixture
def run(spark, data_dirs, corpus):
    """Provide a query runner that asserts one row per document and returns (row, doc) pairs."""

    def run_query(query):
        rows = query(spark, data_dirs["sample"]).collect()
        assert sorted(row.doc_id for row in rows) == sorted(corpus)
        return [(row, corpus[row.doc_id]) for row in rows]

    return run_query


def assign_fold(row, n_folds):
    return zlib.crc32(str(row.doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "label", "folds", "held", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
        (queries.quality_scores, "quality", 3, 1, 0.5),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    run, query, label, folds, held, threshold
):
    rows = run(query)
    for row, _ in rows:
        assert row.held_out == (assign_fold(row, folds) == held)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for value in (0, 1):
        held_out_rows = [
            row for row, doc in rows if row.held_out and doc.get(label) == value
        ]
        assert mean(row.predicted == value for row in held_out_rows) >= 0.9


def test_language_predictions_are_accurate_on_held_out_documents(run):
    rows = run(queries.language_predictions)
    assert all(row.held_out == (assign_fold(row, 4) == 2) for row, _ in rows)
    assert (
        mean(row.lang_pred == doc["lang"] for row, doc in rows if row.held_out) >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (queries.secret_spans, test_secret_scan.plain_base_spans, "assign access hex"),
        (queries.personal_data_spans, test_pii.plain_base_spans, "email ip card phone"),
    ],
)
def test_base_span_counts_and_digests_match_reference(run, query, plain, kinds):
    for row, doc in run(query):
        spans = plain(doc["text"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in kinds.split()
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized


def test_shard_placements_include_size_and_checksum(run):
    for row, doc in run(queries.shard_placements):
        content = doc["text"].encode()
        assert row[1:4] == (len(content) + 1, zlib.crc32(content), "key")
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)


def test_high_quality_documents_are_rejected_only_by_base_rules(run):
    for row, doc in run(queries.quality_verdicts):
        counts = compute_reference_counts(doc["text"])
        assert all(row[name] == counts[name] for name in row.__fields__[1:6])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.failed_rules) and not (row.kept and row.base_failed)
        assert row.kept or row.base_failed or doc.get("quality") != 1


def test_every_verbatim_benchmark_item_is_reported(spark, data_dirs, corpus):
    items = {
        row["item_id"]: row["text"].casefold() for row in sample(data_dirs, "benchmark")
    }
    texts = {doc_id: doc["text"].casefold() for doc_id, doc in corpus.items()}
    expected = {
        (doc_id, item_id)
        for item_id in items
        for doc_id in texts
        if items[item_id] in texts[doc_id]
    }
    leaks = queries.benchmark_leaks(spark, data_dirs["sample"]).collect()
    assert expected and {leak[:2] for leak in leaks} == expected
