"""Queries that run the corpus operators on a data directory's tables with production settings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from furrow.llm import pii, secret_scan
from furrow.llm.corpus import in_fold, read_corpus
from furrow.llm.decontamination import find_leaks
from furrow.llm.findings import generate_synthetic_findings
from furrow.llm.jaccard_join import similarity_groups
from furrow.llm.language import fit_language_model, identify_languages
from furrow.llm.piece_vocabulary import load_vocabulary
from furrow.llm.quality_model import fit_quality_model, score_quality
from furrow.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from furrow.llm.segmentation import encode_texts
from furrow.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from furrow.llm.toxicity import fit_toxicity_model, score_toxicity

SHARDS = 8


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, three next-best segmentations and round-trip check."""
    encoded_df = encode_texts(read_corpus(spark, data_dir), load_vocabulary())
    return encoded_df.select("doc_id", "encoding.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity (flagged if >= 0.3), holding out a quarter of the labels."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", folds=4, fold=2)
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return _select_predictions(
        score_toxicity(docs, model, output="score"), held_out, 0.3
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans by start, with counts and a hash of base rule matches."""
    docs = read_corpus(spark, data_dir)
    model = secret_scan.fit_secret_model(
        generate_synthetic_findings(docs, secret_scan.SECRET_FORMATS)
    )
    spans_df = secret_scan.find_secrets(docs, model, output="found")
    return _span_report(spans_df, list(secret_scan.BASE_RULES), lambda spans: spans)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality (good if >= 0.5), holding out a third of the labels."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", folds=3, fold=1)
    model = fit_quality_model(docs, labels.where(~held_out))
    return _select_predictions(
        score_quality(docs, model, output="score"), held_out, 0.5
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (of 8) and slot, and its shard with a ninth in a new region.

    Size (UTF-8 bytes plus a separator) and checksum let readers verify a shard; null text counts as
    empty. ``law`` is ``key``, meaning the shard depends only on the id and the shard count.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key("doc_id", build_uniform_tree(SHARDS + 1))
    sharded_df = assign_shards(metadata_df, build_uniform_tree(SHARDS))
    return sharded_df.select(
        *metadata_df.columns, "placement.*", rebalanced_shard.alias("grown_shard")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, holding out a quarter of them."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold("doc_id", folds=4, fold=2)
    language_shares = transform(
        "language.mixture", lambda x: format_string("%s:%.2f", x["lang"], x["share"])
    )
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        array_join(language_shares, ",").alias("mixture"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, similarity and position."""
    return find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at Jaccard 0.85 on 4-word shingles."""
    return similarity_groups(
        read_corpus(spark, data_dir), shingle_words=4, threshold=0.85
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data by kind, with counts and a digest of what the rules found."""
    docs = read_corpus(spark, data_dir)
    model = pii.fit_pii_model(generate_synthetic_findings(docs, pii.PII_FORMATS))

    def sort_by_kind(spans: Column) -> Column:
        return concat(
            *(
                _filter_by_kind(spans, [kind])
                for kind in (*pii.BASE_RULES, *pii.CANDIDATE_KINDS)
            )
        )

    return _span_report(
        pii.find_pii(docs, model, output="found"), list(pii.BASE_RULES), sort_by_kind
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's basic counts, whether the quality rules keep it, and those it breaks."""
    count_stats = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_rule_names = array(*(lit(rule.name) for rule in BASE_THRESHOLDS))
    return apply_quality_rules(read_corpus(spark, data_dir), report=count_stats).select(
        "doc_id",
        *(f"rules.statistics.{name}" for name in count_stats),
        arrays_overlap("rules.failed", base_rule_names).alias("base_failed"),
        "rules.kept",
        array_join("rules.failed", ",").alias("failed_rules"),
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_report(
    spans_df: DataFrame,
    base_kinds: Sequence[str],
    sort_spans: Callable[[Column], Column],
) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    spans = col("found")
    return spans_df.withColumn("found", sort_spans(spans)).select(
        "doc_id",
        *(
            size(_filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(_filter_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(spans).alias("spans"),
    )
