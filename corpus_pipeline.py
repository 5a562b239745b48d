"""From raw documents to piece ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the ``documents`` schema. Each stage's output is materialized as Parquet in the shared
directory, so losing an executor only recomputes part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from furrow.llm.corpus import read_corpus
from furrow.llm.decontamination import drop_contaminated
from furrow.llm.findings import generate_synthetic_findings
from furrow.llm.jaccard_join import drop_near_duplicates
from furrow.llm.piece_vocabulary import load_vocabulary
from furrow.llm.pii import PII_FORMATS, fit_pii_model, redact_pii
from furrow.llm.quality_rules import drop_low_quality
from furrow.llm.segmentation import encode_texts
from furrow.session import build_session, materialize


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules. Null and empty texts go, as too short."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's smallest id.

    Identical rows are kept once. Documents with no words or no id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` table item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with markers in place of personal data and with ``n_chars`` counted anew.

    A null text stays null, and so does its length.
    """
    model = fit_pii_model(generate_synthetic_findings(docs, PII_FORMATS))
    return redact_pii(docs, model).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source, piece ids and next-best segmentations.

    Empty text yields no piece ids, and null text yields null.
    """
    return encode_texts(docs, load_vocabulary()).select(
        "doc_id", "lang", "source", "encoding.*"
    )


STAGES = [
    ("quality_rules", keep_readable),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
