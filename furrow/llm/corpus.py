"""Utilities to read a corpus, sample training examples and select documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from furrow.session import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
MAX_BROADCAST_IDS = 2_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(id: str, folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, using the CRC-32 of its string id modulo ``folds``."""
    return crc32(col(id).cast("string").cast("binary")) % folds == fold


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, id: str, text: str
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``limit`` labelled documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored, and null text is treated as empty. Texts are
    deduplicated so that repeats cannot bias a model; conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.select(col(id).alias("id"), col(label).cast("int").alias("label"))
        .where(col("id").isNotNull() & col("label").isin(0, 1))
        .orderBy(xxhash64("id"), "id", "label")
        .limit(limit)
    )
    texts = docs.select(col(id).alias("id"), coalesce(text, lit("")).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "id")
    return examples.groupBy("text").agg(F.max("label").alias("label"))


def join_ids(docs: DataFrame, ids: DataFrame, id: str, how: str) -> DataFrame:
    """Join documents to a narrow table of ids and numeric columns, which must be cheap to count.

    Tables of up to ``MAX_BROADCAST_IDS`` rows are broadcast to avoid shuffling the document text.
    Larger tables use a shuffle join, with the same result.
    """
    return docs.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, id, how
    )


def deduplicate_by_id(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Keep the row whose text sorts last for each id. All rows with a null id are preserved."""
    counts = docs.groupBy(col(id).alias("key")).agg(count(id).alias("rows"))
    duplicate_ids = counts.where(col("rows") > 1).select(col("key").alias(id))
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids, "repeated")
    duplicates = docs.join(duplicate_ids, id, "semi").select(struct("*").alias("row"))
    row = col("row")
    last_row = max_by(row, struct(row[text], to_json(row)))
    deduped = (
        duplicates.groupBy(row[id].alias("key"))
        .agg(last_row.alias("last"))
        .select("last.*")
    )
    return docs.join(duplicate_ids, id, "anti").unionByName(deduped)
