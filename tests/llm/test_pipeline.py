"""End-to-end tests for the corpus pipeline. The email address and texts are synthetic."""

from pyspark.sql.functions import lit

import corpus_pipeline
from furrow.llm.corpus import SCHEMAS
from furrow.llm.segmentation import decode_ids
from furrow.session import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, prose
from tests.support import assert_same_rows, create_df


def write_corpus(spark, data_dir, texts, items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for name, data in {"documents": rows, "benchmark": enumerate(items)}.items():
        create_df(spark, SCHEMAS[name], data).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, vocabulary, rng, tmp_path):
    clean, duplicate, pii_prefix, null_id_text, item = (
        prose(rng, n) for n in (20_000, 200, 40, 40, 30)
    )
    texts = [
        (1, clean),
        (1, clean),
        (2, duplicate.upper()),
        (3, duplicate),
        (4, duplicate),
        (5, apply_random_edits(rng, duplicate, 2)),
        (6, f"{prose(rng, 100)} {item} {prose(rng, 100)}"),
        (7, f"{pii_prefix} ann@farm.example"),
        (None, null_id_text),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [item]))
    assert_same_rows(
        decode_ids(result.where("round_trip"), vocabulary)
        .select("doc_id", "decoded")
        .collect(),
        [
            (1, clean),
            (3, duplicate),
            (7, f"{pii_prefix} [EMAIL]"),
            (None, null_id_text),
        ],
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "encoding", lit("own")
    )
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir), name)
        assert filtered_df.dtypes == docs.dtypes and filtered_df.isEmpty()
    assert final_stage(spark, docs, data_dir).isEmpty()
