"""Tests that task retries do not change the output of operators that shuffle or persist rows."""

import pytest
from pyspark import TaskContext

from furrow.llm.decontamination import find_leaks
from furrow.llm.jaccard_join import similarity_groups
from furrow.llm.sharding import assign_shards, build_uniform_tree
from furrow.session import run_jobs_concurrently
from tests.llm.texts import apply_random_edits, prose
from tests.support import assert_same_rows, create_df

OPERATORS = {
    "groups": similarity_groups,
    "leaks": lambda docs: find_leaks(
        docs, docs.where("doc_id < 2").toDF("item_id", "text")
    ),
    "shards": lambda docs: assign_shards(docs, build_uniform_tree(3), stripes=4),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_failure_after_emitting_rows_does_not_change_output(spark, rng, name):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This task fails on purpose.")

    originals = [prose(rng, 120) for _ in range(6)]
    texts = originals + [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(3))
        for _ in range(30)
    ]
    rows = [*enumerate(texts), *[(7, texts[7])] * 20]
    docs = create_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    flaky_df = docs.mapInArrow(fail_once, docs.schema)
    baseline, retried = run_jobs_concurrently(
        spark,
        lambda: OPERATORS[name](docs).collect(),
        lambda: OPERATORS[name](flaky_df).collect(),
    )
    assert baseline
    assert_same_rows(retried, baseline)
