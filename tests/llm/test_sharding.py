"""Tests for hierarchical hash sharding: weighting, rebalancing and slot assignment."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from furrow.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.support import assert_same_rows, create_df

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count the keys for each (old shard, new shard) pair, including keys that do not move."""
    pairs = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", old_tree), shard_for_key("id", new_tree))
        .count()
    )
    return {(old, new): count for old, new, count in pairs.collect()}


def test_shard_sizes_match_weights_and_rows_move_only_to_heavier_subtree(spark):
    uniform_tree = build_uniform_tree(12)
    weighted_tree = [
        shard._replace(weight=5) if shard.number == 0 else shard
        for shard in uniform_tree
    ]
    moves = count_shard_moves(spark, uniform_tree, weighted_tree[::-1])
    sizes = Counter()
    for (_, new), count in moves.items():
        sizes[new] += count
    assert sizes == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 16 for shard in weighted_tree},
        rel=0.08,
    )
    for old, new in moves:
        same_rack, same_region = old < 2, old < 4
        assert new == old or new < (1 if same_rack else 2 if same_region else 4)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    assert {new for old, new in moves if new != old} == {8}
    assert sum(moves[old, 8] for old in range(8)) == pytest.approx(
        NUM_KEYS / 9, rel=0.05
    )


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    first, second, *rest = build_uniform_tree(8)
    reweighted_tree = [first._replace(weight=0), second._replace(weight=2), *rest]
    moves = count_shard_moves(spark, build_uniform_tree(8), reweighted_tree)
    assert {(old, new) for old, new in moves if old != new} == {(0, 1)}


def test_slots_are_contiguous_and_independent_of_partitioning_and_id_type(spark):
    rows = [(key, "same") for key in [*range(500), 7, 7, None, None]]
    docs = create_df(spark, "doc_id int, text string", rows)
    input_dfs = [
        docs.repartition(5),
        docs.selectExpr("bigint(doc_id)", "text").coalesce(1),
    ]
    repartitioned, coalesced = (
        assign_shards(df, build_uniform_tree(3), stripes=16).collect()
        for df in input_dfs
    )
    assert_same_rows(repartitioned, coalesced)
    assert_same_rows([row[:2] for row in repartitioned], rows)
    shard_slots = defaultdict(list)
    for row in repartitioned:
        shard_slots[row.placement.shard].append(row.placement.slot)
    assert len(shard_slots) == 3 and all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_slot_assignment_is_distributed_across_tasks(spark, configure, hot):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_id = when(col("id") >= 2000, lit(hot)).otherwise(col("id") + 10)
    docs = spark.range(0, 3000, 1, 3).withColumn("doc_id", skewed_id)
    sharded_df = assign_shards(docs, build_uniform_tree(3), stripes=64)
    rows = sharded_df.select(
        "id", "placement.*", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    hot_key_rows = [row for row in rows if row.id >= 2000]
    (shard,) = {row.shard for row in hot_key_rows}
    slots = sorted(row.slot for row in rows if row.shard == shard)
    assert (
        slots == list(range(len(slots)))
        and sorted(row.slot for row in hot_key_rows) == slots[-1000:]
    )
    assert max(Counter(row.task for row in hot_key_rows).values()) < 300


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    path = tmp_path / "shards"
    write_shards(
        spark.range(300), build_uniform_tree(2), str(path), rows_per_file=64, id="id"
    )
    ids = []
    for shard_dir in path.glob("shard=*"):
        part_files = sorted(shard_dir.rglob("*.parquet"))
        rows = [
            row
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        ids += [row["id"] for row in rows]
    assert sorted(ids) == list(range(300))


@pytest.mark.parametrize(
    "tree", [[], [Shard("r", "k", 0, -1)], build_uniform_tree(1) * 2]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key("id", tree)
