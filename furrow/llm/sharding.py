"""CRUSH-style shard assignment over a weighted hierarchy of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child gets an exponential draw from a hash of
the row key and its path, divided by its weight, and the smallest is selected (Weil et al. 2006).
Children receive rows in proportion to their weights, and draws are independent of siblings. After
reweighting, rows move only into or out of reweighted subtrees, never between two unchanged ones.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from furrow.llm.corpus import join_ids
from furrow.llm.expressions import nested_literal, record
from furrow.session import materialize

MAX_BROADCAST_OFFSETS = 1_000_000


class Shard(NamedTuple):
    """A leaf of the tree. Racks and regions sum their shards' weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so its other shards also gain and lose some rows.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key, hashed as a string. All null keys map to one shard."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must differ.")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    key = (col(key) if isinstance(key, str) else key).cast("string")

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["path"], key), 12) + 0.5) / 2.0**52
        return record(wait=-log(uniform) / child["weight"], node=child["node"])

    node = lit(0)
    for level in _build_tree_levels(tree):
        children = nested_literal(
            level, "array<array<struct<path: string, weight: double, node: int>>>"
        )
        node = array_min(transform(get(children, node), score_child))["node"]
    return node


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Build per-level adjacency lists. ``node`` is a next-level index or a leaf's shard number."""
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        weights = defaultdict(float)
        for shard in sorted(shard for shard in tree if shard.weight):
            weights[shard[:depth]] += shard.weight
        nodes = {
            path: path[2] if depth == 3 else index for index, path in enumerate(weights)
        }
        level = [[] for _ in parents]
        for path, weight in weights.items():
            child = {
                "path": "/".join(map(str, path)),
                "weight": weight,
                "node": nodes[path],
            }
            level[parents[path[:-1]]].append(child)
        levels.append(level)
        parents = nodes
    return levels


def assign_shards(
    docs: DataFrame,
    tree: Sequence[Shard],
    *,
    stripes: int = 1024,
    id: str = "doc_id",
    output: str = "placement",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the id and the tree, so dominant sources and duplicate texts cause no
    skew. Slots follow a hash of the id, giving a reproducible pseudorandom order. Each shard is
    numbered in parallel across ``stripes`` buckets, whose sizes come from a scan of the ids alone.
    Rows with the same id (including null) get the same shard and adjacent slots in arbitrary order.
    Ids with more than ``stripes`` rows are salted across tasks and share the shard's last slots.
    """
    keyed_df = docs.select(
        struct("*").alias("row"),
        shard_for_key(id, tree).alias("shard"),
        xxhash64(col(id).cast("string")).alias("key"),
    )
    striped_df = _assign_stripes(keyed_df, stripes)
    stripe_size = col("count")
    running_window = Window.partitionBy("shard").orderBy("stripe")
    offsets_df = striped_df.groupBy("shard", "stripe").count()
    offsets_df = offsets_df.select(
        "shard",
        "stripe",
        (F.sum(stripe_size).over(running_window) - stripe_size).alias("offset"),
    )
    if len(tree) * stripes <= MAX_BROADCAST_OFFSETS:
        offsets_df = broadcast(offsets_df)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy(col("row")[id])
    )
    placement = record(shard=col("shard"), slot=col("offset") + col("place") - 1)
    numbered_df = striped_df.withColumn("place", row_number).join(
        offsets_df, ["shard", "stripe"]
    )
    return numbered_df.select(
        col("row").withField(output, placement).alias("row")
    ).select("row.*")


def _assign_stripes(df: DataFrame, stripes: int) -> DataFrame:
    """Add a ``stripe`` column derived from the key, salting hot keys across additional stripes.

    The salt depends on row position and is nondeterministic, so salted rows are materialized.
    """
    df = df.withColumn("stripe", pmod("key", lit(stripes)))
    hot_keys_df = df.groupBy("key").count().where(col("count") > stripes).select("key")
    hot_keys_df = materialize(hot_keys_df, "hot-keys")
    if hot_keys_df.isEmpty():
        return df
    salted_stripe = stripes + pmod(
        xxhash64(monotonically_increasing_id()), lit(stripes)
    )
    salted_df = join_ids(df, hot_keys_df, "key", "semi").withColumn(
        "stripe", salted_stripe
    )
    return join_ids(df, hot_keys_df, "key", "anti").unionByName(
        materialize(salted_df, "dealt")
    )


def write_shards(
    docs: DataFrame,
    tree: Sequence[Shard],
    path: str,
    *,
    rows_per_file: int = 100_000,
    id: str = "doc_id",
) -> None:
    """Write Parquet partitioned as ``shard=N/part=M``, with each part sorted by a ``slot`` column.

    Existing ``shard``, ``part`` and ``slot`` columns are overwritten. Raises if ``path`` exists.
    """
    sharded_df = assign_shards(docs, tree, id=id, output="slot")
    slot = col("slot.slot")
    output_df = sharded_df.withColumns(
        {"shard": col("slot.shard"), "part": floor(slot / rows_per_file), "slot": slot}
    )
    sorted_df = output_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
