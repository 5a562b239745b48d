"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from furrow.operators.joins import join_summary
from furrow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al. 2014)
    alternate until every component is a star. The edge count never grows, and a long chain
    converges in a logarithmic number of steps. To handle skew, the edges of high-degree nodes are
    aggregated before the shuffle, or joined in a way that adaptive query execution can split.
    Each iteration is materialized, so losing an executor recomputes only one iteration.
    """
    pairs = edges.toDF("one", "other").where(col("one") != col("other"))
    directed_edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    current_edges = materialize(directed_edges.distinct(), "components")
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), "components"
        )
    return current_edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(edges, _min_neighbours(edges, "root"), ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_summary(edges, _min_neighbours(edges, "node"), ["node"])
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).count() == 0
