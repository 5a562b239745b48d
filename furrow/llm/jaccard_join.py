"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

All sets use one global ordering, rarest shingle first. A set of n shingles shares at least
``o = ceil(threshold * n)`` with any similar set, so its first ``n - o + m`` shingles contain at
least m shared ones. Each set picks m from the estimated cost of its candidates (Wang, Li and Feng
2012): a longer prefix reads more postings, but a pair needs correspondingly more prefix matches
before it is verified.

1. Deduplicate identical sets and prune sets whose prefix shingles occur in no other set.
2. Merge shingles that occur in exactly the same sets into one weighted *run*.
3. Select each set's prefix and deduplicate *twins*: sets that differ only in unshared shingles.
4. Group similar sets into a *family* and split it into blocks of bounded size. Replicate each set
   only to the families with which it has enough prefix matches.
5. Process each pair of blocks as a *tile*: count prefix matches per pair, verify the candidates
   and return one row per set. Pairs are never materialized as rows.

Candidates are never truncated. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from furrow.llm import shingles
from furrow.llm.batches import (
    Ragged,
    group_by_key,
    ragged_from_arrow,
    concat_ranges,
    text_udf,
)
from furrow.llm.components import connected_components
from furrow.llm.corpus import join_ids, deduplicate_by_id
from furrow.llm.expressions import record, total
from furrow.operators.joins import join_summary
from furrow.session import materialize

# Cost of comparing one run within a tile, relative to shuffling one posting.
VERIFY_COST = 0.01
# Sets with more runs than this count proportionally more towards the block size.
RUNS_PER_SET = 1024


def similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = 512,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and optionally ``n_links`` for each integer id.

    Text is ASCII-lowercased and split on ASCII whitespace. Each document becomes a set of distinct
    shingles, or a single shingle if it has fewer than ``shingle_words`` words. Two documents are
    linked when their Jaccard similarity is at least ``threshold``, checked in integer arithmetic.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number
    of other documents that are directly linked.

    Null texts and texts without words have an empty set and no links. Rows with a null id are
    dropped. For duplicate ids, the text that sorts last is used. Other columns are ignored.

    Exact duplicates and pages generated from one template take linear time. Counting links among
    g near-duplicates that all differ in different places takes g * g comparisons, distributed over
    tiles of about ``2 * block_sets`` sets. If ``count_links`` is false, sets linked to their
    group's representative are not compared with each other.
    """
    deduplicated = deduplicate_by_id(docs.select(id, text), id, text)
    groups = _build_similarity_groups(
        deduplicated.select(id, text), shingle_words, threshold, count_links, block_sets
    )
    return groups.withColumnRenamed("doc_id", id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 512,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``similarity_groups`` component.

    All columns are preserved. Documents with no words or a null id are kept. At most one row is
    kept per non-null id.
    """
    deduplicated = deduplicate_by_id(docs, id, text)
    groups = _build_similarity_groups(
        deduplicated.select(id, text), shingle_words, threshold, False, block_sets
    )
    duplicate_ids = (
        groups.where(col("doc_id") != col("component_id")).select("doc_id").toDF(id)
    )
    retained_docs = join_ids(
        deduplicated, materialize(duplicate_ids, "surplus"), id, "anti"
    )
    return retained_docs.select(*(f"`{name}`" for name in docs.columns))


def _build_similarity_groups(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    block_sets: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word at least."
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = texts.toDF("doc_id", "text").dropna(subset="doc_id")
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))

    members = materialize(
        _summarise_shingle_sets(texts, shingle_words, ratio), "members"
    )
    unique_sets = members.where("may_link").groupBy("digest", "size")
    unique_sets = unique_sets.agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    unique_sets = materialize(unique_sets, "classes")
    sets = join_ids(
        texts.toDF("set_id", "text"), unique_sets.select("set_id"), "set_id", "semi"
    )
    sets = sets.select(
        "set_id",
        _map_shingle_sets(shingle_words, Ragged.to_arrow, "array<long>").alias(
            "shingles"
        ),
    )
    runs = _shared_runs(materialize(sets, "sets")).join(
        unique_sets.drop("digest"), "set_id"
    )
    profiles = materialize(_with_prefixes(runs, ratio), "profiles")

    clusters = unique_sets.join(
        _cluster_sets(profiles, ratio, count_links, block_sets), "set_id", "left"
    )
    groups = members.join(clusters, ["digest", "size"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "set_id", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def _cluster_sets(
    profiles: DataFrame, ratio: Fraction, count_links: bool, block_sets: int
) -> DataFrame:
    """Return each set's component ``root`` (null if unmatched) and its ``links`` to other sets.

    Sets with the same size and runs (``twins``) have the same matches, so only one representative
    of each group is compared.
    """
    runs_as_text = col("runs").cast("array<string>")
    profiles = profiles.withColumn(
        "twins", sha2(concat_ws(",", "size", runs_as_text), 256)
    )
    shared_cols = [
        name for name in profiles.columns if name not in ("twins", "set_id", "copies")
    ]
    deduplicated = profiles.groupBy("twins").agg(
        F.min("set_id").alias("set_id"),
        F.sum("copies").alias("copies"),
        *(first(name).alias(name) for name in shared_cols),
    )
    deduplicated = materialize(deduplicated, "twins")
    edges = materialize(
        _find_links(deduplicated, ratio, count_links, block_sets), "links"
    )
    roots = connected_components(edges.select("set_id", "root")).toDF("first", "root")
    link_counts = edges.groupBy("set_id").agg(F.sum("links")).toDF("first", "links")

    representatives = deduplicated.select("twins", "set_id", "copies").toDF(
        "twins", "first", "all_copies"
    )
    representatives = representatives.join(link_counts, "first", "left").join(
        roots, "first", "left"
    )
    twins_match = col("size") <= col("reach")
    root = when(twins_match | col("links").isNotNull(), coalesce("root", "first"))
    twin_links = when(twins_match, col("all_copies") - col("copies")).otherwise(0)
    return profiles.join(representatives, "twins").select(
        "set_id", root.alias("root"), (zeroifnull("links") + twin_links).alias("links")
    )


def _map_shingle_sets(
    shingle_words: int, func: Callable[[Ragged], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the shingle sets of the ``text`` column."""

    def compute(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).fill_null("").to_pylist()
        words = shingles.word_hashes(lowercased, shingles.is_not_blank)
        return func(shingles.distinct(shingles.shingle_hashes(words, shingle_words)))

    return text_udf(compute, return_type)("text")


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(ratio * size)`` in integer arithmetic to avoid rounding errors."""
    scaled = size * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))


def _max_candidate_size(overlap: Column, ratio: Fraction) -> Column:
    """Return the largest set size that can match a set of this ``size``, given ``overlap``."""
    scaled = overlap * (ratio.numerator + ratio.denominator)
    return call_function("div", scaled, lit(ratio.numerator)) - col("size")


def _summarise_shingle_sets(
    texts: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return each document's set size, 128-bit digest and ``may_link`` flag.

    Shingles unique to one document sort first, and a prefix containing only those cannot match.
    To prune such documents, it is enough to sample the same part of the hash range in every
    document, at twice the prefix fraction. Documents that the sample cannot rule out simply
    proceed to the join.
    """

    def summarise(sets: Ragged) -> pa.Array:
        sums = []
        for values in (sets.values, shingles.mix64(sets.values).view(np.int64)):
            sums.append(np.diff(np.concatenate([[0], np.cumsum(values)])[sets.offsets]))
        digests = pa.StructArray.from_arrays(sums, ["high", "low"])
        return pa.StructArray.from_arrays([sets.lengths(), digests], ["size", "digest"])

    def sample_hashes(sets: Ragged) -> pa.Array:
        return sets.where((sets.values & 1023) < int(2048 * (1 - ratio))).to_arrow()

    summary = _map_shingle_sets(
        shingle_words, summarise, "size long, digest struct<high: long, low: long>"
    )
    unshared_counts = (
        texts.select(
            "doc_id",
            explode(
                _map_shingle_sets(shingle_words, sample_hashes, "array<long>")
            ).alias("hash"),
        )
        .groupBy("hash")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    size = col("size")
    may_link = (size > 0) & (size - zeroifnull("own") >= _min_overlap(size, ratio))
    return (
        texts.select("doc_id", summary.alias("set"))
        .select("doc_id", "set.*")
        .join(unshared_counts, "doc_id", "left")
        .select("doc_id", "size", "digest", may_link.alias("may_link"))
    )


def _shared_runs(sets: DataFrame) -> DataFrame:
    """Return each set's shared runs, keyed by minimum hash, with ``weight`` as the shingle count."""
    postings = sets.select("set_id", explode("shingles").alias("hash"))
    shingle_stats = postings.groupBy("hash").agg(
        (count("*") - 1).alias("others"), bit_xor(xxhash64("set_id")).alias("holders")
    )
    return (
        join_summary(
            postings, shingle_stats.where(col("others") > 0), ["hash"], "inner"
        )
        .groupBy("set_id", "holders", "others")
        .agg(F.min("hash").alias("run"), count("*").alias("weight"))
    )


def _with_prefixes(runs: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per set with its sorted runs, prefix length and required match count.

    Each candidate accounts for at least the required number of matches, which bounds the candidate
    count. The prefix length minimises the cost of reading postings plus verifying candidates.

    ``reach`` is the maximum size of a matching set, given the number of shared shingles. Frequent
    runs are those at least half as frequent as the last run in the prefix. The first of them is
    the ``family`` key, and ``typical`` is the number of shingles in frequent runs minus the rest.
    """
    set_window = Window.partitionBy("set_id")
    cumulative_window = set_window.orderBy("others", "run").rowsBetween(
        Window.unboundedPreceding, 0
    )
    shared_weight = F.sum("weight").over(set_window)
    suffix_weight = shared_weight - F.sum("weight").over(cumulative_window)
    min_matches = _min_overlap(col("size"), ratio) - suffix_weight
    n_postings = F.sum("others").over(cumulative_window)
    n_matches = F.sum(col("others") * col("weight")).over(cumulative_window)
    max_candidates = least(n_postings, try_divide(n_matches, min_matches))
    cost = n_postings + VERIFY_COST * count("*").over(set_window) * max_candidates
    prefix_length = count("*").over(cumulative_window)
    choice = record(
        cost=cost, prefix=prefix_length, required=min_matches, crowd=col("others")
    )
    frequent_runs = F.filter(
        "ordered", lambda x: 2 * x["others"] >= col("choice.crowd")
    )
    columns = {
        "shared": shared_weight,
        "behind": suffix_weight,
        "choice": when(min_matches >= 1, choice),
    }
    run = struct("others", "run", "weight", "behind")
    return (
        runs.withColumns(columns)
        .where(col("shared") >= _min_overlap(col("size"), ratio))
        .groupBy("set_id", "size", "copies", "shared")
        .agg(
            sort_array(collect_list(run)).alias("ordered"),
            F.min("choice").alias("choice"),
        )
        .select(
            *(
                "set_id",
                "size",
                "copies",
                "choice.prefix",
                "choice.required",
                "choice.crowd",
            ),
            col("ordered.run").alias("runs"),
            col("ordered.weight").alias("weights"),
            "ordered.behind",
            _max_candidate_size(col("shared"), ratio).alias("reach"),
            get(frequent_runs, 0)["run"].alias("family"),
            (2 * total(frequent_runs["weight"]) - col("size")).alias("typical"),
        )
    )


def _find_links(
    profiles: DataFrame, ratio: Fraction, count_links: bool, block_sets: int
) -> DataFrame:
    """Return edges from ``set_id`` to a connected ``root``, with partial ``links`` counts."""

    def compare(tile: pa.Table) -> pa.Table:
        return compare_in_tile(tile, ratio)

    def compare_by_tile(sets: DataFrame) -> DataFrame:
        tiles = _assign_tiles(sets, ratio, block_sets).groupBy(
            "first_block", "second_block"
        )
        return tiles.applyInArrow(compare, "set_id long, root long, links long")

    if count_links:
        return compare_by_tile(profiles.withColumn("settled", lit(False)))
    linked_sets = materialize(
        _link_to_representatives(profiles, ratio, block_sets), "followers"
    )
    has_root = col("root").isNotNull()
    regrouped = profiles.join(linked_sets, "set_id", "left").withColumns(
        {
            "settled": has_root,
            "family": record(name=coalesce("root", "family"), settled=has_root),
        }
    )
    return compare_by_tile(regrouped).unionByName(
        linked_sets.withColumn("links", lit(0))
    )


def _link_to_representatives(
    profiles: DataFrame, ratio: Fraction, block_sets: int
) -> DataFrame:
    """Return sets with a high-frequency prefix run that match their family's representative.

    The representative, ``root``, has the highest ``typical`` score among the high-frequency sets
    whose prefix contains the family's run.
    """
    skewed_sets = profiles.where(col("crowd") > block_sets)
    skewed_sets = skewed_sets.withColumn("held", map_from_arrays("runs", "weights"))
    representatives = (
        skewed_sets.withColumn(
            "family", explode(F.slice("runs", 1, col("prefix").cast("int")))
        )
        .groupBy("family")
        .agg(max_by("set_id", struct("typical", "set_id")).alias("root"))
        .join(skewed_sets.select("family").distinct(), "family")
        .join(
            skewed_sets.selectExpr("set_id root", "size root_size", "held root_held"),
            "root",
        )
    )
    shared_weights = map_zip_with(
        "held", "root_held", lambda _, a, b: when(a == b, a).otherwise(0)
    )
    min_overlap = _min_overlap(col("size") + col("root_size"), ratio / (1 + ratio))
    linked_sets = skewed_sets.join(representatives, "family").where(
        total(map_values(shared_weights)) >= min_overlap
    )
    return linked_sets.select("set_id", "root")


def _assign_tiles(profiles: DataFrame, ratio: Fraction, block_sets: int) -> DataFrame:
    """Replicate each set per block that may contain a match, keyed by that block and its own.

    Similar sets match each other's prefixes, and therefore each other's families, so each pair is
    compared in exactly one tile. This only needs their first required matches, each of which must
    be followed by enough shingles to complete the overlap (positional filtering, Xiao et al. 2008).
    Members of a ``settled`` family are already connected and are not compared with each other.
    """
    weighted_count = F.sum(greatest(lit(1), F.size("runs") / RUNS_PER_SET))
    families = profiles.groupBy("family").agg(
        ceil(weighted_count / block_sets).alias("blocks")
    )
    prefix = F.slice(
        arrays_zip("runs", "weights", "behind"), 1, col("prefix").cast("int")
    )
    max_overlap = col("required") - 1 + col("weight") + col("behind")
    postings = profiles.select(
        *("set_id", "family", "settled", "required", "size", "reach"),
        inline(prefix).alias("run", "weight", "behind"),
    ).withColumn("reach", least("reach", _max_candidate_size(max_overlap, ratio)))
    inverted_index = postings.groupBy("run", col("family").alias("host")).agg(
        count("*").alias("holders"),
        F.min("required").alias("asked"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    assignments = (
        postings.join(inverted_index, "run")
        .where("host != family OR (holders > 1 AND NOT settled)")
        .where("smallest <= reach AND size <= farthest")
        .groupBy("set_id", "host")
        .agg((F.sum("weight") >= F.min(least("required", "asked"))).alias("enough"))
        .where("enough")
    )
    assignments = join_summary(
        assignments, families.toDF("host", "host_blocks"), ["host"], "inner"
    )
    source_block = record(
        family=col("family"), block=pmod(xxhash64("set_id"), col("blocks"))
    )
    target_block = record(family=col("host"), block=col("host_block"))
    return (
        join_summary(profiles, families, ["family"], "inner")
        .join(assignments, "set_id")
        .withColumn("host_block", explode(sequence(lit(0), col("host_blocks") - 1)))
        .select(
            least(source_block, target_block).alias("first_block"),
            greatest(source_block, target_block).alias("second_block"),
            (
                (source_block > target_block).cast("int")
                - (source_block < target_block).cast("int")
            ).alias("side"),
            (_min_overlap(col("size"), ratio) - col("required")).alias("suffix"),
            *("set_id", "size", "reach", "copies", "prefix", "runs", "weights"),
        )
    )


def compare_in_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Link similar sets with opposite ``side``, or any similar sets if the tile is a single block.

    Outside their prefixes, two sets can overlap by at most the longer ``suffix``. The remaining
    overlap must come from the prefixes, and is at least the required match count of one of the sets.
    """
    ids, sizes, max_sizes, copies, prefix_lengths, suffix_lengths, sides = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "reach", "copies", "prefix", "suffix", "side")
    )
    weights = ragged_from_arrow(tile["weights"])
    run_hashes, run_ids = np.unique(
        ragged_from_arrow(tile["runs"]).values, return_inverse=True
    )
    runs = Ragged(run_ids, weights.offsets)
    prefix_indices = concat_ranges(runs.offsets[:-1], prefix_lengths)
    postings = group_by_key(
        runs.owners()[prefix_indices], run_ids[prefix_indices], len(run_hashes)
    )

    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    probe_weights = np.zeros(len(run_hashes), np.int64)
    for probe in range(1, len(ids)):
        hits = postings.take(runs.row(probe)[: prefix_lengths[probe]])
        hit_weights = np.repeat(
            weights.row(probe)[: prefix_lengths[probe]], hits.lengths()
        )
        prefix_overlap = np.bincount(hits.values, hit_weights, len(ids))
        min_overlap = -(
            -ratio.numerator
            * (sizes + sizes[probe])
            // (ratio.numerator + ratio.denominator)
        )
        is_candidate = (
            (
                prefix_overlap
                >= min_overlap - np.maximum(suffix_lengths, suffix_lengths[probe])
            )
            & (sizes <= max_sizes[probe])
            & (sizes[probe] <= max_sizes)
            & (sides == -sides[probe])
        )
        candidates = np.flatnonzero(is_candidate[:probe])
        if not len(candidates):
            continue
        probe_weights[runs.row(probe)] = weights.row(probe)
        candidate_runs = runs.take(candidates)
        overlap = np.add.reduceat(
            probe_weights[candidate_runs.values], candidate_runs.offsets[:-1]
        )
        probe_weights[runs.row(probe)] = 0
        matches = candidates[overlap >= min_overlap[candidates]]
        link_counts[matches] += copies[probe]
        link_counts[probe] += copies[matches].sum()
        roots[np.isin(roots, roots[matches])] = probe

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {"set_id": ids, "root": min_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
