"""Detect benchmark contamination by comparing items with sliding, item-sized document passages.

Texts are case-folded and tokenized into alphanumeric words, so matching ignores case, punctuation
and whitespace. Matches are scored by the exact weighted Jaccard similarity of their word shingles.
An inverted index of item shingles prunes only passages that cannot reach the threshold.

Setting ``radius`` enables approximate search, which only checks around windows whose 64-bit SimHash
(Charikar 2002) is within that Hamming distance of an item's, using multi-index hashing (Norouzi,
Punjani and Fleet 2012). It finds every verbatim copy, but recall drops with each edit.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    inline,
    log,
    map_from_entries,
    struct,
    xxhash64,
)

from furrow.llm import shingles
from furrow.llm.batches import (
    Ragged,
    group_by_key,
    lengths_to_offsets,
    iter_slices,
    text_udf,
)
from furrow.session import materialize

BLOCKS, BLOCK_VALUES = 4, 2**16
WINDOWS_AT_ONCE, MATCHES_AT_ONCE = 2**13, 2**18
FILTER_SLOTS = 2**20
TEXT_BYTES_PER_LOAD = 2**24
ROUNDING_TOLERANCE = 1e-9


class LeakSearchConfig(NamedTuple):
    """Leak matching criteria and size limits for the benchmark chunk searched in each pass."""

    threshold: float = 0.6
    radius: int | None = None
    shingle_words: int = 2
    min_item_words: int = 5
    items_per_pass: int = 10_000
    shingles_per_pass: int = 2_000_000


class Item(NamedTuple):
    """A benchmark item's ordered shingles, with weights for those shared with other items."""

    id: int | str
    shingles: np.ndarray
    weights: dict[int, float]

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        return np.array([self.weights.get(shingle, 1.0) for shingle in hashes.tolist()])

    def best_passage(
        self, doc: np.ndarray, first: int, last: int
    ) -> tuple[int, np.ndarray]:
        """Return the start and shingles of the best match overlapping ``doc[first : last + 1]``.

        A passage has the item's length, or spans the whole document if that is shorter. It may be
        truncated at a document boundary if at least one shingle matches the item at the same
        position. Ties go to the earliest passage.
        """
        size = len(self.shingles)
        starts = np.arange(first - size + 1, last + 1)
        scores = self._sliding_similarities(doc, starts)
        for start in starts[
            np.argsort(-np.rint(scores / ROUNDING_TOLERANCE), kind="stable")
        ].tolist():
            window = doc[max(start, 0) : start + size]
            aligned_shingles = self.shingles[max(-start, 0) :][: len(window)]
            if len(window) == min(size, len(doc)) or (window == aligned_shingles).any():
                break
        return max(start, 0), window

    def _sliding_similarities(self, doc: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute ``similarity`` at consecutive starts without building a set per passage."""
        positions = np.arange(
            max(starts[0], 0), min(starts[-1] + len(self.shingles), len(doc))
        )
        positions = positions[np.argsort(doc[positions], kind="stable")]
        hashes = doc[positions]
        item_hashes = np.unique(self.shingles)
        # To avoid double counting, skip passages that contain the shingle's previous occurrence.
        first_starts = positions - len(self.shingles) + 1
        repeats = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        first_starts[repeats] = np.maximum(
            first_starts[repeats], positions[repeats - 1] + 1
        )
        bounds = np.clip(
            np.concatenate([first_starts, positions + 1]) - starts[0], 0, len(starts)
        )

        def sum_windows(weights: np.ndarray) -> np.ndarray:
            deltas = np.bincount(
                bounds, np.concatenate([weights, -weights]), len(starts) + 1
            )
            return deltas.cumsum()[:-1]

        in_item = np.isin(hashes, item_hashes)
        return sum_windows(self.weigh(hashes) * in_item) / (
            self.weigh(item_hashes).sum() + sum_windows(1.0 - in_item)
        )

    def similarity(self, window: np.ndarray) -> float:
        """Return the weighted Jaccard similarity to ``window``. Shingle weights default to 1."""
        item_hashes = set(self.shingles.tolist())
        window_hashes = set(window.tolist())
        intersection_weight, union_weight = (
            sum(self.weights.get(shingle, 1.0) for shingle in sorted(hashes))
            for hashes in (item_hashes & window_hashes, item_hashes | window_hashes)
        )
        return intersection_weight / union_weight


def window_size(num_shingles: int) -> int:
    """Return the largest supported window size that fits in an item, covering over 80% of it."""
    size = 1
    while (next_size := size + max(1, size // 4)) <= num_shingles:
        size = next_size
    return size


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each size, yield the SimHash of every sliding window over ``hashes``.

    The 64 bit counters are packed into machine words. Their prefix sums carry into adjacent
    counters, but the difference of two sums is exact because no counter overflows within a window.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    bits = (
        np.unpackbits(hashes.view(np.uint8))
        .astype(counter_dtype)
        .reshape(-1, 64)
        .view(np.uint64)
    )
    prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    for size in sizes:
        bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        yield np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    A matching pair differs by at most ``radius // 4`` bits in at least one of its four 16-bit
    blocks, so each block's table stores a fingerprint under every key within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        entries = np.repeat(
            np.arange(len(fingerprints), dtype=np.int32), len(flip_masks)
        )
        self.tables = [
            group_by_key(entries, (block[:, None] ^ flip_masks).ravel(), BLOCK_VALUES)
            for block in self._blocks(fingerprints)
        ]
        self.occupied = [table.lengths() > 0 for table in self.tables]

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield matching (query index, fingerprint index) pairs, possibly with duplicates."""
        for table, occupied, block in zip(
            self.tables, self.occupied, self._blocks(queries)
        ):
            hits = np.flatnonzero(occupied.take(block))
            candidates = table.take(block[hits].astype(np.intp))
            query_indices = np.repeat(hits, candidates.lengths())
            diff_bits = queries[query_indices] ^ self.fingerprints.take(
                candidates.values
            )
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self.radius)
            yield from zip(
                query_indices[matches].tolist(), candidates.values[matches].tolist()
            )


class FingerprintIndex:
    """Index for finding windows whose SimHash is close to that of an item's first or last window.

    Window sizes grow by about 25% per step, so a few Hamming indexes cover all item lengths.
    """

    def __init__(self, items: Sequence[Item], radius: int):
        fingerprints = defaultdict(list)
        self.origins = defaultdict(list)
        for item_idx, item in enumerate(items):
            size = window_size(len(item.shingles))
            (simhashes,) = window_fingerprints(item.shingles, [size])
            for offset in sorted({0, len(simhashes) - 1}):
                fingerprints[size].append(simhashes[offset])
                self.origins[size].append(item_idx)
        self.by_size = {
            size: HammingIndex(np.array(values, np.uint64), radius)
            for size, values in fingerprints.items()
        }

    def candidates(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document index, item index, first position, last position) per matching window."""
        sizes = list(self.by_size)
        doc_indices = docs.owners()
        for batch_start in range(0, len(docs.values) if sizes else 0, WINDOWS_AT_ONCE):
            batch = docs.values[
                batch_start : batch_start + WINDOWS_AT_ONCE + max(sizes)
            ]
            matches = set()
            for size, simhashes in zip(sizes, window_fingerprints(batch, sizes)):
                for offset, entry in self.by_size[size].search(
                    simhashes[:WINDOWS_AT_ONCE]
                ):
                    doc_idx = int(doc_indices[batch_start + offset])
                    if doc_indices[batch_start + offset + size - 1] == doc_idx:
                        first = batch_start + offset - int(docs.offsets[doc_idx])
                        matches.add(
                            (
                                doc_idx,
                                self.origins[size][entry],
                                first,
                                first + size - 1,
                            )
                        )
            yield from matches


class OverlapIndex:
    """Inverted index for finding every passage that could reach the similarity threshold.

    Such a passage contains at least ``threshold`` of the item's weight. The lowest-weight shingles,
    up to half that amount, are assumed to match so a shared template does not retrieve all its items.
    """

    def __init__(self, items: Sequence[Item], threshold: float):
        hashes, shares, min_overlaps = [], [], []
        for item in items:
            item_hashes = np.unique(item.shingles)
            weights = item.weigh(item_hashes)
            order = np.argsort(weights, kind="stable")
            item_hashes = item_hashes[order]
            normalized_weights = weights[order] / weights.sum()
            assumed_present = normalized_weights.cumsum() < min(threshold, 1) / 2
            hashes.append(item_hashes[~assumed_present])
            shares.append(normalized_weights[~assumed_present])
            min_overlaps.append(threshold - normalized_weights[assumed_present].sum())
        indexed_hashes = np.concatenate([np.empty(0, np.int64), *hashes])
        self.vocabulary, vocab_ids = np.unique(indexed_hashes, return_inverse=True)
        self.entries = Ragged(
            vocab_ids, lengths_to_offsets([len(row) for row in hashes])
        )
        self.owners = self.entries.owners()
        # Use fixed-point integers to avoid drift in long prefix sums, rounding in favour of a match.
        self.shares = np.ceil(
            np.concatenate([[], *shares]) / ROUNDING_TOLERANCE
        ).astype(np.int64)
        self.needed = (np.array(min_overlaps) / ROUNDING_TOLERANCE).astype(np.int64) - 1
        self.sizes = np.array([len(item.shingles) for item in items], np.int64)
        self.occupied = np.zeros(FILTER_SLOTS, bool)
        self.occupied[self.vocabulary & (FILTER_SLOTS - 1)] = True

    def candidates(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield document and item indices with the first and last start that has enough overlap."""
        doc_indices = docs.owners()
        for item_idx, pos, shares in self._matches(docs.values):
            doc_idx = doc_indices[pos]
            prefix_sums = lengths_to_offsets(shares)
            end = np.minimum(pos + self.sizes[item_idx], docs.offsets[doc_idx + 1])
            overlap = (
                prefix_sums[np.searchsorted(item_idx << 32 | pos, item_idx << 32 | end)]
                - prefix_sums[:-1]
            )
            hits = np.flatnonzero(overlap >= self.needed[item_idx])
            doc_idx, item_idx, pos = (
                doc_idx[hits],
                item_idx[hits],
                pos[hits] - docs.offsets[doc_idx[hits]],
            )
            for start, stop in _iter_run_bounds(item_idx << 32 | doc_idx):
                yield int(doc_idx[start]), int(item_idx[start]), int(pos[start]), int(
                    pos[stop - 1]
                )

    def _matches(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sorted (item indices, positions, weight shares) of matches, batched by item."""
        positions = np.flatnonzero(self.occupied.take(hashes & (FILTER_SLOTS - 1)))
        vocab_ids = np.searchsorted(self.vocabulary, hashes[positions])
        in_vocab = self.vocabulary.take(vocab_ids, mode="clip") == hashes[positions]
        postings = group_by_key(
            positions[in_vocab], vocab_ids[in_vocab], len(self.vocabulary)
        )
        match_offsets = lengths_to_offsets(postings.lengths()[self.entries.values])[
            self.entries.offsets[:-1]
        ]
        for start, stop in _iter_run_bounds(match_offsets // MATCHES_AT_ONCE):
            entries = np.arange(self.entries.offsets[start], self.entries.offsets[stop])
            matches = postings.take(self.entries.values[entries])
            entries = np.repeat(entries, matches.lengths())
            order = np.argsort(self.owners[entries] << 32 | matches.values)
            yield self.owners[entries[order]], matches.values[order], self.shares[
                entries[order]
            ]


class ItemIndex:
    """A size-limited chunk of benchmark items and the indexes used to find their candidates."""

    def __init__(self, items: Sequence[Item], config: LeakSearchConfig):
        self.items, self.search = items, config
        self.exact = OverlapIndex(items, config.threshold)
        self.approximate = (
            None if config.radius is None else FingerprintIndex(items, config.radius)
        )

    def candidates(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate spans. Documents shorter than the largest window always get exact search."""
        if self.approximate:
            yield from self.approximate.candidates(docs)
            is_short = docs.lengths() < max(self.approximate.by_size, default=0)
            docs = docs.where(is_short[docs.owners()])
        yield from self.exact.candidates(docs)

    def leaks(self, docs: Ragged) -> list[list[tuple]]:
        """Return each document's best passage per leaked item. Ties go to the earliest passage."""
        best_matches = {}
        for doc_idx, item_idx, *span in self.candidates(docs):
            item = self.items[item_idx]
            start, window = item.best_passage(docs.row(doc_idx), *span)
            similarity = item.similarity(window)
            if similarity >= self.search.threshold:
                match = (
                    -similarity,
                    start,
                    len(window) + self.search.shingle_words - 1,
                )
                best_matches[doc_idx, item_idx] = min(
                    match, best_matches.get((doc_idx, item_idx), match)
                )
        leaks_by_doc = [[] for _ in docs.lengths()]
        for (doc_idx, item_idx), (neg_similarity, start, num_words) in sorted(
            best_matches.items()
        ):
            leaks_by_doc[doc_idx].append(
                (self.items[item_idx].id, -neg_similarity, start, num_words)
            )
        return leaks_by_doc


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item with ``item_id, similarity, first_word, n_words``.

    ``benchmark`` must have the columns ``item_id`` and ``text``. A shingle that appears in k items
    has weight ``1 / (1 + ln k)``, which downweights shared template text. Items that are null or
    shorter than ``min_item_words`` are not distinctive and are ignored; duplicates count once.
    A document shorter than an item is compared with it in full.

    Clean, empty and null texts produce no rows. Duplicate documents are reported once per
    occurrence, and null ids are preserved. Texts are searched in full in a single scan, without a
    shuffle. Each task loads one benchmark chunk at a time, regardless of benchmark size.
    """
    return materialize(
        docs.select(id, inline(_make_leak_udf(benchmark, config)(text))), "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag and return the rest unchanged."""
    return docs.where(F.size(_make_leak_udf(benchmark, config)(text)) == 0)


def _iter_run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the half-open (start, stop) bounds of each run of equal non-negative keys."""
    return pairwise([*np.flatnonzero(np.diff(keys, prepend=-1)).tolist(), len(keys)])


def _shingle_texts(texts: pa.Array, width: int) -> Ragged:
    casefolded = [text.casefold() for text in texts.fill_null("").to_pylist()]
    return shingles.shingle_hashes(
        shingles.word_hashes(casefolded, shingles.is_letter_or_digit), width
    )


def _compute_item_weights(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Compute each item's ``shingles`` and any ``weights`` below 1 from benchmark-wide counts."""
    width = config.shingle_words
    shingle_udf = text_udf(
        lambda texts: _shingle_texts(texts, width).to_arrow(), "array<long>"
    )
    items = benchmark.select(
        "item_id", shingle_udf("text").alias("shingles")
    ).distinct()
    items = items.withColumn("key", xxhash64("item_id", "shingles"))
    items = materialize(items, "items").where(
        F.size("shingles") + width > config.min_item_words
    )
    postings = items.select("key", explode(array_distinct("shingles")).alias("hash"))
    shared_shingles = postings.groupBy("hash").count().where(col("count") > 1)
    entries = collect_list(struct("hash", 1 / (1 + log("count"))))
    by_item = postings.join(shared_shingles, "hash").groupBy("key")
    return items.join(
        by_item.agg(map_from_entries(entries).alias("weights")), "key", "left"
    )


def _chunk_items(
    batches: Iterator[pa.RecordBatch], config: LeakSearchConfig
) -> Iterator[list[Item]]:
    """Yield chunks of weighted items, split at the per-pass limits in ``config``."""
    chunk, num_shingles = [], 0
    for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        hashes = np.array(row["shingles"], np.int64)
        chunk.append(Item(row["item_id"], hashes, dict(row["weights"] or ())))
        num_shingles += len(hashes)
        if (
            len(chunk) >= config.items_per_pass
            or num_shingles >= config.shingles_per_pass
        ):
            yield chunk
            chunk, num_shingles = [], 0
    if chunk:
        yield chunk


def _build_index_files(benchmark: DataFrame, config: LeakSearchConfig) -> list[str]:
    """Index the benchmark chunks on the executors and return their ``SparkFiles`` file names."""

    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_items(batches, config):
            yield pa.record_batch(
                {"index": [cloudpickle.dumps(ItemIndex(chunk, config))]}
            )

    items = materialize(_compute_item_weights(benchmark, config), "weighted")
    num_items, num_shingles = items.agg(count("*"), F.sum(F.size("shingles"))).first()
    num_partitions = math.ceil(
        max(
            1,
            num_items / config.items_per_pass,
            (num_shingles or 0) / config.shingles_per_pass,
        )
    )
    indexes = items.repartition(num_partitions).mapInArrow(
        build_indexes, "index binary"
    )
    paths = sorted(materialize(indexes, "indexes").inputFiles())
    for path in paths:
        # Distribute the files through Spark, as Python may not be able to read the shared storage.
        benchmark.sparkSession.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def _load_indexes(names: Sequence[str]) -> Iterator[ItemIndex]:
    for name in names:
        with pq.ParquetFile(SparkFiles.get(name)) as parquet_file:
            for batch in parquet_file.iter_batches(batch_size=1, use_threads=False):
                yield cloudpickle.loads(batch["index"][0].as_buffer())


def _find_leaks_in_batch(
    names: Sequence[str], width: int, texts: pa.Array
) -> list[list[tuple]]:
    """Return each text's leaks across all benchmark chunks, shingling each text only once."""
    shingled = [
        (row_slice, _shingle_texts(texts[row_slice], width))
        for row_slice in iter_slices(texts)
    ]
    leaks_by_doc = [[] for _ in range(len(texts))]
    for index in _load_indexes(names):
        for row_slice, docs in shingled:
            for doc_leaks, new_leaks in zip(leaks_by_doc[row_slice], index.leaks(docs)):
                doc_leaks.extend(new_leaks)
    return leaks_by_doc


def _make_leak_udf(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Callable[[str], Column]:
    """Build a UDF that returns an array of the leaks in each text."""
    if not 0 < config.shingle_words < config.min_item_words:
        raise ValueError("min_item_words must be larger than shingle_words.")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leak_schema = (
        f"struct<item_id: {id_type}, similarity: double, first_word: int, n_words: int>"
    )
    search_batch = partial(
        _find_leaks_in_batch,
        _build_index_files(benchmark, config),
        config.shingle_words,
    )
    return text_udf(search_batch, f"array<{leak_schema}>", TEXT_BYTES_PER_LOAD)
