"""SentencePiece encoding and decoding, with N-best segmentation of each full text.

Texts are split into chunks between any two bytes that are never adjacent in a piece, and each
distinct chunk is segmented once per batch. Only the N - 1 chunks with the smallest score gap to
their second-best path can differ among a text's N best segmentations, so the search (Soong and
Huang 1991) is restricted to those chunks.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    reverse,
    size,
    transform,
    when,
)

from furrow.llm.batches import (
    Ragged,
    lengths_to_offsets,
    ragged_from_arrow,
    sliced_udf,
    text_udf,
)
from furrow.llm.piece_lattice import Lattices
from furrow.llm.piece_vocabulary import SCORE_UNIT, Vocabulary

EDIT_TYPE = pa.struct(
    {"at": pa.int32(), "removed": pa.int32(), "ids": pa.list_(pa.int32())}
)
ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
)
ENCODING_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<score: double, "
    "edits: array<struct<at: int, removed: int, ids: array<int>>>>>, round_trip boolean"
)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    n_best: int = 4,
    text: str = "text",
    output: str = "encoding",
) -> DataFrame:
    """Add a column with the ``n_best`` segmentations of each full text, without a shuffle.

    ``ids`` and ``score`` are the best segmentation and its log probability. ``alternatives`` holds
    the next-best ones, if any, each as a score and edits to ``ids``; ``nth_best`` reconstructs one.
    ``round_trip`` is true if ``ids`` decodes to the original text. Ties favour longer pieces
    towards the end. Empty text yields empty ids and null text yields null ids; both score 0.
    Duplicate rows get identical results.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    encode_udf = text_udf(
        lambda texts: encode_batch(texts, vocabulary, n_best), ENCODING_SCHEMA, 2**21
    )
    return docs.withColumn(output, encode_udf(text))


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: Column | str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from the token ids. A null array decodes to null.

    Control pieces produce no output. Null or out-of-vocabulary ids decode as the unknown piece,
    and byte pieces that form invalid UTF-8 decode as U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        decoded = decode_batch(ragged_from_arrow(id_lists), vocabulary)
        return pa.array(decoded, pa.string(), mask=np.asarray(id_lists.is_null()))

    def replace_invalid_id(token_id: Column) -> Column:
        is_valid = token_id.between(0, len(vocabulary.scores) - 1)
        return when(is_valid, token_id).otherwise(vocabulary.unknown_id).cast("int")

    return docs.withColumn(
        output, sliced_udf(decode, "string")(transform(ids, replace_invalid_id))
    )


def nth_best(encoding: Column | str, rank: int) -> Column:
    """Return the token ids of the segmentation at ``rank`` (0 is best), or null if none exists."""
    encoding = col(encoding) if isinstance(encoding, str) else encoding
    if rank == 0:
        return encoding["ids"]

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    edits = get(encoding["alternatives"], rank - 1)["edits"]
    return aggregate(reverse(edits), encoding["ids"], apply_edit)


def encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, n_best: int
) -> pa.StructArray:
    """Encode a batch of texts into the struct described in ``encode_texts``."""
    strings = texts.fill_null("").to_pylist()
    chunks, doc_chunks = _split_into_chunks(strings, vocabulary)
    lattices = Lattices(chunks, vocabulary)
    pieces = lattices.best.take(doc_chunks.values)
    ids = Ragged(pieces.values, pieces.offsets[doc_chunks.offsets])
    scores = np.diff(
        lengths_to_offsets(lattices.forward[lattices.last][doc_chunks.values])[
            doc_chunks.offsets
        ]
    )
    token_offsets = Ragged(
        pieces.offsets[:-1] - ids.offsets[doc_chunks.owners()], doc_chunks.offsets
    )
    alternatives = [
        _n_best_alternatives(
            lattices, doc_chunks.row(row), token_offsets.row(row), score, n_best
        )
        for row, score in enumerate(scores.tolist())
    ]
    columns = {
        "ids": pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
        "score": scores * SCORE_UNIT,
        "alternatives": pa.array(alternatives, ALTERNATIVES_TYPE),
        "round_trip": [
            decoded == text
            for decoded, text in zip(decode_batch(ids, vocabulary), strings)
        ],
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def decode_batch(ids: Ragged, vocabulary: Vocabulary) -> list[str]:
    """Decode each list of token ids to text. All ids must be valid."""
    pieces = vocabulary.spellings.take(ids.values)
    texts = Ragged(pieces.values, pieces.offsets[ids.offsets])
    byte_strings = (texts.row(row).tobytes() for row in range(len(ids.offsets) - 1))
    return [data.removeprefix(b" ").decode(errors="replace") for data in byte_strings]


def _split_into_chunks(
    texts: list[str], vocabulary: Vocabulary
) -> tuple[Ragged, Ragged]:
    """Split space-prefixed texts; return the distinct byte chunks and each text's chunk ids."""
    encoded = [f" {text}".encode() if text else b"" for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = lengths_to_offsets([*map(len, encoded)])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjacent.take(
        data[:-1].astype(np.uint16) * 256 + data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    dict_array = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    _, offsets, values = dict_array.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(dict_array.dictionary) + 1)
    chunks = Ragged(np.frombuffer(values, np.uint8, offsets[-1]), offsets)
    return chunks, Ragged(
        dict_array.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
    )


def _n_best_alternatives(
    lattices: Lattices,
    chunk_ids: np.ndarray,
    token_offsets: np.ndarray,
    best_score: int,
    n_best: int,
) -> list[tuple]:
    """Return one text's segmentations ranked 2 to ``n_best``, given each chunk's token offset."""
    if n_best == 1 or not len(chunk_ids):
        return []
    score_gaps = lattices.runner_up[chunk_ids]
    k = min(n_best - 1, len(score_gaps))
    candidates = np.flatnonzero(score_gaps <= np.partition(score_gaps, k - 1)[k - 1])
    top_k_indices = np.sort(
        candidates[np.argsort(score_gaps[candidates], kind="stable")[:k]]
    )
    selected_chunks = chunk_ids[top_k_indices].tolist()
    positions = token_offsets[top_k_indices].tolist()
    best_pieces = [lattices.best.row(chunk_id).tolist() for chunk_id in selected_chunks]
    return [
        (
            (best_score - score_gap) * SCORE_UNIT,
            [
                (pos, len(old), new)
                for pos, old, new in zip(positions, best_pieces, pieces)
                if new != old
            ],
        )
        for score_gap, pieces in islice(
            lattices.search(selected_chunks, n_best), 1, None
        )
    ]
