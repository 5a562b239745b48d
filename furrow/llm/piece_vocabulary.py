"""Load a SentencePiece model file into the arrays used by the piece lattice."""

import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece

from furrow.llm.batches import Ragged, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# Log probabilities are quantised to multiples of this unit, so that sums and ties are exact.
SCORE_UNIT = 2.0**-16
BYTE_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Pieces stored as UTF-8 bytes, with the word boundary marker replaced by a space.

    In the trie, ``arcs[k]`` is ``node * 256 + byte`` and leads to node ``k + 1``, and ``piece_at``
    is the piece that ends at a node, or -1. ``adjacent`` flags byte pairs that occur in any piece.
    """

    spellings: Ragged
    scores: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    is_character: np.ndarray
    arcs: pd.Index
    piece_at: np.ndarray
    adjacent: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: byte fallback, a leading word boundary marker and no other
    normalisation. Unigram scores are already log probabilities. A BPE model stores only merge
    ranks, which are converted to probabilities using Zipf's law. The best segmentation then favours
    fewer pieces and earlier merges, but may differ from the result of applying the merges in order.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if model.unk_id() in byte_ids or model.normalize("A  ﬁ\n") != "▁A▁▁ﬁ\n":
        raise ValueError(
            f"{path} has no byte fallback, or changes texts before it encodes them."
        )

    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = {
        id: model.id_to_piece(id).replace("▁", " ")
        for id in ids
        if not any(check(id) for check in special_token_checks)
    }
    piece_scores = np.array([model.get_score(id) for id in pieces])
    if np.all(piece_scores == piece_scores.round()):
        likelihoods = 1 / np.arange(1, len(piece_scores) + 1)
        piece_scores = np.log(likelihoods / likelihoods.sum())
    scores = np.full(len(ids), piece_scores.min() - BYTE_PENALTY)
    scores[list(pieces)] = piece_scores

    piece_bytes = [pieces.get(id, "").encode() for id in ids]
    trie = _build_trie({id: piece_bytes[id] for id in pieces})
    piece_bytes[model.unk_id()] = " ⁇ ".encode()
    for byte, id in enumerate(byte_ids):
        piece_bytes[id] = bytes([byte])
    return Vocabulary(
        Ragged(
            np.frombuffer(b"".join(piece_bytes), np.uint8),
            lengths_to_offsets([*map(len, piece_bytes)]),
        ),
        np.round(scores / SCORE_UNIT).astype(np.int64),
        model.unk_id(),
        byte_ids,
        np.array([len(pieces.get(id, "")) == 1 for id in ids]),
        *trie,
    )


def _build_trie(pieces: Mapping[int, bytes]) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    transitions = {}
    terminals = {}
    adjacent = np.zeros(256 * 256, bool)
    for id, piece in pieces.items():
        node = 0
        for byte in piece:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        terminals[node] = id
        adjacent[[first * 256 + second for first, second in zip(piece, piece[1:])]] = (
            True
        )
    piece_at = np.array(
        [terminals.get(node, -1) for node in range(len(transitions) + 1)], np.int32
    )
    return pd.Index(np.fromiter(transitions, np.int64)), piece_at, adjacent
