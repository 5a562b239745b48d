"""Tests for N-best segmentation against exhaustive search, and for lossless round trips."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm.piece_vocabulary import DEFAULT_MODEL, SCORE_UNIT, load_vocabulary
from furrow.llm.segmentation import decode_ids, encode_batch, encode_texts, nth_best
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import create_df

SHORT_TEXTS = [
    "the",
    "unrest",
    "a cat ran",
    "in  it.\n",
    "aaaaaaaa",
    "é収🦬 on",
    "to to to",
]
SHORT_TEXTS += ["▁", "  "]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def collect_segmentations(vocabulary, texts, n_best):
    """Return the N-best segmentations of each text as (score, token IDs) pairs."""
    results = []
    for encoding in encode_batch(
        pa.array(texts, "string"), vocabulary, n_best
    ).to_pylist():
        assert encoding["round_trip"]
        results.append([(encoding["score"], encoding["ids"])])
        for alternative in encoding["alternatives"]:
            ids = list(encoding["ids"])
            for edit in reversed(alternative["edits"]):
                ids[edit["at"] : edit["at"] + edit["removed"]] = edit["ids"]
            results[-1].append((alternative["score"], ids))
    return results


@pytest.mark.parametrize("n_best", [1, 2, 4, 50])
def test_n_best_matches_exhaustive_search(vocabulary, model_file, n_best):
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    pieces = {
        model.id_to_piece(i).replace("▁", " "): i for i in range(model.get_piece_size())
    }

    def iter_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if text[:end] in pieces or end == 1:
                byte_fallback_ids = [
                    pieces[f"<0x{byte:02X}>"] for byte in text[0].encode()
                ]
                head = (
                    [pieces[text[:end]]] if text[:end] in pieces else byte_fallback_ids
                )
                yield from ((*head, *rest) for rest in iter_segmentations(text[end:]))

    for text, actual in zip(
        SHORT_TEXTS, collect_segmentations(vocabulary, SHORT_TEXTS, n_best)
    ):
        candidates = iter_segmentations(f" {text}")
        scores = {
            ids: vocabulary.scores[list(ids)].sum() * SCORE_UNIT for ids in candidates
        }
        assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
            :n_best
        ]
        assert all(scores[tuple(ids)] == score for score, ids in actual)
        assert len({tuple(ids) for _, ids in actual}) == len(actual)


def test_unigram_n_best_matches_sentencepiece(vocabulary, model_file, tmp_path, rng):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(model_file.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, vocabulary.scores):
        piece.score = score * SCORE_UNIT + rng.random()
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        "Harvesting wheat takes patience.",
        "Überall blühen 🦬 Wiesen",
        "x = f(y);\nreturn",
    ]
    for text, actual in zip(
        texts, collect_segmentations(load_vocabulary(str(path)), texts, 6)
    ):
        assert [ids for _, ids in actual] == reference.nbest_encode_as_ids(text, 6)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁\nab"), min_size=1, max_size=4))
def test_encoding_round_trips_and_is_independent_of_batching(vocabulary, texts):
    assert collect_segmentations(vocabulary, texts, 3) == [
        collect_segmentations(vocabulary, [text], 3)[0] for text in texts
    ]


def test_best_and_alternative_segmentations_decode_to_input(
    spark, vocabulary, model_file, rng
):
    texts = [*EDGE_CASE_TEXTS, prose(rng, 400_000), "ab" * 3000, "same", "same"]
    encoded_df = encode_texts(documents(spark, texts), vocabulary, n_best=3)
    assert (
        column(decode_ids(encoded_df, vocabulary, ids="encoding.ids"), "decoded")
        == texts
    )
    third_best = column(
        encoded_df.withColumn("third", nth_best("encoding", 2)), "third"
    )
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    assert (
        third_best[:2] == [None, None]
        and reference.decode(third_best[-4:]) == texts[-4:]
    )
    assert third_best[-1] == collect_segmentations(vocabulary, ["same"], 3)[0][2][1]


def test_decode_handles_null_empty_control_and_invalid_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = enumerate([None, [], [1, 2], [None], [-1, 10**12], [lead_byte_id]])
    decoded_df = decode_ids(
        create_df(spark, "doc_id int, ids array<bigint>", rows), vocabulary
    )
    assert column(decoded_df, "decoded") == [None, "", "", "⁇ ", "⁇  ⁇ ", "�"]
