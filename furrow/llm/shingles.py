"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from collections.abc import Callable, Sequence

import numpy as np

from furrow.llm.batches import Ragged, lengths_to_offsets, concat_ranges

CharacterPredicate = Callable[[np.ndarray], np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection that maps similar inputs to unrelated outputs."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed = (mixed ^ (mixed >> np.uint64(30))) * FIRST_MIXER
    mixed = (mixed ^ (mixed >> np.uint64(27))) * SECOND_MIXER
    return mixed ^ (mixed >> np.uint64(31))


def is_not_blank(points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are not ASCII whitespace."""
    return (points != 0x20) & ((points < 0x09) | (points > 0x0D))


def is_letter(points: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(points.view("U1"))


def is_letter_or_digit(points: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(points.view("U1"))


def code_points(texts: Sequence[str], is_word_char: CharacterPredicate) -> Ragged:
    """Encode word characters as code point + 1 and others as 0, zero-padding each text's ends."""
    padded = "".join([f" {text} " for text in texts])
    points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    alphabet = np.arange(points.max(initial=0) + 1, dtype=np.uint32)
    lookup_table = (alphabet + 1) * is_word_char(alphabet)
    return Ragged(
        lookup_table.take(points), lengths_to_offsets([len(text) + 2 for text in texts])
    )


def word_bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in the output of ``code_points``."""
    in_word = points != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[0::2], boundaries[1::2]


def word_hashes(texts: Sequence[str], is_word_char: CharacterPredicate) -> Ragged:
    """Return the hashes of each text's words, in order."""
    points = code_points(texts, is_word_char)
    starts, ends = word_bounds(points.values)
    lengths = ends - starts
    factors = mix64(np.arange(lengths.max(initial=0)))
    terms = factors.take(concat_ranges(np.zeros_like(starts), lengths))
    terms *= points.values[points.values != 0]
    hashes = mix64(np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1]))
    return Ragged(hashes, np.searchsorted(starts, points.offsets))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Return signed hashes of ``width``-word shingles in order; shorter non-empty texts get one."""
    lengths = words.lengths()
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    combined = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN + padded[offset : offset - width]
    return Ragged(
        mix64(combined[concat_ranges(starts, counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )


def distinct(lists: Ragged) -> Ragged:
    """Sort and deduplicate each list."""
    sorted_lists = Ragged(lists.values.copy(), lists.offsets)
    for i in range(len(lists.offsets) - 1):
        sorted_lists.row(i).sort()
    is_first = np.ones(len(sorted_lists.values) + 1, bool)
    is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
    is_first[sorted_lists.offsets] = True
    return sorted_lists.where(is_first[:-1])
