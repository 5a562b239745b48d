"""Batched piece lattices for short byte strings: forward Viterbi scores and backward A* search."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from furrow.llm.batches import Ragged, group_by_key, concat_ranges
from furrow.llm.piece_vocabulary import Vocabulary

# This byte never occurs in valid UTF-8, so no piece can span it.
SEPARATOR_BYTE = 0xFF
NO_ALTERNATIVE = 2**62


class Lattices:
    """One lattice per byte segment, with pieces as edges and piece boundaries as nodes.

    Nodes are numbered by their distance from the start of their segment, so each step of the
    forward pass is vectorised across all lattices. Node s is the start of segment s.

    ``forward`` is the score of the best path to each node. ``best`` lists each segment's Viterbi
    pieces, and ``runner_up`` is the score gap between its best and second-best paths.
    """

    def __init__(self, segments: Ragged, vocabulary: Vocabulary):
        self.count = len(segments.offsets) - 1
        delimited = np.insert(segments.values, segments.offsets[1:], SEPARATOR_BYTE)
        bounds = segments.offsets + np.arange(self.count + 1)
        starts, ends, pieces = _find_edges(delimited, vocabulary)

        is_node = delimited == SEPARATOR_BYTE
        is_node[starts] = True
        node_positions = Ragged(
            np.arange(len(delimited), dtype=np.int32), bounds
        ).where(is_node)
        distances = concat_ranges(
            np.zeros(self.count, np.int64), node_positions.lengths()
        )
        levels = group_by_key(node_positions.values, distances, 1)
        node_at = np.empty(len(delimited), np.int32)
        node_at[levels.values] = np.arange(len(distances))
        self.last = node_at[bounds[1:] - 1]

        incoming = group_by_key(
            np.arange(len(ends), dtype=np.int32), node_at[ends], len(distances)
        )
        self.first_edge = incoming.offsets
        self.sources = node_at[starts[incoming.values]]
        self.pieces = pieces[incoming.values]
        self.scores = vocabulary.scores[self.pieces]

        self.forward = np.zeros(len(distances), np.int64)
        for low, high in pairwise(levels.offsets[1:].tolist()):
            edges = slice(self.first_edge[low], self.first_edge[high])
            path_scores = self.forward[self.sources[edges]] + self.scores[edges]
            edge_offsets = self.first_edge[low:high] - edges.start
            self.forward[low:high] = np.maximum.reduceat(path_scores, edge_offsets)
        self.best, self.runner_up = self._trace_back()

    def _trace_back(self) -> tuple[Ragged, np.ndarray]:
        """Backtrack the best path from each end node. Ties go to the first (longest) piece."""
        losses = np.repeat(self.forward, np.diff(self.first_edge))
        losses -= self.forward[self.sources] + self.scores
        edge_offsets = self.first_edge[self.count : -1]
        zero_loss_edges = np.flatnonzero(losses == 0)
        best_edges = zero_loss_edges[np.searchsorted(zero_loss_edges, edge_offsets)]
        losses[best_edges] = NO_ALTERNATIVE
        node_gaps = np.minimum.reduceat(losses, edge_offsets)

        path_gaps = np.full(self.count, NO_ALTERNATIVE)
        active_segments = np.arange(self.count)
        nodes = self.last - self.count
        segment_ids = [active_segments[:0]]
        pieces = [self.pieces[:0]]
        while len(nodes):
            segment_ids.append(active_segments)
            pieces.append(self.pieces[best_edges[nodes]])
            path_gaps[active_segments] = np.minimum(
                path_gaps[active_segments], node_gaps[nodes]
            )
            nodes = self.sources[best_edges[nodes]] - self.count
            active_segments = active_segments[nodes >= 0]
            nodes = nodes[nodes >= 0]
        best_paths = group_by_key(
            np.concatenate(pieces[::-1]), np.concatenate(segment_ids[::-1]), self.count
        )
        return best_paths, path_gaps

    def search(
        self, segments: Sequence[int], n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the n-best paths through the concatenated segments as (loss, pieces per segment).

        A hypothesis is a partial path from a node to the end. That node's forward score is an exact
        heuristic for the remainder, so the hypothesis's loss relative to the best path is known.
        Paths therefore complete in order, and the agenda needs at most one entry per remaining path.
        """
        agenda = [(0, len(segments) - 1, self.last.item(segments[-1]), None)]
        while agenda and n_best:
            loss, segment_index, node, tail = agenda.pop(0)
            if node >= self.count:
                for edge in range(
                    self.first_edge.item(node), self.first_edge.item(node + 1)
                ):
                    source = self.sources.item(edge)
                    path_score = self.forward.item(source) + self.scores.item(edge)
                    total_loss = loss + self.forward.item(node) - path_score
                    agenda.append(
                        (
                            total_loss,
                            segment_index,
                            source,
                            (segment_index, self.pieces.item(edge), tail),
                        )
                    )
                agenda.sort(key=lambda hypothesis: hypothesis[:3])
                del agenda[n_best:]
            elif segment_index:
                agenda.insert(
                    0,
                    (
                        loss,
                        segment_index - 1,
                        self.last.item(segments[segment_index - 1]),
                        tail,
                    ),
                )
            else:
                pieces = [[] for _ in segments]
                while tail:
                    segment_index, piece, tail = tail
                    pieces[segment_index].append(piece)
                n_best -= 1
                yield loss, pieces


def _find_edges(data: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return the start, end and id of every piece found in ``data``, longest first.

    Traverses the trie from all positions at once. Out-of-vocabulary characters use byte fallback.
    """
    needs_fallback = data != SEPARATOR_BYTE
    starts = np.flatnonzero(needs_fallback).astype(np.int32)
    nodes, edges = np.zeros(len(starts), np.int64), []
    while len(starts):
        nodes = vocabulary.arcs.get_indexer(nodes * 256 + data[starts + len(edges)]) + 1
        active = np.flatnonzero(nodes)
        starts, nodes = starts[active], nodes[active]
        pieces = vocabulary.piece_at[nodes]
        matches = np.flatnonzero(pieces >= 0)
        match_starts = starts[matches]
        pieces = pieces[matches]
        length = len(edges) + 1
        needs_fallback[
            match_starts[vocabulary.is_character[pieces], None] + np.arange(length)
        ] = False
        edges.append((match_starts, match_starts + length, pieces))
    byte_starts = np.flatnonzero(needs_fallback).astype(np.int32)
    edges.insert(
        0, (byte_starts, byte_starts + 1, vocabulary.byte_ids[data[byte_starts]])
    )
    return [np.concatenate(column[::-1]) for column in zip(*edges)]
