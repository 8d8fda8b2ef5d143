"""SentencePiece segmentation lattices with Viterbi and n-best search.

Lattices for thousands of distinct words are built and scored in one vectorized batch. The n-best
search follows Nagata, "A stochastic Japanese morphological analyzer using a forward-DP
backward-A* n-best search algorithm", 1994.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as model_format

from hingeline.llm.batches import (
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
)

# As in SentencePiece, an out-of-vocabulary character scores this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_SPACE_MARK = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class Vocabulary:
    """Piece bytes and log probabilities loaded from a lossless SentencePiece model.

    Unigram models provide their own probabilities. BPE models only rank their pieces, so the
    probabilities are derived from Zipf's law and the best path may differ from the BPE merge result.
    """

    def __init__(self, model_file: str):
        model = model_format.ModelProto.FromString(Path(model_file).read_bytes())
        normalizer = model.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError(
                "the model normalizes text, so decoding could not restore it"
            )
        if not model.trainer_spec.byte_fallback:
            raise ValueError(
                "the model has no byte pieces, so it cannot spell every character"
            )
        self.adds_space = normalizer.add_dummy_prefix

        piece_bytes = [b""] * len(model.pieces)
        regular_ids = []
        self.byte_ids = np.zeros(256, np.int32)
        for i, piece in enumerate(model.pieces):
            if piece.type == piece.BYTE:
                piece_bytes[i] = bytes.fromhex(
                    piece.piece.removeprefix("<0x").removesuffix(">")
                )
                self.byte_ids[piece_bytes[i][0]] = i
            elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
                piece_bytes[i] = piece.piece.replace(_SPACE_MARK, " ").encode()
                regular_ids.append(i)
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.is_character = np.array([len(piece.piece) == 1 for piece in model.pieces])

        # Sums of float32 scores are exact in float64, so rounding does not affect ties.
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
            frequencies = 1 / (1.0 + np.array(regular_ids))
            scores[regular_ids] = np.log(frequencies / frequencies.sum())
        scores[self.byte_ids] = scores[regular_ids].min() - _UNKNOWN_PENALTY
        scores[self.byte_ids[_CONTINUATION_BYTES]] = 0
        self.scores = scores.astype(float)
        self._index({piece_bytes[i]: i for i in regular_ids})

    def _index(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a trie of reversed pieces and record the byte pairs that occur within a piece."""
        transitions, terminal_states = {}, {}
        self.joined = np.zeros((256, 256), bool)
        for piece, piece_id in piece_to_id.items():
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_states[state] = piece_id
        byte_pairs = {pair for piece in piece_to_id for pair in zip(piece, piece[1:])}
        for pair in byte_pairs:
            self.joined[pair] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(terminal_states)] = list(terminal_states.values())

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(stop, length, id)`` arrays for all piece matches in ``data``, shortest first.

        A match ending at byte ``i`` is limited to ``max_lengths[i]`` bytes. Characters without a
        single-character piece fall back to byte pieces.
        """
        matches, has_piece = [], np.zeros(len(data), bool)
        ends, state, length = np.arange(len(data)), 0, 0
        while len(ends):
            state = (
                self._steps.get_indexer(
                    state * 256 + data[ends - length].astype(np.int64)
                )
                + 1
            )
            length += 1
            ids = self._piece_at[state]
            hits = np.flatnonzero(ids >= 0)
            stops, ids = ends[hits] + 1, ids[hits]
            matches.append((stops, np.full(len(ids), length), ids))
            char_starts = stops[self.is_character[ids]] - length
            has_piece[np.add.outer(np.arange(length), char_starts)] = True
            active = np.flatnonzero((state > 0) & (max_lengths[ends] > length))
            ends, state = ends[active], state[active]
        fallback = np.flatnonzero(~has_piece)
        matches.insert(
            0, (fallback + 1, np.ones_like(fallback), self.byte_ids[data[fallback]])
        )
        return tuple(np.concatenate(column, dtype=np.int32) for column in zip(*matches))


class Lattice:
    """Segmentation lattices and forward Viterbi scores for a batch of non-empty words.

    Node ``i`` is byte offset ``i`` in the concatenated words; node 0 is their shared start node.
    An edge's *loss* is the forward score at its end node minus the best score via that edge.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, word_offsets = flatten_binary_array(words)
        prefix_lengths = concat_ranges(
            np.ones(len(words), np.int64), np.diff(word_offsets)
        )
        stops, lengths, ids = vocabulary.occurrences(data, prefix_lengths)
        by_stop = np.argsort(stops, kind="stable")
        stops = stops[by_stop]
        lengths = lengths[by_stop]
        self._ids = ids[by_stop]
        depths = prefix_lengths[stops - 1]
        self._starts = np.where(lengths < depths, stops - lengths, 0)
        self._ends = word_offsets[1:]
        # The incoming edges of node i are in the range [_edges[i - 1], _edges[i]).
        self._edges = lengths_to_offsets(np.bincount(stops - 1))

        scores = vocabulary.scores[self._ids]
        forward = _forward_scores(self._starts, stops, scores, depths, len(data) + 1)
        self._losses = forward[stops] - (forward[self._starts] + scores)
        self.best_scores = forward[self._ends]
        self._follow_best_edges(stops, word_offsets)

    def _follow_best_edges(self, stops: np.ndarray, word_offsets: np.ndarray) -> None:
        """Backtrack all words at once along the zero-loss path that the search would yield first.

        Also sets ``margins``: each word's score gap to its second-best path, or infinity if none.
        """
        zero_loss = np.flatnonzero(self._losses == 0)
        best = np.zeros(word_offsets[-1] + 1, np.int64)
        np.maximum.at(best, stops[zero_loss], zero_loss)
        visited = np.zeros(len(best), bool)
        nodes = self._ends
        while len(nodes):
            visited[nodes] = True
            nodes = self._starts[best[nodes]]
            nodes = nodes[nodes > 0]
        path = np.flatnonzero(visited)
        path_offsets = np.searchsorted(path, word_offsets, "right").astype(np.int32)
        self.best_paths = pa.ListArray.from_arrays(path_offsets, self._ids[best[path]])

        alternative_losses = self._losses.copy()
        min_losses = np.full(len(best), np.inf)
        alternative_losses[best[path]] = np.inf
        np.minimum.at(min_losses, stops, alternative_losses)
        self.margins = np.minimum.reduceat(min_losses[path], path_offsets[:-1])

    def ranked_paths(
        self, words: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield ``(loss, ids per word)`` for paths through a non-empty word sequence, best first.

        Runs A* backward from the last node. The heuristic is exact: a partial path's score plus the
        forward score of its first node is the score of its best completion. This equals the best
        score minus the path's total loss, so the heap is ordered by loss. Ties are broken LIFO.
        """
        ends = self._ends[words].tolist()
        tiebreaker = count(0, -1)
        heap = [(0.0, next(tiebreaker), len(ends) - 1, ends[-1], None)]
        while heap:
            loss, _, word_idx, node, suffix = heapq.heappop(heap)
            if node == 0 and word_idx == 0:
                yield loss, _path_to_ids(suffix, len(ends))
                continue
            if node == 0:
                word_idx, node = word_idx - 1, ends[word_idx - 1]
            for edge in range(self._edges.item(node - 1), self._edges.item(node)):
                new_suffix = (word_idx, self._ids.item(edge), suffix)
                start = self._starts.item(edge)
                total_loss = loss + self._losses.item(edge)
                heapq.heappush(
                    heap, (total_loss, next(tiebreaker), word_idx, start, new_suffix)
                )


def _forward_scores(
    starts: np.ndarray,
    stops: np.ndarray,
    scores: np.ndarray,
    depths: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Compute each node's forward Viterbi score, relaxing edges in batches by end-node depth."""
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    starts = starts[order]
    stops = stops[order]
    scores = scores[order]
    forward = np.full(n_nodes, -np.inf)
    forward[0] = 0
    level_offsets = np.cumsum(np.bincount(depths)).tolist()
    for level in map(slice, level_offsets, level_offsets[1:]):
        np.maximum.at(forward, stops[level], forward[starts[level]] + scores[level])
    return forward


def _path_to_ids(path: tuple | None, words: int) -> list[list[int]]:
    ids = [[] for _ in range(words)]
    while path:
        word_idx, piece_id, path = path
        ids[word_idx].append(piece_id)
    return ids
