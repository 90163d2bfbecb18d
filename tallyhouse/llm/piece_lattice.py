"""SentencePiece segmentation lattices and n-best path search.

A forward Viterbi pass computes the best score up to each position. An A* search then runs backward from the end, using
those scores as its heuristic. Because the heuristic is exact, complete paths are popped from the queue in score order.

See Nagata, "A stochastic Japanese morphological analyzer using a forward-DP backward-A* N-best search algorithm"
(1994), and Kudo, "Subword regularization" (2018).
"""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10

_NO_PIECE = -1


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    `scores` and `surfaces` are indexed by piece id. `surfaces` ends with an extra empty entry for out-of-range ids.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(piece.encode())
                pieces[piece] = piece_id
        if len(byte_ids) < 256:
            raise ValueError("the model must have byte fallback")
        self.surfaces = pa.array([*surfaces, b""], pa.binary())
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._is_character = np.isin(
            range(len(surfaces)), [pieces[piece] for piece in pieces if len(piece) == 1]
        )
        # An unknown character is scored once, at its first byte.
        unknown_score = self.scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
        self.scores[self._byte_ids] = np.where(
            np.arange(256) & 0xC0 == 0x80, 0, unknown_score
        )

        # Build a byte-level trie of the pieces. The root is node 0, which has no incoming transitions.
        nodes = {b"": 0}
        for piece in map(str.encode, pieces):
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._steps = np.zeros(256 * len(nodes), np.min_scalar_type(len(nodes)))
        self._steps[
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        ] = range(1, len(nodes))
        self._piece_at = np.full(len(nodes), _NO_PIECE, np.int32)
        self._piece_at[[nodes[piece.encode()] for piece in pieces]] = list(
            pieces.values()
        )
        self._adjoin = np.zeros(256 * 256, bool)
        self._adjoin[
            [256 * prefix[-2] + prefix[-1] for prefix in nodes if len(prefix) > 1]
        ] = True

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of forced piece boundaries: character boundaries whose adjacent byte pair is in no piece."""
        return ~self._adjoin[256 * np.roll(data, 1).astype(np.uint16) + data] & (
            data & 0xC0 != 0x80
        )

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece match. Out-of-vocabulary characters use byte fallback."""
        starts = np.arange(len(data))
        limits = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.zeros(len(data), np.int64)
        is_known = np.zeros(len(data), bool)
        matches = []
        for size in count(1):
            nodes = self._steps[256 * nodes + data[starts + (size - 1)]].astype(
                np.int64
            )
            ids = self._piece_at[nodes]
            hits = np.flatnonzero(ids != _NO_PIECE)
            matches.append((starts[hits], starts[hits] + size, ids[hits]))
            is_known[
                starts[hits[self._is_character[ids[hits]]], None] + np.arange(size)
            ] = True
            active = np.flatnonzero((nodes > 0) & (starts + size < limits[starts]))
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        unknown = np.flatnonzero(~is_known)
        matches.append((unknown, unknown + 1, self._byte_ids[data[unknown]]))
        return [
            np.concatenate(column) for column in zip(*reversed(matches), strict=True)
        ]


class Lattices:
    """Segmentation lattices for concatenated strings. If `words` offsets are given, no piece crosses them.

    Edges are grouped by end position, longest first.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        words: np.ndarray | None = None,
    ):
        starts, ends, ids = vocabulary.matches(
            data, offsets if words is None else words
        )
        by_end = np.argsort(ends, stable=True)
        self._offsets = offsets
        self._starts = starts[by_end]
        self._ids = ids[by_end]
        in_degrees = np.bincount(ends - 1, minlength=len(data))
        self._edges = sizes_to_offsets(in_degrees)

        # Vectorize the forward pass across strings, one byte at a time. Position 0 is their shared start state.
        depths = concat_ranges(0, np.diff(offsets))
        scores = vocabulary.scores[self._ids]
        sources = self._starts * (depths[self._starts] > 0)
        forward = np.zeros(len(data) + 1)
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), stable=True
        )
        by_depth = by_depth[in_degrees[by_depth] > 0]
        for start, end in pairwise(run_offsets(depths[by_depth]).tolist()):
            positions = by_depth[start:end]
            edges = concat_ranges(self._edges[positions], in_degrees[positions])
            path_scores = forward[sources[edges]] + scores[edges]
            forward[positions + 1] = np.maximum.reduceat(
                path_scores, sizes_to_offsets(in_degrees[positions])[:-1]
            )
        self.best_scores = np.where(np.diff(offsets) > 0, forward[offsets[1:]], 0)
        # Score loss per edge: the best score at its end position minus the best score there via this edge.
        self._detours = np.repeat(forward[1:], in_degrees) - (forward[sources] + scores)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids of each string's best path, their offsets, and the score margin over the second best.

        The second-best path deviates from the best by a single edge. The margin is infinite if no such edge exists.
        """
        best_edges = np.flatnonzero(self._detours == 0)
        best_edges = best_edges[sizes_to_offsets(self._detours == 0)[self._edges[:-1]]]
        on_path = np.zeros(self._offsets[-1], bool)
        string_starts = self._offsets[:-1]
        positions = self._offsets[1:]
        while (is_active := positions > string_starts).any():
            string_starts = string_starts[is_active]
            positions = positions[is_active]
            on_path[positions - 1] = True
            positions = self._starts[best_edges[positions - 1]]
        positions = np.flatnonzero(on_path)
        in_degrees = self._edges[positions + 1] - self._edges[positions]
        in_edges = concat_ranges(self._edges[positions], in_degrees)
        edge_losses = np.where(
            in_edges == np.repeat(best_edges[positions], in_degrees),
            np.inf,
            self._detours[in_edges],
        )
        offsets = np.searchsorted(positions, self._offsets)
        margins = np.full(len(self.best_scores), np.inf)
        np.minimum.at(
            margins,
            np.repeat(offsets_to_parent_indices(offsets), in_degrees),
            edge_losses,
        )
        return self._ids[best_edges[positions]], offsets, margins

    def paths(self, string_index: int) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield each path of a string, best first, as its score loss from the best path and its (start, id) pairs."""
        string_start, string_end = self._offsets[
            string_index : string_index + 2
        ].tolist()
        edge_slice = slice(self._edges[string_start], self._edges[string_end])
        edge_offsets = (
            self._edges[string_start : string_end + 1] - edge_slice.start
        ).tolist()
        columns = (
            self._detours[edge_slice],
            self._starts[edge_slice] - string_start,
            self._ids[edge_slice],
        )
        edges = list(zip(*(column.tolist() for column in columns), strict=True))
        counter = count()
        # Break ties in favour of the path closest to the start, to keep the search frontier small.
        queue = [(0.0, string_end - string_start, next(counter), None)]
        while queue:
            loss, end, _, tail = heapq.heappop(queue)
            if end:
                for edge_loss, start, piece_id in edges[
                    edge_offsets[end - 1] : edge_offsets[end]
                ]:
                    heapq.heappush(
                        queue,
                        (
                            loss + edge_loss,
                            start,
                            next(counter),
                            ((start, piece_id), tail),
                        ),
                    )
                continue
            path = []
            while tail:
                piece, tail = tail
                path.append(piece)
            yield loss, path
