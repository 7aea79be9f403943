"""Segmentation lattice over a SentencePiece vocabulary, with Viterbi and n-best decoding."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillsight.llm.arrays import group_start_mask, offsets_to_group_ids
from tillsight.llm.batches import to_byte_buffer

SPACE_MARK = "▁"
# Penalty that SentencePiece subtracts from its minimum score for an out-of-vocabulary character.
UNKNOWN_PENALTY = 10


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class Vocabulary:
    """Array-backed pieces and scores of a SentencePiece model with byte fallback.

    Pieces are stored in a byte trie, where the edge from node ``n`` on byte ``b`` has the key ``256 * n + b``.
    """

    def __init__(self, model_path: str | os.PathLike) -> None:
        model = SentencePieceProcessor(model_file=str(model_path))
        names = model.id_to_piece(list(range(model.piece_size())))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(names))
            if not any(check(i) for check in special_checks)
        )
        pieces = {i: names[i].replace(SPACE_MARK, " ").encode() for i in normal_ids}
        surfaces = pieces | {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(names))], pa.large_binary()
        )
        self.scores = np.array(model.get_score(list(range(len(names)))))
        self.unknown_score = self.scores[list(pieces)].min() - UNKNOWN_PENALTY

        children = {}
        self.joins = np.zeros((256, 256), bool)
        self.piece_of_node = np.full(sum(map(len, pieces.values())) + 1, -1, np.int32)
        for i, piece in pieces.items():
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            self.piece_of_node[node] = i
            self.joins[list(piece[:-1]), list(piece[1:])] = True
        self.joins[:, _is_utf8_continuation(np.arange(256))] = True
        self.edge_keys, self.edge_nodes = np.array(
            [*sorted(children.items()), (np.iinfo(np.int64).max, 0)]
        ).T.copy()

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split texts at byte pairs found in no piece. Every path passes through them."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end, id and score of every matching piece and fallback byte.

        A piece starting at offset ``i`` must end at or before ``limits[i]``.
        """
        start, node, matches = np.arange(len(data)), np.zeros(len(data), np.int64), []
        for length in count(1):
            keys = 256 * node + data[start + length - 1]
            edge = np.searchsorted(self.edge_keys, keys)
            start, node = (
                column[self.edge_keys[edge] == keys]
                for column in (start, self.edge_nodes[edge])
            )
            piece = self.piece_of_node[node]
            matches.append(
                [
                    column[piece >= 0]
                    for column in (start, start + length, piece, self.scores[piece])
                ]
            )
            start, node = (
                column[start + length < limits[start]] for column in (start, node)
            )
            if not len(start):
                break
        is_char_start = ~_is_utf8_continuation(data)
        char_index = np.cumsum(is_char_start)
        is_piece = np.zeros(len(data) + 1, bool)
        for start, end, _, _ in matches:
            is_piece[char_index[start[char_index[start] == char_index[end - 1]]]] = True
        unknown = np.flatnonzero(~is_piece[char_index])
        matches.append(
            [
                unknown,
                unknown + 1,
                self.byte_ids[data[unknown]],
                self.unknown_score * is_char_start[unknown],
            ]
        )
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """Concatenated word lattices, scored in a single vectorized forward Viterbi pass.

    Nodes are byte offsets and edges are pieces. An edge's ``loss`` is the forward score at its end node minus
    the score of the best path ending with that edge. The incoming edges of node ``n`` range from
    ``first_edge[n]`` to ``first_edge[n + 1]``, sorted by ascending loss and then by descending length.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, self.offsets = to_byte_buffer(words)
        word_ids = offsets_to_group_ids(self.offsets)
        start, end, piece, score = vocabulary.occurrences(
            data, self.offsets[word_ids + 1]
        )
        word_start = self.offsets[word_ids[start]]
        # Scores restart at each word, so node 0 acts as the start node for all words.
        source = np.where(start == word_start, 0, start)
        self.forward = np.append(0, np.full(len(data), -np.inf))
        by_column = np.argsort(end - word_start)
        for low, high in pairwise(
            [
                *np.flatnonzero(group_start_mask((end - word_start)[by_column])),
                len(by_column),
            ]
        ):
            edges = by_column[low:high]
            np.maximum.at(
                self.forward, end[edges], self.forward[source[edges]] + score[edges]
            )
        loss = self.forward[end] - (self.forward[source] + score)
        order = np.lexsort((start, loss, end))
        self.start = start[order]
        self.piece = piece[order]
        self.loss = loss[order]
        self.first_edge = np.searchsorted(end[order], np.arange(len(data) + 2))

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the best path of each word as piece ids, word offsets, scores and margins over the second best."""
        on_path = np.zeros(len(self.forward), bool)
        node = self.offsets[1:]
        word_start = self.offsets[:-1]
        while len(node):
            on_path[node] = True
            node = self.start[self.first_edge[node]]
            node, word_start = node[node > word_start], word_start[node > word_start]
        nodes = np.flatnonzero(on_path)
        edges = self.first_edge[nodes]
        offsets = np.searchsorted(nodes, self.offsets, "right")
        margin = np.where(
            edges + 1 < self.first_edge[nodes + 1],
            self.loss.take(edges + 1, mode="clip"),
            np.inf,
        )
        return (
            self.piece[edges],
            offsets,
            self.forward[self.offsets[1:]],
            np.minimum.reduceat(margin, offsets[:-1]),
        )

    @cached_property
    def _edge_lists(self) -> list[list]:
        return [
            column.tolist()
            for column in (self.first_edge, self.start, self.piece, self.loss)
        ]

    def ranked_paths(
        self, first_word: int, stop_word: int
    ) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield all paths through consecutive words, best first, each as its loss and ``(start, piece)`` steps.

        Uses backward A* search (Soong and Huang, 1991). A partial path is ranked by its own score plus the forward
        score of its current node, which equals the best total score minus its accumulated loss. The heuristic
        is exact, so only partial paths that belong to a result are expanded.
        """
        first_edge, start, piece, loss = self._edge_lists
        start_node = int(self.offsets[first_word])
        tiebreaker = count()
        frontier = [(0.0, int(self.offsets[stop_word]), next(tiebreaker), None)]
        while frontier:
            path_loss, node, _, tail = heapq.heappop(frontier)
            if node > start_node:
                for edge in range(first_edge[node], first_edge[node + 1]):
                    heapq.heappush(
                        frontier,
                        (
                            path_loss + loss[edge],
                            start[edge],
                            next(tiebreaker),
                            (edge, tail),
                        ),
                    )
                continue
            steps = []
            while tail:
                edge, tail = tail
                steps.append((start[edge], piece[edge]))
            yield path_loss, steps
