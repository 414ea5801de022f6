"""Tokenization lattices over text chunks, with Viterbi and n-best decoding.

Nodes are byte offsets and edges are vocabulary pieces. Scores are integers so that sums and ties are exact.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd

from shelfledger.llm.ragged import Chunks, Ragged, lengths_to_offsets

NO_ALTERNATIVE = 1 << 60


class Vocabulary:
    """The bytes and score of each token id. ``byte_ids`` provide byte fallback for out-of-vocabulary characters.

    Tokens with no bytes, such as control symbols, are never selected.
    """

    def __init__(
        self, pieces: Sequence[bytes], scores: Sequence[int], byte_ids: Sequence[int]
    ) -> None:
        self.spellings = Ragged(
            np.frombuffer(b"".join(pieces), np.uint8),
            lengths_to_offsets([len(p) for p in pieces]),
        )
        self.scores = np.array(scores, np.int64)
        self._byte_ids = np.array(byte_ids, np.int32)
        # Build a trie. Transitions are keyed by 256 * node + byte, and the transition at index i leads to node i + 1.
        transitions: dict[int, int] = {}
        ids_by_node = {}
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for piece_id in sorted(set(range(len(pieces))) - set(byte_ids)):
            node, piece = 0, pieces[piece_id]
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            ids_by_node[node] = piece_id
            self._joins[list(piece[:-1]), list(piece[1:])] = True
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._ids_by_node = np.array(
            [ids_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

    def cut(self, texts: Ragged) -> Chunks:
        """Split texts at character boundaries that no piece can span. Every lattice path passes through them."""
        byte_pairs = texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        return Chunks.of(
            texts,
            np.append(True, ~self._joins.ravel()[byte_pairs])[: len(texts.values)],
        )

    def edges(self, chunks: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match within a chunk, using a vectorized trie traversal."""
        data = chunks.values
        chunk_ends = np.repeat(chunks.offsets[1:], chunks.lengths)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        byte_to_char = np.cumsum(is_char_start) - 1
        has_piece = np.zeros(byte_to_char[-1] + 1, bool)
        edge_batches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            nodes = (
                self._steps.get_indexer(256 * nodes + data[starts + (length - 1)]) + 1
            )
            ids = self._ids_by_node[nodes]
            matches = np.flatnonzero((nodes > 0) & (ids >= 0))
            match_starts = starts[matches]
            edge_batches.append((match_starts, match_starts + length, ids[matches]))
            if length <= 4:
                char_indices = byte_to_char[match_starts]
                has_piece[
                    char_indices[
                        byte_to_char[match_starts + length] == char_indices + 1
                    ]
                ] = True
            active = np.flatnonzero(
                (nodes > 0) & (starts + length < chunk_ends[starts])
            )
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        unknown = np.flatnonzero(~has_piece[byte_to_char[:-1]])
        edge_batches.append((unknown, unknown + 1, self._byte_ids[data[unknown]]))
        return tuple(np.concatenate(column) for column in zip(*edge_batches))


class Lattice:
    """Lattices for a batch of chunks, scored in a single forward Viterbi pass.

    For each chunk, ``best_ids`` holds the best path and ``best_scores`` its score. ``regrets`` holds the score gap to
    the second-best path, or ``NO_ALTERNATIVE`` if there is none.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: Ragged) -> None:
        self._bounds = chunks.offsets
        self._starts, self._ends, self._ids = vocabulary.edges(chunks)
        forward, self._slack = self._viterbi(vocabulary.scores[self._ids], chunks)
        self.best_scores = forward[self._bounds[1:]]

        # Break ties between a node's best incoming edges by choosing the longest.
        backpointers = np.zeros(len(forward), np.int64)
        min_slack = np.full(len(forward), NO_ALTERNATIVE)
        tight_edges = np.flatnonzero(self._slack == 0)
        np.maximum.at(backpointers, self._ends[tight_edges], tight_edges)
        other_edges = np.flatnonzero(
            backpointers[self._ends] != np.arange(len(self._ends))
        )
        np.minimum.at(min_slack, self._ends[other_edges], self._slack[other_edges])

        on_path = np.zeros(len(forward), bool)
        nodes = self._bounds[1:]
        chunk_starts = self._bounds[:-1]
        while len(nodes):
            on_path[nodes] = True
            nodes = self._starts[backpointers[nodes]]
            nodes, chunk_starts = (
                nodes[nodes > chunk_starts],
                chunk_starts[nodes > chunk_starts],
            )
        path = np.flatnonzero(on_path)
        self.best_ids = Ragged(
            self._ids[backpointers[path]], path.searchsorted(self._bounds, "right")
        )
        # Traced backwards, any alternative diverges from the best path at some node and can then finish with no further
        # loss, so the gap to the second-best path is the minimum slack over those diverging edges.
        self.regrets = np.minimum.reduceat(min_slack[path], self.best_ids.offsets[:-1])
        edges_per_node = np.bincount(self._ends, minlength=len(forward))
        self._into = Ragged(
            self._ends.argsort(kind="stable"), lengths_to_offsets(edges_per_node)
        )

    def paths(self, chunk_index: int) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(loss, ids)`` for every path through a chunk, best first. Loss is relative to the best path.

        Runs A* search from the end of the chunk to its start, with the forward score as the heuristic. The heuristic
        is exact, so a partial path's priority equals its final loss: the total slack of its edges.
        """
        chunk_start = self._bounds[chunk_index]
        tiebreaker = count()
        frontier = [(0, int(self._bounds[chunk_index + 1]), next(tiebreaker), None)]
        while frontier:
            loss, node, _, suffix = heapq.heappop(frontier)
            if node == chunk_start:
                ids = []
                while suffix:
                    piece_id, suffix = suffix
                    ids.append(piece_id)
                yield loss, ids
                continue
            for edge in self._into.values[
                self._into.offsets[node] : self._into.offsets[node + 1]
            ].tolist():
                new_suffix = (self._ids.item(edge), suffix)
                heapq.heappush(
                    frontier,
                    (
                        loss + self._slack.item(edge),
                        self._starts.item(edge),
                        next(tiebreaker),
                        new_suffix,
                    ),
                )

    def _viterbi(
        self, scores: np.ndarray, chunks: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best score from its chunk start, and each edge's slack (the score lost by taking it)."""
        byte_depths = np.arange(len(chunks.values)) - np.repeat(
            chunks.offsets[:-1], chunks.lengths
        )
        edge_depths = byte_depths.astype(
            np.min_scalar_type(byte_depths.max(initial=0))
        )[self._starts]
        forward = np.full(len(chunks.values) + 1, -NO_ALTERNATIVE)
        for depth, edges in enumerate(
            Ragged(
                edge_depths.argsort(kind="stable"),
                lengths_to_offsets(np.bincount(edge_depths)),
            )
        ):
            if depth:
                scores[edges] += forward[self._starts[edges]]
            np.maximum.at(forward, self._ends[edges], scores[edges])
        return forward, forward[self._ends] - scores
