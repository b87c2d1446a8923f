"""Marginalise over all subword segmentations under a fixed vocabulary with the forward algorithm (Kudo, 2018)."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wikiframes.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# Processing is vectorised across words, one byte per step. Words longer than this are split and treated as several.
_WORD_BYTES = 1024


class Pieces:
    """A subword vocabulary of byte strings. Includes all 256 single bytes so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Pieces":
        """Load the lowercase pieces of a SentencePiece model, replacing its word-start marker with a space."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return cls(
            [
                piece.replace("▁", " ").encode()
                for piece in pieces
                if piece == piece.lower()
            ]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary as a byte trie, stored in the arrays ``(children, piece_ids)``.

        ``children[256 * node + byte]`` is the child node, or 0 if there is none. ``piece_ids[node]`` is the piece
        that ends at the node, or -1 if there is none.
        """
        edges, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_nodes.append(node)
        n_nodes = len(edges) + 1
        children = np.zeros(256 * n_nodes, np.min_scalar_type(n_nodes))
        piece_ids = np.full(n_nodes, -1)
        children[list(edges)] = list(edges.values())
        piece_ids[terminal_nodes] = np.arange(len(terminal_nodes))
        return children, piece_ids


class Lattice:
    """A segmentation lattice for a batch of words, each lowercased and prefixed with a space.

    Each node is a byte position in a word. Words are sorted by descending length and nodes are numbered in
    position-major order, so the nodes for a given position are contiguous.
    """

    def __init__(self, words: pa.Array, vocabulary: Pieces):
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(" ", pc.utf8_lower(words), "")
        )
        n_chunks = -(-np.diff(offsets) // _WORD_BYTES)
        chunk_to_word = np.repeat(np.arange(len(words)), n_chunks)
        starts = offsets[chunk_to_word] + _WORD_BYTES * concat_ranges(0, n_chunks)
        lengths = np.minimum(offsets[chunk_to_word + 1] - starts, _WORD_BYTES)
        sort_order = np.argsort(-lengths.astype(np.int16), kind="stable")
        starts = starts[sort_order]
        lengths = lengths[sort_order]
        node_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]

        self._words = len(words)
        self._owner = chunk_to_word[sort_order]
        self._origins = lengths_to_offsets(node_counts)
        self._final_nodes = self._origins[lengths] + np.arange(len(lengths))
        self._arcs = []
        children, piece_ids = vocabulary.trie
        word_idx = source = trie_node = np.zeros(0, np.int64)
        for position, n_active in enumerate(node_counts[1:]):
            partial_matches = np.flatnonzero((trie_node > 0) & (word_idx < n_active))
            active_words = np.arange(n_active)
            word_idx = np.concatenate([word_idx[partial_matches], active_words])
            source = np.concatenate(
                [source[partial_matches], self._origins[position] + active_words]
            )
            trie_node = np.concatenate(
                [trie_node[partial_matches], np.zeros(n_active, np.int64)]
            )
            trie_node = children[
                256 * trie_node + data[starts[:n_active] + position][word_idx]
            ].astype(np.int64)
            piece_id = piece_ids[trie_node]
            full_matches = np.flatnonzero(piece_id >= 0)
            self._arcs.append(
                (word_idx[full_matches], source[full_matches], piece_id[full_matches])
            )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return np.bincount(
            self._owner, self._forward(log_probs)[self._final_nodes], self._words
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its posterior probability."""
        log_alpha = self._forward(log_probs)
        node_counts = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(log_probs))
        node_counts[self._final_nodes] = word_counts[self._owner]
        for position, (word_idx, source, piece_id) in reversed(
            list(enumerate(self._arcs))
        ):
            target = self._origins[position + 1] + word_idx
            arc_counts = node_counts[target] * np.exp(
                log_alpha[source] + log_probs[piece_id] - log_alpha[target]
            )
            node_counts[source] += arc_counts
            np.add.at(piece_counts, piece_id, arc_counts)
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros(self._origins[-1])
        for position, (word_idx, source, piece_id) in enumerate(self._arcs):
            prev_start, start, end = self._origins[position : position + 3]
            # Rescale by the previous position's value to avoid floating-point underflow and overflow.
            log_scale = log_alpha[prev_start : prev_start + end - start]
            path_probs = np.exp(
                log_alpha[source] + log_probs[piece_id] - log_scale[word_idx]
            )
            log_alpha[start:end] = log_scale + np.log(np.bincount(word_idx, path_probs))
        return log_alpha
