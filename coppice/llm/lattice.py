"""SentencePiece segmentation as a best-path (Viterbi) search in the max-plus semiring.

The pieces that occur in a text are the edges of a lattice. In a unigram model, an edge's weight is its piece's log
probability. A BPE model has no such weights, but its encoding is the only path on which every adjacent pair of pieces
re-encodes to the same two pieces. A BPE edge therefore has weight zero if it forms such a pair with the previous piece
and negative infinity otherwise, so the best path exactly matches the result of applying the merges.

The state at a chunk boundary is the piece that covers the last character before the boundary. A chunk's transfer
matrix holds the best score from each entry state to each exit state.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from coppice.llm.arrays import (
    GOLDEN,
    Texts,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
)

# SentencePiece's whitespace marker.
SPACE = "▁"

# Protobuf fields appended to a serialised model to disable add_dummy_prefix and remove_extra_whitespaces.
_KEEP_SPACES = bytes.fromhex("1a04 1800 2000")

_CODE_POINT_BITS = 21
_UNKNOWN_PENALTY = 10
_PAIR_HASH_BITS = 22
_POSITION_BATCH_SIZE = 2**19

# Scores are rounded to multiples of this step so that sums are exact and independent of summation order.
_SCORE_STEP = 2.0**-16


class TransferMatrix(NamedTuple):
    """A chunk's score matrix and the number of characters each entry and exit state extends past its boundary."""

    entry_overhangs: np.ndarray
    exit_overhangs: np.ndarray
    scores: np.ndarray


class _ChunkContext(NamedTuple):
    """A chunk's code points and the candidate pieces at its entry and exit boundaries."""

    codes: np.ndarray
    entries: np.ndarray
    entry_overhangs: np.ndarray
    exits: np.ndarray
    exit_overhangs: np.ndarray


class Lattice:
    """Vectorised lattice search over batches of texts, using a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self._verbatim = processor = SentencePieceProcessor(
            model_proto=model + _KEEP_SPACES
        )
        ids = list(range(processor.vocab_size()))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        is_text = ~np.any([check(ids) for check in special_checks], axis=0)
        self._spellings = [
            piece if is_normal else ""
            for piece, is_normal in zip(processor.id_to_piece(ids), is_text)
        ]
        self._lengths = np.array([len(piece) or 1 for piece in self._spellings])
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.longest = int(self._lengths.max())
        self.splits_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._spellings
        )

        scores = np.array(processor.get_score(ids))
        # Detect BPE from the scores: it stores integer merge ranks, whereas a unigram model stores log probabilities.
        self._merges = bool((scores == scores.round()).all())
        scores[self._unknown] = scores[is_text].min() - _UNKNOWN_PENALTY
        self._scores = (scores / _SCORE_STEP).round() * _SCORE_STEP
        self._known_pairs = np.full(2**_PAIR_HASH_BITS if self._merges else 0, -1)

        prefixes = {
            piece[:length]
            for piece in self._spellings
            for length in range(1, len(piece) + 1)
        }
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
        self._root = len(nodes)
        self._trie = pd.Index(
            [
                nodes.get(p[:-1], self._root) << _CODE_POINT_BITS | ord(p[-1])
                for p in nodes
            ]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self._spellings if piece]] = (
            np.flatnonzero(is_text)
        )

    def segment(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids on the best path through each normalised text."""
        batches = [
            self._segment(Texts.of(texts[rows]))
            for rows in slice_by_bytes(texts, _POSITION_BATCH_SIZE)
        ]
        return (
            pa.concat_arrays(batches) if batches else pa.array([], pa.list_(pa.int32()))
        )

    def transfers(
        self, chunks: Iterable[tuple[str, str, str]]
    ) -> Iterator[TransferMatrix]:
        """Yield the transfer matrix for each (left context, chunk, right context) tuple.

        Each chunk must be at least as long as the longest piece, as must any context not at an end of the text.
        """
        batch, batch_size = [], 0
        for chunk in chunks:
            batch.append(self._frame(*chunk))
            batch_size += len(batch[-1].entries) * len(batch[-1].codes)
            if batch_size >= _POSITION_BATCH_SIZE:
                yield from self._cross(batch)
                batch, batch_size = [], 0
        if batch:
            yield from self._cross(batch)

    def _frame(self, before: str, chunk: str, after: str) -> _ChunkContext:
        """Build a chunk's context, dropping its interior words if pieces cannot span words.

        Interior words are segmented the same way for every state, so dropping them shifts all scores by a constant.
        """
        interior = chunk[self.longest : -self.longest].strip(SPACE)
        if self.splits_words and SPACE in interior:
            start = chunk.index(interior, self.longest)
            last_word_offset = len(interior[: interior.rindex(SPACE)].rstrip(SPACE))
            chunk = (
                chunk[: start + interior.index(SPACE)]
                + chunk[start + last_word_offset :]
            )
        codes = _code_points(before + chunk + after)
        stop = len(before) + len(chunk)
        entry_states = (
            self._covering(codes, len(before))
            if before
            else (np.array([self._unknown]), np.array([0]))
        )
        return _ChunkContext(
            codes[len(before) : stop], *entry_states, *self._covering(codes, stop)
        )

    def _cross(self, contexts: list[_ChunkContext]) -> Iterator[TransferMatrix]:
        """Compute the transfer matrices of a batch of chunks in one forward pass over all their entry states."""
        lanes = [
            ctx.codes[overhang:] for ctx in contexts for overhang in ctx.entry_overhangs
        ]
        offsets = lengths_to_offsets([len(lane) for lane in lanes])
        scores, last_ids = self._forward(
            np.concatenate(lanes),
            offsets,
            np.concatenate([c.entries for c in contexts]),
        )
        for codes, entries, entry_overhangs, exits, exit_overhangs in contexts:
            starts = offsets[: len(entries)]
            offsets = offsets[len(entries) :]
            gap_lengths = (
                len(codes)
                + exit_overhangs
                - self._lengths[exits]
                - entry_overhangs[:, None]
            )
            prefix_ends = starts[:, None] + np.maximum(gap_lengths, 1) - 1
            prefix_scores = np.select(
                [gap_lengths > 0, gap_lengths == 0], [scores[prefix_ends], 0.0], -np.inf
            )
            prev_ids = np.where(
                gap_lengths > 0, last_ids[prefix_ends], entries[:, None]
            )
            exit_weights = self._weights(
                prev_ids.ravel(), np.tile(exits, len(entries))
            ).reshape(prefix_scores.shape)
            yield TransferMatrix(
                entry_overhangs, exit_overhangs, prefix_scores + exit_weights
            )

    def _covering(
        self, codes: np.ndarray, boundary: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces covering the character before a boundary, and how many characters each extends past it."""
        start = max(boundary - self.longest, 0)
        window = codes[start : boundary + self.longest - 1]
        edges = self._edges(window, np.array([0, len(window)]))
        ends, lookback = np.nonzero(edges >= 0)
        covers_boundary = (start + ends - lookback < boundary) & (
            boundary <= start + ends + 1
        )
        return (
            edges[ends, lookback][covers_boundary],
            start + ends[covers_boundary] + 1 - boundary,
        )

    def _segment(self, texts: Texts) -> pa.ListArray:
        char_starts = np.append(
            np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data)
        )
        offsets = np.searchsorted(char_starts, texts.offsets)
        entries = np.full(len(offsets) - 1, self._unknown)
        _, last_ids = self._forward(
            _code_points(texts.data.tobytes().decode()), offsets, entries
        )

        on_path = np.zeros(len(last_ids), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while (is_active := ends >= starts).any():
            starts, ends = starts[is_active], ends[is_active]
            on_path[ends] = True
            ends = ends - self._lengths[last_ids[ends]]

        ends = np.flatnonzero(on_path)
        id_by_byte = np.full(len(texts.data), -1, np.int32)
        id_by_byte[char_starts[ends]] = last_ids[ends]
        if self._byte_ids[0] != self._unknown:
            unknown_positions = ends[last_ids[ends] == self._unknown]
            fallback_positions = expand_ranges(
                char_starts[unknown_positions], char_starts[unknown_positions + 1]
            )
            id_by_byte[fallback_positions] = self._byte_ids[
                texts.data[fallback_positions]
            ]
        token_positions = np.flatnonzero(id_by_byte >= 0)
        return to_list_array(
            id_by_byte[token_positions], np.searchsorted(token_positions, texts.offsets)
        )

    def _forward(
        self, codes: np.ndarray, offsets: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass from each text's entry piece.

        Returns the score and last piece id of the best path ending at each character.
        """
        edges = self._edges(codes, offsets)
        best_scores = np.full(len(codes), -np.inf)
        last_ids = np.full(len(codes), self._unknown)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = offsets[longest_first]
        entries = entries[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts.tolist()):
            candidates = edges[starts[:n_active] + step, : step + 1]
            lanes, lookback = np.nonzero(candidates >= 0)
            piece_ids = candidates[lanes, lookback]
            ends = starts[lanes] + step
            is_first = lookback == step
            prev_ids = np.where(is_first, entries[lanes], last_ids[ends - lookback - 1])
            path_scores = np.where(
                is_first, 0.0, best_scores[ends - lookback - 1]
            ) + self._weights(prev_ids, piece_ids)
            np.maximum.at(best_scores, ends, path_scores)
            # Ties resolve to the longest piece because it is assigned last.
            best_indices = np.flatnonzero(path_scores == best_scores[ends])
            last_ids[ends[best_indices]] = piece_ids[best_indices]
        return best_scores, last_ids

    def _edges(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece of each length ending at each character, or -1 if there is none.

        Out-of-vocabulary characters map to the unknown piece.
        """
        edges = np.full((len(codes), self.longest), -1, np.int32)
        is_last = np.zeros(len(codes) + 1, bool)
        is_last[offsets - 1] = True
        ends = np.arange(len(codes))
        nodes = np.full(len(codes), self._root)
        for depth in range(self.longest):
            nodes = self._trie.get_indexer(nodes << _CODE_POINT_BITS | codes[ends])
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            edges[ends, depth] = self._piece_at[nodes]
            has_next = ~is_last[ends]
            ends, nodes = ends[has_next] + 1, nodes[has_next]
            if not len(ends):
                break
        edges[edges[:, 0] < 0, 0] = self._unknown
        return edges

    def _weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if not self._merges:
            return self._scores[piece_ids]
        # Cache pair validity in a fixed-size hash table. On a collision, the new pair evicts the old one.
        pairs = prev_ids.astype(np.int64) * len(self._spellings) + piece_ids
        slots = (pairs.view(np.uint64) * GOLDEN >> 64 - _PAIR_HASH_BITS).view(np.int64)
        cached = self._known_pairs[slots]
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            inverse, new_pairs = pd.factorize(pairs[misses])
            self._known_pairs[slots[misses]] = cached[misses] = (
                new_pairs << 1 | self._stay_apart(new_pairs)
            )[inverse]
        return np.where(cached & 1, 0.0, -np.inf)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text re-encodes to that pair. The unknown piece counts as empty."""
        left_ids, right_ids = (
            side.tolist() for side in np.divmod(pairs, len(self._spellings))
        )
        pair_texts = [
            self._spellings[left] + self._spellings[right]
            for left, right in zip(left_ids, right_ids)
        ]
        expected = (
            [piece for piece in pair if piece != self._unknown]
            for pair in zip(left_ids, right_ids)
        )
        return np.array(
            [
                ids == pair
                for ids, pair in zip(
                    self._verbatim.encode(pair_texts, num_threads=1), expected
                )
            ]
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of the transfer matrices of two adjacent spans."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of consecutive chunks, including the first and last.

    The matrices are combined by pairwise tree reduction. A top-down pass then uses each pair's entry and exit states
    to recover the state between them.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append(
            [
                reduce(max_plus, levels[-1][i : i + 2])
                for i in range(0, len(levels[-1]), 2)
            ]
        )
    (root,) = levels.pop()
    states = list(np.unravel_index(root.argmax(), root.shape))
    for level in reversed(levels):
        level_states = []
        for i, (entry_state, exit_state) in enumerate(pairwise(states)):
            level_states.append(entry_state)
            if 2 * i + 1 < len(level):
                level_states.append(
                    (
                        level[2 * i][entry_state] + level[2 * i + 1][:, exit_state]
                    ).argmax()
                )
        states = [*level_states, states[-1]]
    return [int(state) for state in states]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
